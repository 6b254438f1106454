"""Nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import neighbours


def truth(vectors, query, count=5):
    unit = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    return sorted((-round(float(unit[query] @ unit[i]), 12), i) for i in vectors if i != query)[:count]


def search(spark, rows, **options):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in rows], "vec_id long, embedding array<float>, label int")
    return neighbours.nearest_neighbours(table.repartition(3), F.col("vec_id") % 50 == 0, **options).orderBy("query_id", "rank").collect()


@pytest.mark.parametrize("block_rows", [8192, 300])
def test_recall_and_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    draws = np.random.default_rng(1)
    vectors = {i: v for i, v in enumerate((draws.normal(size=(5000, 16)) + 2 * draws.normal(size=(20, 16))[draws.integers(0, 20, 5000)]).astype(np.float32).astype(float))}
    for i in range(1000, 2000):  # many copies of one vector
        vectors[i] = vectors[1000]
    found = search(spark, vectors.items())
    hits = 0
    for query in range(0, 5000, 50):
        rows = [r for r in found if r.query_id == query]
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        assert [(-round(r.score, 12), r.vec_id) for r in rows] == sorted((-round(r.score, 12), r.vec_id) for r in rows)
        for r in rows:
            a, b = vectors[query], vectors[r.vec_id]
            assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
        hits += len({r.vec_id for r in rows} & {i for _, i in truth(vectors, query)})
    assert hits >= 0.93 * 500
    assert [r.vec_id for r in found if r.query_id == 1500] == [1000, 1001, 1002, 1003, 1004]


def test_a_search_goes_on_until_it_has_enough_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "calibrated_visits", lambda *_: 1)
    found = search(spark, enumerate(np.random.default_rng(2).normal(size=(3000, 16))))
    assert [(r.query_id, r.rank) for r in found] == [(query, rank) for query in range(0, 3000, 50) for rank in range(1, 6)]


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1, 0]), (1, [1, 1]), (50, [0, 0]), (100, None), (150, [1, None]), (2, [float("nan"), 1]), (3, [float("inf"), 1]), (4, [-1, 0]), (None, [1, 0]), (5, [1e-30, 1e-30])]
    found = search(spark, rows)
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 5), (0, 3, 4)]
    assert search(spark, [(0, [1, 2])]) == search(spark, [(0, None)]) == []


def test_rows_that_repeat_an_id_count_as_one(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [1, 1]), (1, [1, 1]), (1, [0, 1]), (2, [-1, 0]), (2, [0, -1]), (3, [-1, -1])]
    found = search(spark, rows, neighbours=3)
    assert [(r.rank, r.vec_id, round(r.score, 3)) for r in found] == [(1, 1, 0.707), (2, 2, 0.0), (3, 3, -0.707)]


def test_lone_vectors_among_near_copies_keep_their_neighbours(spark):
    draws = np.random.default_rng(7)
    lone = draws.normal(size=(500, 12))
    copies = np.repeat(draws.normal(size=(110, 12)), 40, axis=0) + draws.normal(size=(4400, 12)) / 100
    vectors = {50 * i: v for i, v in enumerate(lone)} | {i * 50 + 1: v for i, v in enumerate(copies)}  # only lone ones are asked for
    vectors = {i: v.astype(np.float32).astype(float) for i, v in vectors.items()}
    found = {(r.query_id, r.vec_id) for r in search(spark, vectors.items())}
    ids, unit = np.array(list(vectors)), np.array([v / np.linalg.norm(v) for v in vectors.values()])
    scores = unit[:500] @ unit.T
    np.fill_diagonal(scores, -2)
    true = {(50 * i, int(n)) for i, row in enumerate(scores) for n in ids[np.argsort(-row)[:5]]}
    assert len(found & true) >= 0.9 * len(true)
