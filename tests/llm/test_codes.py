"""Vector codes against k-means in plain Python."""

import hashlib

import numpy as np
import pytest

from ledgerline.llm import codes, queries


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """(id, code, error, label) for each usable row, and the codebooks."""
    kept = [(i, np.floor(np.array(v, np.float64) * 4096).astype(int), label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1].tolist()))
    width = len(kept[0][1]) // parts
    books = [[[int(x) for x in v[p * width : (p + 1) * width]] for _, v, _ in kept[:entries]] for p in range(parts)]

    def assign(p):
        found = []
        for _, v, _ in kept:
            part = v[p * width : (p + 1) * width]
            found.append(min((int(((part - np.array(entry)) ** 2).sum()), k) for k, entry in enumerate(books[p])))
        return found

    for _ in range(rounds):
        for p in range(parts):
            found = assign(p)
            for k in range(len(books[p])):
                own = [v[p * width : (p + 1) * width] for (_, v, _), (_, at) in zip(kept, found, strict=True) if at == k]
                if own:
                    books[p][k] = [int(s) // len(own) for s in np.sum(own, axis=0)]
    last = [assign(p) for p in range(parts)]
    return [(i, "".join(f"{last[p][r][1]:02x}" for p in range(parts)), sum(last[p][r][0] for p in range(parts)), label) for r, (i, _, label) in enumerate(kept)], books


def check(spark, path, rows):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label) for i, v, label in rows], "vec_id long, embedding array<float>, label int")
    table.repartition(3).write.parquet(f"{path}/embeddings.parquet")
    expected, books = plain_codes(rows)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = {label: sum(e for _, _, e, of in expected if of == label) for *_, label in expected}
    found = queries.vector_codes(spark, path).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(i, code, error, by_label[label], digest) for i, code, error, label in expected], key=str)


@pytest.mark.parametrize("small", [False, True])
def test_codes_equal_plain_k_means(spark, tmp_dir, monkeypatch, small):
    if small:  # many owners for each entry, and many partitions
        monkeypatch.setattr(codes, "OWNER_PARTS", 100)
        monkeypatch.setattr(codes, "PARTITION_PARTS", 500)
        monkeypatch.setattr(codes, "HELD_BYTES", 1000)
    draws = np.random.default_rng(3)
    vectors = (draws.normal(size=(900, 16)) + 3 * draws.normal(size=(9, 16))[draws.integers(0, 9, 900)]).astype(np.float32)
    vectors[300:600] = vectors[300]
    rows = [(1000 - i, v, int(i) % 3 or None) for i, v in enumerate(vectors)]
    rows += [(1, None, 1), (2, [None] * 16, 1), (3, [float("nan")] * 16, None), (None, vectors[5], 2), (990, vectors[10], 2)]
    check(spark, tmp_dir, rows)


def test_fewer_vectors_than_entries(spark, tmp_dir):
    check(spark, tmp_dir, [(i, [i % 3, 0, 1, 2, 3, 4, 5, -i], None) for i in range(5)])


def test_no_vectors_and_uneven_parts(spark, tmp_dir):
    none = spark.createDataFrame([(1, None, 0)], "vec_id long, embedding array<float>, label int")
    none.write.parquet(f"{tmp_dir}/embeddings.parquet")
    assert queries.vector_codes(spark, tmp_dir).collect() == []
    with pytest.raises(ValueError, match="8 equal parts"):
        codes.fit(spark.createDataFrame([(1, [1.0] * 9)], "id long, vector array<float>"))


def test_only_parts_that_change_entry_are_sent(spark):
    draws = np.random.default_rng(1)
    vectors = spark.createDataFrame([(i, draws.normal(size=8).tolist()) for i in range(400)], "id long, vector array<double>")
    books = draws.normal(size=(8, 4, 1)) * 4096
    members = codes._Members(vectors, books.astype(np.int64), 4096, 400)
    members.move(books.astype(np.int64))
    assert members.blocks.getNumPartitions() == members.partitions
    assert members.stored[0].map(lambda x: len(x[2][0])).sum() == 0
    assert sum(int(total[-1]) for _, total in members.sums()) == 8 * 400
