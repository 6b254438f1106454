"""The quality classifier on texts made up for the test, held-out ones included."""

import random

import numpy as np

from ledgerline.llm import quality


def made_up(count, seed):
    """Prose of random words, and the same with junk signs behind each word."""
    draws = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(draws.choices("abcdefghij", k=draws.randrange(2, 8))) for _ in range(draws.randrange(5, 60))]
        good = draws.random() < 0.7
        rows.append((seed * 10_000 + i, " ".join(words if good else [w + "***" for w in words]), int(good)))
    return rows


def test_held_out_accuracy(spark, documents):
    learned, held_out = made_up(400, 1), made_up(200, 2)
    labels = spark.createDataFrame([(i, label, 0) for i, _, label in learned] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    docs = documents(*((i, text) for i, text, _ in learned + held_out))
    weights = quality.train(docs, labels)
    assert (weights == quality.train(docs, labels)).all()
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.score("text", weights).alias("score")).collect()}
    assert np.mean([(scores[i] >= 0.5) == label for i, _, label in held_out]) > 0.98


def test_odd_texts_and_no_labels(spark, documents):
    docs = documents((1, None), (2, ""), (3, " \n "), (4, "word"), (5, "long text " * 30_000))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    weights = quality.train(docs, labels)
    assert {r[0] for r in docs.select(quality.score("text", weights)).collect()} == {0.5}
    weights[-1] = 1.0
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.score("text", weights).alias("score")).collect()}
    assert scores[1] == scores[2] == scores[3] == 1 / (1 + np.exp(-1.0))


def test_features_do_not_cross_texts():
    import pyarrow as pa

    texts = ["one two", "", "three", "three three", " two one "]
    slots, offsets = quality.features(pa.array(texts, pa.large_string()))
    for k, text in enumerate(texts):
        alone, _ = quality.features(pa.array([text], pa.large_string()))
        assert slots[offsets[k] : offsets[k + 1]].tolist() == alone.tolist()
