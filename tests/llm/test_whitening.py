"""Whitening against the eigenvectors of a plain covariance, and eigenvectors of hard matrices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import queries
from ledgerline.llm.whitening import eigenvectors


def rotation(size, seed=0):
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.longdouble)


@pytest.mark.parametrize(
    "values",
    [np.arange(24.0, 0, -1), np.r_[np.full(8, 5.0), np.full(8, 5.0 - 1e-9), np.arange(8, 0, -1) / 10], np.r_[3, 1 + 1e-7, 1 + 5e-8, 1, np.full(20, 1e-3)], np.zeros(5), np.ones(1)],
)
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    turn = rotation(len(values))
    symmetric = (turn * values) @ turn.T
    symmetric = (symmetric + symmetric.T) / 2
    found, vectors = eigenvectors(symmetric)
    size = max(values.max(), 1e-300)
    assert np.abs(found - values).max() <= 1e-15 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() <= 1e-15
    assert np.abs(symmetric @ vectors - vectors * found).max() <= 1e-14 * size
    gaps = np.abs(np.subtract.outer(values, values)) + np.eye(len(values)) * size
    own = np.flatnonzero(gaps.min(1) > 1e-10 * size)  # eigenvectors are unique but for their sign
    alike = np.abs((turn[:, own] * vectors[:, own]).sum(0))
    assert np.abs(alike - 1).max(initial=0) <= 1e-14


def embeddings(spark, path, rows):
    kinds = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label) for i, v, label in rows], kinds)
    table.repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return path


def test_whitened_vectors_equal_a_plain_computation(spark, tmp_dir):
    draws = np.random.default_rng(5)
    vectors = (draws.normal(size=(700, 40)) * np.linspace(0.2, 3, 40) @ draws.normal(size=(40, 40))).astype(np.float32)
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(3, vectors[3], None), (None, vectors[9], 1)]
    broken = [(800, None, 0), (801, [None] * 40, 0), (802, [float("nan")] * 40, 0), (803, [float("inf")] * 40, 0)]
    found = queries.whitened_vectors(spark, embeddings(spark, tmp_dir, rows + broken)).toPandas()
    x = np.floor(np.array([v for _, v, _ in rows], np.float64) * 64).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    off = x - total / n
    values, directions = np.linalg.eigh(off.T @ off / n)
    values, directions = values[::-1][:32], directions[:, ::-1][:, :32]
    assert len(found) == n * 32 and (found.n == n).all() and set(found.component) == set(range(1, 33))
    deviation = {i: sum(int(d) ** 2 for d in (n * row - total)) for (i, *_), row in zip(rows, x, strict=True)}
    assert all(deviation[None if np.isnan(i) else int(i)] == d for i, d in zip(found.vec_id, found.deviation, strict=True))
    whitened = off @ directions / np.sqrt(values)
    for component, of in found[found.vec_id.notna() & (found.vec_id != 3)].sort_values("vec_id").groupby("component"):
        plain = np.array([w[component - 1] for (i, *_), w in zip(rows, whitened, strict=True) if i not in (3, None)])
        sign = np.sign(plain @ of.whitened)
        assert np.abs(plain * sign - of.whitened).max() < 1e-9
        assert of.explained.iloc[0] == pytest.approx(values[component - 1] / np.trace(off.T @ off / n), rel=1e-9)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_whitening_of_few_equal_and_no_vectors(spark, tmp_dir):
    few = queries.whitened_vectors(spark, embeddings(spark, f"{tmp_dir}/few", [(1, [0, 1, 2], 0), (2, [0, 1, 4], 0)]))
    assert [(r.vec_id, r.component, abs(round(r.whitened, 9)), r.explained) for r in few.orderBy("vec_id").collect()] == [(1, 1, 1, 1), (2, 1, 1, 1)]
    assert queries.whitened_vectors(spark, embeddings(spark, f"{tmp_dir}/equal", [(1, [1, 2], 0), (2, [1, 2], 0)])).collect() == []
    none = queries.whitened_vectors(spark, embeddings(spark, f"{tmp_dir}/none", [(1, None, 0)]))
    assert none.collect() == [] and none.columns == few.columns


def test_deviations_beyond_64_bits_are_null(spark, tmp_dir):
    rows = [(i, [i * 1e9, -i * 1e9], 0) for i in range(4)]
    assert queries.whitened_vectors(spark, embeddings(spark, tmp_dir, rows)).where(F.col("deviation").isNotNull()).count() == 0
