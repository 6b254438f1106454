"""Sliced per-key operations equal plain windows, also with one very hot key."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import ordering


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: key 'hot' holds most of them, most of these in one instant and one far earlier; 'cold' keys have a few each.
    hot = spark.range(0, 3000).select(F.lit("hot").alias("k"), F.when(F.col("id") < 2500, 1000).otherwise(F.col("id")).alias("t"), F.col("id").alias("v"))
    cold = spark.range(0, 300).select(F.concat(F.lit("c"), (F.col("id") % 40).cast("string")).alias("k"), F.col("id").alias("t"), (F.col("id") + 5).alias("v"))
    early = spark.createDataFrame([("hot", -(10**12), -1)], "k string, t long, v long")
    return hot.unionByName(cold).unionByName(early)


@pytest.fixture()
def many_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def same(got, want):
    return Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_neighbours_and_running_max(rows, many_slices):
    order = F.struct(F.col("t"), F.col("v"))
    w = Window.partitionBy("k").orderBy("t", "v")
    want = rows.select("k", "t", "v", F.lead("v").over(w).alias("n"), F.lag("v").over(w).alias("p"), F.max(-F.col("v")).over(w).alias("m"))
    sliced = ordering.in_slices(rows, ["k"], order)
    sizes = [r["count"] for r in sliced.groupBy("k", ordering.SLICE).count().collect()]
    assert max(sizes) < 2 * rows.count() / 8
    got = ordering.with_neighbour(sliced, ["k"], order, F.col("v"), "n", "next")
    got = ordering.with_neighbour(got, ["k"], order, F.col("v"), "p", "prev")
    got = ordering.with_running_max(got, ["k"], order, -F.col("v"), "m")
    assert same(got.select("k", "t", "v", "n", "p", "m"), want)


@pytest.mark.parametrize("versions", [1, 37])
def test_earlier_max(rows, many_slices, versions):
    df = rows.withColumn("ver", F.col("t") % versions)
    strict = Window.partitionBy("k").orderBy("ver").rangeBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "t", "v", "ver", F.max("t").over(strict).alias("m"))
    assert same(ordering.with_earlier_max(df, ["k"], "ver", F.col("t"), "m").select("k", "t", "v", "ver", "m"), want)


def test_rows_are_worked_out_once(spark, rows, many_slices):
    counted = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda v: counted.add(1) or v, "long")
    ordering.in_slices(rows.withColumn("v", seen("v")), ["k"], F.struct("t", "v"))
    assert counted.value == rows.count()
