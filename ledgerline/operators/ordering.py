"""Per-key ordered operations that stay balanced when one key is huge.

A window partitioned by a key sends all of that key's rows to one task; with
one user sending a large share of all messages that task becomes the whole
job.  :func:`in_slices` therefore cuts the rows, sorted by key and order, into
ranges of about equal row counts, wherever they lie: a key with many rows gets
many slices, also if most of them fall in one instant.  The window runs per
(key, slice); a small table with one row per (key, slice) carries what crosses
slice borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir
from ledgerline.sources import fs
from ledgerline.sources.tables import stored

SLICE = "_slice"


def in_slices(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """``df`` with the slice of each row, stored so that every later read finds the same borders.

    Borders come from a sample of the rows.  There are as many slices as the
    session has shuffle partitions, fewer for small inputs.  The rows are
    worked out once, before the sample is taken.
    """
    path = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path).repartitionByRange(*[F.col(k) for k in keys], order)
    sliced = stored(rows.withColumn(SLICE, F.spark_partition_id()), "slices")
    fs.remove(df.sparkSession, path)
    return sliced


def with_neighbour(sliced: DataFrame, keys: Sequence[str], order: Column, value: Column, name: str, direction: str = "next") -> DataFrame:
    """Add ``name``: ``value`` of the next (or previous) row of the same key in ``order``.

    ``sliced`` comes from :func:`in_slices` with the same keys and order.
    NULL when the row is the key's last (or first).
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction is 'next' or 'prev'")
    shift = F.lead if direction == "next" else F.lag
    wrapped = F.struct(value.alias("v"))
    x = sliced.withColumn("_in_slice", shift(wrapped, 1).over(Window.partitionBy(*keys, SLICE).orderBy(order)))

    # The first (for 'next') or last (for 'prev') row of every slice, then the
    # value of the adjacent slice of the same key.
    edge = F.min if direction == "next" else F.max
    per_slice = sliced.groupBy(*keys, SLICE).agg(edge(F.struct(order.alias("o"), value.alias("v"))).alias("_edge"))
    across = shift(F.struct(F.col("_edge.v").alias("v")), 1).over(Window.partitionBy(*keys).orderBy(SLICE))
    per_slice = per_slice.select(*keys, SLICE, across.alias("_across"))
    x = x.join(per_slice, [*keys, SLICE], "left")
    return x.withColumn(name, F.coalesce("_in_slice", "_across").getField("v")).drop("_in_slice", "_across")


def with_running_max(sliced: DataFrame, keys: Sequence[str], order: Column, value: Column, name: str, include_current: bool = True) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the same key's rows up to this one in ``order``.

    ``sliced`` comes from :func:`in_slices` with the same keys and order.
    Without ``include_current`` the row itself is left out.  NULL when there is none.
    """
    rows = Window.partitionBy(*keys, SLICE).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    x = sliced.withColumn("_in_slice", F.max(value).over(rows))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    per_slice = sliced.groupBy(*keys, SLICE).agg(F.max(value).alias("_most")).withColumn("_before", F.max("_most").over(before))
    x = x.join(per_slice.drop("_most"), [*keys, SLICE], "left")
    return x.withColumn(name, F.greatest("_in_slice", "_before")).drop("_in_slice", "_before")


def with_earlier_max(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the same key's rows with a lower ``order``.

    Rows of one key and order are first reduced to their greatest value, so
    any number of them may share it.
    """
    df = stored(df, "rows")
    steps = df.groupBy(*keys, order).agg(F.max(value).alias("_value"))
    steps = with_running_max(in_slices(steps, keys, F.col(order)), keys, F.col(order), F.col("_value"), name, include_current=False)
    return df.join(steps.select(*keys, order, name), [*keys, order], "left")
