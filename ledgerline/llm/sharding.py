"""Shuffled shards of a table too large for any one machine, in two passes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard (0 to ``shards`` - 1) with the highest hash for this key.

    With one more shard a key either stays or goes to the new one.
    """
    return F.greatest(*(F.struct(F.xxhash64(key, F.lit(seed), F.lit(n)).alias("hash"), F.lit(n).alias("shard")) for n in range(shards))).getField("shard")


def _fisher_yates(seed: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    def shuffle(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(rows, [("_order", "ascending"), ("_tie", "ascending")]).to_numpy().copy()
        draws = np.random.default_rng([seed, *(x.as_py() for x in group)])
        for last, pick in zip(range(len(order) - 1, 0, -1), draws.integers(0, np.arange(len(order), 1, -1)), strict=True):
            order[last], order[pick] = order[pick], order[last]
        places = pa.array(np.arange(len(order)) + rows["_before"][0].as_py())
        return rows.take(pa.array(order)).drop(["_before", "_order", "_tie", "_bucket"]).append_column("slot", places)

    return shuffle


def shuffled_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = 16 << 20, seed: int = 0) -> DataFrame:
    """``docs`` dealt to shards and shuffled within each, with ``shard`` and ``slot`` (from 0, without gaps).

    The first pass scatters rows by seeded hashes of their id over shards and,
    in each, over buckets of about ``bucket_bytes``; the second shuffles each
    bucket in memory.  A bucket's place in its shard follows from the counts of
    the buckets before it, for which only ids are read.  The result is the same
    on every run.

    Columns named ``shard`` or ``slot`` are replaced.  A null id is a key like
    others, and rows that repeat an id share a bucket.
    """
    docs = docs.drop("shard", "slot", "_bucket", "_before", "_order", "_tie")
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 1)).first()[0] or 0
    buckets = max(1, -(-size // (shards * bucket_bytes)))
    key = F.col(id_column)
    bucket = F.pmod(F.xxhash64(key, F.lit(seed), F.lit("bucket")), F.lit(buckets)).alias("_bucket")
    counts = docs.select(shard_of(key, shards, seed).alias("shard"), bucket).groupBy("shard", "_bucket").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("count")
    counts = counts.select("shard", "_bucket", before.alias("_before"))
    order = {"_order": F.xxhash64(key, F.lit(seed), F.lit("order")), "_tie": F.xxhash64(*docs.columns)}
    dealt = docs.withColumns({"shard": shard_of(key, shards, seed), "_bucket": bucket, **order}).join(counts, ["shard", "_bucket"])
    dealt = dealt.select(*docs.columns, "shard", "_bucket", "_before", "_order", "_tie")
    kinds = docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    return dealt.groupBy("shard", "_bucket").applyInArrow(_fisher_yates(seed), kinds)


def write_shards(docs: DataFrame, path: str, **options: object) -> None:
    """Write :func:`shuffled_shards` to ``path`` as Parquet, a folder ``shard=N`` for each shard."""
    shuffled_shards(docs, **options).write.partitionBy("shard").parquet(path)
