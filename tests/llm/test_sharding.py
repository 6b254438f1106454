"""Shuffled shards: every row once, places without gaps, and growth that moves rows only to the new shard."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.sharding import shard_of, shuffled_shards, write_shards


def test_every_row_has_one_place(documents):
    rows = [(i, f"text {i}" * (i % 50)) for i in range(2000)] + [(5000, None), (5001, ""), (7, "again"), (7, "again"), (None, "no id"), (6000, "x" * 300_000)]
    docs = documents(*rows).withColumn("slot", F.lit("a clashing name"))
    found = shuffled_shards(docs, shards=4, bucket_bytes=20_000).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1] or "")
    assert sorted(((r.doc_id, r.text) for r in found), key=key) == sorted(rows, key=key)
    places = defaultdict(list)
    for r in found:
        places[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert sorted(places) == [0, 1, 2, 3]
    again = shuffled_shards(documents(*reversed(rows)), shards=4, bucket_bytes=20_000).collect()
    assert {(r.doc_id, r.text, r.shard, r.slot) for r in again} == {(r.doc_id, r.text, r.shard, r.slot) for r in found}


def test_rows_are_shuffled(documents):
    found = shuffled_shards(documents(*((i, "t") for i in range(3000))), shards=2).where("shard = 0").orderBy("slot").collect()
    order = np.array([r.doc_id for r in found])
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.1


def test_growth_moves_rows_only_to_the_new_shard(spark):
    ids = spark.range(20_000)
    moved = ids.select(shard_of(F.col("id"), 16).alias("old"), shard_of(F.col("id"), 17).alias("new")).where("old <> new")
    assert {r.new for r in moved.select("new").distinct().collect()} == {16}
    assert 20_000 / 17 * 0.8 < moved.count() < 20_000 / 17 * 1.2


def test_files_of_shards_and_no_rows(documents, spark, tmp_dir):
    write_shards(documents(*((i, "t") for i in range(100))), f"{tmp_dir}/shards", shards=3)
    assert spark.read.parquet(f"{tmp_dir}/shards").groupBy("shard").count().count() == 3
    assert shuffled_shards(documents((1, "a")).limit(0)).collect() == []
