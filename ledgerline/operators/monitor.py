"""Monitoring the raw table: latency, ordering, offsets and record ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.hashing import record_id
from ledgerline.functions.latency import latency_ms
from ledgerline.operators.changes import first_rows
from ledgerline.schemas import RAW_COLUMNS, TRUNCATE


def newest_first_order():
    """Newest message first; ties by partition, then newest offset, then earliest ingest."""
    return [F.col("timestamp").desc(), F.col("partition").asc(), F.col("offset").desc(), F.col("ingestTime").asc()]


def ingest_latency(raw: DataFrame) -> DataFrame:
    return raw.select("recordId", "partition", "offset", "timestamp", "ingestTime", latency_ms().alias("latency_ms"))


def newest_first(raw: DataFrame) -> DataFrame:
    return raw.select(*RAW_COLUMNS).orderBy(*newest_first_order())


def latest_messages(changes: DataFrame, n: int = 1000) -> DataFrame:
    """The raw table's ``n`` newest rows, newest first, with their latency (a top-n, not a full sort)."""
    return first_rows(changes, newest_first_order(), n).select(*RAW_COLUMNS, latency_ms().alias("latency_ms"))


def average_latency(latest: DataFrame) -> DataFrame:
    return latest.agg(F.avg("latency_ms").alias("avg_latency"))


def batch_latency(latencies: DataFrame) -> DataFrame:
    """Latency per ingest batch, which one ingest time identifies."""
    return latencies.groupBy("ingestTime").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )


def latency_percentiles(latencies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per partition and over all rows.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a hot partition costs no more memory than a cold one;
    its rank error is at most 1/``accuracy`` of the group size.
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        latencies.rollup("partition")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.grouping("partition").alias("_all"))
        .select(
            F.when(F.col("_all") == 0, F.col("partition")).alias("partition"),
            "rows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p95"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def offset_coverage(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, gaps and repeats."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.col("_n") - 1).alias("repeats"),
        )
        .select(
            "topic",
            "partition",
            "first_offset",
            "last_offset",
            "messages",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
            F.col("repeats").cast("bigint").alias("repeats"),
        )
    )


def record_id_mismatches(changes: DataFrame) -> DataFrame:
    """Change rows whose stored record id differs from the hash of their message columns."""
    return (
        changes.where(F.col("_change_type") != TRUNCATE)
        .withColumn("expected_id", record_id())
        .where(F.col("recordId") != F.col("expected_id"))
        .select("recordId", "expected_id", "_change_type", "_commit_version", "partition", "offset")
    )
