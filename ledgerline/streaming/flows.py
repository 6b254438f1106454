"""Structured Streaming flows of the raw table and its downstream tables.

Every flow has its own checkpoint and writes through a sink that survives a
restart: the Parquet file sink (exactly-once through its commit log), or
``foreachBatch`` writing each micro-batch to a folder named by its batch id,
so a retried batch overwrites its own output and a replayed one adds
nothing.  Triggered runs use ``availableNow``: process what has arrived,
then stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import cdc, quality
from ledgerline.operators.appending import align_by_name
from ledgerline.schemas import CHANGE_META, CHANGE_SCHEMA, DELETE, INSERT, RAW_COLUMNS, RAW_SCHEMA
from ledgerline.sources import fs
from ledgerline.sources.tables import typed_empty

FOLLOWED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, CHANGE_SCHEMA["_commit_version"]])


def run_available(query: StreamingQuery) -> None:
    """Wait for a triggered (``availableNow``) query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def append_stream(df: DataFrame, table_path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    return w.start(table_path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def for_each_batch(
    df: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None], name: str | None = None
) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(fn)
    if name:
        w = w.queryName(name)
    return w.start()


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of every batch folder under ``root``, read when no stream is writing there."""
    if not fs.exists(spark, root):
        return typed_empty(spark, schema)
    return spark.read.schema(schema).parquet(root).select(*schema.names)


# -- raw ingest ----------------------------------------------------------------
def ingest_raw(raw_rows: DataFrame, raw_path: str, checkpoint: str) -> None:
    """Append a stream of raw-table rows to the raw table and wait for it."""
    run_available(append_stream(raw_rows, raw_path, checkpoint))


# -- archive -------------------------------------------------------------------
def follow_into_archive(changes_stream: DataFrame, archive_root: str, checkpoint: str) -> None:
    """Append the raw table's insert-only commits to the archive.

    A commit holding any delete, update or truncate row contributes nothing,
    so deletes never reach the archive.  A commit may arrive in several
    micro-batches: the versions of rewriting commits are kept beside the rows,
    and :func:`followed` leaves out what had arrived of them before.
    """
    version = T.StructType([CHANGE_SCHEMA["_commit_version"]])

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(f"{archive_root}/rewriting", batch_id)
        batch.where(F.col("_change_type") != INSERT).select("_commit_version").distinct().write.mode("overwrite").parquet(folder)
        # Read from its files, this short list is known to be small: the batch, which may be
        # one large commit, is then not dealt by version, that is, to one task.
        rewriting = batch.sparkSession.read.schema(version).parquet(folder)
        kept = batch.where(F.col("_change_type") == INSERT).join(rewriting, "_commit_version", "left_anti")
        kept.select(*FOLLOWED_SCHEMA.names).write.mode("overwrite").parquet(batch_folder(f"{archive_root}/rows", batch_id))

    run_available(for_each_batch(changes_stream, checkpoint, handle))


def followed(spark: SparkSession, archive_root: str) -> DataFrame:
    """Archive rows that :func:`follow_into_archive` has appended."""
    rewriting = read_batches(spark, f"{archive_root}/rewriting", T.StructType([CHANGE_SCHEMA["_commit_version"]]))
    rows = read_batches(spark, f"{archive_root}/rows", FOLLOWED_SCHEMA)
    return rows.join(rewriting, "_commit_version", "left_anti").select(*RAW_COLUMNS)


# -- change-feed consumers -----------------------------------------------------
def count_commits(changes_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep a running count of change rows per change type and commit.

    A stateful aggregation in complete mode: each micro-batch rewrites the
    whole result, and the state in the checkpoint survives a restart.  The
    state holds one row per commit and change type.
    """
    counts = changes_stream.groupBy(
        F.col("_change_type").alias("change_type"),
        F.col("_commit_version").alias("commit_version"),
        F.col("_commit_timestamp").alias("commit_timestamp"),
    ).agg(F.count(F.lit(1)).alias("rcrd_cnt"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handle)
        .start()
    )
    run_available(q)


def audit_rows(changes_df: DataFrame) -> DataFrame:
    """Delete change rows with the change columns' leading underscore removed."""
    return changes_df.where(F.col("_change_type") == DELETE).select(
        *RAW_COLUMNS, *[F.col(c).alias(c.lstrip("_")) for c in CHANGE_META]
    )


def audit_deletes(changes_stream: DataFrame, audit_root: str, count_path: str, checkpoint: str) -> None:
    """Append every deleted raw row to the audit table, by column name, and refresh its count."""
    spark = changes_stream.sparkSession
    target = audit_rows(changes_stream).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = align_by_name(audit_rows(batch), target)
        rows.write.mode("overwrite").parquet(batch_folder(audit_root, batch_id))

    run_available(for_each_batch(changes_stream, checkpoint, handle))
    total = read_batches(spark, audit_root, target).agg(F.count(F.lit(1)).alias("cnt"))
    total.coalesce(1).write.mode("overwrite").parquet(count_path)


def read_audit(spark: SparkSession, audit_root: str) -> DataFrame:
    return read_batches(spark, audit_root, audit_rows(typed_empty(spark, CHANGE_SCHEMA)).schema)


def quarantine_stream(changes_stream: DataFrame, table_path: str, checkpoint: str, keep_unknown: bool = False) -> None:
    """Append non-English changes (parsed) to the quarantine table."""
    rows = quality.quarantine(cdc.profile_changes(changes_stream), keep_unknown=keep_unknown)
    run_available(append_stream(rows, table_path, checkpoint))
