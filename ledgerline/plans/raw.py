"""Jobs over the raw table, its change feed, the archive and the topics.

The raw table is the change feed replayed (:func:`raw_snapshot`); reports
on "the raw table" read that replay at the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import archive, changes, deletes, monitor, quality
from ledgerline.operators.appending import align_by_name
from ledgerline.schemas import CHANGE_META, INSERT, RAW_COLUMNS, RAW_SCHEMA
from ledgerline.functions.payload import object_fields
from ledgerline.functions.names import archive_table_name, raw_table_name
from ledgerline.operators.archive import with_fingerprint
from ledgerline.session import use_utc
from ledgerline.sources import fs
from ledgerline.sources.tables import read_table, stored, table_path, typed_empty

from pyspark.sql import Window


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "bronze_changes")


def raw_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table at the feed's newest version."""
    return changes.snapshot(feed(spark, data_dir))


# -- the change feed ---------------------------------------------------------
def raw_snapshot(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The raw table as of ``version`` (default: newest), rebuilt from its change feed."""
    return changes.snapshot(feed(spark, data_dir), version)


def changes_since(
    spark: SparkSession, data_dir: str, version: int | None = None, change_types: list[str] | None = None
) -> DataFrame:
    """Change rows from a version on (default: half way through the feed)."""
    f = feed(spark, data_dir)
    if version is None:
        version = changes.midpoint_version(f)
    return changes.changes_since(f, version if version is not None else 0, change_types)


def snapshot_diff(spark: SparkSession, data_dir: str, v1: int | None = None, v2: int | None = None) -> DataFrame:
    """Rows added and removed between two versions, by comparing the two snapshots."""
    f = feed(spark, data_dir)
    if v2 is None:
        v2 = changes.latest_version(f)
    if v1 is None:
        v1 = changes.midpoint_version(f)
    return changes.snapshot_diff(f, v1, v2)


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.commit_history(feed(spark, data_dir))


def record_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.record_id_mismatches(feed(spark, data_dir))


# -- latency and ordering ----------------------------------------------------
def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.ingest_latency(changes.positions(feed(spark, data_dir)))


def batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.batch_latency(monitor.ingest_latency(changes.positions(feed(spark, data_dir))))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.latency_percentiles(monitor.ingest_latency(changes.positions(feed(spark, data_dir))))


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.newest_first(raw_now(spark, data_dir))


def latest_messages(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return monitor.latest_messages(feed(spark, data_dir), n)


def latency_report(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Mean ingest latency over the newest ``n`` messages of the raw table."""
    newest = changes.positions(feed(spark, data_dir)).orderBy(*monitor.newest_first_order()).limit(n)
    return monitor.average_latency(monitor.ingest_latency(newest))


def offset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.offset_coverage(_table(spark, data_dir, "topic_messages"))


# -- deletes -----------------------------------------------------------------
def delete_request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _table(spark, data_dir, "delete_requests")
    return deletes.request_match_counts(changes.positions(deletes.at_requested_offsets(feed(spark, data_dir), requests)), requests)


def deleted_records_audit_rows(changes_df: DataFrame) -> DataFrame:
    """Delete change rows with the change columns' leading underscore removed."""
    return changes_df.where(F.col("_change_type") == "delete").select(
        *RAW_COLUMNS, *[F.col(c).alias(c.lstrip("_")) for c in CHANGE_META]
    )


def deleted_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(deleted_records_audit_rows(feed(spark, data_dir)).agg(F.count(F.lit(1)).alias("cnt")), "deleted_record_count")


# -- the archive -------------------------------------------------------------
def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive at ``path``; a typed empty table when it does not exist.

    Only absence counts as "no archive"; any other read error fails the job.
    """
    use_utc(spark)
    if not fs.exists(spark, path):
        return typed_empty(spark, RAW_SCHEMA)
    return spark.read.parquet(path)


def raw_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table rebuilt from the archive, one row per record id."""
    return archive.restore(read_archive(spark, table_path(data_dir, "archive_records")))


def raw_restore_without_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.restore(
        read_archive(spark, table_path(data_dir, "archive_records")), feed(spark, data_dir), keep_deleted=False
    )


def restored_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.restored_deleted(read_archive(spark, table_path(data_dir, "archive_records")), feed(spark, data_dir))


def replay_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.replay_duplicates(_table(spark, data_dir, "archive_records"))


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_fingerprint(_table(spark, data_dir, "archive_records").select(*RAW_COLUMNS))


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive followed by the feed's insert rows, placed by column name.

    The source's columns arrive in reverse order; a name or type mismatch
    fails before anything is combined.
    """
    target = _table(spark, data_dir, "archive_records")
    src = feed(spark, data_dir).where(F.col("_change_type") == INSERT).drop(*CHANGE_META)
    src = src.select(*reversed(src.columns))
    return target.select(*RAW_COLUMNS).unionByName(align_by_name(src, target.select(*RAW_COLUMNS).schema))


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON fields and types that each topic's messages carry, how many have them and since when."""
    messages = _table(spark, data_dir, "topic_messages").select("topic", "partition", "offset", "timestamp", "value")
    position = ["topic", "path", "type", "partition", "offset"]
    # Repeated deliveries are reduced first, so that counting needs no distinct.
    per_message = object_fields(messages).groupBy(*position).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    return per_message.groupBy("topic", "path", "type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )


# -- topics ------------------------------------------------------------------
def topic_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and archive table names per catalog topic, flagging collisions."""
    cat = _table(spark, data_dir, "topic_catalog")
    named = cat.select("topic", raw_table_name().alias("raw_table"), archive_table_name().alias("archive_table"))
    # The catalog lists topics (one row each); a window over names is small.
    w = Window.partitionBy("raw_table")
    return named.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


# -- quality -----------------------------------------------------------------
def validate_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = _table(spark, data_dir, "topic_messages").where(F.col("topic") == "profiles")
    return quality.contract_check(msgs)


def contract_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.violation_counts(validate_contract(spark, data_dir))


# -- reference SQL (DuckDB) --------------------------------------------------
# Plain SQL statements of what some jobs return, over tables registered under
# their names; the tests compare the jobs with them.

_RAW = 'recordId, "key", "value", topic, "partition", "offset", "timestamp", timestampType, value_str, ingestTime'

RAW_SNAPSHOT_SQL = f"""
WITH steps AS (
  SELECT {_RAW}, _commit_version AS v,
         CASE WHEN _change_type = 'delete' THEN 0
              WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE 2 END AS phase,
         SUM(CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END) AS step
  FROM bronze_changes
  WHERE _change_type IN ('insert', 'update_postimage', 'delete', 'update_preimage')
  GROUP BY ALL
), walk AS (
  SELECT *, SUM(step) OVER (PARTITION BY {_RAW} ORDER BY v, phase
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM steps
), held AS (
  SELECT {_RAW}, SUM(step) - LEAST(0, MIN(running)) AS copies FROM walk GROUP BY ALL
)
SELECT {_RAW} FROM (SELECT {_RAW}, UNNEST(range(copies::BIGINT)) AS copy FROM held WHERE copies > 0)
"""

CHANGES_SINCE_SQL = """
SELECT * FROM bronze_changes
WHERE _commit_version >= (SELECT MIN(_commit_version) + (MAX(_commit_version) - MIN(_commit_version)) // 2
                          FROM bronze_changes)
"""

COMMIT_HISTORY_SQL = """
SELECT _commit_version AS version, MAX(_commit_timestamp) AS commit_timestamp,
       SUM(CASE WHEN _change_type = 'insert' THEN 1 ELSE 0 END)::BIGINT AS inserted,
       SUM(CASE WHEN _change_type = 'delete' THEN 1 ELSE 0 END)::BIGINT AS deleted,
       SUM(CASE WHEN _change_type = 'update_postimage' THEN 1 ELSE 0 END)::BIGINT AS updated,
       SUM(CASE WHEN _change_type = 'truncate' THEN 1 ELSE 0 END)::BIGINT AS truncated
FROM bronze_changes GROUP BY _commit_version
"""

INGEST_LATENCY_SQL = f"""
SELECT recordId, "partition", "offset", "timestamp", ingestTime,
       epoch_us(ingestTime) // 1000 - epoch_us("timestamp") // 1000 AS latency_ms
FROM ({RAW_SNAPSHOT_SQL})
"""

BATCH_LATENCY_SQL = f"""
SELECT ingestTime, COUNT(*) AS rows, MIN(latency_ms) AS min_latency_ms, MAX(latency_ms) AS max_latency_ms,
       AVG(latency_ms) AS avg_latency_ms
FROM ({INGEST_LATENCY_SQL}) GROUP BY ingestTime
"""

LATENCY_REPORT_SQL = f"""
SELECT AVG(epoch_us(ingestTime) // 1000 - epoch_us("timestamp") // 1000) AS avg_latency
FROM (SELECT * FROM ({RAW_SNAPSHOT_SQL})
      ORDER BY "timestamp" DESC, "partition" ASC, "offset" DESC, ingestTime ASC LIMIT 1000)
"""

OFFSET_COVERAGE_SQL = """
SELECT topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       COUNT(DISTINCT "offset") AS messages,
       MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS missing,
       COUNT(*) - COUNT(DISTINCT "offset") AS repeats
FROM topic_messages GROUP BY topic, "partition"
"""

DELETE_REQUEST_MATCHES_SQL = f"""
SELECT r.request_id, COUNT(s."offset") AS matched
FROM delete_requests r
LEFT JOIN ({RAW_SNAPSHOT_SQL}) s
  ON s."offset" = r."offset"
 AND (r.topic IS NULL OR s.topic = r.topic)
 AND (r."partition" IS NULL OR s."partition" = r."partition")
GROUP BY r.request_id
"""

DELETED_RECORD_COUNT_SQL = "SELECT COUNT(*) AS cnt FROM bronze_changes WHERE _change_type = 'delete'"

FIRST_ARCHIVE_COPIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY recordId ORDER BY ingestTime) AS rn FROM archive_records
) WHERE rn = 1
"""

RESTORE_WITHOUT_DELETED_SQL = f"""
SELECT * FROM ({FIRST_ARCHIVE_COPIES_SQL})
WHERE recordId NOT IN (SELECT recordId FROM bronze_changes WHERE _change_type = 'delete')
"""

RESTORED_DELETED_ROWS_SQL = f"""
SELECT * FROM ({FIRST_ARCHIVE_COPIES_SQL})
WHERE recordId IN (SELECT recordId FROM bronze_changes WHERE _change_type = 'delete')
"""

REPLAY_DUPLICATES_SQL = """
SELECT recordId, COUNT(*) AS copies, COUNT(DISTINCT ingestTime) AS ingest_times,
       MIN(ingestTime) AS first_ingest, MAX(ingestTime) AS last_ingest
FROM archive_records GROUP BY recordId HAVING COUNT(*) > 1
"""

TOPIC_TABLE_NAMES_SQL = """
SELECT topic, raw_table, archive_table, COUNT(*) OVER (PARTITION BY raw_table) > 1 AS collides
FROM (SELECT topic,
             replace(replace(topic, '-', '_'), '.', '_') || '_bronze' AS raw_table,
             replace(replace(topic, '-', '_'), '.', '_') || '_sink' AS archive_table
      FROM topic_catalog)
"""
