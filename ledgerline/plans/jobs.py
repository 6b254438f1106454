"""Streaming and writing jobs: ingest, archive, deletes, downstream tables, publishing.

Each job takes the Spark session and the folder holding the tables, runs its
flows into a folder (tables, checkpoints and state side by side) and returns
what it wrote.  Given the ``root`` of an earlier run, it continues there with
what arrived since; by default it starts a new folder under the session's
checkpoint root.  Offline, the
recorded ``topic_messages`` table plays the topics and ``bronze_changes`` the
raw table's change feed.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.payload import with_profile_fields
from ledgerline.functions.names import archive_table_name_of, raw_table_name_of
from ledgerline.operators import archive, cdc, changes, deletes
from ledgerline.schemas import CHANGE_SCHEMA, DELETE, INSERT, MESSAGE_COLUMNS, PROFILE_FIELDS, RAW_COLUMNS, RAW_SCHEMA
from ledgerline.session import at_once, new_work_dir, use_utc
from ledgerline.sources import fs
from ledgerline.sources.changelog import ChangeLog
from ledgerline.sources.tables import read_stream, read_table, scratch, stored, table_path, typed_empty
from ledgerline.sources.topics import recorded_batch, recorded_stream, publish, to_raw
from ledgerline.streaming import flows
from ledgerline.streaming.cdc_state import CurrentStateStream, HistoryStream
from ledgerline.streaming.profile_tables import ProfileTables

log = logging.getLogger(__name__)

TOPICS = "topic_messages"
FEED = "bronze_changes"
PROFILES_TOPIC = "profiles"


def _start(spark: SparkSession, job: str, root: str | None = None) -> str:
    """The folder of a job's tables, checkpoints and state: ``root`` of an earlier run, which then continues, or a new one."""
    use_utc(spark)
    return new_work_dir(spark, job) if root is None else root.rstrip("/")


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table's change feed as a stream."""
    return read_stream(spark, table_path(data_dir, FEED), CHANGE_SCHEMA, max_files_per_trigger)


# -- raw ingest ----------------------------------------------------------------
def raw_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the profiles topic from the earliest position into the raw table."""
    root = _start(spark, "raw_ingest", root)
    stream = recorded_stream(spark, table_path(data_dir, TOPICS), PROFILES_TOPIC, "earliest", state_dir=root)
    flows.ingest_raw(to_raw(stream), f"{root}/profiles_bronze", f"{root}/checkpoints/profiles_bronze")
    return spark.read.parquet(f"{root}/profiles_bronze")


def hello_world_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The demo: the hello-world topic with each value as text."""
    root = _start(spark, "hello_world", root)
    stream = recorded_stream(spark, table_path(data_dir, TOPICS), "hello-world", "earliest", state_dir=root)
    rows = stream.select(*MESSAGE_COLUMNS, F.col("value").cast("string").alias("value_str"))
    flows.run_available(flows.append_stream(rows, f"{root}/hello_world", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/hello_world")


def _catalog_plan(spark: SparkSession, data_dir: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Accepted (topic, starting position) pairs and the topics rejected for colliding names.

    The catalog lists topics, one row each, and is read on the driver like
    any job configuration.
    """
    catalog = read_table(spark, data_dir, "topic_catalog").select("topic", "starting_offsets").collect()
    by_name: dict[str, list[str]] = {}
    for row in catalog:
        by_name.setdefault(raw_table_name_of(row["topic"]), []).append(row["topic"])
    rejected = sorted(t for ts in by_name.values() if len(ts) > 1 for t in ts)
    accepted = [(r["topic"], r["starting_offsets"] or "latest") for r in catalog if r["topic"] not in rejected]
    return accepted, rejected


def ingest_topic(spark: SparkSession, recorded_path: str, topic: str, starting: str, root: str) -> str:
    """One topic into its own raw table (stream) and archive (seeded once)."""
    raw_name = raw_table_name_of(topic)
    raw_path = f"{root}/{raw_name}"
    stream = recorded_stream(spark, recorded_path, topic, starting, state_dir=f"{root}/_state/{raw_name}")
    flows.ingest_raw(to_raw(stream), raw_path, f"{root}/_checkpoints/{raw_name}")
    seed_archive(recorded_batch(spark, recorded_path, topic), f"{root}/{archive_table_name_of(topic)}")
    return raw_path


def topics_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every catalog topic into its own raw table; colliding names are rejected and reported."""
    root = _start(spark, "topics_ingest", root)
    accepted, rejected = _catalog_plan(spark, data_dir)
    if rejected:
        log.warning("topics rejected, their table names collide: %s", ", ".join(rejected))
    spark.createDataFrame([(t, raw_table_name_of(t)) for t in rejected], "topic string, raw_table string").write.mode(
        "overwrite"
    ).parquet(f"{root}/_rejected_topics")
    out = typed_empty(spark, RAW_SCHEMA).select(F.lit("").alias("raw_table"), *RAW_COLUMNS)
    paths = at_once(spark, *[partial(ingest_topic, spark, table_path(data_dir, TOPICS), topic, starting, root) for topic, starting in accepted])
    for (topic, _), path in zip(accepted, paths, strict=True):
        table = spark.read.schema(RAW_SCHEMA).parquet(path)
        out = out.unionByName(table.select(F.lit(raw_table_name_of(topic)).alias("raw_table"), *RAW_COLUMNS))
    return out


# -- archive -------------------------------------------------------------------
def seed_archive(messages: DataFrame, archive_root: str, generation: int = 0) -> DataFrame:
    """Once per generation, copy every retained message to the archive.

    A run finds the generation's folder complete and appends nothing; a full
    refresh starts a new generation.  Returns the rows this run appended.
    """
    spark = messages.sparkSession
    target = f"{archive_root}/seed/generation={generation}"
    if fs.has_success_marker(spark, target):
        return typed_empty(spark, RAW_SCHEMA)
    to_raw(messages).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def archive_seed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _start(spark, "archive_seed", root)
    return seed_archive(recorded_batch(spark, table_path(data_dir, TOPICS), PROFILES_TOPIC), f"{root}/profiles_sink")


def archive_follow(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the raw table's insert-only commits to the archive as a stream."""
    root = _start(spark, "archive_follow", root)
    flows.follow_into_archive(feed_stream(spark, data_dir), f"{root}/follow", f"{root}/checkpoint")
    return flows.followed(spark, f"{root}/follow")


def raw_restore_job(spark: SparkSession, data_dir: str, keep_deleted: bool = True, root: str | None = None) -> DataFrame:
    """Full refresh: restore the raw table from the archive into a new table, then resume ingest."""
    root = _start(spark, "full_refresh", root)
    archive_path = table_path(data_dir, "archive_records")
    arch = spark.read.parquet(archive_path) if fs.exists(spark, archive_path) else typed_empty(spark, RAW_SCHEMA)
    feed = None if keep_deleted else read_table(spark, data_dir, FEED)
    restored = archive.restore(arch, feed, keep_deleted=keep_deleted)
    restored.write.mode("overwrite").parquet(f"{root}/profiles_bronze/restore")
    stream = recorded_stream(spark, table_path(data_dir, TOPICS), PROFILES_TOPIC, "latest", state_dir=root)
    flows.ingest_raw(to_raw(stream), f"{root}/profiles_bronze/live", f"{root}/checkpoints/live")
    flows_of_table = [spark.read.schema(RAW_SCHEMA).parquet(f"{root}/profiles_bronze/{flow}") for flow in ("restore", "live")]
    return flows_of_table[0].unionByName(flows_of_table[1])


# -- change-feed consumers -----------------------------------------------------
def profile_commits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running counts of change rows per change type and commit, from a stateful stream."""
    root = _start(spark, "profile_commits", root)
    flows.count_commits(feed_stream(spark, data_dir), f"{root}/profile_commits", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/profile_commits")


def deleted_records_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Audit trail of deleted raw rows, with a materialized one-row count beside it."""
    root = _start(spark, "deleted_records", root)
    flows.audit_deletes(feed_stream(spark, data_dir), f"{root}/audit", f"{root}/mv_deleted_count", f"{root}/checkpoint")
    return flows.read_audit(spark, f"{root}/audit")


def profiles_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Non-English changes appended to the quarantine table by a stream."""
    root = _start(spark, "profiles_quarantine", root)
    flows.quarantine_stream(feed_stream(spark, data_dir), f"{root}/profiles_quarantine", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/profiles_quarantine")


def stream_profiles_current(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The current-state table maintained batch by batch from the change stream."""
    root = _start(spark, "stream_profiles", root)
    job = CurrentStateStream(root)
    job.run(feed_stream(spark, data_dir))
    return job.table(spark)


def stream_profiles_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The history table maintained batch by batch from the change stream."""
    root = _start(spark, "stream_profiles_scd2", root)
    job = HistoryStream(root)
    job.run(feed_stream(spark, data_dir))
    return job.table(spark)


# -- writing the raw table's change log ----------------------------------------
def delete_by_request(log_: ChangeLog, requests: DataFrame, scoped: bool) -> DataFrame:
    """Preview, delete in one commit, and verify; returns the raw rows that these requests have deleted.

    The raw table is the log replayed at its newest version, here only at the
    requested offsets.  Matching rows become one delete change each in a new
    commit, so the delete reaches every table built from the change feed.
    Where nothing matches any more, as when a run is repeated, there is no commit.
    """
    spark = requests.sparkSession
    keys = requests.select(F.xxhash64("topic", "partition", "offset").alias("key")).distinct()
    flow = f"{'scoped' if scoped else 'offset'}_delete_{keys.agg(F.md5(F.array_join(F.array_sort(F.collect_list('key')), ','))).first()[0]}"
    raw = changes.snapshot(deletes.at_requested_offsets(log_.changes(), requests))
    with scratch(spark):
        preview = stored(deletes.scoped_matches(raw, requests) if scoped else deletes.offset_matches(raw, requests), "delete_preview")
        if not preview.isEmpty():
            version = log_.commit(preview, DELETE, flow=flow, batch=sum(c.flow == flow for c in log_.commits()))
            left = changes.positions(deletes.at_requested_offsets(log_.changes(), requests))
            kept = deletes.kept_records(left, requests, scoped=scoped).first()["kept_records"]
            if kept != 0:
                raise RuntimeError(f"{kept} raw rows still match the delete requests after commit {version}")
    versions = [c.version for c in log_.commits() if c.flow == flow]
    return log_.own_changes().where(F.col("_commit_version").isin(versions)).select(*RAW_COLUMNS)


def offset_delete(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Delete raw rows whose offset a request names, in any partition."""
    root = _start(spark, "offset_delete", root)
    log_ = ChangeLog(spark, f"{root}/profiles_bronze_changes", base=read_table(spark, data_dir, FEED))
    return delete_by_request(log_, read_table(spark, data_dir, "delete_requests"), scoped=False)


def scoped_delete(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Delete raw rows matching a request's offset and, where named, topic and partition."""
    root = _start(spark, "scoped_delete", root)
    log_ = ChangeLog(spark, f"{root}/profiles_bronze_changes", base=read_table(spark, data_dir, FEED))
    return delete_by_request(log_, read_table(spark, data_dir, "delete_requests"), scoped=True)


def ingest_into_log(log_: ChangeLog, messages: DataFrame, checkpoint: str) -> None:
    """Append a stream of messages to the raw table's change log, one commit per batch."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        log_.commit(batch, INSERT, flow="ingest", batch=batch_id)

    flows.run_available(flows.for_each_batch(to_raw(messages), checkpoint, commit_batch))


def change_log_write(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the profiles topic into a change log (one commit per batch), then delete by request."""
    root = _start(spark, "change_log", root)
    log_ = ChangeLog(spark, f"{root}/profiles_bronze_changes")
    ingest_into_log(log_, recorded_stream(spark, table_path(data_dir, TOPICS), PROFILES_TOPIC, "earliest"), f"{root}/checkpoint")
    delete_by_request(log_, read_table(spark, data_dir, "delete_requests"), scoped=False)
    return log_.changes()


def ingest_new_messages(messages: DataFrame, known_ids: DataFrame, raw_path: str) -> DataFrame:
    """Append messages whose record id is not yet known, one row per record id.

    Returns the rows appended.  Repeated deliveries collapse to one row and
    a second run over the same input appends nothing, since its ids are then
    known from the raw table.
    """
    spark = messages.sparkSession
    known = known_ids
    if fs.exists(spark, raw_path):
        known = known.unionByName(spark.read.schema(RAW_SCHEMA).parquet(raw_path).select("recordId"))
    fresh = to_raw(messages).dropDuplicates(["recordId"]).join(known.distinct(), "recordId", "left_anti")
    batch = f"{raw_path}/run={len(fs.list_names(spark, raw_path))}"
    fresh.select(*RAW_COLUMNS).write.mode("overwrite").parquet(batch)
    return spark.read.parquet(batch)


def raw_ingest_idempotent(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the profiles topic, skipping messages the raw table or archive already hold."""
    root = _start(spark, "raw_ingest_idempotent", root)
    known = read_table(spark, data_dir, "archive_records").select("recordId").unionByName(
        read_table(spark, data_dir, FEED).select("recordId")
    )
    msgs = recorded_batch(spark, table_path(data_dir, TOPICS), PROFILES_TOPIC)
    return ingest_new_messages(msgs, known, f"{root}/profiles_bronze")


# -- publishing ----------------------------------------------------------------
def profile_value(prefix: str = "") -> Column:
    """A profile as the bytes of a JSON message; its fields are the columns with this prefix.

    Field order and formats follow the producer: dates as 'yyyy-MM-dd',
    ``last_login`` as UTC milliseconds with 'Z', NULL fields written as JSON
    null.
    """
    formats = {"registration_date": "yyyy-MM-dd", "last_login": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    fields = [F.date_format(prefix + c, formats[c]).alias(c) if c in formats else F.col(prefix + c).alias(c) for c in PROFILE_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def profile_messages(current: DataFrame) -> DataFrame:
    """Keyless messages for the profiles topic, one per current profile."""
    return current.select(F.lit(None).cast("binary").alias("key"), profile_value().alias("value"), F.lit(PROFILES_TOPIC).alias("topic"))


def topic_publish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the current profiles as messages (offline: to a folder of topic columns)."""
    root = _start(spark, "topic_publish", root)
    raw = read_table(spark, data_dir, FEED)
    current = cdc.current_state(cdc.profile_changes(raw), raw=raw)
    publish(profile_messages(current), folder=f"{root}/profiles_topic")
    return spark.read.parquet(f"{root}/profiles_topic").select("key", "value", "topic")


# -- whole updates -------------------------------------------------------------
def _summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_downstream(spark: SparkSession, changes_stream: DataFrame, root: str) -> dict[str, DataFrame]:
    """Every table fed by the raw table's change feed, brought up to date once."""
    profile_tables = ProfileTables(root)
    profile_tables.run(changes_stream)
    tables = profile_tables.tables(spark)
    views = {
        "mv_deleted_profile_rcrd_cnt": tables["deleted_records_from_profiles_bronze"].agg(F.count(F.lit(1)).alias("cnt")),
        "mv_random_offset_deletes": deletes.random_offsets(
            tables["profiles"].agg(F.min("source.offset").alias("min_offset"), F.max("source.offset").alias("max_offset"))
        ),
    }
    for name, view in views.items():
        view.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}")
        tables[name] = spark.read.parquet(f"{root}/{name}")
    return tables


def daily_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One triggered update: every flow once, in dependency order, then stop.

    Flows that don't need each other run side by side.
    Topics go to their raw tables and archives.  New profile messages continue
    the raw table's change feed, and that feeds the current-state, history,
    quarantine, audit and count tables; the materialized views and rule counts
    are refreshed.  Returns one row per table with its row count.
    """
    root = _start(spark, "daily_update", root)
    accepted, _ = _catalog_plan(spark, data_dir)
    recorded = table_path(data_dir, TOPICS)
    log_ = ChangeLog(spark, f"{root}/profiles_bronze_changes", base=read_table(spark, data_dir, FEED))

    def ingest(topic: str, starting: str) -> dict[str, DataFrame]:
        if topic != PROFILES_TOPIC:
            path = ingest_topic(spark, recorded, topic, starting, f"{root}/topics")
            return {raw_table_name_of(topic): spark.read.schema(RAW_SCHEMA).parquet(path)}
        messages = recorded_stream(spark, recorded, topic, starting, state_dir=f"{root}/_state/profiles")
        ingest_into_log(log_, messages, f"{root}/_checkpoints/profiles_bronze")
        seed_archive(recorded_batch(spark, recorded, topic), f"{root}/profiles_sink")
        return {}

    ingested = at_once(spark, *[partial(ingest, topic, starting) for topic, starting in accepted])
    changes_stream = feed_stream(spark, data_dir).unionByName(log_.stream())
    _, downstream = at_once(
        spark,
        lambda: flows.follow_into_archive(changes_stream, f"{root}/profiles_sink/follow", f"{root}/_checkpoints/follow"),
        lambda: run_downstream(spark, changes_stream, root),
    )
    tables = {name: table for found in [*ingested, downstream] for name, table in found.items()}
    tables["profiles_bronze"] = log_.positions()
    tables["profiles_sink"] = flows.followed(spark, f"{root}/profiles_sink/follow").select("recordId")
    return _summary(spark, tables)


def update_restored(spark: SparkSession, archived: DataFrame, recorded_path: str, root: str, starting: str = "latest") -> dict[str, DataFrame]:
    """One update of the profile tables in ``root``, whose raw table began as a restored archive.

    The first update restores the archive as the first commit of a new change
    log.  Each one then adds the messages that arrived since the last, appends
    them to the archive's continuation and updates every downstream table from
    the log's new commits.  Returns the tables by name.
    """
    log_ = ChangeLog(spark, f"{root}/profiles_bronze_changes")
    restored = log_.commit(archive.restore(archived), INSERT, flow="restore", batch=0)
    messages = recorded_stream(spark, recorded_path, PROFILES_TOPIC, starting, state_dir=root)
    ingest_into_log(log_, messages, f"{root}/_checkpoints/profiles_bronze")
    # The restored rows are in the archive already.
    new_rows = log_.stream().where(F.col("_commit_version") > F.lit(restored))
    _, tables = at_once(
        spark,
        lambda: flows.follow_into_archive(new_rows, f"{root}/profiles_sink/follow", f"{root}/_checkpoints/follow"),
        lambda: run_downstream(spark, log_.stream(), root),
    )
    tables["profiles_bronze"] = log_.positions()
    tables["profiles_sink"] = flows.followed(spark, f"{root}/profiles_sink/follow")
    return tables


def full_refresh_downstream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh: restore the raw table from the archive, then rebuild every downstream table.

    Live ingest then resumes at its default position.  Returns one row per
    table with its row count.
    """
    root = _start(spark, "full_refresh_downstream", root)
    arch_path = table_path(data_dir, "archive_records")
    arch = spark.read.parquet(arch_path) if fs.exists(spark, arch_path) else typed_empty(spark, RAW_SCHEMA)
    return _summary(spark, update_restored(spark, arch, table_path(data_dir, TOPICS), root))


def _users(current: DataFrame, history: DataFrame, when: str) -> DataFrame:
    """Per user, whether the current table has them and whether the history has an open version."""
    has = current.select("user_id", F.lit(True).alias("c"), F.lit(False).alias("h"))
    has_open = cdc.open_versions(history).select("user_id", F.lit(False).alias("c"), F.lit(True).alias("h"))
    return has.unionByName(has_open).groupBy("user_id").agg(F.max("c").alias(f"current_{when}"), F.max("h").alias(f"open_{when}"))


def delete_propagation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Delete raw rows on request, update the downstream tables, and report what it did to each user.

    One row per user with deleted rows: their number, and whether the
    current-state table had and has the user, and the history an open version.
    """
    root = _start(spark, "delete_propagation", root)
    log_ = ChangeLog(spark, f"{root}/profiles_bronze_changes", base=read_table(spark, data_dir, FEED))
    changes_stream = feed_stream(spark, data_dir).unionByName(log_.stream())
    tables = run_downstream(spark, changes_stream, root)
    before = stored(_users(tables["profiles"], tables["profiles_scd2"], "before"), "users_before_delete")
    deleted = delete_by_request(log_, read_table(spark, data_dir, "delete_requests"), scoped=False)
    tables = run_downstream(spark, changes_stream, root)
    after = _users(tables["profiles"], tables["profiles_scd2"], "after")
    users = with_profile_fields(deleted).where(F.col("user_id").isNotNull()).groupBy("user_id")
    report = users.agg(F.count(F.lit(1)).alias("deleted_rows")).join(before, "user_id", "left").join(after, "user_id", "left")
    flags = ["current_before", "current_after", "open_before", "open_after"]
    return report.select("user_id", "deleted_rows", *[F.coalesce(c, F.lit(False)).alias(c) for c in flags])


# -- reference SQL (DuckDB) --------------------------------------------------
# Plain SQL statements of what some jobs return, over tables registered under
# their names; the tests compare the jobs with them.

PROFILE_COMMITS_SQL = """
SELECT _change_type AS change_type, _commit_version AS commit_version, _commit_timestamp AS commit_timestamp,
       COUNT(*) AS rcrd_cnt
FROM bronze_changes GROUP BY ALL
"""

DELETED_RECORDS_AUDIT_SQL = """
SELECT recordId, "key", "value", topic, "partition", "offset", "timestamp", timestampType, value_str, ingestTime,
       _change_type AS change_type, _commit_version AS commit_version, _commit_timestamp AS commit_timestamp
FROM bronze_changes WHERE _change_type = 'delete'
"""

ARCHIVE_FOLLOW_SQL = """
SELECT recordId, "key", "value", topic, "partition", "offset", "timestamp", timestampType, value_str, ingestTime
FROM bronze_changes
WHERE _commit_version NOT IN (SELECT _commit_version FROM bronze_changes WHERE _change_type <> 'insert')
"""

HELLO_WORLD_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType, decode("value") AS value_str
FROM topic_messages WHERE topic = 'hello-world'
"""
