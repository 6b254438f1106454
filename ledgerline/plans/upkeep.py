"""Jobs that keep the stored tables going day after day, and reports that come before risky steps.

Each job takes the Spark session and the folder holding the tables.  Jobs that
maintain tables continue in the folder of an earlier run, ``root``, as those of
:mod:`ledgerline.plans.jobs` do.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import archive, cdc, ordering
from ledgerline.plans import jobs
from ledgerline.schemas import DELETE, INSERT, PROFILE_FIELDS, RAW_COLUMNS, TRUNCATE
from ledgerline.session import at_once, new_work_dir, use_utc
from ledgerline.sources import fs
from ledgerline.sources.changelog import ChangeLog
from ledgerline.sources.tables import read_table
from ledgerline.sources.topics import publish
from ledgerline.streaming.profile_tables import ProfileTables

#: Where recorded messages are cut into two lots.
SECOND_LOT_FROM = "2026-03-25 00:00:00"


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    use_utc(spark)
    return new_work_dir(spark, job) if root is None else root.rstrip("/")


def _days(df: DataFrame, time: str) -> list:
    """The UTC dates of a table, oldest first."""
    return [r[0] for r in df.select(F.to_date(time).alias("day")).distinct().orderBy("day").collect()]


# -- updates, one after another ------------------------------------------------
def resumed_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Work off the recorded profile messages in two updates on the same tables.

    Returns the profiles after both, with the position of the message that each came from.
    """
    root = _root(spark, "resumed_update", root)
    messages = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == jobs.PROFILES_TOPIC)
    early = F.col("timestamp") < F.lit(SECOND_LOT_FROM).cast("timestamp")
    for number, lot in enumerate((early, ~early)):
        if not fs.has_success_marker(spark, f"{root}/topic/lot={number}"):
            messages.where(lot).write.mode("overwrite").parquet(f"{root}/topic/lot={number}")
        tables = jobs.update_restored(spark, read_table(spark, data_dir, "archive_records"), f"{root}/topic", f"{root}/tables", "earliest")
    position = [F.col(f"source.{c}").alias(c) for c in ("partition", "offset", "timestamp")]
    return tables["profiles"].select(*PROFILE_FIELDS, *position)


def daily_deletes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Work off delete requests day by day: one delete commit a day, then an update of every profile table.

    Returns a row per day with its requests, the raw rows deleted, the profiles
    that this removed, and how many profiles and open versions are left.  A day
    worked off before is not repeated, unless it has got new requests that match.
    """
    root = _root(spark, "daily_deletes", root)
    feed = read_table(spark, data_dir, jobs.FEED)
    log_ = ChangeLog(spark, f"{root}/profiles_bronze_changes", base=feed)
    tables = ProfileTables(root)
    tables.merge(feed, log_.base_version())
    all_requests = read_table(spark, data_dir, "delete_requests")
    profiles = tables.current.table(spark).count()
    for day in _days(all_requests, "requested_at"):
        requests = all_requests.where(F.to_date("requested_at") == F.lit(day))
        before, known = profiles, log_.commits()
        deleted = jobs.delete_by_request(log_, requests, scoped=False).count()
        new = log_.commits()[len(known) :]
        for commit in new:
            tables.merge(log_.own_changes().where(F.col("_commit_version") == commit.version), commit.version)
        if not new and fs.has_success_marker(spark, f"{root}/rounds/day={day}"):
            continue
        profiles = tables.current.table(spark).count()
        left = cdc.open_versions(tables.history.table(spark)).count()
        row = spark.createDataFrame([(requests.count(), deleted, before - profiles, profiles, left)], "requests long, deleted_rows long, removed_profiles long, profiles long, open_versions long")
        row.coalesce(1).write.mode("overwrite").parquet(f"{root}/rounds/day={day}")
    if not fs.exists(spark, f"{root}/rounds"):
        return spark.createDataFrame([], "day date, requests long, deleted_rows long, removed_profiles long, profiles long, open_versions long")
    rounds = spark.read.parquet(f"{root}/rounds")
    return rounds.select(F.col("day").cast("date").alias("day"), *[c for c in rounds.columns if c != "day"])


#: Most change rows of an update that a task parses, on average, once every core has a share.
TASK_ROWS = 100_000
UPDATE_LOG = "first_version long, last_version long, changes long, passed long, failed long, unknown long, profiles long, history long, quarantine long, deleted long"


def update_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One update of the profile tables for each day of the change feed, with a log of what it took in and left.

    An update parses only its own changes.  Days that the log has are done; an
    update without new commits adds no row.
    """
    root = _root(spark, "update_log", root)
    feed = read_table(spark, data_dir, jobs.FEED)
    tables = ProfileTables(root)
    for day in _days(feed, "_commit_timestamp"):
        if fs.has_success_marker(spark, f"{root}/update_log/day={day}"):
            continue
        # As a range of time, the day is looked up in the files' statistics.
        start, end = (F.lit(d).cast("timestamp") for d in (day, day + timedelta(days=1)))
        batch = feed.where((F.col("_commit_timestamp") >= start) & (F.col("_commit_timestamp") < end))
        first, last, rows = batch.agg(F.min("_commit_version"), F.max("_commit_version"), F.count(F.lit(1))).first()
        # A feed in commit order has the day in few places; dealt out anew, all tasks parse a share of it.
        batch = batch.repartition(max(spark.sparkContext.defaultParallelism, rows // TASK_ROWS), "recordId")
        tables.merge(batch, last)
        rules = tables.added(spark, "rule_counts", last).where(F.col("rule") == "valid_language").first()
        sizes = at_once(
            spark,
            lambda: tables.current.table(spark).count(),
            lambda: tables.history.table(spark).count(),
            lambda: tables.added(spark, "profiles_quarantine").count(),
            lambda: tables.added(spark, "deleted_records").count(),
        )
        row = spark.createDataFrame([(first, last, rows, rules["passed"], rules["failed"], rules["unknown"], *sizes)], UPDATE_LOG)
        row.coalesce(1).write.mode("overwrite").parquet(f"{root}/update_log/day={day}")
    if not fs.exists(spark, f"{root}/update_log"):
        return spark.createDataFrame([], f"day date, {UPDATE_LOG}")
    log = spark.read.parquet(f"{root}/update_log")
    return log.select(F.col("day").cast("date").alias("day"), *[c for c in log.columns if c != "day"])


# -- before a loss -------------------------------------------------------------
def expiring_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that no table holds yet, per partition, and how many leave their topic before the next daily update."""
    use_utc(spark)
    messages, catalog = read_table(spark, data_dir, "topic_messages"), read_table(spark, data_dir, "topic_catalog")
    position = ["topic", "partition", "offset"]
    held = read_table(spark, data_dir, jobs.FEED).select(*position).unionByName(read_table(spark, data_dir, "archive_records").select(*position))
    now = messages.select(F.max("timestamp")).scalar()
    waiting = messages.groupBy(*position).agg(F.min("timestamp").alias("timestamp")).join(held, position, "left_anti")
    waiting = waiting.join(catalog.select("topic", "retention_hours"), "topic")
    expiry = F.col("timestamp") + F.make_dt_interval(hours=F.col("retention_hours"))
    waiting = waiting.select("topic", "partition", expiry.alias("expiry"), now.alias("now"))
    next_update = F.col("now") + F.make_dt_interval(hours=F.lit(24))
    return waiting.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("waiting"),
        F.count_if(F.col("expiry") <= F.col("now")).alias("expired"),
        F.count_if((F.col("expiry") > F.col("now")) & (F.col("expiry") <= next_update)).alias("expiring"),
        F.min("expiry").alias("first_expiry"),
    )


EXPIRING_MESSAGES_SQL = """
WITH now AS (SELECT MAX("timestamp") AS t FROM topic_messages),
held AS (SELECT topic, "partition", "offset" FROM bronze_changes UNION SELECT topic, "partition", "offset" FROM archive_records),
waiting AS (
  SELECT m.topic, m."partition", m."timestamp" + to_hours(c.retention_hours) AS expiry
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages) m JOIN topic_catalog c USING (topic)
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.topic = m.topic AND h."partition" = m."partition" AND h."offset" = m."offset"))
SELECT topic, "partition", COUNT(*) AS waiting, COUNT(*) FILTER (expiry <= t) AS expired,
       COUNT(*) FILTER (expiry > t AND expiry <= t + INTERVAL 24 HOUR) AS expiring, MIN(expiry) AS first_expiry
FROM waiting, now GROUP BY topic, "partition"
"""


def _as_one_commit(rows: DataFrame, version: int, at: int) -> DataFrame:
    """Raw rows as the inserts of one commit."""
    commit = {"_change_type": F.lit(INSERT), "_commit_version": F.lit(version).cast("bigint"), "_commit_timestamp": F.timestamp_micros(F.lit(at))}
    return rows.select(*RAW_COLUMNS).withColumns(commit)


def full_refresh_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose current profile a full refresh would bring back, change or lose, with the profile before and after it.

    The archive knows no deletes, redactions and truncates, so what they took away returns.
    """
    use_utc(spark)
    archived, feed = read_table(spark, data_dir, "archive_records"), read_table(spark, data_dir, jobs.FEED)
    version, at = feed.agg(F.min("_commit_version"), F.unix_micros(F.min("_commit_timestamp"))).first()
    older = _as_one_commit(archive.restore(archived), (version or 1) - 1, (at or 1) - 1)
    rewriting = feed.where(F.col("_change_type") != INSERT).select("_commit_version").distinct()
    followed = feed.join(rewriting, "_commit_version", "left_anti").select(*RAW_COLUMNS)
    refreshed = _as_one_commit(archive.restore(archived.select(*RAW_COLUMNS).unionByName(followed)), 0, 0)
    own = ["email", "first_name", "last_name", "last_login", "registration_date", "preferences", "subscription_level"]

    def profiles(changes: DataFrame, name: str) -> DataFrame:
        return cdc.current_state(cdc.profile_changes(changes), raw=changes).select(cdc.KEY, F.struct(*own).alias(name))

    both = profiles(older.unionByName(feed), "before").join(profiles(refreshed, "after"), cdc.KEY, "full_outer")
    effect = F.when(F.col("before").isNull(), "returned").when(F.col("after").isNull(), "lost").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(cdc.KEY, effect.alias("effect"), "before", "after")


# -- messages to others --------------------------------------------------------
def quarantine_repair(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the latest profiles whose language is 'en' but for case or spaces, with it put right."""
    root = _root(spark, "quarantine_repair", root)
    raw = read_table(spark, data_dir, jobs.FEED)
    latest = cdc.current_state(cdc.profile_changes(raw), language_rule=False, raw=raw)
    language = F.col("preferences.language")
    nearly = latest.where((language != "en") & language.rlike(r"(?i)\A\s*en\s*\z"))
    repaired = nearly.withColumn("preferences", F.col("preferences").withField("language", F.lit("en")))
    publish(jobs.profile_messages(repaired), folder=f"{root}/profiles_topic")
    return spark.read.parquet(f"{root}/profiles_topic").select("key", "value", "topic")


def profile_values(feed: DataFrame) -> DataFrame:
    """Each change of a user's message in the current-state table, by commit: ``key``, ``value`` (null once they have none) and the commit.

    A user's winner at a commit is their greatest change so far.  It is hidden
    from the first commit on that holds a truncate at or after it.
    """
    rows = cdc.observed(cdc.profile_changes(feed), "profile_values").where(F.col("_change_type").isin(cdc.UPSERTS + [DELETE]))
    rows = cdc.english_only(rows).where(F.col(cdc.KEY).isNotNull())
    change = F.struct(*cdc.SEQUENCE, "_change_type", F.struct(*PROFILE_FIELDS).alias("profile"))
    steps = rows.groupBy(cdc.KEY, F.col("_commit_version").alias("version")).agg(F.max("_commit_timestamp").alias("at"), F.max(change).alias("change"))
    steps = ordering.in_slices(steps, [cdc.KEY], F.col("version"))
    steps = ordering.with_running_max(steps, [cdc.KEY], F.col("version"), F.col("change"), "winner").drop("change")
    steps = ordering.with_neighbour(steps, [cdc.KEY], F.col("version"), F.col("version"), "next_version").drop(ordering.SLICE)

    # Walked from the greatest sequence down, truncates first among equals, the earliest truncate so far is the one that hides a winner.
    def down(timestamp: str, commit: str, kind: int) -> list:
        return [F.lit(0).alias("all"), F.struct((-F.unix_micros(timestamp)).alias("t"), (-F.unix_micros(commit)).alias("c"), F.lit(kind).alias("kind")).alias("down")]

    hides = F.struct((-F.col("_commit_version")).alias("version"), F.col("_commit_timestamp").alias("at")).alias("truncate")
    truncates = feed.where(F.col("_change_type") == TRUNCATE).select(*down("timestamp", "_commit_timestamp", 0), hides)
    steps = steps.select(*down("winner.timestamp", "winner._commit_timestamp", 1), F.struct("*").alias("step"))
    steps = ordering.in_slices(steps.unionByName(truncates, allowMissingColumns=True), ["all"], F.col("down"))
    steps = ordering.with_running_max(steps, ["all"], F.col("down"), F.col("truncate"), "hidden").where(F.col("step").isNotNull())
    steps = steps.select("step.*", (-F.col("hidden.version")).alias("hidden_from"), F.col("hidden.at").alias("hidden_at"))

    there = (F.col("winner._change_type") != DELETE) & (F.col("hidden_from").isNull() | (F.col("hidden_from") > F.col("version")))
    profile = steps.select(cdc.KEY, "version", "at", F.when(there, F.col("winner.profile")).alias("profile"))
    between = (F.col("hidden_from") > F.col("version")) & (F.col("next_version").isNull() | (F.col("hidden_from") < F.col("next_version")))
    removed = steps.where(between).select(cdc.KEY, F.col("hidden_from").alias("version"), F.col("hidden_at").alias("at"))
    profile = profile.unionByName(removed, allowMissingColumns=True)
    value = jobs.profile_value("profile.")
    values = profile.select(cdc.KEY, "version", "at", F.when(F.col("profile").isNotNull(), value).alias("value"))
    values = ordering.in_slices(values, [cdc.KEY], F.col("version"))
    values = ordering.with_neighbour(values, [cdc.KEY], F.col("version"), F.col("value"), "earlier", "prev")
    return values.where(~F.col("value").eqNullSafe(F.col("earlier"))).select(
        F.col(cdc.KEY).cast("binary").alias("key"), "value", F.col("version").alias("commit_version"), F.col("at").alias("commit_timestamp")
    )


def profiles_changelog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish each change of the current-state table as a message keyed by user, with no value for removed ones.

    A run publishes the commits since the last one.  One that was stopped
    writes its messages again in place of those it had written.
    """
    root = _root(spark, "profiles_changelog", root)
    feed = read_table(spark, data_dir, jobs.FEED)
    folder = f"{root}/profiles_changelog"
    done = [int(name.split("=")[1]) for name in fs.list_names(spark, folder) if fs.has_success_marker(spark, f"{folder}/{name}")]
    newest = feed.agg(F.max("_commit_version")).first()[0] or 0
    if newest not in done:
        new = profile_values(feed).where(F.col("commit_version") > F.lit(max(done, default=-1)))
        new.write.mode("overwrite").parquet(f"{folder}/upto={newest}")
        done.append(newest)
    return spark.read.parquet(*[f"{folder}/upto={version}" for version in done])
