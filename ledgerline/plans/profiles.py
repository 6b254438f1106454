"""Profile jobs over the raw table's change feed (``bronze_changes``).

Each job takes the Spark session and the folder holding the tables and
returns its result as a DataFrame.  Jobs that maintain a table write it under
a new folder of the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.payload import with_login_fields, with_profile_fields
from ledgerline.operators import cdc, changes, deletes, quality
from ledgerline.schemas import DELETE
from ledgerline.session import new_work_dir, use_utc
from ledgerline.sources.tables import read_table, stored

FEED = "bronze_changes"
# Default point in time of the as-of lookup.
AS_OF_DEFAULT = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
PARSED_COLUMNS = [
    "recordId",
    "_change_type",
    "_commit_version",
    "user_id",
    "first_name",
    "last_name",
    "email",
    "registration_date",
    "last_login",
    "subscription_level",
    "preferences",
]


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, FEED)


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.profile_changes(feed(spark, data_dir))


# -- parsing ---------------------------------------------------------------
def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change row with its payload read leniently into the profile fields."""
    return parsed_feed(spark, data_dir).select(*PARSED_COLUMNS)


def parse_payload_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`parse_payload`, but an unreadable payload fails the job."""
    return cdc.profile_changes(feed(spark, data_dir), strict=True).select(*PARSED_COLUMNS)


def unreadable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows strict parsing would reject, each with the first reason.

    Lists what makes :func:`parse_payload_strict` fail, so the offending
    rows can be fixed, quarantined or deleted before a strict run.
    """
    from ledgerline.functions.payload import with_unreadable_reason

    rows = feed(spark, data_dir).select("recordId", "_change_type", "_commit_version", "value_str")
    checked = with_unreadable_reason(rows, "value_str")
    return checked.where(F.col("reason").isNotNull()).select("recordId", "_change_type", "_commit_version", "reason")


# -- current state ---------------------------------------------------------
def current(raw: DataFrame, **rules: bool) -> DataFrame:
    return cdc.current_state(cdc.profile_changes(raw), raw=raw, **rules)


def write_current_state(raw: DataFrame, out_path: str) -> dict[str, int]:
    """Write the current-state table and return the rows each rule dropped.

    Counts come from an observation on the rows entering the rules, collected
    by the same job that writes the table.
    """
    obs = Observation("profiles_rules")
    candidate = F.col("_change_type").isin(cdc.UPSERTS + [DELETE])
    english = F.coalesce(F.col("preferences.language") == F.lit("en"), F.lit(False))
    observed = cdc.profile_changes(raw).observe(
        obs,
        F.count_if(candidate & ~english).alias("dropped_valid_language"),
        F.count_if(candidate & english & F.col("user_id").isNull()).alias("dropped_null_key"),
    )
    cdc.current_state(observed, raw=raw).write.mode("overwrite").parquet(out_path)
    return {k: int(v) for k, v in obs.get.items()}


def profiles_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state profiles: latest English change per user, deletes and truncates applied."""
    out = new_work_dir(spark, "profiles")
    counts = write_current_state(feed(spark, data_dir), out)
    spark.createDataFrame([(k, v) for k, v in counts.items()], "rule_count string, rows bigint").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{out}_rule_counts")
    return spark.read.parquet(out)


def profiles_current_all_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state with no language rule: the latest change of any language wins."""
    return current(feed(spark, data_dir), language_rule=False)


def profiles_current_expect_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state where the English rule is applied to each user's winning change."""
    return current(feed(spark, data_dir), expect_last=True)


def current_profile_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(feed(spark, data_dir)).agg(F.count(F.lit(1)).alias("profiles"))


def current_offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(feed(spark, data_dir)).agg(
        F.min("source.offset").alias("min_offset"), F.max("source.offset").alias("max_offset")
    )


def random_offset_deletes(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Ten repeatable pseudo-random offsets within the current table's offset range."""
    return stored(deletes.random_offsets(current_offset_bounds(spark, data_dir), seed=seed), "random_offset_deletes")


def removed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose latest change (English rule first) is a delete."""
    raw = feed(spark, data_dir)
    return cdc.removed_keys(cdc.profile_changes(raw), raw=raw)


def current_state_diff(spark: SparkSession, data_dir: str, v1: int | None = None, v2: int | None = None) -> DataFrame:
    """Users added, changed or removed in the current state between versions v1 and v2.

    By default v2 is the newest version and v1 the one half way through the feed.
    """
    raw = feed(spark, data_dir)
    if v2 is None:
        v2 = changes.latest_version(raw)
    if v1 is None:
        v1 = changes.midpoint_version(raw)
    before, after = (current(raw.where(F.col("_commit_version") <= F.lit(v))) for v in (v1, v2))
    return cdc.state_diff(before, after)


# -- history ---------------------------------------------------------------
def history_of(raw: DataFrame) -> DataFrame:
    return cdc.history(cdc.profile_changes(raw))


def profiles_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History (SCD type 2) of every user's profile, all languages, closed by deletes."""
    out = new_work_dir(spark, "profiles_scd2")
    history_of(feed(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def profiles_history_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """History that opens a version only when the profile's content changes."""
    return cdc.changes_only(history_of(feed(spark, data_dir)))


def profiles_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Each user's profile as it stood at message time ``at`` (UTC)."""
    return cdc.as_of(history_of(feed(spark, data_dir)), F.lit(at).cast("timestamp"))


def history_as_of_version(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The history table as the feed stood at a commit version, to reproduce a past report.

    By default that is the last version committed before :data:`AS_OF_DEFAULT`.
    """
    raw = feed(spark, data_dir)
    if version is None:
        past = raw.where(F.col("_commit_timestamp") < F.lit(AS_OF_DEFAULT).cast("timestamp"))
        version = changes.latest_version(past)
    return history_of(raw.where(F.col("_commit_version") <= F.lit(version).cast("bigint")))


def subscription_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per subscription level at the end of each day (UTC)."""
    return cdc.levels_per_day(stored(history_of(feed(spark, data_dir)), "history"))


def logins_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login event with the profile its user had at that moment; repeated deliveries count once."""
    use_utc(spark)
    messages = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == "app.logins")
    logins = with_login_fields(messages.select("partition", "offset", "value").dropDuplicates(["partition", "offset"]))
    logins = logins.select("partition", "offset", "user_id", "login_at", "device")
    return cdc.with_version_at(logins, history_of(feed(spark, data_dir)), "login_at", ["email", "subscription_level", "preferences"])


def stored_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each stored table holds of each user, for access and erasure requests."""
    raw = feed(spark, data_dir)
    parsed = stored(cdc.profile_changes(raw), "parsed_feed")
    tables = {
        "raw_rows": with_profile_fields(changes.snapshot(raw)),
        "archive_rows": with_profile_fields(read_table(spark, data_dir, "archive_records")),
        "current_rows": cdc.current_state(parsed),
        "history_rows": cdc.history(parsed),
        "quarantine_rows": quality.quarantine(parsed),
        "deleted_rows": parsed.where(F.col("_change_type") == DELETE),
    }
    return rows_per_user(tables)


def rows_per_user(tables: dict[str, DataFrame]) -> DataFrame:
    """For each ``user_id`` in any of the tables, how many rows each one has of them."""
    counts = [
        t.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(name))
        for name, t in tables.items()
    ]
    per_table = [F.coalesce(F.sum(F.when(F.col("table") == name, F.col("rows"))), F.lit(0)).alias(name) for name in tables]
    return reduce(DataFrame.unionByName, counts).groupBy("user_id").agg(*per_table)


def scd2_versions_per_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.versions_per_commit(history_of(feed(spark, data_dir)))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes committed after a newer change of the same user."""
    return cdc.late_changes(parsed_feed(spark, data_dir))


# -- quality ---------------------------------------------------------------
def quarantine_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change whose language is not exactly 'en', NULL included."""
    return quality.quarantine(parsed_feed(spark, data_dir), keep_unknown=True)


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined changes whose language a later change of the same user fixed.

    Stores the quarantine in two parts and returns the released one; what
    remains quarantined lies beside it, under ``released=false``.
    """
    out = new_work_dir(spark, "profiles_quarantine")
    rows = quality.quarantine_with_fix(parsed_feed(spark, data_dir))
    rows.withColumn("released", F.col("fixed_at").isNotNull()).write.partitionBy("released").parquet(out)
    return spark.read.schema(rows.schema.add("released", "boolean")).parquet(out).where("released").drop("released")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_summary(quality.quarantine(parsed_feed(spark, data_dir)))


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed, failed and unknown counts per data-quality rule."""
    return stored(quality.expectation_metrics(parsed_feed(spark, data_dir)), "expectation_metrics")


