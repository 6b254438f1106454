"""Erasing users from every stored table, the archive included.

A delete in a change log keeps what it deletes: as a change row, in the audit
table and in the archive, from which a full refresh brings it back.  An erasure
therefore rewrites the tables without the users' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.payload import with_profile_fields
from ledgerline.operators import archive, changes, deletes
from ledgerline.plans.profiles import FEED, rows_per_user
from ledgerline.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA, INSERT, RAW_COLUMNS, RAW_SCHEMA
from ledgerline.session import new_work_dir, use_utc
from ledgerline.sources import fs
from ledgerline.sources.changelog import ChangeLog
from ledgerline.sources.tables import read_table, replace_rows
from ledgerline.streaming.profile_tables import ProfileTables, with_user, without_users

ARCHIVE = "archive_records"
SCHEMAS = {FEED: CHANGE_SCHEMA, ARCHIVE: RAW_SCHEMA}
REPORT = "user_id string, requests long, raw_rows long, archive_rows long, current_rows long, history_rows long, quarantine_rows long, deleted_rows long, kept_records long"


def named_users(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Users whose messages an erasure request names, with the number of such requests."""
    erasures = requests.where(F.col("reason").rlike(r"(?i)\A\s*erasure\s*\z"))
    named = with_profile_fields(deletes.requested_rows(rows.select("topic", "partition", "offset", "value_str"), erasures))
    return named.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count_distinct("request_id").alias("requests"))


def rows_of_users(users: DataFrame, feed: DataFrame, archived: DataFrame, tables: ProfileTables) -> DataFrame:
    """How many rows each of the six stored tables holds of each of these users, 0 if none."""

    def own(rows: DataFrame) -> DataFrame:
        return with_user(rows).join(users, "user_id", "left_semi")

    spark = users.sparkSession
    found = {
        # Equal rows have the same user, so the users' changes can be replayed alone.
        "raw_rows": with_user(changes.snapshot(own(feed).select(*CHANGE_COLUMNS))),
        "archive_rows": own(archived),
        "current_rows": own(tables.current.table(spark)),
        "history_rows": own(tables.history.table(spark)),
        "quarantine_rows": own(tables.added(spark, "profiles_quarantine")),
        "deleted_rows": own(tables.added(spark, "deleted_records")),
    }
    counts = users.select("user_id").join(rows_per_user(found), "user_id", "left")
    return counts.select("user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in found])


def erase_users(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Erase the users that erasure requests name from all stored tables, and check that nothing brings them back.

    The tables lie in ``root``; the first run fills them from the given change
    feed and archive.  Returns a row per erased user: the requests, the rows
    that each table held, and ``kept_records``, those left after the erasure, an
    update and a full refresh.  A run that was stopped is finished by the next
    one.  Once all named users are gone, a run finds nobody.  Only these reports
    keep the users' ids.
    """
    use_utc(spark)
    root = new_work_dir(spark, "erase_users") if root is None else root.rstrip("/")
    tables = ProfileTables(f"{root}/tables")
    earlier = [name for name in fs.list_names(spark, f"{root}/erasures") if fs.has_success_marker(spark, f"{root}/erasures/{name}/report")]
    run = f"{root}/erasures/{len(earlier)}"

    def table(name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}")

    if not fs.has_success_marker(spark, f"{run}/users"):
        for name in SCHEMAS:
            if not fs.has_success_marker(spark, f"{root}/{name}"):
                read_table(spark, data_dir, name).select(*SCHEMAS[name].names).write.mode("overwrite").parquet(f"{root}/{name}")
        tables.catch_up(table(FEED))
        rows = table(FEED).select(*RAW_COLUMNS).unionByName(table(ARCHIVE))
        named_users(rows, read_table(spark, data_dir, "delete_requests")).write.mode("overwrite").parquet(f"{run}/named")
        named = spark.read.parquet(f"{run}/named")
        if named.isEmpty():
            return spark.createDataFrame([], REPORT)
        held = rows_of_users(named.select("user_id"), table(FEED), table(ARCHIVE), tables)
        named.join(held, "user_id").write.mode("overwrite").parquet(f"{run}/users")
    report = spark.read.parquet(f"{run}/users")
    users = report.select("user_id")
    for name, schema in SCHEMAS.items():
        replace_rows(spark, f"{root}/{name}", schema, lambda rows: without_users(rows, users))
    tables.remove_users(users)
    tables.catch_up(table(FEED))
    kept = rows_of_users(users, table(FEED), table(ARCHIVE), tables)
    refreshed = new_work_dir(spark, "refreshed")
    log_ = ChangeLog(spark, f"{refreshed}/{FEED}")
    log_.commit(archive.restore(table(ARCHIVE)), INSERT, flow="restore", batch=0)
    rebuilt = ProfileTables(f"{refreshed}/tables")
    rebuilt.catch_up(log_.changes())
    kept = kept.unionByName(rows_of_users(users, log_.changes(), table(ARCHIVE), rebuilt))
    total = sum((F.col(c) for c in kept.columns if c != "user_id"), F.lit(0))
    kept = kept.groupBy("user_id").agg(F.sum(total).alias("kept_records"))
    report.join(kept, "user_id").write.mode("overwrite").parquet(f"{run}/report")
    fs.remove(spark, refreshed)
    return spark.read.parquet(f"{run}/report")
