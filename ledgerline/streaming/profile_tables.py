"""Every table built from the raw table's change feed, kept up to date together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.payload import with_profile_fields
from ledgerline.operators import cdc, quality
from ledgerline.schemas import CHANGE_SCHEMA, PROFILE_SCHEMA
from ledgerline.session import at_once
from ledgerline.sources import fs
from ledgerline.sources.tables import replace_rows, typed_empty
from ledgerline.streaming.cdc_state import CurrentStateStream, HistoryStream
from ledgerline.streaming.flows import audit_rows, batch_folder, for_each_batch, read_batches, run_available

#: Change rows along with what their payloads hold.
PARSED_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, *PROFILE_SCHEMA.fields])


def with_user(rows: DataFrame) -> DataFrame:
    """Rows with their ``user_id``, read from the payload where they have no such column."""
    return rows if cdc.KEY in rows.columns else with_profile_fields(rows).select(*rows.columns, cdc.KEY)


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of nobody in ``users``; those without a user id stay."""
    return with_user(rows).join(users, cdc.KEY, "left_anti").select(*rows.columns)


class ProfileTables:
    """The profile tables under ``root``: current state, history, quarantine, audit of deletes, and counts.

    A batch of change rows is parsed once for all of them.  Each table ignores
    or overwrites what it has of a repeated batch.  Batches have rising numbers.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.current = CurrentStateStream(f"{self.root}/profiles")
        self.history = HistoryStream(f"{self.root}/profiles_scd2")
        self._schemas: dict[str, T.StructType] = {}

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Bring every table in line with a batch of change rows."""
        parsed = cdc.profile_changes(batch).persist()
        added = self._batch_rows(batch, parsed)

        def write(name: str) -> None:
            added[name].write.mode("overwrite").parquet(batch_folder(f"{self.root}/{name}", batch_id))

        # The first write parses the batch; the other tables then read what it has cached.
        write("profiles_quarantine")
        at_once(
            batch.sparkSession,
            lambda: self.history.merge_parsed(parsed, batch_id),
            lambda: self.current.merge_parsed(parsed, batch_id),
            lambda: write("deleted_records"),
            lambda: write("profile_commits"),
        )
        write("rule_counts")
        parsed.unpersist()

    def _batch_rows(self, batch: DataFrame, parsed: DataFrame) -> dict[str, DataFrame]:
        """What a batch adds to each table that only grows."""
        commit = [F.col(f"_{c}").alias(c) for c in ("change_type", "commit_version", "commit_timestamp")]
        return {
            "profiles_quarantine": quality.quarantine(parsed),
            "deleted_records": audit_rows(batch),
            "profile_commits": batch.groupBy(*commit).agg(F.count(F.lit(1)).alias("rcrd_cnt")),
            "rule_counts": quality.expectation_metrics(parsed),
        }

    def run(self, changes_stream: DataFrame) -> None:
        """Take in what a stream of change rows has brought since the last run."""
        run_available(for_each_batch(changes_stream, f"{self.root}/_checkpoints/profile_tables", self.merge))

    def catch_up(self, feed: DataFrame) -> None:
        """Take in the commits of a stored change feed since the last call."""
        spark, done = feed.sparkSession, f"{self.root}/rule_counts"
        # The rule counts are the last table that a batch is written to.
        last = [int(name.split("=")[1]) for name in fs.list_names(spark, done) if fs.has_success_marker(spark, f"{done}/{name}")]
        new = feed.where(F.col("_commit_version") > F.lit(max(last, default=-1)))
        newest = new.agg(F.max("_commit_version")).first()[0]
        if newest is not None:
            self.merge(new, newest)

    def remove_users(self, users: DataFrame) -> None:
        """Remove all rows of the users in column ``user_id``; counts of rows stay as they are."""
        spark = users.sparkSession
        self.current.state.remove(users)
        self.history.state.remove(users)
        for name in ("profiles_quarantine", "deleted_records"):
            if fs.exists(spark, f"{self.root}/{name}"):
                schema = T.StructType([*self.added(spark, name).schema.fields, T.StructField("batch", T.LongType())])
                replace_rows(spark, f"{self.root}/{name}", schema, lambda rows: without_users(rows, users), ["batch"])

    def added(self, spark: SparkSession, name: str, batch_id: int | None = None) -> DataFrame:
        """Rows of a table that only grows, or what one batch added to it."""
        if not self._schemas:
            empty = typed_empty(spark, PARSED_SCHEMA)
            self._schemas = {table: rows.schema for table, rows in self._batch_rows(empty, empty).items()}
        path = f"{self.root}/{name}"
        return read_batches(spark, path if batch_id is None else batch_folder(path, batch_id), self._schemas[name])

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """All tables by name."""
        commits, rules = self.added(spark, "profile_commits"), self.added(spark, "rule_counts")
        return {
            "profiles": self.current.table(spark),
            "profiles_scd2": self.history.table(spark),
            "profiles_quarantine": self.added(spark, "profiles_quarantine"),
            "deleted_records_from_profiles_bronze": self.added(spark, "deleted_records"),
            # A commit may have come in several batches.
            "profile_commits": commits.groupBy("change_type", "commit_version", "commit_timestamp").agg(F.sum("rcrd_cnt").alias("rcrd_cnt")),
            "expectation_metrics": rules.groupBy("rule", "dataset").agg(*[F.sum(c).alias(c) for c in ("passed", "failed", "unknown")]),
        }
