"""Incremental current-state and history tables fed by a change stream.

Both merge every micro-batch into a :class:`~ledgerline.streaming.buckets.BucketedTable`,
which rewrites only the buckets holding the batch's keys and ignores a batch that it has
already merged, so retries and restarts change nothing.

Current state (SCD type 1): the table holds every key's winning change, deletes
included as tombstones, and the latest truncate, under the NULL key.  Any split of the
changes into batches, in any commit order, ends in the same table: an older
change loses to the stored row, a tombstone keeps a deleted key away when the
retracted insert arrives later, and a truncate hides only what sorts at or
before it.

History (SCD type 2): the table holds every change of a key, in ranges of message time, with
the start of the key's next one in the same range.  A recent change so leaves older ranges as
they are; a late one splits an interval in its own.  Where a key's range ends, its next one is
looked up when reading.  The deletes among the changes close versions and are left out then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import cdc
from ledgerline.schemas import CHANGE_SCHEMA, DELETE, HISTORY_COLUMNS, PROFILE_COLUMNS, PROFILE_SCHEMA, SEQUENCE_TYPE, TRUNCATE
from ledgerline.sources.tables import scratch
from ledgerline.streaming.buckets import BUCKETS, BucketedTable, Cell
from ledgerline.streaming.flows import for_each_batch, run_available

# Days of message time whose changes a history table keeps together.
RANGE_DAYS = 28
STATE_SCHEMA = T.StructType([*PROFILE_SCHEMA.fields, *[CHANGE_SCHEMA[c] for c in [*cdc.SEQUENCE, "_change_type"]]])


class CurrentStateStream:
    """The current-state table kept up to date from a change stream."""

    def __init__(self, root: str, language_rule: bool = True, buckets: int = BUCKETS):
        self.root = root.rstrip("/")
        self.language_rule = language_rule
        self.state = BucketedTable(f"{self.root}/state", cdc.KEY, STATE_SCHEMA, buckets)

    def merge(self, batch: DataFrame, batch_id: int) -> list[Cell]:
        """Merge a batch of change rows; returns the cells it rewrote."""
        return self.merge_parsed(cdc.profile_changes(batch), batch_id)

    def merge_parsed(self, parsed: DataFrame, batch_id: int) -> list[Cell]:
        """As :meth:`merge`, with payloads parsed (:func:`cdc.profile_changes`)."""
        rows = cdc.observed(parsed, "current_state_batch")
        keyed = F.col("_change_type").isin(cdc.UPSERTS + [DELETE]) & F.col(cdc.KEY).isNotNull()
        if self.language_rule:
            keyed = keyed & F.col("preferences.language").eqNullSafe("en")
        truncate = F.col("_change_type") == TRUNCATE
        rows = rows.withColumn(cdc.KEY, F.when(~truncate, F.col(cdc.KEY))).where(keyed | truncate)
        newest = Window.partitionBy(cdc.KEY).orderBy(*[F.col(c).desc() for c in cdc.SEQUENCE])
        return self.state.update(
            rows, batch_id, lambda all_, _: all_.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
        )

    def run(self, changes_stream: DataFrame, checkpoint: str | None = None) -> None:
        run_available(for_each_batch(changes_stream, checkpoint or f"{self.root}/checkpoint", self.merge))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = self.state.rows(spark)
        point = cdc.truncate_point(rows)
        kept = F.col("_change_type").isin(cdc.UPSERTS) & (point.isNull() | (cdc.sequence_struct() > point))
        return rows.where(kept).select(*PROFILE_COLUMNS)


class HistoryStream:
    """The history table kept up to date from a change stream."""

    def __init__(self, root: str, buckets: int = BUCKETS, range_days: int = RANGE_DAYS):
        self.root = root.rstrip("/")
        self.range = F.floor(F.unix_seconds("timestamp") / (range_days * 86400)).cast("int")
        schema = T.StructType([*STATE_SCHEMA.fields, T.StructField("__END_AT", SEQUENCE_TYPE)])
        self.state = BucketedTable(f"{self.root}/state", cdc.KEY, schema, buckets, self.range)

    def merge(self, batch: DataFrame, batch_id: int) -> list[Cell]:
        """Merge a batch of change rows; returns the cells it rewrote."""
        return self.merge_parsed(cdc.profile_changes(batch), batch_id)

    def merge_parsed(self, parsed: DataFrame, batch_id: int) -> list[Cell]:
        """As :meth:`merge`, with payloads parsed (:func:`cdc.profile_changes`)."""
        rows = cdc.observed(parsed, "history_batch")
        rows = rows.where(F.col("_change_type").isin(cdc.UPSERTS + [DELETE]) & F.col(cdc.KEY).isNotNull())
        unclosed = rows.withColumn("__END_AT", F.lit(None).cast(SEQUENCE_TYPE))

        def ends_in_range(rows: DataFrame, new: DataFrame) -> DataFrame:
            # A version that ended before its key's first new change keeps its end, and is copied.
            # All later ones of the key are sorted again, so each finds its next change among them.
            place = [cdc.KEY, "_range"]
            first = new.groupBy(cdc.KEY, self.range.alias("_range")).agg(F.min(cdc.sequence_struct()).alias("_first"))
            rows = rows.withColumn("_range", self.range).join(first, place, "left")
            open_to_change = F.col("_first").isNotNull() & F.coalesce(F.col("__END_AT") >= F.col("_first"), F.lit(True))
            changed = cdc.with_ends(rows.where(open_to_change).drop("__END_AT", "_first"), place)
            return rows.where(~open_to_change).select(*self.state.schema.names).unionByName(changed.select(*self.state.schema.names))

        with scratch(parsed.sparkSession):
            return self.state.update(unclosed, batch_id, ends_in_range)

    def run(self, changes_stream: DataFrame, checkpoint: str | None = None) -> None:
        run_available(for_each_batch(changes_stream, checkpoint or f"{self.root}/checkpoint", self.merge))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = self.state.rows(spark).withColumn("_range", self.range)
        # The last change of a key in a range ends where its next range with changes begins.
        starts = rows.groupBy(cdc.KEY, "_range").agg(F.min(cdc.sequence_struct()).alias("_start"))
        following = F.lead("_start").over(Window.partitionBy(cdc.KEY).orderBy("_range")).alias("_next")
        last = rows.where(F.col("__END_AT").isNull() & (F.col("_change_type") != DELETE))
        last = last.join(starts.select(cdc.KEY, "_range", following), [cdc.KEY, "_range"]).withColumn("__END_AT", F.col("_next")).drop("_next")
        versions = rows.where(F.col("__END_AT").isNotNull() & (F.col("_change_type") != DELETE)).unionByName(last)
        return versions.withColumn("__START_AT", cdc.sequence_struct()).select(*HISTORY_COLUMNS)
