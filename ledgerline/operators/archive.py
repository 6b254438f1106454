"""The replay archive: restoring the raw table and inspecting copies.

The archive is fed by two flows, so a message may be stored more than once,
with the same or a different ingest time.  A restore keeps one row per record
id, the copy with the earliest ingest time.  The archive never sees deletes,
so a plain restore brings deleted rows back; the restore can leave out every
record id a delete row of the change feed carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.hashing import row_hash
from ledgerline.schemas import DELETE, RAW_COLUMNS


def first_copies(archive: DataFrame) -> DataFrame:
    """One row per record id: the copy with the earliest ingest time.

    Planned as a group limit on both sides of the shuffle, so a record id
    with many copies is reduced before it moves.
    """
    w = Window.partitionBy("recordId").orderBy(F.col("ingestTime").asc())
    return (
        archive.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*RAW_COLUMNS)
    )


def deleted_record_ids(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("_change_type") == DELETE).select("recordId").distinct()


def restore(archive: DataFrame, changes: DataFrame | None = None, keep_deleted: bool = True) -> DataFrame:
    """The raw table rebuilt from the archive; optionally without deleted record ids."""
    rows = first_copies(archive)
    if keep_deleted or changes is None:
        return rows
    return rows.join(deleted_record_ids(changes), "recordId", "left_anti").select(*RAW_COLUMNS)


def restored_deleted(archive: DataFrame, changes: DataFrame) -> DataFrame:
    """Restored rows whose record id a delete had removed from the raw table."""
    return first_copies(archive).join(deleted_record_ids(changes), "recordId", "left_semi").select(*RAW_COLUMNS)


def replay_duplicates(archive: DataFrame) -> DataFrame:
    """Record ids stored more than once, with how their ingest times differ."""
    return (
        archive.groupBy("recordId")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("ingestTime").alias("ingest_times"),
            F.min("ingestTime").alias("first_ingest"),
            F.max("ingestTime").alias("last_ingest"),
        )
        .where(F.col("copies") > 1)
    )


def with_fingerprint(df: DataFrame, name: str = "row_hash") -> DataFrame:
    """Add the hash of every column of the row, in table order."""
    return df.withColumn(name, row_hash(df.columns))
