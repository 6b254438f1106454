"""Operators over a raw table's change feed (the thirteen change columns).

The raw table at a version is the feed replayed: every ``insert`` and
``update_postimage`` row adds a copy of its ten raw columns, every ``delete``
and ``update_preimage`` row removes one copy of an equal row added at a lower
version (a pre-image also at its own version).  A removal finds nothing left
when its row predates the feed, and then removes nothing.  ``truncate`` rows
only steer downstream tables.

Per distinct row the replay is a walk of +1 / -1 steps that never goes below
zero, so the copies left equal the sum of the steps minus the lowest running
sum (when that is negative).  Steps are first summed per row, version and
phase, which collapses any number of copies map-side, then one window per
distinct row yields the running sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import (
    CHANGE_COLUMNS,
    DELETE,
    INSERT,
    RAW_COLUMNS,
    TRUNCATE,
    UPDATE_POST,
    UPDATE_PRE,
)

ADDS = [INSERT, UPDATE_POST]
REMOVES = [DELETE, UPDATE_PRE]
# The raw columns that may be long, and the others.
PAYLOAD_COLUMNS = ["key", "value", "value_str"]
POSITION_COLUMNS = [c for c in RAW_COLUMNS if c not in PAYLOAD_COLUMNS]
# Copies emitted per generated array when a row is repeated many times.
COPY_CHUNK = 10_000
# Rows that are sent to all executors to look up their payloads.
MOST_BROADCAST = 10_000


def latest_version(changes: DataFrame) -> int | None:
    v = changes.agg(F.max("_commit_version")).first()[0]
    return None if v is None else int(v)


def midpoint_version(changes: DataFrame) -> int | None:
    """A version half way between the feed's first and last, for default reports."""
    lo, hi = changes.agg(F.min("_commit_version"), F.max("_commit_version")).first()
    if lo is None:
        return None
    return int(lo) + (int(hi) - int(lo)) // 2


def changes_since(changes: DataFrame, version: int, change_types: Iterable[str] | None = None) -> DataFrame:
    """Change rows from ``version`` on, optionally of some change types only."""
    out = changes.where(F.col("_commit_version") >= F.lit(version))
    if change_types is not None:
        out = out.where(F.col("_change_type").isin(list(change_types)))
    return out.select(*CHANGE_COLUMNS)


def commit_history(changes: DataFrame) -> DataFrame:
    """One row per commit: version, time and rows inserted, deleted, updated, truncated."""
    t = F.col("_change_type")
    return changes.groupBy(F.col("_commit_version").alias("version")).agg(
        F.max("_commit_timestamp").alias("commit_timestamp"),
        F.count_if(t == INSERT).alias("inserted"),
        F.count_if(t == DELETE).alias("deleted"),
        F.count_if(t == UPDATE_POST).alias("updated"),
        F.count_if(t == TRUNCATE).alias("truncated"),
    )


def _upto(version: int | None) -> Column:
    return F.lit(True) if version is None else F.col("_commit_version") <= F.lit(version)


def _steps(changes: DataFrame, payload: bool) -> tuple[DataFrame, list[str]]:
    """+1 and -1 steps per distinct raw row, summed per version and phase, with their running sum; and the row's columns."""
    row = [F.col(c) for c in RAW_COLUMNS]
    if not payload:
        digests = [F.md5(F.col(c).cast("binary")).alias(f"_md5_{c}") for c in PAYLOAD_COLUMNS]
        row = [*[F.col(c) for c in POSITION_COLUMNS], *digests]
    t = F.col("_change_type")
    changed = changes.where(t.isin(ADDS + REMOVES)).select(
        *row,
        "_commit_version",
        # Within a version: deletes see only older rows, pre-images also this version's.
        F.when(t == DELETE, 0).when(t.isin(ADDS), 1).otherwise(2).alias("_phase"),
        F.when(t.isin(ADDS), 1).otherwise(-1).alias("_step"),
    )
    names = changed.columns[: len(row)]
    steps = changed.groupBy(*names, "_commit_version", "_phase").agg(F.sum("_step").alias("_step"))
    walk = Window.partitionBy(*names).orderBy("_commit_version", "_phase").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return steps.withColumn("_running", F.sum("_step").over(walk)), names


def copies_at(changes: DataFrame, versions: Sequence[int | None], payload: bool = True) -> DataFrame:
    """Per distinct raw row, the copies held at each of ``versions`` (None: the newest).

    Columns: the ten raw columns, then ``_copies_0``, ``_copies_1``, ... in
    the order of ``versions``.  Without ``payload`` the long columns (key and
    value) are compared by digest and don't leave the scan; the rows then have
    :data:`POSITION_COLUMNS` and the digests.
    """
    steps, names = _steps(changes if None in versions else changes.where(_upto(max(versions))), payload)
    aggs = []
    for i, v in enumerate(versions):
        total = F.coalesce(F.sum(F.when(_upto(v), F.col("_step"))), F.lit(0))
        low = F.least(F.lit(0), F.min(F.when(_upto(v), F.col("_running"))))
        aggs.append((total - low).alias(f"_copies_{i}"))
    return steps.groupBy(*names).agg(*aggs)


def replayed(changes: DataFrame) -> DataFrame:
    """What some consecutive versions do to each distinct raw row, however many copies there were before.

    ``_total`` is the sum of the row's steps and ``_low`` their lowest running
    sum; the row's payload is given by digests, as in :func:`copies_at`.  With
    ``_commit_version``, the last of the versions that touch the row, such
    tables of later and later versions add up to the whole replay
    (:func:`held_positions`).
    """
    steps, names = _steps(changes, payload=False)
    return steps.groupBy(*names).agg(F.sum("_step").alias("_total"), F.min("_running").alias("_low"), F.max("_commit_version").alias("_commit_version"))


def held_positions(parts: DataFrame) -> DataFrame:
    """As :func:`positions`, from the rows of :func:`replayed` for all versions up to the newest."""
    names = [c for c in parts.columns if c not in ("_total", "_low", "_commit_version")]
    before = Window.partitionBy(*names).orderBy("_commit_version").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_low", F.coalesce(F.sum("_total").over(before), F.lit(0)) + F.col("_low"))
    held = parts.groupBy(*names).agg((F.sum("_total") - F.least(F.lit(0), F.min("_low"))).alias("_copies"))
    return _repeat(held, F.col("_copies")).select(*POSITION_COLUMNS)


def first_rows(changes: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The raw table's first ``n`` rows by ``order`` (of :data:`POSITION_COLUMNS`), in that order.

    Only short columns are replayed; payloads are looked up for the rows found.
    """
    held = copies_at(changes, [None], payload=False)
    names = [c for c in held.columns if c != "_copies_0"]
    found = _repeat(held, F.col("_copies_0")).orderBy(*order).limit(n).groupBy(*[F.col(c).alias(f"_own_{c}") for c in names]).agg(F.count("*").alias("_times"))
    found = F.broadcast(found) if n <= MOST_BROADCAST else found
    digests = {f"_md5_{c}": F.md5(F.col(c).cast("binary")) for c in PAYLOAD_COLUMNS}
    rows = changes.where(F.col("_change_type").isin(ADDS)).select(*RAW_COLUMNS).withColumns(digests)
    same = [F.col("recordId") == F.col("_own_recordId"), *[F.col(c).eqNullSafe(F.col(f"_own_{c}")) for c in names if c != "recordId"]]
    rows = rows.join(found, same).select(*RAW_COLUMNS, "_times").dropDuplicates()
    return _repeat(rows, F.col("_times")).select(*RAW_COLUMNS).orderBy(*order)


def _repeat(df: DataFrame, count: Column) -> DataFrame:
    """One row per unit of ``count``, in arrays of at most COPY_CHUNK entries."""
    chunks = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(count / F.lit(COPY_CHUNK)) - 1))
    x = df.withColumn("_count", count).where(F.col("_count") > 0).withColumn("_chunk", F.explode(chunks))
    in_chunk = F.least(F.lit(COPY_CHUNK), F.col("_count") - F.col("_chunk") * F.lit(COPY_CHUNK))
    return x.withColumn("_one", F.explode(F.array_repeat(F.lit(1), in_chunk.cast("int")))).drop(
        "_count", "_chunk", "_one"
    )


def snapshot(changes: DataFrame, version: int | None = None) -> DataFrame:
    """The raw table (ten columns, one row per copy) as of ``version`` (default: newest)."""
    return _repeat(copies_at(changes, [version]), F.col("_copies_0")).select(*RAW_COLUMNS)


def positions(changes: DataFrame) -> DataFrame:
    """The raw table at its newest version without keys and values, for reports that need neither."""
    return _repeat(copies_at(changes, [None], payload=False), F.col("_copies_0")).select(*POSITION_COLUMNS)


def snapshot_diff(changes: DataFrame, v1: int, v2: int) -> DataFrame:
    """Rows of the raw table at ``v2`` beyond those at ``v1`` ('insert') and the reverse ('delete')."""
    counts = copies_at(changes, [v1, v2]).withColumn("_diff", F.col("_copies_1") - F.col("_copies_0"))
    kind = F.when(F.col("_diff") > 0, F.lit(INSERT)).otherwise(F.lit(DELETE)).alias("_change_type")
    return _repeat(counts, F.abs(F.col("_diff"))).select(*RAW_COLUMNS, kind)
