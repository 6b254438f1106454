"""Change data capture: current-state (SCD type 1) and history (SCD type 2) tables.

Input is the change feed with payloads parsed by :func:`profile_changes`.
Changes of a key are ordered by the sequence ``(timestamp,
_commit_timestamp)``; ties fall to ``_commit_version``, ``partition`` and
``offset``, so the order is total and the arrival order of commits does not
matter: a late change with an older message time never overrides a newer one.

* Upserts are ``insert`` and ``update_postimage`` rows; ``delete`` rows
  retract; ``update_preimage`` rows are ignored.
* A winning delete removes its key, and no older version comes back.
* A ``truncate`` row removes every key whose winner sorts at or before its
  ``(timestamp, _commit_timestamp)``.
* The history table keeps every upsert as a version, open from its own
  sequence until the key's next change (a delete included), so a delete
  closes a version at the deleted message's time and a late change splits
  an interval.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.payload import with_profile_fields
from ledgerline.operators import ordering
from ledgerline.schemas import (
    DELETE,
    HISTORY_COLUMNS,
    INSERT,
    PROFILE_COLUMNS,
    PROFILE_FIELDS,
    TRUNCATE,
    UPDATE_POST,
)

KEY = "user_id"
SEQUENCE = ["timestamp", "_commit_timestamp", "_commit_version", "partition", "offset"]
UPSERTS = [INSERT, UPDATE_POST]
# Columns whose change opens a new version in a changes-only history.
TRACKED = ["email", "first_name", "last_name", "registration_date", "preferences", "subscription_level"]

POSITION = ["topic", "partition", "offset", "timestamp", "timestampType", "ingestTime"]


def source_struct() -> Column:
    """The message position of a change, packed as the tables' ``source`` column."""
    return F.struct(*[F.col(c) for c in POSITION]).alias("source")


def sequence_struct() -> Column:
    return F.struct(F.col("timestamp"), F.col("_commit_timestamp"))


def profile_changes(changes: DataFrame, strict: bool = False) -> DataFrame:
    """Change rows with their payload parsed into the eight profile fields.

    Keeps ``recordId``, the message position, ``source`` and the change
    columns; drops the binary columns and the payload text.  ``strict``
    fails the job on the first unreadable payload.
    """
    keep = ["recordId", *POSITION, "_change_type", "_commit_version", "_commit_timestamp"]
    x = with_profile_fields(changes.select(*keep, "value_str"), "value_str", strict=strict, label="recordId")
    return x.select(*keep, source_struct(), *PROFILE_FIELDS)


def observed(parsed: DataFrame, label: str) -> DataFrame:
    """Record row counts of parsed changes before rules filter them.

    The counts (rows, rows without a user id) appear in the query's observed
    metrics under ``<label>_<id>``.  The observation also keeps the rules'
    filters above the parse: without it Catalyst pushes a filter on a parsed
    field down through the parsing projections and copies the JSON parse
    into the predicate, once per field it reads.
    """
    return parsed.observe(
        f"{label}_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(KEY).isNull()).alias("rows_without_user_id"),
    )


def english_only(df: DataFrame) -> DataFrame:
    """The ``valid_language`` rule: language exactly 'en'; NULL fails."""
    return df.where(F.coalesce(F.col("preferences.language") == F.lit("en"), F.lit(False)))


def truncate_point(changes: DataFrame) -> Column:
    """Sequence of the latest truncate as a scalar subquery (NULL when none)."""
    return (
        changes.where(F.col("_change_type") == TRUNCATE)
        .select(F.max(sequence_struct()).alias("_truncate"))
        .scalar()
    )


def _after(point: Column) -> Column:
    return point.isNull() | (sequence_struct() > point)


def winners(changes: DataFrame, language_rule: bool = True) -> DataFrame:
    """Per key, the change with the greatest sequence, deletes included.

    ``changes`` come from :func:`profile_changes`.  The language rule runs
    before the NULL-key rule and before the winner is chosen.
    """
    rows = observed(changes, "current_state").where(F.col("_change_type").isin(UPSERTS + [DELETE]))
    if language_rule:
        rows = english_only(rows)
    rows = rows.where(F.col(KEY).isNotNull())
    # row_number() = 1 is planned with a partial group limit before the
    # shuffle, so even a key with most of the rows ships one row per task.
    w = Window.partitionBy(KEY).orderBy(*[F.col(c).desc() for c in SEQUENCE])
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_state(changes: DataFrame, language_rule: bool = True, expect_last: bool = False, raw: DataFrame | None = None) -> DataFrame:
    """The current-state table (SCD type 1): one row per remaining key.

    ``language_rule`` applies the English rule before choosing winners;
    ``expect_last`` applies it to the winners instead.  ``raw`` is the feed
    before parsing; truncates are then found there, without a second parse.
    """
    point = truncate_point(changes if raw is None else raw)
    w = winners(changes, language_rule=language_rule and not expect_last)
    out = w.where((F.col("_change_type") != DELETE) & _after(point))
    if expect_last:
        out = english_only(out)
    return out.select(*PROFILE_COLUMNS)


def removed_keys(changes: DataFrame, language_rule: bool = True, raw: DataFrame | None = None) -> DataFrame:
    """Keys whose winning change is a delete not followed by a truncate; ``raw`` as in :func:`current_state`."""
    point = truncate_point(changes if raw is None else raw)
    w = winners(changes, language_rule=language_rule)
    return w.where((F.col("_change_type") == DELETE) & _after(point)).select(
        KEY,
        "recordId",
        F.col("_commit_version").alias("deleted_version"),
        F.col("_commit_timestamp").alias("deleted_at"),
    )


def with_ends(rows: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Changes with a key, each with the sequence of the next change with the same ``keys`` as ``__END_AT``."""
    order = F.struct(*[F.col(c) for c in SEQUENCE])
    rows = ordering.in_slices(rows, keys, order)
    return ordering.with_neighbour(rows, keys, order, sequence_struct(), "__END_AT", "next")


def history(changes: DataFrame) -> DataFrame:
    """The history table (SCD type 2): every upsert as a version with its interval."""
    rows = observed(changes, "history").where(F.col("_change_type").isin(UPSERTS + [DELETE]))
    return with_ends(rows.where(F.col(KEY).isNotNull())).where(F.col("_change_type") != DELETE).select(
        *PROFILE_COLUMNS, sequence_struct().alias("__START_AT"), "__END_AT"
    )


def open_versions(hist: DataFrame) -> DataFrame:
    """History rows still open, without the interval columns."""
    return hist.where(F.col("__END_AT").isNull()).select(*PROFILE_COLUMNS)


def as_of(hist: DataFrame, at: Column) -> DataFrame:
    """Each key's version open at message time ``at``."""
    start_ok = F.col("__START_AT.timestamp") <= at
    end_ok = F.col("__END_AT").isNull() | (F.col("__END_AT.timestamp") > at)
    return hist.where(start_ok & end_ok).select(*PROFILE_COLUMNS)


def with_version_at(events: DataFrame, hist: DataFrame, at: str, columns: Sequence[str]) -> DataFrame:
    """Add to each event the ``columns`` of its user's version open at time ``at``, and its start as ``valid_from``.

    Events keep their rows, with NULLs where the user had no open version.
    Versions and events are sorted together, so a user with many of both
    costs no more than their sum.
    """
    begin, end = F.col("__START_AT.timestamp"), F.col("__END_AT.timestamp")
    version = F.struct(begin.alias("valid_from"), end.alias("until"), *columns)
    versions = hist.where(end.isNull() | (end > begin)).select(
        KEY, F.struct(begin.alias("at"), F.lit(0).alias("event")).alias("_order"), version.alias("_version")
    )
    rows = events.select(
        KEY, F.struct(F.col(at).alias("at"), F.lit(1).alias("event")).alias("_order"), F.struct(*events.columns).alias("_event")
    )
    both = ordering.in_slices(versions.unionByName(rows, allowMissingColumns=True), [KEY], F.col("_order"))
    both = ordering.with_running_max(both, [KEY], F.col("_order"), F.col("_version"), "_last").where(F.col("_event").isNotNull())
    valid = F.col("_last.until").isNull() | (F.col("_last.until") > F.col(f"_event.{at}"))
    found = F.when(valid & F.col(f"_event.{at}").isNotNull() & F.col(KEY).isNotNull(), F.col("_last"))
    return both.select("_event.*", *[found.getField(c).alias(c) for c in [*columns, "valid_from"]])


def levels_per_day(hist: DataFrame) -> DataFrame:
    """Users per subscription level at the end of each day, from the first version's day to the last one's.

    A version adds a user from the day it starts and takes them off on the day
    it ends; these steps are summed per level, so no version is repeated for
    its days.
    """
    begin, end = F.to_date("__START_AT.timestamp"), F.to_date("__END_AT.timestamp")
    lasting = hist.where(end.isNull() | (begin < end))
    steps = lasting.select("subscription_level", begin.alias("day"), F.lit(1).alias("step")).unionByName(
        lasting.where(end.isNotNull()).select("subscription_level", end.alias("day"), F.lit(-1).alias("step"))
    )
    steps = steps.groupBy("subscription_level", "day").agg(F.sum("step").alias("step"))
    # One row per level and day from here on.
    by_day = Window.partitionBy("subscription_level").orderBy("day")
    last = hist.select(F.max(begin)).scalar()
    until = F.least(F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last), last)
    spans = steps.select("subscription_level", "day", until.alias("until"), F.sum("step").over(by_day).alias("users"))
    spans = spans.where((F.col("users") > 0) & (F.col("day") <= F.col("until")))
    return spans.select(F.explode(F.sequence("day", "until")).alias("day"), "subscription_level", "users")


def changes_only(hist: DataFrame) -> DataFrame:
    """History with runs of unchanged, back-to-back versions merged into one.

    A run continues while the tracked columns stay equal (NULL equal to
    NULL) and each version ends where the next starts; a delete gap ends it.
    A merged row keeps its first version's start and its last version's end
    and other columns.
    """
    order = F.struct(
        F.col("__START_AT"), F.col("source.partition"), F.col("source.offset"), F.col("source.ingestTime")
    )
    tracked = F.struct(*[F.col(c) for c in TRACKED])
    prev_value = F.struct(tracked.alias("t"), F.col("__END_AT").alias("e"))
    x = ordering.with_neighbour(ordering.in_slices(hist, [KEY], order), [KEY], order, prev_value, "_prev", "prev")
    starts = (
        F.col("_prev").isNull()
        | ~F.col("_prev.e").eqNullSafe(F.col("__START_AT"))
        | ~F.col("_prev.t").eqNullSafe(tracked)
    )
    # The order of the latest run start at or before each row names its run.
    x = ordering.with_running_max(x, [KEY], order, F.when(starts, order), "_run")
    last = F.max(F.struct(order.alias("o"), *[F.col(c) for c in HISTORY_COLUMNS if c != KEY])).alias("_last")
    merged = x.groupBy(KEY, "_run").agg(last)
    return merged.select(
        KEY,
        *[F.col(f"_last.{c}").alias(c) for c in PROFILE_COLUMNS if c != KEY],
        F.col("_run.__START_AT").alias("__START_AT"),
        # _run is the order struct of the run's first version; its first field is that version's start.
        F.col("_last.__END_AT").alias("__END_AT"),
    ).select(*HISTORY_COLUMNS)


def late_changes(changes: DataFrame) -> DataFrame:
    """Upserts committed after a change of the same key with a greater message time.

    ``newest_before`` is the greatest message time among the key's changes in
    lower commit versions; ``lag_ms`` the whole milliseconds from the row's
    message time to it.
    """
    rows = observed(changes, "late_changes").where(F.col("_change_type").isin(UPSERTS + [DELETE]))
    rows = rows.where(F.col(KEY).isNotNull()).select(KEY, "recordId", "timestamp", "_commit_version", "_change_type")
    rows = ordering.with_earlier_max(rows, [KEY], "_commit_version", F.col("timestamp"), "newest_before")
    late = rows.where(F.col("_change_type").isin(UPSERTS) & (F.col("newest_before") > F.col("timestamp")))
    return late.select(
        KEY,
        "recordId",
        "timestamp",
        "_commit_version",
        "newest_before",
        (F.unix_millis("newest_before") - F.unix_millis("timestamp")).alias("lag_ms"),
    )


def state_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys added ('insert'), removed ('delete') or changed ('update') between two current states."""
    b = before.select(KEY, F.struct(*PROFILE_COLUMNS).alias("_b"))
    a = after.select(KEY, F.struct(*PROFILE_COLUMNS).alias("_a"))
    j = b.join(a, KEY, "full_outer")
    change = (
        F.when(F.col("_b").isNull(), F.lit("insert"))
        .when(F.col("_a").isNull(), F.lit("delete"))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("update"))
    )
    row = F.coalesce(F.col("_a"), F.col("_b"))
    return (
        j.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("change", *[row.getField(c).alias(c) for c in PROFILE_COLUMNS])
    )


def versions_per_commit(hist: DataFrame) -> DataFrame:
    """History versions opened per commit time."""
    return hist.groupBy(F.col("__START_AT._commit_timestamp").alias("commit_timestamp")).agg(
        F.count(F.lit(1)).alias("versions")
    )
