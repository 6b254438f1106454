"""Deleting raw rows on request: matching, preview, verification and test draws.

Requests name an offset and, optionally, a topic and a partition.  The
offset rule matches on offset alone, in every partition; the scoped rule
also matches the topic and partition where a request names them.  Requests
with a NULL offset match nothing.  Joins are left to the planner: the
requests side is broadcast only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def requested_offsets(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("offset").isNotNull()).select("offset").distinct()


def at_requested_offsets(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows whose offset some request names.

    All changes of a raw row share its offset, so the change feed may be
    reduced this way before it is replayed.
    """
    return rows.join(requested_offsets(requests), "offset", "left_semi").select(*rows.columns)


def offset_matches(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw rows whose offset some request names, each raw row once."""
    return at_requested_offsets(raw, requests)


def _scoped_condition(raw: DataFrame, req: DataFrame) -> Column:
    return (
        (raw["offset"] == req["_r_offset"])
        & (req["_r_topic"].isNull() | (raw["topic"] == req["_r_topic"]))
        & (req["_r_partition"].isNull() | (raw["partition"] == req["_r_partition"]))
    )


def _request_keys(requests: DataFrame) -> DataFrame:
    return (
        requests.where(F.col("offset").isNotNull())
        .select(
            F.col("offset").alias("_r_offset"),
            F.col("topic").alias("_r_topic"),
            F.col("partition").alias("_r_partition"),
        )
        .distinct()
    )


def scoped_matches(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw rows matched by a request's offset and, where named, topic and partition."""
    req = _request_keys(requests)
    return raw.join(req, _scoped_condition(raw, req), "left_semi")


def requested_rows(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Each row with the ``request_id`` of every request that it matches under the scoped rule."""
    req = requests.select("request_id", *[F.col(c).alias(f"_r_{c}") for c in ("offset", "topic", "partition")])
    return rows.join(req, _scoped_condition(rows, req)).select("request_id", *rows.columns)


def request_match_counts(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, the raw rows it matches under the scoped rule (0 for none).

    Raw rows are first counted per (topic, partition, offset), so a heavily
    repeated offset costs one row in the join.
    """
    per_position = raw.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    req = requests.select("request_id", "topic", "partition", "offset")
    cond = (
        (per_position["offset"] == req["offset"])
        & (req["topic"].isNull() | (per_position["topic"] == req["topic"]))
        & (req["partition"].isNull() | (per_position["partition"] == req["partition"]))
    )
    return (
        req.join(per_position, cond, "left")
        .groupBy(req["request_id"])
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("matched"))
    )


def kept_records(raw_after: DataFrame, requests: DataFrame, scoped: bool = False) -> DataFrame:
    """One row: how many raw rows still match the requests (0 after a delete)."""
    matches = scoped_matches(raw_after, requests) if scoped else offset_matches(raw_after, requests)
    return matches.agg(F.count(F.lit(1)).alias("kept_records"))


def seeded_fraction(seed: Column, n: Column) -> Column:
    """A draw in [0, 1): the first 8 hex digits of md5('<seed>:<n>') over 2^32."""
    h = F.substring(F.md5(F.concat(seed.cast("string"), F.lit(":"), n.cast("string"))), 1, 8)
    return F.conv(h, 16, 10).cast("double") / F.lit(4294967296.0)


def random_offsets(bounds: DataFrame, seed: int = 42, draws: int = 10) -> DataFrame:
    """``draws`` offsets in [min_offset, max_offset), repeatable for a seed.

    ``bounds`` is one row of ``min_offset`` and ``max_offset``; NULL bounds
    give NULL draws.
    """
    x = bounds.select("min_offset", "max_offset", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("_n"))
    u = seeded_fraction(F.lit(seed), F.col("_n"))
    lo, hi = F.col("min_offset"), F.col("max_offset")
    return x.select(F.floor(lo + (hi - lo) * u).cast("bigint").alias("random_offsets"))
