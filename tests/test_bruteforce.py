"""The CDC and replay jobs against plain-Python versions on the stored tables.

Payloads are parsed once by Spark; the Python versions then apply the rules
row by row, so these tests check the ordering, delete, truncate and replay
logic on real, dirty data (nulls, repeated rows, late commits).
"""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cdc, changes
from ledgerline.plans import profiles, raw
from ledgerline.schemas import PROFILE_COLUMNS, RAW_COLUMNS

UPSERTS = {"insert", "update_postimage"}


def _seq(r):
    return (r["timestamp"], r["_commit_timestamp"], r["_commit_version"], r["partition"], r["offset"])


def _profile(r):
    return tuple(r[c] for c in PROFILE_COLUMNS)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    parsed = profiles.parsed_feed(spark, d)
    rows = parsed.collect()
    return d, parsed, rows


def _truncate(rows):
    pts = [(r["timestamp"], r["_commit_timestamp"]) for r in rows if r["_change_type"] == "truncate"]
    return max(pts) if pts else None


def _current(rows, language_rule=True):
    best = {}
    for r in rows:
        if r["_change_type"] not in UPSERTS | {"delete"}:
            continue
        if language_rule and not (r["preferences"] is not None and r["preferences"]["language"] == "en"):
            continue
        if r["user_id"] is None:
            continue
        if r["user_id"] not in best or _seq(r) > _seq(best[r["user_id"]]):
            best[r["user_id"]] = r
    point = _truncate(rows)
    out = Counter()
    for r in best.values():
        if r["_change_type"] == "delete":
            continue
        if point is not None and (r["timestamp"], r["_commit_timestamp"]) <= point:
            continue
        out[_profile(r)] += 1
    return out


def test_current_state(dataset):
    _, parsed, rows = dataset
    got = Counter(_profile(r) for r in cdc.current_state(parsed).collect())
    assert got == _current(rows)
    got_all = Counter(_profile(r) for r in cdc.current_state(parsed, language_rule=False).collect())
    assert got_all == _current(rows, language_rule=False)


def test_history(dataset):
    d, parsed, rows = dataset
    by_key = defaultdict(list)
    for r in rows:
        if r["_change_type"] in UPSERTS | {"delete"} and r["user_id"] is not None:
            by_key[r["user_id"]].append(r)
    want = Counter()
    for key_rows in by_key.values():
        key_rows.sort(key=_seq)
        for i, r in enumerate(key_rows):
            if r["_change_type"] == "delete":
                continue
            nxt = key_rows[i + 1] if i + 1 < len(key_rows) else None
            end = (nxt["timestamp"], nxt["_commit_timestamp"]) if nxt else None
            want[_profile(r) + ((r["timestamp"], r["_commit_timestamp"]), end)] += 1

    def key(r):
        end = r["__END_AT"]
        return _profile(r) + (tuple(r["__START_AT"]), tuple(end) if end else None)

    assert Counter(key(r) for r in cdc.history(parsed).collect()) == want
    # As many slices as there are shuffle partitions, which cut the changes of users with many.
    spark = parsed.sparkSession
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert Counter(key(r) for r in cdc.history(parsed).collect()) == want
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_late_changes(dataset):
    _, parsed, rows = dataset
    by_key = defaultdict(list)
    for r in rows:
        if r["_change_type"] in UPSERTS | {"delete"} and r["user_id"] is not None:
            by_key[r["user_id"]].append(r)
    want = Counter()
    for key_rows in by_key.values():
        for r in key_rows:
            if r["_change_type"] not in UPSERTS:
                continue
            before = [o["timestamp"] for o in key_rows if o["_commit_version"] < r["_commit_version"]]
            if before and max(before) > r["timestamp"]:
                want[(r["user_id"], r["recordId"], r["_commit_version"], max(before))] += 1
    got = Counter(
        (r["user_id"], r["recordId"], r["_commit_version"], r["newest_before"])
        for r in cdc.late_changes(parsed).collect()
    )
    assert got == want


def test_raw_snapshot_replay(spark, data_root):
    for name in ["sf0.001", "odd"]:
        feed = raw.feed(spark, f"{data_root}/{name}")
        rows = feed.collect()
        top = max(r["_commit_version"] for r in rows)
        for version in [top, (top + min(r["_commit_version"] for r in rows)) // 2]:
            held = Counter()
            for v in sorted({r["_commit_version"] for r in rows if r["_commit_version"] <= version}):
                at_v = [r for r in rows if r["_commit_version"] == v]
                for phase in ["delete", "add", "update_preimage"]:
                    for r in at_v:
                        kind = r["_change_type"]
                        key = tuple(r[c] for c in RAW_COLUMNS)
                        if phase == "add" and kind in UPSERTS:
                            held[key] += 1
                        elif kind == phase and held[key] > 0:
                            held[key] -= 1
            got = Counter(tuple(r[c] for c in RAW_COLUMNS) for r in changes.snapshot(feed, version).collect())
            assert got == +held


def test_snapshot_diff_is_the_difference(spark, odd):
    feed = raw.feed(spark, odd)
    lo, hi = changes.midpoint_version(feed), changes.latest_version(feed)
    diff = changes.snapshot_diff(feed, lo, hi)
    s1 = changes.snapshot(feed, lo)
    s2 = changes.snapshot(feed, hi)
    ins = diff.where(F.col("_change_type") == "insert").drop("_change_type")
    dels = diff.where(F.col("_change_type") == "delete").drop("_change_type")
    assert s1.exceptAll(dels).unionByName(ins).exceptAll(s2).count() == 0
    assert s2.exceptAll(s1.exceptAll(dels).unionByName(ins)).count() == 0
