"""Reports on users, logins and payloads against plain-Python versions."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import changes
from ledgerline.plans import profiles, raw
from ledgerline.schemas import HISTORY_COLUMNS


@pytest.fixture(scope="module")
def history(spark, odd):
    return profiles.profiles_history(spark, odd).collect()


def open_at(history, when):
    """Each user's version open at ``when``."""
    rows = [v for v in history if v["__START_AT"]["timestamp"] <= when]
    return [v for v in rows if v["__END_AT"] is None or v["__END_AT"]["timestamp"] > when]


def test_history_as_of_version_ignores_later_commits(spark, odd):
    feed = profiles.feed(spark, odd)
    middle = changes.midpoint_version(feed)
    got = profiles.history_as_of_version(spark, odd, middle)
    want = profiles.history_of(feed.where(F.col("_commit_version") <= middle))
    assert got.columns == HISTORY_COLUMNS and got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert profiles.history_as_of_version(spark, odd, -1).count() == 0
    default = profiles.history_as_of_version(spark, odd).agg(F.max("__START_AT._commit_timestamp")).first()[0]
    assert default < dt.datetime(2026, 3, 20)


def test_subscription_trend(spark, odd, history):
    days = [v["__START_AT"]["timestamp"].date() for v in history]
    want, day = {}, min(days)
    while day <= max(days):
        end = dt.datetime.combine(day, dt.time.max)
        for level, users in Counter(v["subscription_level"] for v in open_at(history, end)).items():
            want[day, level] = users
        day += dt.timedelta(days=1)
    got = profiles.subscription_trend(spark, odd).collect()
    assert len(got) == len(want) and {(r["day"], r["subscription_level"]): r["users"] for r in got} == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_logins_with_profile(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    versions = defaultdict(list)
    for v in profiles.profiles_history(spark, data).collect():
        versions[v["user_id"]].append(v)
    got = profiles.logins_with_profile(spark, data).collect()
    messages = spark.read.parquet(f"{data}/topic_messages.parquet").where("topic = 'app.logins'").collect()
    assert Counter((r["partition"], r["offset"]) for r in got) == Counter({(r["partition"], r["offset"]) for r in messages})
    for r in got:
        found = open_at(versions[r["user_id"]], r["login_at"]) if r["user_id"] is not None and r["login_at"] else []
        want = [(v["email"], v["subscription_level"], v["preferences"], v["__START_AT"]["timestamp"]) for v in found]
        assert [(r["email"], r["subscription_level"], r["preferences"], r["valid_from"])] == (want or [(None,) * 4])
    assert any(r["valid_from"] for r in got)
    assert folder != "odd" or any(r["user_id"] is None for r in got)


def test_stored_user_data_adds_up(spark, odd):
    got = profiles.stored_user_data(spark, odd)
    assert got.count() == got.select("user_id").distinct().count()
    sums = got.agg(*[F.sum(c).alias(c) for c in got.columns[1:]]).first()
    assert sums["current_rows"] == profiles.profiles_current(spark, odd).count()
    assert sums["history_rows"] == profiles.profiles_history(spark, odd).count()
    parsed = profiles.parsed_feed(spark, odd).collect()
    deleted = Counter(r["user_id"] for r in parsed if r["_change_type"] == "delete" and r["user_id"] is not None)
    assert {r["user_id"]: r["deleted_rows"] for r in got.where("deleted_rows > 0").collect()} == deleted


def plain_fields(value, path=""):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    for name, inner in value.items():
        yield path + name, kinds[type(inner)]
        if isinstance(inner, dict):
            yield from plain_fields(inner, f"{path}{name}.")


def unique_object(pairs):
    if len({k for k, _ in pairs}) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def test_payload_fields(spark, odd):
    seen = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/topic_messages.parquet").collect():
        try:
            value = json.loads(bytes(r["value"] or b"").decode("utf-8"), object_pairs_hook=unique_object)
        except ValueError:
            continue
        if isinstance(value, dict):
            for path, kind in plain_fields(value):
                seen[r["topic"], path, kind].add((r["partition"], r["offset"], r["timestamp"]))
    want = {k: (len({m[:2] for m in v}), min(m[2] for m in v), max(m[2] for m in v)) for k, v in seen.items()}
    got = raw.payload_fields(spark, odd).collect()
    assert len(got) == len(want) and {tuple(r[:3]): tuple(r[3:]) for r in got} == want
    assert ("profiles", "preferences.language", "string") in want
