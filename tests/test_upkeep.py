"""Jobs that continue day after day, and reports before risky steps, against plain computations."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cdc, changes
from ledgerline.plans import jobs, profiles, upkeep
from ledgerline.sources.changelog import ChangeLog
from ledgerline.streaming.profile_tables import ProfileTables
from tests.helpers import BASE, change, feed, payload

REQUESTS = "request_id long, topic string, partition int, offset long, requested_at timestamp"


def requests_of(spark, rows):
    """Delete requests, made up for the test, from (day, offset)."""
    return spark.createDataFrame([(n, None, None, offset, BASE + dt.timedelta(days=day)) for n, (day, offset) in enumerate(rows)], REQUESTS)


def raw_offsets(log):
    return sorted(r.offset for r in changes.snapshot(log.changes()).select("offset").collect())


def test_requests_can_follow_each_other_on_one_log(spark, tmp_dir):
    log = ChangeLog(spark, f"{tmp_dir}/log", base=feed(spark, [change(f"r{n}", n, 1, offset=n) for n in range(6)]))
    first, second = requests_of(spark, [(0, 1), (0, 2)]), requests_of(spark, [(0, 2), (0, 4), (0, None)])
    assert [jobs.delete_by_request(log, asked, scoped=False).count() for asked in (first, first, second, second, first)] == [2, 2, 1, 1, 2]
    assert len(log.commits()) == 2 and raw_offsets(log) == [0, 3, 5]
    # A message that arrives again is deleted again on request.
    log.commit(feed(spark, [change("again", 1, 1, offset=1)]), "insert", "ingest", 0)
    assert jobs.delete_by_request(log, first, scoped=False).count() == 3
    assert len(log.commits()) == 4 and raw_offsets(log) == [0, 3, 5]


def test_days_of_deletes(spark, tmp_dir):
    rows = [change(f"r{n}", n, n + 1, value=payload(f"u{n % 3}"), offset=n) for n in range(6)]
    feed(spark, rows).write.parquet(f"{tmp_dir}/bronze_changes.parquet")
    requests_of(spark, [(1, 4), (1, 99), (0, 0), (2, 4), (3, 5), (3, 2)]).write.parquet(f"{tmp_dir}/delete_requests.parquet")
    day = BASE.date()
    # Offsets 4 and 5 are the newest messages of u1 and u2.
    want = [(day, 1, 1, 0, 3, 3), (day + dt.timedelta(1), 2, 1, 1, 2, 2), (day + dt.timedelta(2), 1, 0, 0, 2, 2), (day + dt.timedelta(3), 2, 2, 1, 1, 1)]
    for _ in range(2):
        assert sorted(map(tuple, upkeep.daily_deletes(spark, tmp_dir, root=f"{tmp_dir}/root").collect())) == want
    assert len(ChangeLog(spark, f"{tmp_dir}/root/profiles_bronze_changes").commits()) == 3


def test_update_log_counts_only_new_changes(spark, tmp_dir):
    first = [change("a", 0, 1, value=payload("u")), change("b", 1, 1, value=payload("v", language="fr")), change("c", 2, 2, value="no object")]
    later = [change("a", 0, 30, kind="delete", value=payload("u")), change("d", 3, 31, value=payload("w"))]
    path = f"{tmp_dir}/bronze_changes.parquet"
    feed(spark, first).write.parquet(path)
    day = (BASE + dt.timedelta(days=1)).date()
    want = [(day, 1, 2, 3, 1, 1, 1, 1, 2, 1, 0)]
    assert [tuple(r) for r in upkeep.update_log(spark, tmp_dir, root=f"{tmp_dir}/root").collect()] == want
    feed(spark, later).write.mode("append").parquet(path)
    want.append((day + dt.timedelta(1), 30, 31, 2, 2, 0, 0, 1, 3, 1, 1))
    for _ in range(2):
        assert sorted(map(tuple, upkeep.update_log(spark, tmp_dir, root=f"{tmp_dir}/root").collect())) == want


def test_an_update_is_dealt_to_all_tasks(spark, tmp_dir, monkeypatch):
    feed(spark, [change(f"r{n}", n, 1, value=payload(f"u{n}")) for n in range(50)]).coalesce(1).write.parquet(f"{tmp_dir}/bronze_changes.parquet")
    parts, merge = [], ProfileTables.merge

    def counted(tables, batch, batch_id):
        parts.append(batch.rdd.getNumPartitions())
        merge(tables, batch, batch_id)

    monkeypatch.setattr(ProfileTables, "merge", counted)
    assert [r.changes for r in upkeep.update_log(spark, tmp_dir, root=f"{tmp_dir}/root").collect()] == [50]
    assert parts == [spark.sparkContext.defaultParallelism]


def test_positions_continue_the_last_replay(spark, odd, tmp_dir):
    whole = profiles.feed(spark, odd)
    half = changes.midpoint_version(whole)
    log = ChangeLog(spark, f"{tmp_dir}/log", base=whole.where(F.col("_commit_version") <= half))
    assert log.positions().count() == changes.snapshot(whole, half).count()
    log = ChangeLog(spark, f"{tmp_dir}/log", base=whole)
    seen, replayed = [], changes.replayed
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(changes, "replayed", lambda later: seen.append(later.agg(F.min("_commit_version")).first()[0]) or replayed(later))
        got, want = log.positions(), changes.positions(whole)
    assert seen[0] > half
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_changelog_is_the_difference_of_tables(spark, tmp_dir):
    """Values after each commit, worked out from the whole feed up to it."""
    rows = [
        change("a", 5, 1, value=payload("u", level="1")), change("b", 3, 2, value=payload("u", level="late")), change("c", 6, 2, value=payload("v")),
        change("a", 5, 4, kind="delete", value=payload("u", level="1")), change("d", 9, 5, value=payload("u", level="2")), change("e", 9, 5, value=payload("fr", language="fr")),
        change("f", 9, 6, value=payload("w")), change("t", 8, 7, kind="truncate"), change("g", 7, 8, value=payload("v")), change("h", 7, 9, value=payload("x")),
        change("t", 20, 10, kind="truncate"), change("i", 30, 11, value=payload("u", level="2")), change("t", 15, 12, kind="truncate"), change("j", 10, 13, value=payload("w")),
    ]
    feed(spark, rows).write.parquet(f"{tmp_dir}/bronze_changes.parquet")
    before, want = {}, set()
    for version in sorted({r[11] for r in rows}):
        part = feed(spark, [r for r in rows if r[11] <= version])
        messages = jobs.profile_messages(cdc.current_state(cdc.profile_changes(part), raw=part)).collect()
        now = {json.loads(bytes(r.value))["user_id"]: bytes(r.value) for r in messages}
        want |= {(user, now.get(user), version) for user in before.keys() | now.keys() if before.get(user) != now.get(user)}
        before = now
    for _ in range(2):
        got = upkeep.profiles_changelog(spark, tmp_dir, root=f"{tmp_dir}/root").collect()
        assert len(got) == len(want) and {(bytes(r.key).decode(), r.value and bytes(r.value), r.commit_version) for r in got} == want


def test_full_refresh_effect(spark, tmp_dir):
    rows = [change("a", 1, 2, value=payload("gone")), change("a", 1, 3, kind="delete", value=payload("gone")), change("b", 2, 4, value=payload("same"))]
    rows += [change("c", 3, 5, value=payload("lost")), change("x", 4, 5, kind="delete", value=payload("x")), change("d", 5, 6, value=payload("old", level="new"))]
    rows += [change("d", 5, 7, kind="update_preimage", value=payload("old", level="new")), change("d", 5, 7, kind="update_postimage", value=payload("old", level="redacted"))]
    feed(spark, rows).write.parquet(f"{tmp_dir}/bronze_changes.parquet")
    archived = [change("o", 0, 1, value=payload("old")), change("y", 0, 1, value=payload("kept")), change("x", 4, 1, value=payload("x"))]
    feed(spark, archived).drop("_change_type", "_commit_version", "_commit_timestamp").write.parquet(f"{tmp_dir}/archive_records.parquet")
    got = {r.user_id: (r.effect, r.before and r.before.subscription_level, r.after and r.after.subscription_level) for r in upkeep.full_refresh_effect(spark, tmp_dir).collect()}
    assert got == {"gone": ("returned", None, "Free"), "lost": ("lost", "Free", None), "x": ("returned", None, "Free"), "old": ("changed", "redacted", "new")}


def test_repaired_profiles_join_the_current_table(spark, tmp_dir):
    rows = [change(f"r{n}", n, n + 1, value=payload(f"u{n}", language=language)) for n, language in enumerate(["EN", " en\t", "en", "english", "", None, "en", "fr"])]
    rows.append(change("last", 20, 20, value=payload("u6", language="En\n")))
    feed(spark, rows).write.parquet(f"{tmp_dir}/bronze_changes.parquet")
    found = [json.loads(bytes(r.value)) for r in upkeep.quarantine_repair(spark, tmp_dir).collect()]
    assert {(r["user_id"], r["preferences"]["language"]) for r in found} == {("u0", "en"), ("u1", "en"), ("u6", "en")} and len(found) == 3
    again = [change(f"s{n}", 30 + n, 30, value=json.dumps(r)) for n, r in enumerate(found)]
    feed(spark, again).write.mode("append").parquet(f"{tmp_dir}/bronze_changes.parquet")
    assert upkeep.quarantine_repair(spark, tmp_dir).collect() == []
