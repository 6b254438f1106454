"""Delete, archive, ingest and publish jobs on the stored tables."""

import json
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators import archive, cdc, changes, deletes
from ledgerline.plans import jobs, profiles, raw
from ledgerline.schemas import RAW_COLUMNS, RAW_SCHEMA
from ledgerline.sources.changelog import ChangeLog


def test_offset_delete_removes_matches_in_one_commit(spark, odd, tmp_dir):
    feed = raw.feed(spark, odd)
    requests = spark.read.parquet(f"{odd}/delete_requests.parquet")
    log = ChangeLog(spark, f"{tmp_dir}/log", base=feed)
    wanted_offsets = {r["offset"] for r in requests.collect() if r["offset"] is not None}
    before = changes.snapshot(feed)
    preview = [r for r in before.collect() if r["offset"] in wanted_offsets]
    deleted = jobs.delete_by_request(log, requests, scoped=False)
    assert sorted(tuple(r) for r in deleted.collect()) == sorted(tuple(r[c] for c in RAW_COLUMNS) for r in preview)
    assert len(log.commits()) == 1
    after = changes.snapshot(log.changes())
    assert after.where(F.col("offset").isin(list(wanted_offsets))).count() == 0
    # A retry of the same run reuses its commit.
    jobs.delete_by_request(log, requests, scoped=False)
    assert len(log.commits()) == 1


def test_scoped_matches_and_counts(spark, odd):
    snap = changes.snapshot(raw.feed(spark, odd))
    requests = spark.read.parquet(f"{odd}/delete_requests.parquet")
    rows = snap.select("topic", "partition", "offset").collect()
    reqs = requests.collect()

    def hit(q, r):
        return (
            q["offset"] is not None
            and r["offset"] == q["offset"]
            and (q["topic"] is None or r["topic"] == q["topic"])
            and (q["partition"] is None or r["partition"] == q["partition"])
        )

    want = {q["request_id"]: sum(1 for r in rows if hit(q, r)) for q in reqs}
    got = {r["request_id"]: r["matched"] for r in deletes.request_match_counts(snap, requests).collect()}
    assert got == want
    matched = deletes.scoped_matches(snap, requests).count()
    assert matched == sum(1 for r in rows if any(hit(q, r) for q in reqs))


def test_restore_parts_add_up(spark, odd):
    full = raw.raw_restore_without_deleted(spark, odd).unionByName(raw.restored_deleted_rows(spark, odd))
    plain = archive.restore(spark.read.parquet(f"{odd}/archive_records.parquet"))
    assert full.exceptAll(plain).count() == 0 and plain.exceptAll(full).count() == 0
    assert plain.groupBy("recordId").count().where("count > 1").count() == 0


def test_missing_archive_gives_typed_empty(spark, tmp_dir):
    got = raw.read_archive(spark, f"{tmp_dir}/no_such_archive")
    assert got.count() == 0 and got.schema == RAW_SCHEMA


def test_archive_seed_runs_once(spark, sf001, tmp_dir):
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet").where(F.col("topic") == "profiles")
    first = jobs.seed_archive(msgs, f"{tmp_dir}/sink")
    second = jobs.seed_archive(msgs, f"{tmp_dir}/sink")
    assert first.count() == msgs.count() and second.count() == 0


def test_idempotent_ingest_second_run_adds_nothing(spark, sf001, tmp_dir):
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet").where(F.col("topic") == "profiles")
    known = spark.read.parquet(f"{sf001}/archive_records.parquet").select("recordId")
    first = jobs.ingest_new_messages(msgs, known, f"{tmp_dir}/raw")
    assert first.count() == first.select("recordId").distinct().count() > 0
    assert jobs.ingest_new_messages(msgs, known, f"{tmp_dir}/raw").count() == 0


def test_published_messages_are_the_current_profiles(spark, odd):
    """Read back with Python's JSON parser and compared in both directions."""
    want = Counter()
    for r in cdc.current_state(profiles.parsed_feed(spark, odd)).collect():
        login = r.last_login and r.last_login.strftime("%Y-%m-%dT%H:%M:%S.") + f"{r.last_login.microsecond // 1000:03d}Z"
        texts = {c: r[c] for c in ("user_id", "first_name", "last_name", "email", "subscription_level")}
        dated = {"registration_date": r.registration_date and r.registration_date.isoformat(), "last_login": login}
        want[json.dumps(texts | dated | {"preferences": r.preferences.asDict()}, sort_keys=True)] += 1
    found = jobs.topic_publish(spark, odd).collect()
    assert len(want) > 10 and Counter(json.dumps(json.loads(bytes(r.value)), sort_keys=True) for r in found) == want
    assert all(r.key is None and r.topic == "profiles" for r in found)


def test_scoped_delete_removes_what_requests_name(spark, odd):
    requests = [r for r in spark.read.parquet(f"{odd}/delete_requests.parquet").collect() if r.offset is not None]
    want = Counter(
        (r.recordId, r.ingestTime)
        for r in changes.snapshot(raw.feed(spark, odd)).collect()
        if any(q.offset == r.offset and q.topic in (None, r.topic) and q.partition in (None, r.partition) for q in requests)
    )
    assert want and Counter((r.recordId, r.ingestTime) for r in jobs.scoped_delete(spark, odd).collect()) == want


def test_topic_names_flag_collisions(spark, sf001):
    rows = {r["topic"]: r for r in raw.topic_table_names(spark, sf001).collect()}
    assert rows["hello-world"]["raw_table"] == "hello_world_bronze"
    assert rows["a.b"]["collides"] and rows["a-b"]["collides"] and not rows["profiles"]["collides"]
