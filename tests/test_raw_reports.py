"""Reports on the raw table and jobs that write it, against plain-Python versions."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.appending import SchemaMismatch, append_by_name
from ledgerline.plans import jobs, profiles, raw
from ledgerline.schemas import CHANGE_SCHEMA, RAW_COLUMNS
from ledgerline.sources.tables import read_stream
from ledgerline.streaming import flows
from tests.helpers import change, feed


def rows_of(df, columns=RAW_COLUMNS):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def raw_rows(spark, odd):
    return raw.raw_snapshot(spark, odd).collect()


def latency(r):
    if r["timestamp"] is None or r["ingestTime"] is None:
        return None
    return int(r["ingestTime"].timestamp() * 1000 // 1) - int(r["timestamp"].timestamp() * 1000 // 1)


def newest(rows):
    """Newest message first, then partition (none first), newest offset (none last), earliest ingest."""

    def key(r):
        partition = -1 if r["partition"] is None else r["partition"]
        return (-r["timestamp"].timestamp(), partition, r["offset"] is None, -(r["offset"] or 0), r["ingestTime"])

    return sorted(rows, key=key)


def test_newest_rows_and_their_latency(spark, odd, raw_rows):
    want = newest(raw_rows)
    order = ["timestamp", "partition", "offset", "ingestTime"]
    assert [[r[c] for c in order] for r in raw.newest_first(spark, odd).collect()] == [[r[c] for c in order] for r in want]
    latest = raw.latest_messages(spark, odd, 50).collect()
    assert [[r[c] for c in order] for r in latest] == [[r[c] for c in order] for r in want[:50]]
    assert all(abs(r["latency_ms"] - latency(r)) <= 1 for r in latest)
    mean = sum(r["latency_ms"] for r in latest) / 50
    assert raw.latency_report(spark, odd, 50).first()[0] == pytest.approx(mean)


def test_positions_equal_the_whole_replay(spark, odd, raw_rows):
    columns = ["recordId", "partition", "offset", "timestamp", "ingestTime"]
    assert rows_of(raw.ingest_latency(spark, odd), columns) == Counter(tuple(r[c] for c in columns) for r in raw_rows)


def test_latency_percentiles(spark, sf001):
    latencies = defaultdict(list)
    for r in raw.ingest_latency(spark, sf001).collect():
        latencies[r["partition"]].append(r["latency_ms"])
        latencies[None].append(r["latency_ms"])
    got = {r["partition"]: r for r in raw.latency_percentiles(spark, sf001).collect()}
    assert {p: r["rows"] for p, r in got.items()} == {p: len(v) for p, v in latencies.items()}
    for p, values in latencies.items():
        for name, share in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            found = got[p][name]
            assert sum(v < found for v in values) <= share * len(values) <= sum(v <= found for v in values)


def test_current_state_reports(spark, odd):
    current = profiles.profiles_current(spark, odd).collect()
    assert profiles.current_profile_count(spark, odd).first()[0] == len(current) > 0
    offsets = [r["source"]["offset"] for r in current if r["source"]["offset"] is not None]
    assert tuple(profiles.current_offset_bounds(spark, odd).first()) == (min(offsets), max(offsets))
    versions = Counter(v["__START_AT"]["_commit_timestamp"] for v in profiles.profiles_history(spark, odd).collect())
    assert {r[0]: r[1] for r in profiles.scd2_versions_per_commit(spark, odd).collect()} == versions


def test_current_state_diff(spark, odd):
    whole = profiles.feed(spark, odd)
    middle = whole.agg(F.percentile_approx("_commit_version", 0.5)).first()[0]
    old = {r["user_id"]: r for r in profiles.current(whole.where(F.col("_commit_version") <= middle)).collect()}
    new = {r["user_id"]: r for r in profiles.current(whole).collect()}
    want = {(u, "insert") for u in new.keys() - old.keys()} | {(u, "delete") for u in old.keys() - new.keys()}
    want |= {(u, "update") for u in new.keys() & old.keys() if new[u] != old[u]}
    got = profiles.current_state_diff(spark, odd, v1=middle).select("user_id", "change").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_quarantine_and_contract_counts(spark, odd):
    rows = profiles.parsed_feed(spark, odd).collect()
    languages = [(r["preferences"] and r["preferences"]["language"], r["_change_type"]) for r in rows]
    want = Counter(x for x in languages if x[0] not in (None, "en"))
    got = profiles.quarantine_summary(spark, odd).collect()
    assert {(r["language"], r["change_type"]): r["rows"] for r in got} == want
    broken = Counter(code for r in raw.validate_contract(spark, odd).collect() for code in r["violations"] or ["valid"])
    assert {r[0]: r[1] for r in raw.contract_violation_counts(spark, odd).collect()} == broken


def test_record_id_mismatches(spark, tmp_dir):
    good = hashlib.sha256(b"v||profiles||0||5||2026-03-01 00:00:01||0").hexdigest()
    rows = [change(good, 1, 1, value="v", offset=5), change("wrong", 1, 2, value="v", offset=5), change("t", 1, 3, kind="truncate")]
    feed(spark, rows).write.parquet(f"{tmp_dir}/bronze_changes.parquet")
    assert [tuple(r)[:2] for r in raw.record_id_mismatches(spark, tmp_dir).collect()] == [("wrong", good)]


def test_append_by_name(spark, odd):
    inserts = profiles.feed(spark, odd).where("_change_type = 'insert'")
    want = rows_of(spark.read.parquet(f"{odd}/archive_records.parquet")) + rows_of(inserts)
    assert rows_of(raw.append_by_name(spark, odd)) == want


def test_appending_columns_that_do_not_fit_adds_nothing(spark, tmp_dir):
    target = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    append_by_name(spark.createDataFrame([("x", 1)], "b string, a int"), f"{tmp_dir}/t", target)
    for rows, kinds in (([(1, "x")], "a long, c string"), ([("1", "x")], "a string, b string"), ([(1,)], "a long"), ([(1, "x", 2)], "a long, b string, c int")):
        with pytest.raises(SchemaMismatch):
            append_by_name(spark.createDataFrame(rows, kinds), f"{tmp_dir}/t", target)
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/t").select("a", "b").collect()] == [(1, "x")]


def test_row_fingerprints_equal_a_plain_hash(spark, odd):
    def plain(value):
        if isinstance(value, (bytes, bytearray)):
            return bytes(value)
        return (str(value).rstrip("0") if isinstance(value, dt.datetime) and value.microsecond else str(value)).encode()

    found = raw.row_fingerprint(spark, odd)
    archived = spark.read.parquet(f"{odd}/archive_records.parquet")
    want = Counter()
    for r in archived.collect():
        hashed = hashlib.sha256(b"||".join(plain(v) for v in r if v is not None))
        want[r.recordId, hashed.hexdigest()] += 1
    assert Counter((r.recordId, r[-1]) for r in found.collect()) == want


def test_raw_ingest_keeps_every_delivery(spark, odd):
    messages = spark.read.parquet(f"{odd}/topic_messages.parquet").where("topic = 'profiles'")
    got = jobs.raw_ingest(spark, odd)
    assert rows_of(got, messages.columns) == rows_of(messages, messages.columns)
    assert got.select("ingestTime").distinct().count() == 1


def test_commit_split_over_batches_stays_out_of_the_archive(spark, tmp_dir):
    lots = [[change("a", 1, 1), change("b", 2, 2)], [change("c", 3, 2, kind="delete"), change("d", 4, 3)]]
    for lot in lots:
        feed(spark, lot).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        flows.follow_into_archive(read_stream(spark, f"{tmp_dir}/in", CHANGE_SCHEMA), f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    assert sorted(r["recordId"] for r in flows.followed(spark, f"{tmp_dir}/out").collect()) == ["a", "d"]


def test_change_log_replays_to_the_topic_without_deleted_offsets(spark, odd):
    log = jobs.change_log_write(spark, odd)
    kinds = Counter(r["_change_type"] for r in log.collect())
    offsets = {r["offset"] for r in spark.read.parquet(f"{odd}/delete_requests.parquet").collect()} - {None}
    messages = spark.read.parquet(f"{odd}/topic_messages.parquet").where("topic = 'profiles'").collect()
    assert kinds["insert"] == len(messages)
    assert kinds["delete"] == sum(r["offset"] in offsets for r in messages)
