"""Jobs that continue in the folder of an earlier run, and jobs whose inputs are partly missing."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.payload import with_profile_fields
from ledgerline.plans import jobs, profiles
from ledgerline.schemas import MESSAGE_SCHEMA
from tests.helpers import at, change, feed, payload

AT = dt.datetime(2026, 3, 1)


def add_messages(spark, folder, offsets, topics=("profiles", "app.logins")):
    """Append messages, made up for the test, to the recorded topics."""
    rows = [(None, f"{topic} {n}".encode(), topic, 0, n, AT, 0) for topic in topics for n in offsets]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")


def add_catalog(spark, folder, *topics):
    rows = [(t, start) for t, start in topics]
    spark.createDataFrame(rows, "topic string, starting_offsets string").write.parquet(f"{folder}/topic_catalog.parquet")


def test_second_ingest_reads_what_arrived_since(spark, tmp_dir):
    add_catalog(spark, tmp_dir, ("profiles", "earliest"), ("app.logins", None))
    add_messages(spark, tmp_dir, range(3))
    root = f"{tmp_dir}/root"
    first = jobs.topics_ingest(spark, tmp_dir, root=root).groupBy("raw_table").count().collect()
    assert {r["raw_table"]: r["count"] for r in first} == {"profiles_bronze": 3}
    add_messages(spark, tmp_dir, range(3, 8))
    second = jobs.topics_ingest(spark, tmp_dir, root=root)
    found = sorted((r.raw_table, r.offset) for r in second.select("raw_table", "offset").collect())
    assert found == sorted([("profiles_bronze", n) for n in range(8)] + [("app_logins_bronze", n) for n in range(3, 8)])


def test_no_topic_accepted(spark, tmp_dir):
    add_catalog(spark, tmp_dir, ("a.b", None), ("a-b", None))
    add_messages(spark, tmp_dir, range(2), ["a.b"])
    assert jobs.topics_ingest(spark, tmp_dir).collect() == []


def test_restore_needs_only_the_archive(spark, sf001, tmp_dir):
    for name in ("archive_records", "topic_messages"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{tmp_dir}/{name}.parquet")
    archive = spark.read.parquet(f"{tmp_dir}/archive_records.parquet")
    restored = jobs.raw_restore_job(spark, tmp_dir)
    assert restored.count() == archive.select("recordId").distinct().count() > 0


def test_as_of_default_is_midnight_utc():
    assert profiles.AS_OF_DEFAULT == dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(
    "text, user",
    [
        ('{"user_id":"u"}] [{"x":1}', None),
        ('{"user_id":"u"}, {"x":1}', None),
        ('{"user_id":"u","x":[{"y":1}]}', "u"),
        ('{"user_id":123456789012345678901234567890123456789012}', "123456789012345678901234567890123456789012"),
        ('{"user_id":true}', "true"),
        ('{"user_id":12.50}', "12.50"),
        ('{"user_id": 1e3,"x":{"user_id":7}}', "1e3"),
    ],
)
def test_payload_is_one_object_with_whole_numbers(spark, text, user):
    row = with_profile_fields(spark.createDataFrame([(text,)], "value_str string")).first()
    assert row.user_id == user


def test_text_after_a_date_is_no_date(spark):
    text = '{"last_login":"2026-03-01T00:00:00Z\\n","registration_date":"2026-03-01\\n"}'
    row = with_profile_fields(spark.createDataFrame([(text,)], "value_str string")).select("last_login", "registration_date").first()
    assert tuple(row) == (None, None)


def test_reports_are_stored(spark, sf001):
    draws = profiles.random_offset_deletes(spark, sf001)
    assert draws.count() == 10 and draws.inputFiles()
    assert profiles.expectation_metrics(spark, sf001).inputFiles()
    low, high = profiles.current_offset_bounds(spark, sf001).first()
    assert draws.where(F.col("random_offsets").between(low, high)).count() == 10


def profile_messages(spark, folder, numbers):
    """Append profile messages, made up for the test, of five users to the recorded topics."""
    rows = [(None, payload(f"u{n % 5}", level=f"level {n}").encode(), "profiles", 0, n, at(n), 0) for n in numbers]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")


def test_updates_continue_from_the_last_one(spark, tmp_dir):
    add_catalog(spark, tmp_dir, ("profiles", None), ("app.logins", None))
    feed(spark, [change("a", 0, 1, value=payload("u0")), change("b", 0, 1, value=payload("u9"))]).write.parquet(f"{tmp_dir}/bronze_changes.parquet")
    profile_messages(spark, tmp_dir, range(3))
    root = f"{tmp_dir}/root"
    first = {r["table"]: r["rows"] for r in jobs.daily_update(spark, tmp_dir, root=root).collect()}
    assert (first["profiles_bronze"], first["profiles"], first["profiles_scd2"]) == (2, 2, 2)
    profile_messages(spark, tmp_dir, range(3, 11))
    for _ in range(2):
        later = {r["table"]: r["rows"] for r in jobs.daily_update(spark, tmp_dir, root=root).collect()}
        assert (later["profiles_bronze"], later["profiles"], later["profiles_scd2"], later["profiles_sink"]) == (10, 6, 10, 10)


def test_refreshed_tables_gain_new_messages(spark, sf001, tmp_dir):
    archived = spark.read.parquet(f"{sf001}/archive_records.parquet")
    profile_messages(spark, tmp_dir, range(4))
    recorded = f"{tmp_dir}/topic_messages.parquet"
    jobs.update_restored(spark, archived, recorded, f"{tmp_dir}/two", "earliest")
    profile_messages(spark, tmp_dir, range(4, 9))
    two = jobs.update_restored(spark, archived, recorded, f"{tmp_dir}/two", "earliest")
    one = jobs.update_restored(spark, archived, recorded, f"{tmp_dir}/one", "earliest")
    # The time of ingest is the only difference.
    found = [sorted(tuple(r) for r in t["profiles"].select("user_id", "subscription_level", "source.offset").collect()) for t in (one, two)]
    assert found[0] == found[1]
    assert two["profiles"].where("user_id in ('u0', 'u1', 'u2', 'u3', 'u4')").count() == 5
    assert two["profiles_sink"].count() == 9
    assert two["profiles_bronze"].count() == archived.select("recordId").distinct().count() + 9


def test_deletes_reach_the_downstream_tables(spark, tmp_dir):
    rows = [change(f"r{n}", n, n + 1, value=payload(f"u{n % 3}"), offset=n) for n in range(6)]
    feed(spark, rows).write.parquet(f"{tmp_dir}/bronze_changes.parquet")
    # Offsets 0 and 4: an old message of u0 and the newest one of u1.
    requests = [(1, None, None, 0), (2, "profiles", 0, 4), (3, None, None, None)]
    spark.createDataFrame(requests, "request_id long, topic string, partition int, offset long").write.parquet(f"{tmp_dir}/delete_requests.parquet")
    got = {tuple(r) for r in jobs.delete_propagation(spark, tmp_dir).collect()}
    assert got == {("u0", 1, True, True, True, True), ("u1", 1, True, False, True, False)}
