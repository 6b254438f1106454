"""Streamed tables equal the batch jobs for any split into batches, replay and restart."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cdc
from ledgerline.plans import profiles
from ledgerline.schemas import CHANGE_SCHEMA
from ledgerline.sources.tables import read_stream
from ledgerline.streaming import flows
from ledgerline.streaming.cdc_state import CurrentStateStream, HistoryStream
from tests.helpers import change, feed, payload


def _split(spark, data_dir, folder, parts=4):
    """Write the feed as ``parts`` files, newest commits first, so commits arrive out of order."""
    feed = profiles.feed(spark, data_dir)
    bucket = F.pmod(F.col("_commit_version"), F.lit(parts))
    paths = []
    for i in reversed(range(parts)):
        path = f"{folder}/in/part{parts - i:02d}"
        feed.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _stream(spark, folder, part_paths):
    # A flat folder of files, one file per micro-batch.
    import glob
    import shutil
    import os

    flat = f"{folder}/flat"
    os.makedirs(flat, exist_ok=True)
    for i, p in enumerate(part_paths):
        for f in glob.glob(f"{p}/*.parquet"):
            shutil.copy(f, f"{flat}/{i:03d}.parquet")
    return read_stream(spark, flat, CHANGE_SCHEMA, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def expected(spark, odd):
    parsed = profiles.parsed_feed(spark, odd)
    return cdc.current_state(parsed), cdc.history(parsed)


def test_current_state_stream(spark, odd, tmp_dir, expected):
    job = CurrentStateStream(f"{tmp_dir}/cur")
    job.run(_stream(spark, tmp_dir, _split(spark, odd, tmp_dir)))
    got = job.table(spark)
    want = expected[0]
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_current_state_replay_changes_nothing(spark, odd, tmp_dir, expected):
    job = CurrentStateStream(f"{tmp_dir}/cur")
    parts = _split(spark, odd, tmp_dir, parts=2)
    for i, p in enumerate(parts):
        job.merge(spark.read.parquet(p), i)
    before = Counter(repr(r) for r in job.table(spark).collect())
    job.merge(spark.read.parquet(parts[-1]), len(parts) - 1)
    after = job.table(spark)
    assert Counter(repr(r) for r in after.collect()) == before
    assert after.exceptAll(expected[0]).count() == 0 and expected[0].exceptAll(after).count() == 0


def test_history_stream_with_restart(spark, odd, tmp_dir, expected):
    import glob
    import os
    import shutil

    parts = _split(spark, odd, tmp_dir, parts=3)
    flat = f"{tmp_dir}/flat"
    os.makedirs(flat)
    job = HistoryStream(f"{tmp_dir}/hist")
    for i, p in enumerate(parts):
        # A stop after each file, then a restart from the same checkpoint.
        for f in glob.glob(f"{p}/*.parquet"):
            shutil.copy(f, f"{flat}/{i:03d}.parquet")
        job.run(read_stream(spark, flat, CHANGE_SCHEMA, max_files_per_trigger=1), f"{tmp_dir}/hist_checkpoint")
    got = job.table(spark)
    want = expected[1]
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_commit_counts_stream(spark, sf001, tmp_dir):
    parts = _split(spark, sf001, tmp_dir, parts=3)
    flows.count_commits(_stream(spark, tmp_dir, parts), f"{tmp_dir}/counts", f"{tmp_dir}/ck")
    got = spark.read.parquet(f"{tmp_dir}/counts")
    want = profiles.feed(spark, sf001).groupBy(
        F.col("_change_type").alias("change_type"),
        F.col("_commit_version").alias("commit_version"),
        F.col("_commit_timestamp").alias("commit_timestamp"),
    ).agg(F.count(F.lit(1)).alias("rcrd_cnt"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def same(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_rewrites_only_its_keys_bucket(spark, tmp_dir):
    users = [f"u{n}" for n in range(40)]
    first = feed(spark, [change(u, n, 1, value=payload(u)) for n, u in enumerate(users)])
    late = feed(spark, [change("late", 3.5, 2, value=payload("u3", level="Basic"))])
    both = cdc.profile_changes(first.unionByName(late))
    for job, want in (
        (CurrentStateStream(f"{tmp_dir}/current", buckets=8), cdc.current_state(both)),
        (HistoryStream(f"{tmp_dir}/history", buckets=8), cdc.history(both)),
    ):
        assert len(job.merge(first, 0)) == 8
        assert len(job.merge(late, 1)) == 1
        assert job.merge(late, 1) == []
        assert same(job.table(spark), want)


DAY = 86400


def test_recent_changes_leave_older_ranges_of_the_history(spark, tmp_dir):
    old = [change(f"r{n}", n * DAY, 1, value=payload("u", level=f"level {n}")) for n in (0, 1, 40, 41)]
    recent = change("r80", 80 * DAY, 2, value=payload("u", level="new"))
    late = change("r05", 0.5 * DAY, 3, value=payload("u", level="late"))
    gone = change("r41", 41 * DAY, 4, kind="delete", value=payload("u", level="level 41"))
    job, so_far, touched = HistoryStream(f"{tmp_dir}/history", range_days=10), [], []
    for batch, rows in enumerate(([*old], [recent], [late], [gone])):
        so_far += rows
        touched.append([part for _, part in job.merge(feed(spark, rows), batch)])
        assert same(job.table(spark), cdc.history(cdc.profile_changes(feed(spark, so_far))))
    parts = [{p: n for n, p in enumerate(sorted({p for t in touched for p in t}))}[p] for t in touched[1:] for p in t]
    assert len(touched[0]) == 2 and parts == [2, 0, 1]


def test_a_table_continues_with_more_buckets(spark, tmp_dir):
    rows = [change(f"r{n}", n, 1, value=payload(f"u{n}")) for n in range(60)]
    more = [change("again", 70, 2, value=payload("u7", level="Basic")), change("new", 71, 2, value=payload("x"))]
    for kind, of in ((CurrentStateStream, cdc.current_state), (HistoryStream, cdc.history)):
        root = f"{tmp_dir}/{kind.__name__}"
        kind(root, buckets=2).merge(feed(spark, rows), 0)
        job = kind(root, buckets=16)
        assert len(job.merge(feed(spark, more), 1)) <= 2
        assert job.state.record(spark).buckets == 16 and len(job.state.record(spark).cells) > 8
        assert same(job.table(spark), of(cdc.profile_changes(feed(spark, rows + more))))
        job.state.cell_rows = 2  # the table has grown beyond its buckets
        job.merge(feed(spark, [change("last", 80, 3, value=payload("y"))]), 2)
        assert job.state.record(spark).buckets == 64 and job.table(spark).count() == of(cdc.profile_changes(feed(spark, rows + more))).count() + 1


def test_storage_stays_level_over_many_batches(spark, tmp_dir):
    from pathlib import Path

    def files(folder):
        return sum(1 for _ in Path(folder.removeprefix("file:")).rglob("*.parquet"))

    job, sizes = HistoryStream(f"{tmp_dir}/history", buckets=2), []
    others = files(spark.sparkContext.getCheckpointDir())
    for n in range(10):
        job.merge(feed(spark, [change(f"r{n}", n, n + 1, value=payload("u")), change(f"s{n}", n, n + 1, value=payload("v"))]), n)
        sizes.append(files(tmp_dir))
    assert max(sizes[2:]) == min(sizes[2:])
    assert files(spark.sparkContext.getCheckpointDir()) == others


def test_one_large_commit_reaches_the_archive_in_parallel(spark, tmp_dir):
    rows = spark.range(8000).select(F.lit(7).cast("bigint").alias("_commit_version"), F.lit("insert").alias("_change_type"), F.uuid().alias("recordId"), F.uuid().alias("value_str"))
    empty = spark.createDataFrame([], CHANGE_SCHEMA)
    rows = empty.unionByName(rows, allowMissingColumns=True).select(*CHANGE_SCHEMA.names)
    rows.repartition(4).write.parquet(f"{tmp_dir}/in")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "2k")
    try:
        flows.follow_into_archive(read_stream(spark, f"{tmp_dir}/in", CHANGE_SCHEMA), f"{tmp_dir}/archive", f"{tmp_dir}/checkpoint")
    finally:
        spark.conf.set(limit, before)
    assert flows.followed(spark, f"{tmp_dir}/archive").count() == 8000
    written = spark.read.parquet(f"{tmp_dir}/archive/rows").groupBy(F.input_file_name()).count()
    assert written.count() == 4


def test_history_update_works_on_the_users_with_new_changes_only(spark, tmp_dir, monkeypatch):
    sizes, with_ends = [], cdc.with_ends

    def counted(rows, keys=(cdc.KEY,)):
        sizes.append(rows.count())
        return with_ends(rows, keys)

    monkeypatch.setattr(cdc, "with_ends", counted)
    changes = [change(f"r{n}", n, n, value=payload(user)) for n, user in enumerate(["a", "b", "c", "a"], 1)]
    job = HistoryStream(f"{tmp_dir}/history")
    job.merge(feed(spark, changes[:3]), 1)
    job.merge(feed(spark, changes[3:]), 2)
    assert sizes == [3, 2]
    want = cdc.history(cdc.profile_changes(feed(spark, changes)))
    assert Counter(map(str, job.table(spark).collect())) == Counter(map(str, want.collect()))


def test_history_update_leaves_versions_that_ended_before_the_new_changes(spark, tmp_dir, monkeypatch):
    sizes, with_ends = [], cdc.with_ends

    def counted(rows, keys=(cdc.KEY,)):
        sizes.append(rows.count())
        return with_ends(rows, keys)

    monkeypatch.setattr(cdc, "with_ends", counted)
    batches = [
        [change(f"r{t}", t, 1, value=payload("a")) for t in (1, 2, 2, 3, 4, 5)] + [change("b", 9, 1, value=payload("b"))],
        [change("newest", 6, 2, value=payload("a"))],
        [change("late", 3.5, 3, value=payload("a")), change("gone", 7, 3, kind="delete", value=payload("a"))],
        [change("r2", 2, 1, value=payload("a"))],
    ]
    job, so_far = HistoryStream(f"{tmp_dir}/history"), []
    for number, rows in enumerate(batches):
        so_far += rows
        job.merge(feed(spark, rows), number)
        updated = [*sizes]  # the comparison works out all ends
        assert same(job.table(spark), cdc.history(cdc.profile_changes(feed(spark, so_far))))
        sizes[:] = updated
    assert sizes == [7, 2, 6, 10]
