"""Erasing users on request, on small made-up tables and against the report of stored rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cdc, changes
from ledgerline.plans import erasure, profiles
from ledgerline.schemas import RAW_COLUMNS
from ledgerline.sources import tables as stored_tables
from ledgerline.streaming.profile_tables import ProfileTables, with_user
from tests.helpers import BASE, change, feed, payload

REQUESTS = "request_id long, topic string, partition int, offset long, requested_at timestamp, reason string"


def write_tables(spark, folder, requests):
    """Changes, archive and erasure requests, all made up for the test."""
    rows = [
        change("a", 1, 1, value=payload("u"), offset=1), change("b", 2, 2, value=payload("u", language="fr"), offset=2),
        change("c", 3, 3, value=payload("v"), offset=3), change("d", 4, 4, value=payload("w"), offset=4),
        change("d", 4, 5, kind="delete", value=payload("w"), offset=4), change("e", 5, 6, value="no object", offset=5),
        change("f", 0, 7, kind="truncate"), change("g", 6, 8, value=payload("U"), offset=6),
    ]
    feed(spark, rows).write.parquet(f"{folder}/bronze_changes.parquet")
    archived = [change("x", 0, 0, value=payload("x"), offset=9), change("a", 1, 0, value=payload("u"), offset=1), change("c", 3, 0, value=payload("v"), offset=3)]
    feed(spark, archived).select(*RAW_COLUMNS).write.parquet(f"{folder}/archive_records.parquet")
    asked = [(n, topic, partition, offset, BASE + dt.timedelta(days=1), reason) for n, (topic, partition, offset, reason) in enumerate(requests)]
    spark.createDataFrame(asked, REQUESTS).write.parquet(f"{folder}/delete_requests.parquet")


ASKED = [(None, None, 2, " Erasure\n"), ("profiles", 0, 1, "erasure"), ("other", None, 3, "erasure"), (None, 1, 3, "erasure"), (None, None, 3, "test"), (None, None, 3, None), (None, None, 9, "ERASURE"), (None, None, 4, "erasure"), (None, None, 5, "erasure"), (None, None, None, "erasure")]
#: requests, then rows: raw, archive, current, history, quarantine, deleted, kept
WANT = {"u": (2, 2, 1, 1, 2, 1, 0, 0), "x": (1, 0, 1, 0, 0, 0, 0, 0), "w": (1, 0, 0, 0, 1, 0, 1, 0)}


def users_in_files(spark, root):
    """Everyone whose id stands in any Parquet file under the folder, whether the tables still count it or not."""
    found = set()
    for name in ("bronze_changes*", "archive_records*", "tables/profiles/state/rows", "tables/profiles_scd2/state/rows", "tables/profiles_quarantine*", "tables/deleted_records*"):
        rows = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").option("pathGlobFilter", "*.parquet").parquet(f"{root}/{name}")
        user = F.col("user_id") if "user_id" in rows.columns else F.get_json_object("value_str", "$.user_id")
        found |= {r[0] for r in rows.select(user).distinct().collect()}
    return found - {None}


def test_erased_users_are_in_no_table_and_no_file(spark, tmp_dir):
    write_tables(spark, tmp_dir, ASKED)
    root = f"{tmp_dir}/root"
    got = erasure.erase_users(spark, tmp_dir, root=root).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == WANT and len(got) == 3
    assert users_in_files(spark, root) == {"v", "U"}
    left = {r.recordId for r in spark.read.parquet(f"{root}/bronze_changes").collect()}
    assert left == {"c", "e", "f", "g"}
    assert erasure.erase_users(spark, tmp_dir, root=root).count() == 0
    assert {r.user_id for r in ProfileTables(f"{root}/tables").current.table(spark).collect()} == {"v", "U"}


def test_stopped_erasure_is_finished_by_the_next_run(spark, tmp_dir):
    write_tables(spark, tmp_dir, ASKED)
    root, empty = f"{tmp_dir}/root", stored_tables.typed_empty
    with pytest.MonkeyPatch.context() as patch:
        # Stops after the change feed was replaced, when its new rows beside it are given up.
        patch.setattr(stored_tables, "typed_empty", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_users(spark, tmp_dir, root=root)
    assert stored_tables.typed_empty is empty
    stored_tables.fs.remove(spark, f"{root}/bronze_changes")
    assert {r[0]: tuple(r)[1:] for r in erasure.erase_users(spark, tmp_dir, root=root).collect()} == WANT
    assert users_in_files(spark, root) == {"v", "U"}


def test_other_users_keep_their_rows(spark, data_root, tmp_dir):
    given = f"{data_root}/sf0.01"
    got = erasure.erase_users(spark, given, root=tmp_dir)
    before = profiles.stored_user_data(spark, given).join(got.select("user_id"), "user_id", "left_semi")
    assert got.count() == before.count() > 0 and got.where("kept_records <> 0").count() == 0
    assert got.select(*before.columns).exceptAll(before).count() == 0
    whole, users, tables = profiles.feed(spark, given), got.select("user_id"), ProfileTables(f"{tmp_dir}/tables")
    parsed = cdc.profile_changes(whole)
    for left, had in (
        (tables.current.table(spark), cdc.current_state(parsed, raw=whole)),
        (tables.history.table(spark), cdc.history(parsed)),
        (with_user(changes.snapshot(spark.read.parquet(f"{tmp_dir}/bronze_changes"))), with_user(changes.snapshot(whole))),
    ):
        had = had.join(users, "user_id", "left_anti").select(*left.columns)
        assert left.exceptAll(had).count() == 0 and had.exceptAll(left).count() == 0
