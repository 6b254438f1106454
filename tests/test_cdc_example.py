"""A small hand-made change feed that pins the current-state and history rules."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cdc
from tests.helpers import BASE, change, feed, payload

# (user, message time, commit, change, language, level); made up for the test.
EXAMPLE = [
    ("A", 10, 1, "insert", "en", "Free"),
    ("A", 30, 1, "insert", "en", "Premium"),
    ("A", 20, 2, "insert", "en", "Basic"),  # a late change splits history
    ("B", 10, 1, "insert", "en", "Free"),
    ("B", 20, 1, "insert", "en", "Basic"),
    ("B", 20, 3, "delete", "en", "Basic"),  # deleting the newest removes the key
    ("B", 15, 4, "insert", "en", "Premium"),  # a late change does not revive it
    ("C", 10, 1, "insert", "en", "Free"),
    ("C", 20, 1, "insert", "en", "Basic"),
    ("C", 10, 3, "delete", "en", "Free"),  # deleting an older message leaves a gap
    ("D", 10, 1, "insert", "en", "Free"),
    ("D", 20, 2, "insert", "fr", "Basic"),  # the English row stays current
    ("E", 10, 1, "insert", None, "Free"),  # in neither table of the language rules
    ("F", 10, 1, "insert", "es", "Free"),
    ("F", 10, 3, "delete", "es", "Free"),  # quarantined twice
]


def _rows(extra=()):
    rows = []
    offsets = {}
    for i, (user, t, c, kind, lang, level) in enumerate(list(EXAMPLE) + list(extra)):
        key = (user, t, level)
        if kind == "insert" or key not in offsets:
            offsets[key] = 100 + i
        rid = f"{user}-{t}-{level}"
        rows.append(change(rid, t, c, kind, payload(user, level, lang), offset=offsets[key]))
    return rows


@pytest.fixture()
def parsed(spark):
    return cdc.profile_changes(feed(spark, _rows()))


def _seq(row):
    if row is None:
        return None
    return (int((row["timestamp"] - BASE).total_seconds()), int((row["_commit_timestamp"] - BASE).total_seconds() // 3600 - 24))


def test_current_state(parsed):
    got = {r["user_id"]: r["subscription_level"] for r in cdc.current_state(parsed).collect()}
    assert got == {"A": "Premium", "C": "Basic", "D": "Free"}


def test_history(parsed):
    rows = cdc.history(parsed).collect()
    got = sorted((r["user_id"], r["subscription_level"], _seq(r["__START_AT"]), _seq(r["__END_AT"])) for r in rows)
    assert got == sorted(
        [
            ("A", "Free", (10, 1), (20, 2)),
            ("A", "Basic", (20, 2), (30, 1)),
            ("A", "Premium", (30, 1), None),
            ("B", "Free", (10, 1), (15, 4)),
            ("B", "Premium", (15, 4), (20, 1)),
            ("B", "Basic", (20, 1), (20, 3)),
            ("C", "Free", (10, 1), (10, 3)),
            ("C", "Basic", (20, 1), None),
            ("D", "Free", (10, 1), (20, 2)),
            ("D", "Basic", (20, 2), None),
            ("E", "Free", (10, 1), None),
            ("F", "Free", (10, 1), (10, 3)),
        ]
    )


def test_history_with_small_slices_matches(parsed):
    plain = cdc.history(parsed)
    sliced = cdc.history(parsed)
    assert plain.exceptAll(sliced).count() == 0 and sliced.exceptAll(plain).count() == 0


def test_truncate_removes_what_sorts_before(spark):
    trunc = ("T", 15, 5, "truncate", None, None)
    rows = _rows()
    rows.append(change("trunc", 15, 5, "truncate", None))
    parsed = cdc.profile_changes(feed(spark, rows))
    got = sorted(r["user_id"] for r in cdc.current_state(parsed).collect())
    assert got == ["A", "C"]
    assert trunc[0] == "T"


def test_expect_last_and_all_languages(parsed):
    last = {r["user_id"]: r["subscription_level"] for r in cdc.current_state(parsed, expect_last=True).collect()}
    assert last == {"A": "Premium", "C": "Basic"}
    every = {r["user_id"] for r in cdc.current_state(parsed, language_rule=False).collect()}
    assert every == {"A", "C", "D", "E"}
    opened = {r["user_id"] for r in cdc.open_versions(cdc.history(parsed)).collect()}
    assert opened == every


def test_removed_keys(parsed):
    removed = {r["user_id"] for r in cdc.removed_keys(parsed).collect()}
    assert removed == {"B"}


def test_changes_only_merges_unchanged_runs(spark):
    # Made-up feed: G sends the same profile three times, then changes level, then repeats it.
    rows = [
        change("g1", 10, 1, "insert", payload("G", "Free"), offset=1),
        change("g2", 20, 1, "insert", payload("G", "Free"), offset=2),
        change("g3", 30, 1, "insert", payload("G", "Free"), offset=3),
        change("g4", 40, 1, "insert", payload("G", "Basic"), offset=4),
        change("g5", 50, 1, "insert", payload("G", "Basic"), offset=5),
        change("g5", 50, 2, "delete", payload("G", "Basic"), offset=5),
        change("g6", 60, 2, "insert", payload("G", "Basic"), offset=6),
    ]
    hist = cdc.history(cdc.profile_changes(feed(spark, rows)))
    merged = cdc.changes_only(hist).orderBy(F.col("__START_AT")).collect()
    got = [(r["subscription_level"], _seq(r["__START_AT"]), _seq(r["__END_AT"])) for r in merged]
    assert got == [("Free", (10, 1), (40, 1)), ("Basic", (40, 1), (50, 2)), ("Basic", (60, 2), None)]
    sliced = cdc.changes_only(hist)
    assert sliced.exceptAll(cdc.changes_only(hist)).count() == 0


def test_as_of(parsed):
    hist = cdc.history(parsed)
    got = {r["user_id"]: r["subscription_level"] for r in cdc.as_of(hist, F.lit(BASE).cast("timestamp") + F.expr("INTERVAL 16 SECONDS")).collect()}
    # C and F had their versions closed by deletes at message time 10.
    assert got == {"A": "Free", "B": "Premium", "D": "Free", "E": "Free"}
