"""Payload parsing and the payload contract, on made-up messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.payload import with_contract_violations, with_profile_fields

# A made-up, well-formed profile payload.
GOOD = (
    '{"user_id":"u1","first_name":"Ana","last_name":"Lee","email":"ana@example.com",'
    '"registration_date":"2023-02-28","last_login":"2026-03-10T21:16:12.818000350+02:00",'
    '"subscription_level":"Free","preferences":{"language":"en","notifications":"sms"}}'
)

# Made-up payloads covering malformed and mistyped input.
CASES = {
    "good": GOOD,
    "null": None,
    "truncated": '{"user_id":"u2","first_na',
    "array": '[{"user_id":"u3"}]',
    "trailing": '{"user_id":"u4"} {"user_id":"u5"}',
    "duplicate": '{"user_id":"u6","user_id":"u7"}',
    "nested_duplicate": '{"user_id":"u8","preferences":{"language":"en","language":"fr"}}',
    "number": '{"user_id":425104,"subscription_level":true}',
    "object": '{"user_id":{"id":1},"first_name":["a"]}',
    "bad_date": '{"user_id":"u9","registration_date":"2023-02-30","last_login":"yesterday"}',
    "json_null": '{"user_id":null,"preferences":null}',
    "spaced": ' \n{ "user_id" : "u10", "preferences" : "en" } ',
    "case": '{"USER_ID":"u11","preferences":{"Language":"en"}}',
}


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(k, v) for k, v in CASES.items()], "case string, value_str string")
    return {r["case"]: r for r in with_profile_fields(df, "value_str", label="case").collect()}


def test_good_row(parsed):
    r = parsed["good"]
    assert r["user_id"] == "u1" and r["email"] == "ana@example.com"
    assert r["registration_date"] == dt.date(2023, 2, 28)
    assert r["last_login"] == dt.datetime(2026, 3, 10, 19, 16, 12, 818000)
    assert r["preferences"]["language"] == "en" and r["preferences"]["notifications"] == "sms"


@pytest.mark.parametrize("case", ["null", "truncated", "array", "trailing", "duplicate", "nested_duplicate"])
def test_unparseable_rows_are_all_null(parsed, case):
    r = parsed[case]
    assert all(r[f] is None for f in ["user_id", "first_name", "registration_date", "last_login", "preferences"])


def test_lenient_values(parsed):
    assert parsed["number"]["user_id"] == "425104"
    assert parsed["number"]["subscription_level"] == "true"
    assert parsed["object"]["user_id"] is None and parsed["object"]["first_name"] is None
    assert parsed["bad_date"]["registration_date"] is None and parsed["bad_date"]["last_login"] is None
    assert parsed["json_null"]["user_id"] is None and parsed["json_null"]["preferences"] is None
    assert parsed["spaced"]["user_id"] == "u10" and parsed["spaced"]["preferences"] is None
    assert parsed["case"]["user_id"] is None and parsed["case"]["preferences"]["language"] is None


def test_strict_fails_on_unreadable(spark):
    bad = spark.createDataFrame([("a", GOOD), ("b", CASES["object"])], "case string, value_str string")
    with pytest.raises(Exception, match="unreadable profile payload"):
        with_profile_fields(bad, "value_str", strict=True, label="case").collect()


def test_strict_equals_lenient_on_clean_input(spark):
    clean = spark.createDataFrame(
        [("a", GOOD), ("b", None), ("c", '{"user_id":"x","preferences":null}')], "case string, value_str string"
    )
    strict = with_profile_fields(clean, "value_str", strict=True, label="case")
    lenient = with_profile_fields(clean, "value_str", label="case")
    assert strict.exceptAll(lenient).count() == 0 and lenient.count() == 3


def test_contract_codes(spark):
    rows = [
        ("good", GOOD.encode()),
        ("null", None),
        ("utf8", b'{"user_id":"\xff"}'),
        ("missing", b'{"user_id":"u","preferences":{"language":"en"}}'),
        ("types", b'{"user_id":1,"first_name":"a","last_name":"b","email":"a b@x","registration_date":"2023-13-01",'
         b'"last_login":"2026-03-01 00:00:00","subscription_level":"Free","preferences":"en"}'),
    ]
    df = spark.createDataFrame(rows, "case string, value binary")
    got = {r["case"]: r["violations"] for r in with_contract_violations(df, "value").collect()}
    assert got["good"] == []
    assert got["null"] == ["unparseable"] and got["utf8"] == ["unparseable"]
    assert got["missing"] == [
        "missing:first_name",
        "missing:last_name",
        "missing:email",
        "missing:registration_date",
        "missing:last_login",
        "missing:subscription_level",
        "missing:preferences.notifications",
    ]
    assert got["types"] == [
        "type:user_id",
        "type:preferences",
        "format:email",
        "format:registration_date",
        "format:last_login",
    ]


def test_record_id_matches_stored_ids(spark, sf001):
    from ledgerline.functions.hashing import record_id

    feed = spark.read.parquet(f"{sf001}/bronze_changes.parquet").where(F.col("_change_type").isin("insert", "delete"))
    assert feed.where(F.col("recordId") != record_id()).count() == 0


def test_record_id_null_and_empty_key_differ(spark):
    from ledgerline.functions.hashing import record_id
    from ledgerline.schemas import MESSAGE_SCHEMA

    ts = dt.datetime(2026, 3, 1, 0, 0, 0)
    df = spark.createDataFrame([(None, b"v", "t", 0, 1, ts, 0), (bytearray(b""), b"v", "t", 0, 1, ts, 0)], MESSAGE_SCHEMA)
    ids = [r[0] for r in df.select(record_id()).collect()]
    assert ids[0] != ids[1]


def test_unreadable_reasons_match_strict_mode(spark):
    from ledgerline.functions.payload import with_unreadable_reason

    df = spark.createDataFrame([(k, v) for k, v in CASES.items()], "case string, value_str string")
    reasons = {r["case"]: r["reason"] for r in with_unreadable_reason(df, "value_str").collect()}
    assert reasons["good"] is None and reasons["null"] is None and reasons["json_null"] is None
    assert reasons["array"] == "not_an_object"
    assert reasons["duplicate"] == "malformed_or_repeated_key"
    assert reasons["trailing"] == "malformed_or_repeated_key"
    assert reasons["object"] == "type:user_id"
    assert reasons["bad_date"] == "format:registration_date"
    assert reasons["spaced"] == "type:preferences"
    for case, reason in reasons.items():
        one = df.where(df.case == case)
        if reason is None:
            assert with_profile_fields(one, "value_str", strict=True, label="case").count() == 1
        else:
            with pytest.raises(Exception, match="unreadable profile payload"):
                with_profile_fields(one, "value_str", strict=True, label="case").collect()


def test_filters_on_parsed_columns_do_not_repeat_the_parse(spark):
    from ledgerline.functions.payload import with_unreadable_reason

    df = spark.createDataFrame([("r", '{"user_id": "u"}')], "recordId string, value_str string").repartition(1)
    for parsed, column in ((with_profile_fields(df), "user_id"), (with_unreadable_reason(df), "reason")):
        plan = parsed.where(F.col(column).isNotNull())._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert filters and not any("parse" in line.lower() or "variant" in line.lower() for line in filters)
