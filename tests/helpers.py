"""Builders of small, made-up change feeds for tests."""

from __future__ import annotations

import datetime as dt
import json

from ledgerline.schemas import CHANGE_SCHEMA

BASE = dt.datetime(2026, 3, 1)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def payload(user: str | None, level: str = "Free", language: str | None = "en", **extra) -> str:
    body = {
        "user_id": user,
        "first_name": f"First{user}",
        "last_name": f"Last{user}",
        "email": f"{user}@example.com".lower() if user else None,
        "registration_date": "2023-01-01",
        "last_login": "2026-03-01T00:00:00.000Z",
        "subscription_level": level,
        "preferences": {"language": language, "notifications": "email"},
    }
    body.update(extra)
    return json.dumps(body, separators=(",", ":"))


def change(
    rid: str,
    t: float,
    commit: int,
    kind: str = "insert",
    value: str | None = None,
    partition: int = 0,
    offset: int | None = None,
):
    """One change-feed row; message time ``t`` seconds and commit ``commit``."""
    text = value
    return (
        rid,
        None,
        text.encode() if text is not None else None,
        "profiles",
        partition,
        offset if offset is not None else int(t * 10),
        at(t),
        0,
        text,
        at(t + 0.5),
        kind,
        commit,
        BASE + dt.timedelta(days=1, hours=commit),
    )


def feed(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)
