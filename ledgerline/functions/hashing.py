"""Replay-stable record ids and row fingerprints.

A record id is the lower-case hex SHA-256 of a row's columns as text, joined
by ``||``.  NULLs are skipped together with their separator, binaries count as
their raw bytes, and timestamps print as ``yyyy-MM-dd HH:mm:ss`` plus a
fraction without trailing zeros in the session time zone, which the jobs pin
to UTC.  The id of a message leaves out ``ingestTime``, so a replayed message
keeps its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MESSAGE_COLUMNS

SEPARATOR = "||"


def _as_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def row_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 hex of ``columns`` as text joined by ``||``, NULLs skipped."""
    return F.sha2(F.concat_ws(SEPARATOR, *[_as_text(c) for c in columns]), 256)


def record_id(columns: Sequence[str | Column] = MESSAGE_COLUMNS) -> Column:
    """Record id of a message: the hash of its seven topic columns."""
    return row_hash(columns)
