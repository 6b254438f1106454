"""Ingest latency: whole milliseconds from message time to ingest time."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def latency_ms(ingest_time: str | Column = "ingestTime", message_time: str | Column = "timestamp") -> Column:
    """Both times are cut to milliseconds first, then subtracted."""
    it = F.col(ingest_time) if isinstance(ingest_time, str) else ingest_time
    mt = F.col(message_time) if isinstance(message_time, str) else message_time
    return F.unix_millis(it) - F.unix_millis(mt)
