"""Table names derived from topic names: '-' and '.' become '_'."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _base(topic: str | Column) -> Column:
    c = F.col(topic) if isinstance(topic, str) else topic
    return F.regexp_replace(c, r"[-.]", "_")


def raw_table_name(topic: str | Column = "topic") -> Column:
    return F.concat(_base(topic), F.lit("_bronze"))


def archive_table_name(topic: str | Column = "topic") -> Column:
    return F.concat(_base(topic), F.lit("_sink"))


def raw_table_name_of(topic: str) -> str:
    """The same mapping for a topic name held by the caller."""
    return topic.replace("-", "_").replace(".", "_") + "_bronze"


def archive_table_name_of(topic: str) -> str:
    return topic.replace("-", "_").replace(".", "_") + "_sink"
