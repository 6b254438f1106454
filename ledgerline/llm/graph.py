"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each node in links ``a``, ``b``.

    Each round, every node joins its smallest neighbour, if that is smaller.
    Links between the joined nodes remain; their nodes are at most half as many.
    """
    links = stored(_ordered(links), "links")
    found = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        joined = stored(links.groupBy("a").agg(F.min("b").alias("to")), "joined")
        found = _moved(found, "component", joined)
        links = stored(_ordered(_moved(_moved(links, "a", joined), "b", joined)), "links")
    return found


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _moved(df: DataFrame, column: str, joined: DataFrame) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by those they joined."""
    joined = joined.withColumnRenamed("a", "from")
    return df.join(joined, F.col(column) == F.col("from"), "left").withColumn(column, F.coalesce("to", column)).drop("from", "to")
