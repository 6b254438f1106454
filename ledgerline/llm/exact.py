"""Exact duplicates by content hash, with DataFrame functions alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import stored

WHITE_SPACE = " \n\t\x0b\x0c\r"


def without_space(text: Column) -> Column:
    """A text without spaces and the characters 9 to 13; null as the empty text."""
    return reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _collisions(docs: DataFrame, hashed: DataFrame) -> DataFrame:
    """The hashes in ``hashed`` behind which there are different texts in ``docs``.

    Only texts whose hash occurs more than once are read again; equal ones
    fall together before the shuffle, so many copies of a text cost little.
    """
    repeated = hashed.groupBy("hash").count().where("count > 1")
    ids = hashed.join(repeated, "hash", "left_semi").select(F.col("id").alias("other")).distinct()
    texts = docs.join(ids, F.col("id").eqNullSafe(F.col("other")), "left_semi").select(without_space(F.col("text")).alias("text"))
    return texts.select(F.md5("text").alias("hash"), "text").distinct().groupBy("hash").count().where("count > 1").select("hash")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's group of equal texts.

    Texts are equal if they are once white space is deleted; null counts as
    empty.  The longest original text of a group stays (by code points), and
    of equally long ones that with the smallest id.  Groups are found by a
    128-bit hash; the texts in a group are compared, and where they differ a
    longer hash tells them apart.

    Returns the id under its own name, ``keep_id`` (that of the text that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space).  A row without an id stays only where none of the longest
    has one.  Rows that repeat an id and a text have the same result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    plain = docs.select("id", F.coalesce(F.length("text"), F.lit(0)).alias("n"), without_space(F.col("text")).alias("plain"))
    hashed = stored(plain.select("id", "n", F.md5("plain").alias("hash"), F.sha2("plain", 256).alias("text_sha256")), "hashes")
    collided = _collisions(docs, hashed).withColumn("collided", F.lit(True))
    hashed = hashed.join(collided, "hash", "left").withColumn("group", F.when(F.col("collided"), F.col("text_sha256")).otherwise(F.col("hash")))
    best = F.struct(-F.col("n"), F.col("id").isNull().alias("unnamed"), "id")
    groups = hashed.groupBy("group").agg(F.count("*").alias("group_size"), F.min(best).alias("best"))
    return hashed.join(groups, "group").select(
        F.col("id").alias(id_column),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("id").eqNullSafe(F.col("best.id")) & (F.col("n") == -F.col("best.col1"))).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts.

    Equal rows are reduced to one.  Otherwise rows that repeat an id, or have
    none, stay or go together.
    """
    kept = exact_duplicates(docs, id_column, text_column).where("kept").groupBy(F.col(id_column).alias("_kept")).agg(F.count("*").alias("_rows"))
    docs = docs.join(kept, F.col(id_column).eqNullSafe(F.col("_kept")))
    repeated = docs.where("_rows > 1").dropDuplicates()
    return docs.where("_rows = 1").unionByName(repeated).drop("_kept", "_rows")
