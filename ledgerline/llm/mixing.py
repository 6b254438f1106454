"""Mixing sources to target weights by weighted sampling, with DataFrame functions alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import stored

#: Sources up to which the table with a row for each one is sent to all executors.
MOST_BROADCAST = 100_000
#: Ranges of sampling keys whose sizes are summed apart; only the documents of one range per source are sorted.
RANGES = 4096


def word_count(text: Column) -> Column:
    """The number of words, which spaces and the characters 9 to 13 separate; 0 for null."""
    spaced = reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit(" ")), "\n\t\x0b\x0c\r", text)
    return F.coalesce(F.size(F.array_remove(F.split(spaced, " "), "")), F.lit(0)).cast("long")


def plain_quality(text: Column, words: Column) -> Column:
    """1 for texts whose words have 3 to 10 characters in the mean, as prose has, and 0.25 for others."""
    return F.when((F.length(text) / (words + 1)).between(3, 10), 1.0).otherwise(0.25)


def sampling_key(id_column: Column, quality: Column, seed: int) -> Column:
    """An exponential variable with rate ``quality``, drawn from a hash of the id; the smallest are sampled first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(uniform) / quality


def targets(sources: DataFrame, share: float, most_epochs: int) -> DataFrame:
    """``sources`` with ``target``: their part, by ``weight``, of ``share`` times all sizes.

    No target exceeds ``most_epochs`` times the source's ``source_size``; what a
    source can't take goes to the others by weight.  There is one row for each source.
    """
    most = F.col("source_size") * F.lit(float(most_epochs))
    everything = Window.partitionBy()
    # Sources reach their limits in the order of limit by weight.  ``level`` is
    # the target for a weight of 1 if exactly the sources before are at theirs.
    by_limit = Window.orderBy("full_at", "source")
    sources = sources.withColumn("full_at", most / F.col("weight"))
    before = F.coalesce(F.sum(most).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) * share - before) / rest)
    level = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything)
    return sources.withColumn("target", F.least(most, F.coalesce(level * F.col("weight"), most))).drop("full_at", "level")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``weight`` for each source: the given ones, again and again, over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double"))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most_epochs: int = 2,
    seed: int = 7,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    A source's target is filled by whole passes over it, then by a weighted
    sample without replacement: documents in the order of their exponential
    keys, up to the one that brings the sum nearest to the target.

    Adds ``size`` (words), ``source_size``, ``target`` (words of the document's
    source in the mix), ``times`` and ``taken`` (``times`` x ``size``).  Columns
    of these names are replaced.  ``quality`` is the sampling weight, above 0;
    see :func:`plain_quality` for the default.  A null text has no words, null
    is a source like others, and rows that repeat an id are sampled together.
    """
    text, words = F.col(text_column), F.col("size")
    docs = docs.drop("source_size", "target", "times", "taken", "_key", "_range", "_source").withColumn("size", word_count(text))
    docs = docs.withColumn("_key", sampling_key(F.col(id_column), plain_quality(text, words) if quality is None else quality, seed))
    docs = docs.withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * RANGES)).withColumn("_source", F.col(source_column))
    place = F.struct(F.col("_key"), F.col(id_column).alias("id"))
    rows = stored(docs.select(F.col("_source").alias("source"), F.col("_range").alias("range"), place.alias("place"), "size"), "sizes")

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = targets(cyclic_weights(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights), share, most_epochs)
    sources = sources.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    sources = sources.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    # The sample ends in one range of each source; only there is the order of documents needed.
    up_to = Window.partitionBy("source").orderBy("range")
    last = ranges.withColumn("before", F.sum("range_size").over(up_to) - F.col("range_size")).join(sources.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
    last = last.where("before <= rest and rest < before + range_size").select("s", F.col("range").alias("last"), "before", "rest")
    edge = rows.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("last")))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("s").orderBy("place")) - F.col("size") / 2
    ends = edge.withColumn("taken", middle <= F.col("rest")).groupBy("s", "last").agg(F.max(F.when(F.col("taken"), F.col("place"))).alias("end"))
    plan = sources.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").select(F.col("source").alias("_of"), "source_size", "target", "epochs", "last", "end")
    # Where the plan is small, no text leaves its task, however large its source.
    plan = stored(plan, "mix")
    plan = F.broadcast(plan) if plan.count() <= MOST_BROADCAST else plan

    sampled = (F.col("_range") < F.col("last")) | ((F.col("_range") == F.col("last")) & (place <= F.col("end")))
    mixed = docs.join(plan, F.col("_source").eqNullSafe(F.col("_of")))
    mixed = mixed.withColumn("times", F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("long")).withColumn("taken", F.col("times") * F.col("size"))
    return mixed.drop("_key", "_range", "_source", "_of", "epochs", "last", "end")


def mixed(docs: DataFrame, **options: object) -> DataFrame:
    """``docs`` with each document as often as :func:`mix` takes it."""
    often = mix(docs.select("*", F.struct("*").alias("_row")), **options)
    return often.where("times > 0").select("_row", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))).select("_row.*")
