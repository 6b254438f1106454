"""Near-duplicate documents: b-bit MinHash, then exact comparison of word shingles.

Documents with equal shingle sets count as one.  Band keys of their minima find
candidates; the low bits of the minima, packed into bit planes, estimate how
similar a candidate is to its bucket's first document; those that don't resemble
it are compared with the rest of the bucket.  What is similar forms a family,
however long the chain.  Sets of a family are compared exactly, in
blocks of bounded size.  Some sets are in every block of their family, so that
most copies of a much-copied text are connected after one pass; only sets that
aren't are compared with the other blocks, so that no link is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.graph import components
from ledgerline.llm.ragged import bounded, gather, offsets_of, strings, words
from ledgerline.sources.tables import stored

MINIMA = 128
#: Documents with 80 % of their shingles in common share none of 32 bands of 4 minima once in 20 million pairs.
BAND_ROWS = 4
#: Low bits kept of each minimum.
LOW_BITS = 4
#: Estimated similarity to the first document of a bucket from which a document belongs to its family.
FAMILY = 0.5
#: Estimated similarity to the first document from which all near-duplicates of a document belong to that family, too.
NEAR = 0.9
#: Sets of a bucket that are compared with each other in one task.
BUCKET_ROWS = 10_000
#: Documents and shingles in a block of a large family.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 1 << 20
#: One in so many sets of a block is in all other blocks of the family, too.
SHARED = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ragged 64-bit hashes of the distinct shingles of each text, ascending.

    A text with fewer than ``width`` words has them all as its one shingle; one without words has none.
    """
    codes, offsets, distinct = words(pc.ascii_lower(texts))
    counts = np.diff(offsets)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    rolled, short = hashes.copy(), {}
    for length in range(1, width):
        for row in np.flatnonzero(counts == length):
            short[row] = rolled[offsets[row] : offsets[row] + 1] ^ np.uint64(length)
        rolled[: len(rolled) - length] = ((rolled[: len(rolled) - length] ^ (rolled[: len(rolled) - length] >> np.uint64(29))) * MIX) ^ hashes[length:]
    sets = [short[row] if row in short else np.unique(rolled[offsets[row] : max(offsets[row], offsets[row + 1] - width + 1)]) for row in range(len(counts))]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), offsets_of(np.array([len(s) for s in sets], np.int64))


def minima(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each non-empty row, the least value under each of ``MINIMA`` hash functions."""
    draws = np.random.default_rng(1).integers(0, 1 << 32, (2, MINIMA), np.uint64).astype(np.uint32)
    short = ((hashes * MIX) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((short ^ x) * (a | np.uint32(1)), offsets[:-1]) for x, a in draws.T], axis=1)


def signatures(docs: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """``id``, ``n`` (size of the shingle set), ``set`` (128-bit hash of it), ``planes`` and ``bands``; the last three are null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column("text"))
            for part in bounded(texts):
                hashes, offsets = shingles(texts[part], width)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                least = minima(hashes, offsets[np.append(full, len(sizes))]) if len(full) else np.zeros((0, MINIMA), np.uint32)
                planes = np.concatenate([np.packbits((least >> np.uint32(bit)) & np.uint32(1), axis=1).view(np.int64) for bit in range(LOW_BITS)], axis=1)
                bands = np.zeros((len(full), MINIMA // BAND_ROWS), np.uint64)
                for row in range(BAND_ROWS):
                    bands = (bands ^ (bands >> np.uint64(31)) ^ least[:, row::BAND_ROWS]) * MIX
                at = np.full(len(sizes), -1)
                at[full] = np.arange(len(full))
                at = pa.array(at, mask=at < 0)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64())).take(at) for x in (planes, bands.view(np.int64))]
                yield pa.RecordBatch.from_arrays([batch.column("id")[part], pa.array(sizes), pa.array(_digests(hashes, offsets), pa.binary()), *lists], names=["id", "n", "set", "planes", "bands"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        sign, f"id {kind}, n long, set binary, planes array<long>, bands array<long>"
    )


def estimated_similarity(planes: Column, other: Column) -> Column:
    """Similarity of two shingle sets from their packed low bits, corrected for bits that agree by chance."""
    differing = F.lit(0)
    for half in range(MINIMA // 64):
        planes_of_half = [planes[k].bitwiseXOR(other[k]) for k in range(half, LOW_BITS * MINIMA // 64, MINIMA // 64)]
        either = planes_of_half[0]
        for plane in planes_of_half[1:]:
            either = either.bitwiseOR(plane)
        differing = differing + F.bit_count(either)
    return _similarity(differing)


def _similarity(differing: Column | np.ndarray) -> Column | np.ndarray:
    """Similarity by the number of minima with differing low bits."""
    return 1 - differing / (MINIMA * (1 - 0.5**LOW_BITS))


def _families(sets: DataFrame, percent: int = 80) -> DataFrame:
    """``node`` and ``component`` for sets that resemble another one."""
    bands = sets.select("set", F.posexplode("bands").alias("band", "key")).select("set", "band", F.xxhash64("band", "key").alias("bucket"))
    # Another order of the sets in each band gives a large group many first sets.
    order = F.struct(F.xxhash64("set", "band"), F.col("set").alias("set"))
    first = bands.groupBy("bucket").agg(F.min(order).getField("set").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    pairs = bands.join(first, "bucket").where("set <> first").groupBy("set", "first").agg(F.collect_list(F.struct("bucket", "rows")).alias("buckets"))
    known = sets.select("set", "n", "planes")
    pairs = pairs.join(known, "set").join(known.select(F.col("set").alias("first"), F.col("planes").alias("others")), "first")
    pairs = stored(pairs.withColumn("similarity", estimated_similarity(F.col("planes"), F.col("others"))).drop("others"), "candidates")
    links = pairs.where(F.col("similarity") >= FAMILY).select(F.col("set").alias("a"), F.col("first").alias("b"))
    return components(links.unionByName(_links_past_first(pairs, percent)))


def _links_past_first(pairs: DataFrame, percent: int) -> DataFrame:
    """Links that connect sets unlike the first one of their bucket to the sets in it that they resemble.

    Sets that are very similar to the first one are left out: what is a near-duplicate of them resembles it, too.
    """
    # A bucket of two sets has nothing but its first one to compare with.
    rest = pairs.where(F.col("similarity") < NEAR).withColumn("bucket", F.explode(F.filter("buckets", lambda x: x.rows > 2)))
    rest = rest.select(F.col("bucket.bucket").alias("bucket"), "set", "n", "planes", (F.col("similarity") < FAMILY).alias("apart"))
    counts = rest.groupBy("bucket").agg(F.count("*").alias("rows"), F.count_if("apart").alias("n_apart")).where("rows > 1 and n_apart > 0")
    rest = rest.join(counts.select("bucket", F.ceil(F.col("rows") / BUCKET_ROWS).alias("blocks")), "bucket")
    block, other = F.pmod(F.xxhash64("set"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rest = rest.withColumn("block", block).withColumn("other", other)
    rest = rest.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set", "n", "planes", "apart")
    return rest.groupBy("bucket", "low", "high").applyInArrow(_connect(percent), "a binary, b binary")


def _connect(percent: int) -> Callable[[pa.Table], pa.Table]:
    def connect(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("set")
        sizes, apart = rows["n"].to_numpy(), rows["apart"].to_numpy()
        planes = rows["planes"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(sizes), LOW_BITS, -1)
        # Sets that resemble the bucket's first one are connected already.
        group, links = np.where(apart, np.arange(1, len(sizes) + 1), 0), []
        for row in np.flatnonzero(apart):
            others = np.flatnonzero((group != group[row]) & (100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(sizes, sizes[row])))
            differing = np.bitwise_count(np.bitwise_or.reduce(planes[others] ^ planes[row], axis=1)).sum(1)
            others = others[_similarity(differing) >= FAMILY]
            groups, first = np.unique(group[others], return_index=True)
            links += [(row, other) for other in others[first]]
            group[np.isin(group, groups)] = group[row]
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({name: rows["set"].take(pa.array(side)) for name, side in zip("ab", links.T, strict=True)})

    return connect


def linked(hashes: np.ndarray, offsets: np.ndarray, block: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all rows which similar pairs connect; with two blocks, pairs across them are compared.

    Rows with the same number in ``group`` are connected already.
    """
    sizes, group = np.diff(offsets), group.copy()
    values, codes = np.unique(hashes, return_inverse=True)
    seen, links = np.zeros(len(values), np.int64), []
    across = len(np.unique(block)) > 1
    for row in range(len(sizes)):
        others = group != group[row]
        others[: 0 if across else row] = False
        others &= 100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(sizes, sizes[row])
        if across:
            others &= block > block[row]
        others = np.flatnonzero(others)
        if not len(others):
            continue
        seen[codes[offsets[row] : offsets[row + 1]]] = 1
        found, starts = gather(codes, offsets, others)
        common = np.add.reduceat(seen[found], starts[:-1])
        seen[codes[offsets[row] : offsets[row + 1]]] = 0
        for other in others[100 * common >= percent * (sizes[row] + sizes[others] - common)]:
            if group[other] != group[row]:
                group[group == group[other]] = group[row]
                links.append((row, int(other)))
    return links


def _digests(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """A 128-bit hash of each set, None for an empty one."""
    return [hashlib.blake2b(hashes[a:b], digest_size=16).digest() if b > a else None for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def _compare(width: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def compare(rows: pa.Table) -> pa.Table:
        hashes, offsets = shingles(strings(rows["text"]), width)
        sets = pa.array(_digests(hashes, offsets), pa.binary())
        # Of rows that repeat an id with another text, only the one with the set asked for counts.
        own = np.flatnonzero(pc.equal(sets, rows["set"].combine_chunks()).fill_null(False).to_numpy(zero_copy_only=False))
        hashes, offsets = gather(hashes, offsets, own)
        group = rows["reached"].combine_chunks().dictionary_encode().indices.to_numpy()
        links = own[np.array(linked(hashes, offsets, rows["block"].to_numpy()[own], group[own], percent), np.int64).reshape(-1, 2)]
        return pa.table({"a": sets.take(pa.array(links[:, 0])), "b": sets.take(pa.array(links[:, 1]))})

    return compare


def _block_count(of: Column) -> Column:
    """How many blocks the sets for which ``of`` holds need."""
    return F.ceil(F.greatest(F.count_if(of) / BLOCK_ROWS, F.sum(F.when(of, F.col("n")).otherwise(0)) / BLOCK_SHINGLES)).cast("int")


def _numbered(blocks: str) -> Column:
    return F.pmod(F.xxhash64("set"), blocks).cast("int")


def _unconnected(members: DataFrame, found: DataFrame) -> DataFrame:
    """Sets of families in several blocks that links ``found`` so far leave apart, with the blocks they have to meet.

    The largest connected part of a family isn't compared with itself again.
    """
    members = members.where("blocks > 1").drop("blocks", "block", "others")
    members = members.join(found.select(F.col("node").alias("set"), F.col("component").alias("to")), "set", "left").withColumn("reached", F.coalesce("to", "set"))
    parts = members.groupBy("component", "reached").agg(F.count("*").alias("rows"))
    largest = parts.groupBy("component").agg(F.max(F.struct("rows", "reached")).getField("reached").alias("largest"), F.count("*").alias("parts"))
    members = members.join(largest.where("parts > 1"), "component").withColumn("rest", F.col("reached") != F.col("largest"))
    counts = members.groupBy("component").agg(_block_count(F.col("rest")).alias("rest_blocks"), _block_count(~F.col("rest")).alias("blocks"))
    members = members.join(counts, "component")
    block = F.when(F.col("rest"), _numbered("rest_blocks")).otherwise(F.col("rest_blocks") + _numbered("blocks"))
    last = F.when(F.col("rest"), F.col("rest_blocks") + F.col("blocks")).otherwise(F.col("rest_blocks")) - 1
    return members.select("id", "set", "component", "reached", block.alias("block"), F.sequence(F.lit(0), last).alias("others"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's component of near-duplicates.

    A document's set holds its distinct shingles of ``width`` words (of ASCII
    letters the case is ignored).  Two documents are linked if they have at
    least ``percent`` % of the shingles of both in common; documents with equal
    sets are.

    Returns the id under its own name, ``n_shingles``, ``component_id`` (the
    smallest id that links reach, the own one included) and ``kept`` (whether
    that is the own id).  A null or empty text has no shingles and no links.
    A row without an id is linked only to equal sets, and is kept only if it
    is linked to no row with an id.  Rows that repeat an id and a text have the
    same result.
    """
    known = stored(signatures(docs, id_column, text_column, width), "signatures")
    classes = stored(known.where("set is not null").groupBy("set").agg(F.min("id").alias("id"), F.max("n").alias("n")), "sets")
    families = stored(_families(known.join(classes.select("set", "id"), ["set", "id"], "left_semi"), percent), "families")
    families = families.withColumnRenamed("node", "set").join(classes, "set")
    blocks = families.groupBy("component").agg(_block_count(F.lit(True)).alias("blocks"))
    members = families.join(blocks, "component").withColumn("block", _numbered("blocks"))
    shared = F.pmod(F.xxhash64("set", F.lit(SHARED)), F.col("blocks") * SHARED) == 0
    members = stored(members.withColumn("others", F.when(shared, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))), "members")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def links_of(members: DataFrame, low: Column, high: Column) -> DataFrame:
        """Links within each group of blocks that meet."""
        pairs = texts.join(members, "id").withColumn("other", F.explode("others"))
        pairs = pairs.select("component", low.alias("low"), high.alias("high"), "text", "set", "reached", "block")
        return stored(pairs.groupBy("component", "low", "high").applyInArrow(_compare(width, percent), "a binary, b binary"), "similar")

    other = F.col("other")
    links = links_of(members.withColumn("reached", F.col("set")).withColumn("block", F.lit(0)), other, other)
    found = stored(components(links), "connected")
    apart = stored(_unconnected(members, found), "apart")
    if not apart.isEmpty():
        found = components(links.unionByName(links_of(apart, F.least("block", other), F.greatest("block", other))))
    classes = classes.join(found, F.col("set") == F.col("node"), "left").select("set", "id", F.coalesce("component", "set").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    found = known.select("id", "n", "set").join(classes.join(smallest, "component").select("set", "component_id"), "set", "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of near-duplicates; rows without an id stay."""
    dropped = near_duplicates(docs, id_column, text_column, width, percent).where("not kept").select(id_column)
    return docs.join(dropped.distinct(), id_column, "left_anti")
