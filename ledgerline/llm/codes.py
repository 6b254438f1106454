"""Product quantisation: vectors as a few short codes, with codebooks from k-means.

In k-means, the parts of vectors live where the owner of their codebook entry
is.  An owner holds one salted share of an entry's parts and adds them up for
the next entry; after that only parts that changed entry are sent on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import matrix
from ledgerline.session import checkpoint_root

#: Parts that one owner holds at most if all vectors are the same, and parts in a partition.
OWNER_PARTS, PARTITION_PARTS = 1 << 16, 1 << 18
#: Vectors that a task cuts into parts at a time.
HELD_BYTES = 32 << 20
#: Rounds after which the parts are written out, so that a lost executor costs no more than these.
CHECKPOINT_ROUNDS = 3
#: Components count as this at most, so that squared distances fit 64 bits.
LARGEST = 1 << 28

Parts = tuple[np.ndarray, np.ndarray]


def whole(vectors: np.ndarray, steps: int) -> np.ndarray:
    """Components in steps of 1/``steps``, rounded down."""
    return np.clip(np.floor(vectors * steps), -LARGEST, LARGEST).astype(np.int32)


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, its nearest entry (of equally near ones the first) and the squared distance to it."""
    best, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    for k, entry in enumerate(codebook):
        distance = ((parts - entry) ** 2).sum(1)
        closer = distance < least
        best[closer], least[closer] = k, distance[closer]
    return best, least


def _home(partition: int) -> int:
    return partition


def _dealt(owners: np.ndarray, parts: np.ndarray, partitions: int) -> Iterator[tuple[int, Parts]]:
    """Parts by the partition in which their owners are."""
    at = owners % partitions
    order = np.argsort(at, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(at[order])) + 1):
        if len(group):
            yield int(at[group[0]]), (owners[group], parts[group])


class _Members:
    """The parts of all vectors, each with its owner: a number made of position, entry and salt."""

    def __init__(self, vectors: DataFrame, codebooks: np.ndarray, steps: int, rows: int):
        self.count = codebooks.shape[1]
        self.salts = -(-rows // OWNER_PARTS)
        self.partitions = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows * len(codebooks) // PARTITION_PARTS))
        salts, count, partitions = self.salts, self.count, self.partitions

        def cut(x: np.ndarray, salt: np.ndarray) -> pa.RecordBatch:
            x = x.reshape(len(x), len(codebooks), -1)
            owners = [(position * count + nearest(x[:, position], book)[0]) * salts + salt for position, book in enumerate(codebooks)]
            dealt = list(_dealt(np.concatenate(owners), np.concatenate(list(x.transpose(1, 0, 2))), partitions))
            columns = {"at": [at for at, _ in dealt], "owners": [own.tobytes() for _, (own, _) in dealt], "parts": [parts.tobytes() for _, (_, parts) in dealt]}
            return pa.RecordBatch.from_pydict(columns, pa.schema([("at", pa.int32()), ("owners", pa.binary()), ("parts", pa.binary())]))

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[Parts] = []
            for batch in batches:
                if batch.num_rows:
                    held.append((whole(matrix(batch.column("vector")), steps), batch.column("salt").to_numpy() % salts))
                if sum(x.nbytes for x, _ in held) >= HELD_BYTES:
                    yield cut(*map(np.concatenate, zip(*held, strict=True)))
                    held = []
            if held:
                yield cut(*map(np.concatenate, zip(*held, strict=True)))

        def read(row: tuple[int, bytes, bytes]) -> tuple[int, Parts]:
            owners = np.frombuffer(row[1], np.int64)
            return row[0], (owners, np.frombuffer(row[2], np.int32).reshape(len(owners), -1))

        salted = vectors.select("vector", F.xxhash64("id", "vector").bitwiseAND(0x7FFFFFFF).alias("salt"))
        dealt = salted.mapInArrow(blocks, "at int, owners binary, parts binary").rdd.map(read)
        self.blocks = dealt.partitionBy(self.partitions, _home)
        self.stored: list[RDD] = []
        self.rounds = 0

    def sums(self) -> list[tuple[tuple[int, int], np.ndarray]]:
        """For each position and entry in use, its owners' sums of their parts, and how many these are."""
        salts, count = self.salts, self.count

        def add(blocks: Iterator[tuple[int, Parts]]) -> Iterator[tuple[int, np.ndarray]]:
            for _, (owners, parts) in blocks:
                entries = owners // salts
                for entry in np.unique(entries):
                    own = parts[entries == entry]
                    yield int(entry), np.append(own.sum(0, dtype=np.int64), len(own))

        found = self.blocks.mapPartitions(add).reduceByKey(np.add).collect()
        self.release(keep=1)
        return [(divmod(entry, count), total) for entry, total in found]

    def move(self, codebooks: np.ndarray) -> None:
        """Give each part to its nearest entry; only parts that change entry leave their partition."""
        salts, count, partitions = self.salts, self.count, self.partitions

        def assign(blocks: Iterator[tuple[int, Parts]]) -> Iterator[tuple[int, Parts, Parts]]:
            blocks = list(blocks)
            if not blocks:
                return
            owners, parts = (np.concatenate(x) for x in zip(*(block for _, block in blocks), strict=True))
            positions, after = owners // (salts * count), owners.copy()
            for position in np.unique(positions):
                own = np.flatnonzero(positions == position)
                after[own] = (position * count + nearest(parts[own], codebooks[position])[0]) * salts + owners[own] % salts
            moved = after != owners
            yield blocks[0][0], (owners[~moved], parts[~moved]), (after[moved], parts[moved])

        assigned = self.blocks.mapPartitions(assign, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        self.stored.append(assigned)
        self.rounds += 1
        if self.rounds % CHECKPOINT_ROUNDS == 0:
            assigned.checkpoint()
        moved = assigned.flatMap(lambda x: _dealt(*x[2], partitions)).partitionBy(self.partitions, _home)
        # Both sides have the same partitioner, so the union joins partitions and moves nothing.
        self.blocks = assigned.map(lambda x: x[:2], preservesPartitioning=True).union(moved)

    def release(self, keep: int = 0) -> None:
        """Free what earlier rounds stored."""
        while len(self.stored) > keep:
            self.stored.pop(0).unpersist()


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, steps: int = 4096) -> np.ndarray:
    """Codebooks (position, entry, component) learned from all ``vectors`` (columns ``id`` and ``vector``).

    Components count in steps of 1/``steps``.  Each position's first entries
    are the parts of the vectors with the smallest ids; with fewer vectors
    there are fewer entries.  In each round an entry becomes the mean of its
    parts, rounded down; one without parts stays.
    """
    checkpoint_root(vectors.sparkSession)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    start = whole(matrix(first["vector"].combine_chunks()), steps)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).astype(np.int64)
    members = _Members(vectors, codebooks, steps, vectors.count())
    for left in range(rounds - 1, -1, -1):
        for place, total in members.sums():
            codebooks[place] = total[:-1] // total[-1]
        if left:
            members.move(codebooks.copy())
    members.release()
    return codebooks


def encoded(vector: Column, codebooks: np.ndarray, steps: int = 4096) -> Column:
    """A vector's ``code`` (one byte for each part) and ``error`` (its squared distance from what the code stands for, in steps)."""

    @F.arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        x = whole(matrix(vectors), steps).reshape(len(vectors), len(codebooks), -1)
        found = [nearest(x[:, position], book) for position, book in enumerate(codebooks)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(error for _, error in found))], names=["code", "error"])

    return encode(vector)
