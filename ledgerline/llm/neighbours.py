"""Approximate nearest neighbours by cosine with a hierarchical k-means tree."""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BRANCHES = 8
#: Rows of the fitted sample below which a node isn't split further.
LEAF_ROWS = 50
#: Rows and queries that meet in one task.
BLOCK_ROWS = 8192
#: Rows whose neighbours are searched for in all others, and the parts of them, by nearness, that each have to reach the recall.
CALIBRATION_QUERIES, CALIBRATION_PARTS = 256, 4
#: Scores closer than this are equal when neighbours are picked; the smaller id goes first.
SAME_SCORE_DIGITS = 12


@dataclass
class Tree:
    """Inner nodes: the centres of their children, and what these are (a node's number, or the complement of a leaf's)."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def grow(self, rows: np.ndarray, draws: np.random.Generator) -> int:
        """Split rows by k-means until the parts are small; the number of what stands for them."""
        distinct = np.unique(rows, axis=0) if len(rows) > LEAF_ROWS else rows[:1]
        if len(distinct) < 2:
            self.leaves += 1
            return ~(self.leaves - 1)
        centres = distinct[draws.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(10):
            nearest = (rows @ centres.T).argmax(1)
            sums = np.stack([rows[nearest == k].sum(0) for k in range(len(centres))])
            lengths = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
        nearest = (rows @ centres.T).argmax(1)
        used = np.unique(nearest)
        if len(used) < 2:
            self.leaves += 1
            return ~(self.leaves - 1)
        node = len(self.centres)
        self.centres.append(centres[used])
        self.children.append([])
        for k in used:
            self.children[node].append(self.grow(rows[nearest == k], draws))
        return node

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row belongs to."""
        out = np.zeros(len(rows), np.int64)
        todo = [(0, np.arange(len(rows)))] if self.centres else []
        while todo:
            node, at = todo.pop()
            nearest = (rows[at] @ self.centres[node].T).argmax(1)
            for k, child in enumerate(self.children[node]):
                if len(part := at[nearest == k]):
                    if child < 0:
                        out[part] = ~child
                    else:
                        todo.append((child, part))
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first: of all nodes seen so far, the one with the nearest centre is opened next."""
        queue: list[tuple[float, int]] = [(0.0, 0 if self.centres else ~0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
            else:
                for nearness, child in zip(self.centres[node] @ query, self.children[node], strict=True):
                    heapq.heappush(queue, (-float(nearness), child))


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # else squares of very large or small components are lost
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` nearest rows to each query but itself: query numbers, row numbers and cosines.

    Of rows with the same id only the nearest counts.
    """
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    first = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    size = np.diff(first, append=len(ids))
    repeated = [slice(at, at + n) for at, n in zip(first[size > 1], size[size > 1], strict=True)]
    found = []
    for start in range(0, len(queries), 256):
        scores = np.round(queries[start : start + 256] @ rows.T, SAME_SCORE_DIGITS)
        scores[query_ids[start : start + 256, None] == ids] = -np.inf
        for same in repeated:
            nearest = scores[:, same].argmax(1)[:, None]
            score = np.take_along_axis(scores[:, same], nearest, 1)
            scores[:, same] = -np.inf
            np.put_along_axis(scores[:, same], nearest, score, 1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :count] if len(ids) <= 4 * count else _top(scores, count)
        number = np.repeat(np.arange(len(best)), best.shape[1])
        best = best.ravel()
        real = scores[number, best] > -np.inf
        found.append((number[real] + start, best[real]))
    number, best = (np.concatenate(x) for x in zip(*found, strict=True))
    return number, order[best], (queries[number] * rows[best]).sum(1)


def _top(scores: np.ndarray, count: int) -> np.ndarray:
    """The columns with the greatest scores of each row; of equal ones the first."""
    least = -np.partition(-scores, count - 1, axis=1)[:, count - 1 : count]
    # Everything above the least score is in; of those equal to it, the first ones fill up.
    above, equal = scores > least, scores == least
    chosen = above | (equal & (np.cumsum(equal, axis=1) <= count - above.sum(1, keepdims=True)))
    return np.nonzero(chosen)[1].reshape(len(scores), count)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it isn't null or zero, and all components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(rows: DataFrame, most_rows: int = 20_000, seed: int = 3) -> Tree:
    """The tree of ``rows`` (``id``, ``vector``), fitted to at most ``most_rows`` of them, chosen by a hash of the id."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree()
        parts = [_unit(_matrix(batch.column("vector"))) for batch in batches if batch.num_rows]
        if parts:
            tree.grow(np.concatenate(parts), np.random.default_rng(seed))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tree)], pa.binary())], names=["tree"])

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(most_rows).repartition(1).sortWithinPartitions("id")
    found = sample.mapInArrow(grow, "tree binary").first()
    return pickle.loads(found.tree) if found else Tree()


def calibrated_visits(rows: DataFrame, tree: Tree, neighbours: int, recall: float) -> int:
    """How many leaves a search has to visit to find this share of the true neighbours.

    The true neighbours of ``CALIBRATION_QUERIES`` rows among all rows are
    found by brute force; visits widen until enough of them lie in the leaves,
    for the rows whose neighbours are farthest as for those among near copies.
    """
    chosen = rows.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(CALIBRATION_QUERIES).toArrow().combine_chunks()
    if not chosen.num_rows:
        return 1
    ids, queries = chosen["id"].to_numpy(), _unit(_matrix(chosen["vector"].combine_chunks()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, own = _unit(_matrix(batch.column("vector"))), batch.column("id").to_numpy()
                number, row, score = _nearest(queries, ids, vectors, own, neighbours)
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(own[row]), pa.array(score), pa.array(tree.leaf(vectors[row]))], names=["query", "id", "score", "leaf"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(search, "query long, id long, score double, leaf long").withColumn("rank", F.row_number().over(order))
    true = found.where(F.col("rank") <= neighbours).select("query", "leaf", "score").toArrow().to_pandas()
    if true.empty:
        return 1
    places = [{leaf: place for place, leaf in enumerate(tree.visits(query))} for query in queries]
    true["needed"] = [places[query][leaf] + 1 for query, leaf in zip(true["query"], true["leaf"], strict=True)]
    nearness = true.groupby("query")["score"].min().sort_values()
    visits = []
    for part in np.array_split(nearness.index.to_numpy(), min(CALIBRATION_PARTS, len(nearness))):
        needed = np.sort(true["needed"][true["query"].isin(part)].to_numpy())
        visits.append(int(needed[int(np.ceil(recall * len(needed))) - 1]))
    return max(visits)


def _visited(tree: Tree, query: np.ndarray, visits: int, held: dict[int, int], neighbours: int) -> list[int]:
    """The first ``visits`` leaves for a query, and more until they hold ``neighbours`` ids besides its own."""
    leaves, ids = [], 0
    for leaf in tree.visits(query):
        if len(leaves) >= visits and ids > neighbours:
            break
        leaves.append(leaf)
        ids += held.get(leaf, 0)
    return leaves


def nearest_neighbours(
    vectors: DataFrame, queries: Column, neighbours: int = 5, recall: float = 0.97, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The nearest rows by cosine to each row for which ``queries`` holds, itself left out.

    All rows are indexed.  A search visits as many leaves of the tree as are
    needed for ``recall`` on calibration queries, and more while these hold too
    few rows.  Leaves with many rows or
    many searches are compared in blocks.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id under its own
    name and ``score``, in double precision; of equal scores the smaller id
    comes first.  Vectors that aren't usable (see :func:`usable`), and rows
    without an id, take no part.  Rows that repeat an id count as one, as near
    as the nearest of them.  Ids are whole numbers and vectors equally long.
    """
    rows = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked")
    )
    tree = fit(rows.select("id", "vector"))
    visits = calibrated_visits(rows.select("id", "vector"), tree, neighbours, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaf(_unit(_matrix(batch.column("vector")))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(leaves)], names=["id", "vector", "leaf"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(_matrix(batch.column("vector"))) if batch.num_rows else []
            leaves = [_visited(tree, query, visits, held, neighbours) for query in units]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(leaves, pa.list_(pa.int64()))], names=["id", "vector", "leaves"])

    placed = rows.select("id", "vector").mapInArrow(place, "id long, vector array<double>, leaf long")
    # An id in several leaves counts in one of them only, so that no search ends with too few.
    held = dict(placed.groupBy("id").agg(F.min("leaf").alias("leaf")).groupBy("leaf").count().toArrow().to_pandas().itertuples(index=False, name=None))
    asked = rows.where("asked").select("id", "vector").mapInArrow(search, "id long, vector array<double>, leaves array<long>")
    asked = asked.select("id", "vector", F.explode("leaves").alias("leaf"))
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
    blocks = blocks.join(asked.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("query_blocks")), "leaf")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, for every block of the other."""
        side = side.join(blocks, "leaf").withColumn(own, F.pmod(F.xxhash64("id"), f"{own}s"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))).select("leaf", "row_block", "query_block", "id", "vector")

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        asking, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        sides = (_unit(_matrix(x["vector"].combine_chunks())) for x in (queries, rows))
        number, row, score = _nearest(next(sides), asking, next(sides), ids, neighbours)
        return pa.table({"query_id": asking[number], "id": ids[row], "score": score})

    keys = ["leaf", "row_block", "query_block"]
    pairs = dealt(asked, "query_block", "row_block").groupBy(*keys).cogroup(dealt(placed, "row_block", "query_block").groupBy(*keys))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = pairs.applyInArrow(compare, "query_id long, id long, score double").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")
