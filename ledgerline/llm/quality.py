"""A text quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ragged import bounded, strings, sums, words

BITS = 18
#: What stands for lower-case letters, capitals and digits in a word's shape.
SHAPES = ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))
MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(texts: pa.Array) -> np.ndarray:
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ragged slots of the n-grams of each text: single words, word pairs and pairs of word shapes.

    Words lose their case; a pair of equal words has one slot whatever the word.
    """
    codes, offsets, distinct = words(texts)
    shapes = distinct
    for pattern, sign in SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    shapes = shapes.dictionary_encode()
    shape = _hashes(shapes.dictionary)[shapes.indices.to_numpy(zero_copy_only=False)][codes] if len(codes) else np.zeros(0, np.uint64)
    word = _hashes(pc.utf8_lower(distinct))[codes] if len(codes) else np.zeros(0, np.uint64)
    before = np.roll(word, 1)
    grams = [word, np.where(before == word, MIX, (before * MIX) ^ word), (np.roll(shape, 1) * MIX) ^ shape ^ np.uint64(1)]
    first = offsets[:-1][np.diff(offsets) > 0]
    grams[1][first], grams[2][first] = word[first] ^ MIX, shape[first] ^ MIX  # nothing stands before the first word
    slots = np.stack([(g * MIX) >> np.uint64(64 - BITS) for g in grams], axis=1)
    return slots.ravel().astype(np.int32), offsets * len(grams)


def follow_the_leader(
    slots: np.ndarray, offsets: np.ndarray, labels: np.ndarray, epochs: int = 3, rate: float = 0.5, beta: float = 0.05, l1: float = 1e-4, l2: float = 1e-3
) -> np.ndarray:
    """Weights (the last is the bias) from follow-the-regularised-leader updates, one text after the other.

    A text's value in a slot is the share of its n-grams that fall there.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / rate + l2))

    rows = []
    for k in range(len(labels)):
        at, counts = np.unique(slots[offsets[k] : offsets[k + 1]], return_counts=True)
        rows.append((np.append(at, 1 << BITS), np.append(counts / max(1, counts.sum()), 1.0).astype(np.float32)))
    for _ in range(epochs):
        for (at, values), label in zip(rows, labels, strict=True):
            now = weights(at)
            gradient = (1 / (1 + np.exp(-now @ values)) - label) * values
            total = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(total) - np.sqrt(n[at])) / rate * now
            n[at] = total
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", most_rows: int = 10_000) -> np.ndarray:
    """Weights learned from the texts of labelled documents.

    At most ``most_rows`` labelled rows are used, chosen by a hash of their id.
    Rows with a null id or label are left out.  Without labelled texts all
    weights are 0, and every score is 0.5.
    """
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = strings(batch.column("text"))
            for part in bounded(column):
                found, offsets = features(column[part])
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found))
                yield pa.RecordBatch.from_arrays([batch.column("id")[part], batch.column("label")[part], lists], names=["id", "label", "slots"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if rows.num_rows:
            lists = rows["slots"].combine_chunks()
            weights = follow_the_leader(lists.flatten().to_numpy(), lists.offsets.to_numpy(), rows["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])

    found = (
        texts.mapInArrow(slots, f"id {chosen.schema['id'].dataType.simpleString()}, label int, slots array<int>")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("id"), "id", "label", F.xxhash64("slots"))
        .mapInArrow(fit, "weights binary")
        .first()
    )
    return np.frombuffer(found.weights, np.float32) if found else np.zeros((1 << BITS) + 1, np.float32)


def score(text: Column | str, weights: np.ndarray) -> Column:
    """The probability (0 to 1) that a text has label 1; a null or empty text has that of the bias alone."""

    @F.arrow_udf("double")
    def dot(texts: pa.Array) -> pa.Array:
        texts, found = strings(texts), [np.zeros(0)]
        for part in bounded(texts):
            slots, offsets = features(texts[part])
            found.append(sums(weights[slots].astype(np.float64), offsets) / np.maximum(1, np.diff(offsets)) + weights[-1])
        return pa.array(1 / (1 + np.exp(-np.concatenate(found))))

    return dot(text)
