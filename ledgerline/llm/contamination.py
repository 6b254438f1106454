"""Passages of test items in documents: a prefix-filtered join of word windows.

An item's windows are runs of words that no document may repeat.  A document
that holds a window holds all of its shingles (word pairs), so it is enough to
look for one of them.  The rarest one in all documents is taken, which gives the
fewest candidates.  A candidate has to leave room for the window at its place
in the document; then all words are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ragged import bounded, coded, gather, offsets_of, row_numbers, strings, words
from ledgerline.sources.tables import stored

#: Pairs of window and item that tasks hold at a time; more are looked for in further passes.
MOST_WINDOWS = 250_000
#: Text split, and candidates compared, at a time.
SLICE_BYTES, CANDIDATES = 2 << 20, 1 << 20


def _plain_bytes() -> np.ndarray:
    """For each byte, what it counts as: letters A-Z as lower case, ASCII characters other than letters and digits as a space."""
    plain = np.arange(256, dtype=np.uint8)
    plain[65:91] += 32
    plain[[b for b in range(128) if not chr(b).isalnum()]] = 32
    return plain


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text as ragged codes: runs of lower-case letters, digits and characters outside ASCII."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(_plain_bytes()[data]))
    return words(plain)


def item_windows(items: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """``window`` (its words, joined by spaces) and ``item`` for each run of ``width`` words, or all words of shorter items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column("text"))
            for part in bounded(texts, SLICE_BYTES):
                codes, offsets, distinct = plain_words(texts[part])
                counts = np.diff(offsets)
                windows = np.where(counts > 0, np.maximum(1, counts - width + 1), 0)
                row = np.repeat(np.arange(len(counts)), windows)
                start = offsets[row] + np.arange(len(row)) - offsets_of(windows)[row]
                runs = offsets_of(np.minimum(width, counts[row]))
                at = np.repeat(start - runs[:-1], np.diff(runs)) + np.arange(runs[-1])
                lists = pa.ListArray.from_arrays(pa.array(runs.astype(np.int32)), distinct.cast(pa.string()).take(pa.array(codes[at])))
                yield pa.RecordBatch.from_arrays([pc.binary_join(lists, " "), batch.column("item")[part].take(pa.array(row))], names=["window", "item"])

    texts = items.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    return texts.mapInArrow(cut, "window string, item string").distinct()


@dataclass
class Windows:
    """Windows as rows of word numbers, with the shingle by which each one is found."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray
    item_names: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> Windows:
        rows = rows.sort_by([("window", "ascending"), ("item", "ascending")])
        windows = rows["window"].combine_chunks().dictionary_encode()
        items = rows["item"].combine_chunks().dictionary_encode()
        codes, offsets, vocabulary = coded(pc.split_pattern(windows.dictionary.cast(pa.large_string()), " "))
        lengths = np.diff(offsets)
        matrix = np.full((len(lengths), lengths.max(initial=1)), -1, np.int64)
        matrix[row_numbers(offsets), np.arange(len(codes)) - offsets[:-1][row_numbers(offsets)]] = codes
        item_offsets = offsets_of(np.bincount(windows.indices.to_numpy(), minlength=len(lengths)))
        return cls(vocabulary, matrix, lengths, items.indices.fill_null(-1).to_numpy(), item_offsets, items.dictionary)

    def shingles(self) -> np.ndarray:
        """The shingle at each place of each window, -1 where none starts; one word alone is the shingle of a window of one."""
        after = np.concatenate([self.words[:, 1:], np.full((len(self.words), 1), -1)], axis=1)
        found = self._pairs(self.words, after)
        found[(after < 0) & (self.lengths[:, None] > 1)] = -1
        return np.where(self.words < 0, -1, found)

    def _pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * (len(self.vocabulary) + 1) + second + 1

    def choose(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        """Find each window by the shingle with the smallest count; ``shingles`` are in ascending order."""
        own = self.shingles()
        rarity = np.where(own < 0, np.iinfo(np.int64).max, counts[np.searchsorted(shingles, np.maximum(own, 0))])
        self.places = rarity.argmin(1)
        chosen = own[np.arange(len(own)), self.places]
        self.by_shingle = np.argsort(chosen, kind="stable")
        self.keys, sizes = np.unique(chosen, return_counts=True)
        self.key_offsets = offsets_of(sizes)

    def numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words of texts as ragged numbers in the vocabulary, -1 for other words."""
        codes, offsets, distinct = plain_words(texts)
        numbers = pc.fill_null(pc.index_in(distinct, self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        return (numbers[codes] if len(codes) else np.zeros(0, np.int64)), offsets

    def found_in(self, numbers: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where texts have one of the ``wanted`` shingles (ascending): the places and the shingles' places in ``wanted``."""
        if not len(wanted):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        after = np.append(numbers[1:], -1)[: len(numbers)]
        after[offsets[1:][np.diff(offsets) > 0] - 1] = -1
        known, places, which = numbers >= 0, [], []
        sides = [(known & (after >= 0), after)] + ([(known, np.full(len(numbers), -1))] if (self.lengths == 1).any() else [])
        for there, second in sides:
            at = np.flatnonzero(there)
            shingles = self._pairs(numbers[at], second[at])
            number = np.minimum(np.searchsorted(wanted, shingles), len(wanted) - 1)
            same = wanted[number] == shingles
            places.append(at[same])
            which.append(number[same])
        return np.concatenate(places), np.concatenate(which)

    def occurrences(self, numbers: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a window in texts: where it starts, and its number."""
        places, which = self.found_in(numbers, offsets, self.keys)
        ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.repeat(offsets[:-1], np.diff(offsets))
        candidates = offsets_of(np.diff(self.key_offsets)[which])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        at = 0
        while at < len(places):
            to = max(at + 1, int(np.searchsorted(candidates, candidates[at] + CANDIDATES, "right")) - 1)
            windows, sizes = gather(self.by_shingle, self.key_offsets, which[at:to])
            place = np.repeat(places[at:to], np.diff(sizes))
            start = place - self.places[windows]
            fits = (start >= starts[place]) & (start + self.lengths[windows] <= ends[place])
            start, windows = start[fits], windows[fits]
            for k in range(self.words.shape[1]):
                longer = self.lengths[windows] > k
                same = ~longer | (numbers[np.where(longer, start + k, 0)] == self.words[windows, k])
                start, windows = start[same], windows[same]
            found.append((start, windows))
            at = to
        start, windows = (np.concatenate(x) for x in zip(*found, strict=True))
        return start, windows


def _shingle_counts(texts: DataFrame, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of the windows, in ascending order, and how often each one occurs in all texts."""
    shingles = np.unique(windows.shingles())
    shingles = shingles[shingles >= 0]
    if not len(shingles):
        return shingles, shingles

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shingles), np.int64)
        for batch in batches:
            column = strings(batch.column("text"))
            for part in bounded(column, SLICE_BYTES):
                total += np.bincount(windows.found_in(*windows.numbered(column[part]), shingles)[1], minlength=len(shingles))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["shingle", "count"])

    found = texts.select("text").mapInArrow(count, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(len(shingles), np.int64)
    counts[found["shingle"].to_numpy()] = found["count"].to_numpy()
    return shingles, counts


def _scan(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column("text"))
            for part in bounded(texts, SLICE_BYTES):
                numbers, offsets = windows.numbered(texts[part])
                start, found = windows.occurrences(numbers, offsets)
                row = np.searchsorted(offsets, start, "right") - 1
                # Runs of hit words; a text's last word has a place between it and the next text's first one.
                steps = np.zeros(len(numbers) + len(offsets), np.int64)
                np.add.at(steps, start + row, 1)
                np.add.at(steps, start + row + windows.lengths[found], -1)
                edges = np.flatnonzero(np.diff((np.cumsum(steps) > 0).astype(np.int8), prepend=0)).reshape(-1, 2)
                run_row = np.searchsorted(offsets + np.arange(len(offsets)), edges[:, 0], "right") - 1
                edges = edges - (offsets[run_row] + run_row)[:, None]
                runs = pa.StructArray.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["start", "end"])
                runs = pa.ListArray.from_arrays(pa.array(offsets_of(np.bincount(run_row, minlength=len(offsets) - 1)).astype(np.int32)), runs)
                items, sizes = gather(windows.items, windows.item_offsets, found)
                pairs = np.unique(np.stack([np.repeat(row, np.diff(sizes)), items], axis=1)[items >= 0], axis=0)
                names = windows.item_names.take(pa.array(pairs[:, 1]))
                names = pa.ListArray.from_arrays(pa.array(offsets_of(np.bincount(pairs[:, 0], minlength=len(offsets) - 1)).astype(np.int32)), names)
                yield pa.RecordBatch.from_arrays([batch.column("id")[part], batch.column("hash")[part], pa.array(np.diff(offsets)), runs, names], names=["id", "hash", "n_words", "runs", "items"])

    return scan


def contaminated_words(
    docs: DataFrame, items: DataFrame, width: int = 10, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text", most_windows: int = MOST_WINDOWS
) -> DataFrame:
    """Where each document repeats ``width`` words of an item in a row, or all words of a shorter one.

    Words are runs of letters, digits and characters outside ASCII, without
    regard to the case of A-Z.

    Returns the id under its own name, ``n_words``, ``runs`` (``start`` and
    ``end``, in words, of each passage in items, longest possible) and
    ``items`` (the ids of the items found, as text and in the order of texts).  Null and
    empty texts have no words.  An item without an id marks words, but isn't
    listed.  Rows that repeat an id, or have none, are looked at one by one.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    windows = stored(item_windows(items, item_id_column, item_text_column, width), "windows")
    parts = max(1, -(-windows.count() // most_windows))
    kinds = f"id {texts.schema['id'].dataType.simpleString()}, hash binary, n_words long, runs array<struct<start:long,end:long>>, items array<string>"
    texts = texts.withColumn("hash", F.unhex(F.md5("text")) if parts > 1 else F.lit(None).cast("binary"))
    found = None
    for part in range(parts):
        some = Windows.of(windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).toArrow())
        some.choose(*_shingle_counts(texts, some))
        scanned = texts.mapInArrow(_scan(some), kinds)
        found = scanned if found is None else found.unionByName(scanned)
    if parts > 1:
        found = _merged(found, parts)
    return found.select(F.col("id").alias(id_column), "n_words", "runs", F.array_sort("items").alias("items"))


def _merged(found: DataFrame, parts: int) -> DataFrame:
    """One row again for each document that was looked at in several passes; equal rows have equal results."""
    rows = found.groupBy("id", "hash").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("runs")))).alias("runs"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        (F.count("*") / parts).cast("int").alias("times"),
    )

    def join(runs: Column, run: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        grown = F.struct(last.start.alias("start"), F.greatest(last.end, run.end).alias("end"))
        return F.when(last.end >= run.start, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(grown))).otherwise(F.concat(runs, F.array(run)))

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return rows.withColumn("runs", F.aggregate("runs", none, join)).withColumn("times", F.explode(F.array_repeat("times", F.col("times"))))
