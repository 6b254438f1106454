"""Token counts and packed token sequences of documents.

The tokenizer is given as the text of its JSON file, so executors need no file.
A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.balance import windows
from ledgerline.llm.bestfit import best_fit_decreasing
from ledgerline.llm.bpe import encoder
from ledgerline.llm.ragged import bounded, offsets_of, strings

#: Tokens of documents that are packed at a time.
PACKED_TOGETHER = 1 << 20


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer's JSON file, which the other functions take."""
    return Path(path).read_text(encoding="utf-8")


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """The number of tokens of a text, without added special tokens; 0 for a null or empty text."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        texts = strings(texts)
        found = [encoder(tokenizer_json).count(texts[part]) for part in bounded(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *found]))

    return count(text)


def _batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids (first column) with the ragged token ids of their texts (second column), each text closed by ``end_id``."""
    for batch in batches:
        texts = strings(batch.column(1))
        for part in bounded(texts):
            ids, offsets = encoder(tokenizer_json).encode(texts[part])
            ids, offsets, doc_ids = np.insert(ids, offsets[1:], end_id).astype("<u4"), offsets + np.arange(len(offsets)), batch.column(0)[part]
            start = 0
            while start < len(doc_ids):
                stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + PACKED_TOGETHER, "right")) - 1)
                yield doc_ids[start:stop], ids[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
                start = stop


def _pieces(lengths: np.ndarray, window: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents cut into whole windows and a rest in pieces of ``piece``: document number, start and length of each."""
    full, rest = lengths // window, lengths % window
    counts = full + -(-rest // piece)
    row = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(row)) - np.repeat(offsets_of(counts)[:-1], counts)
    start = np.where(nth < full[row], nth * window, full[row] * window + (nth - full[row]) * piece)
    return row, start, np.minimum(lengths[row] - start, np.where(nth < full[row], window, piece))


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rows of a ragged array as byte strings."""
    ends = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def pack_balanced(
    docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text", window: int = 2048, piece: int = 512, end_id: int = 1
) -> DataFrame:
    """Documents packed into near-equal sequences of at most ``window`` tokens.

    Each document's tokens, closed by ``end_id``, fill whole sequences first;
    its rest is cut into pieces of at most ``piece`` tokens.  The pieces of
    some thousand documents are spread over the fewest sequences that hold
    them by multiway differencing, in the task that reads the documents.

    Returns a row for each piece: the document's id under its own name,
    ``start`` (its tokens before the piece), ``ids`` (little-endian 32-bit
    token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A null or empty text is a piece of the closing token.  Repeated documents
    are packed each time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 33
        for doc_ids, ids, offsets in _batches(batches, tokenizer_json, end_id):
            row, start, length = _pieces(np.diff(offsets), window, piece)
            full = length == window
            sequence = np.cumsum(full) - 1
            sequence[~full] = full.sum() + windows(length[~full], window)
            order = np.argsort(sequence, kind="stable")
            row, start, length, sequence = row[order], start[order], length[order], sequence[order]
            before = offsets_of(length)
            first = np.flatnonzero(np.diff(sequence, prepend=-1))
            offset = before[:-1] - np.repeat(before[first], np.diff(first, append=len(row)))
            begin = offsets[row] + start
            at = np.repeat(begin - before[:-1], length) + np.arange(before[-1])
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(row)), pa.array(start), _binary(ids[at], before), pa.array(np.diff(offsets)[row]), pa.array(sequences + sequence), pa.array(offset)],
                names=["id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequences += int(sequence.max()) + 1

    kind = docs.schema[id_column].dataType.simpleString()
    packed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        pack, f"id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", id_column)


def pack_best_fit(
    docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text", context: int = 2048, end_id: int = 1, pad_id: int = 0
) -> DataFrame:
    """Documents packed into rows of exactly ``context`` token ids, ready for training.

    Documents longer than a row are split without loss into whole rows and a
    rest.  Rests and short documents go, longest first, to the fullest row
    that still holds them; they are never cut.

    Returns a row for each packed row: ``row_id``, ``input_ids`` (``context``
    little-endian 32-bit ids, padded with ``pad_id``), ``position_ids`` (as
    many little-endian 32-bit positions, which start again at 0 with each
    segment and in the padding), ``cu_seqlens`` (where segments start, and
    where the last one ends), ``doc_ids`` and ``doc_starts`` (each segment's
    document and its first token there).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_before = TaskContext.get().partitionId() << 33
        for doc_ids, ids, offsets in _batches(batches, tokenizer_json, end_id):
            doc, start, length = _pieces(np.diff(offsets), context, context)
            row = best_fit_decreasing(length, context)
            order = np.argsort(row, kind="stable")
            doc, start, length, row = doc[order], start[order], length[order], row[order]
            count = int(row[-1]) + 1
            segments = offsets_of(np.bincount(row, minlength=count))
            before = offsets_of(length)
            used = np.diff(before[segments])
            place = np.arange(before[-1]) - np.repeat(before[:-1], length)  # in the segment
            column = np.arange(before[-1]) - np.repeat(before[segments[:-1]], used)
            matrix = np.full((count, context), pad_id, "<u4")
            positions = np.maximum(np.arange(context, dtype="<u4") - used[:, None], 0).astype("<u4")
            to = (np.repeat(np.arange(count), used), column)
            matrix[to] = ids[np.repeat(offsets[doc] + start, length) + place]
            positions[to] = place
            bounds = np.insert(before[:-1] - np.repeat(before[segments[:-1]], np.diff(segments)), segments[1:], used)
            width = np.arange(count + 1) * context
            lists = pa.array(segments.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows_before + np.arange(count)), _binary(matrix.ravel(), width), _binary(positions.ravel(), width),
                    pa.ListArray.from_arrays(pa.array((segments + np.arange(count + 1)).astype(np.int32)), pa.array(bounds.astype(np.int32))),
                    pa.ListArray.from_arrays(lists, doc_ids.take(pa.array(doc))), pa.ListArray.from_arrays(lists, pa.array(start)),
                ],
                names=["row_id", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"],
            )
            rows_before += count

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        pack, f"row_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<{kind}>, doc_starts array<long>"
    )
