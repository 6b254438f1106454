"""Ragged numpy arrays: many short rows kept as one flat array of values and the offsets where each row starts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets (one more than there are rows) of rows with these lengths."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged array, in the given order, as a new ragged array."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    out = offsets_of(lengths)
    at = np.repeat(offsets[rows] - out[:-1], lengths)
    at += np.arange(len(at))
    return values[at], out


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    total = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the number of the row it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def strings(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as one array with 64-bit offsets, null as the empty string."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def coded(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lists of strings as ragged codes: codes, offsets, and the distinct strings that the codes number."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    found = lists.flatten().dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), offsets - offsets[0], found.dictionary


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text as ragged codes; words are what spaces and the characters 9 to 13 separate."""
    codes, offsets, distinct = coded(pc.ascii_split_whitespace(texts))
    empty = pc.index(distinct, pa.scalar("", distinct.type)).as_py()
    if empty >= 0:  # white space at either end of a text
        keep = codes != empty
        offsets = offsets_of(sums(keep.astype(np.int64), offsets))
        codes = codes[keep]
    return codes, offsets, distinct


def bounded(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[slice]:
    """Consecutive slices of texts that take at most ``most_bytes`` together, or hold one text where that is longer."""
    ends = offsets_of(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1)
        yield slice(start, stop)
        start = stop
