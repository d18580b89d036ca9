"""Splitting Arrow text columns into words, a whole batch at a time.

A word is a run of characters other than the six ASCII white-space characters
(space and ``\\t \\n \\v \\f \\r``), kept exactly as written. All helpers treat a
NULL text as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20240611)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Texts are handled in slices of about this many bytes, so that the work arrays stay small.
SLICE_BYTES = 2_000_000


def plain_strings(column: pa.Array) -> pa.StringArray:
    """The column as a string array without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.string())
    return pc.fill_null(column, "") if column.null_count else column


def buffer_of(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings, end to end, and where each string starts (one more entry than strings)."""
    _, offsets, data = strings.buffers()
    if offsets is None or len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    at = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def strings_from(data: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
    """Strings of the given byte lengths, cut one after the other from ``data``."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about ``size`` bytes of text each."""
    if batch.num_rows == 0:
        return
    _, at = buffer_of(plain_strings(batch.column(text)))
    block = at[:-1] // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    values: pa.StringArray
    counts: np.ndarray  # words of each text

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def firsts(self) -> np.ndarray:
        """The number of words before each text, with the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def split_words(column: pa.Array) -> Words:
    data, at = buffer_of(plain_strings(column))
    inside = ~SPACE[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    bounds = at[(at > 0) & (at < len(data))]
    start[bounds] = inside[bounds]
    end[bounds - 1] = inside[bounds - 1]
    starts = np.flatnonzero(start)
    lengths = np.flatnonzero(end) + 1 - starts
    return Words(strings_from(data[inside], lengths), np.diff(np.searchsorted(starts, at)))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    data, at = buffer_of(strings)
    lengths = np.diff(at)
    out = np.zeros(len(strings), np.uint64)
    if len(data) == 0:
        return out
    place = np.arange(len(data)) - np.repeat(at[:-1], lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    filled = lengths > 0
    out[filled] = np.add.reduceat(_BYTE_CODES[data] * powers[place], at[:-1][filled])
    return mix(out)


def hash_words(words: Words) -> np.ndarray:
    """The 64-bit hash of each word; equal words are hashed once."""
    coded = words.values.dictionary_encode()
    return hash_strings(coded.dictionary)[coded.indices.to_numpy()] if len(words.values) else np.zeros(0, np.uint64)


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive hashes (runs may cross texts)."""
    count = max(len(hashes) - width + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = out * _STEP + hashes[k : k + count]
    return mix(out)


def whole_runs(words: Words, width: int) -> np.ndarray:
    """Which runs of ``width`` consecutive words lie in one text."""
    total = int(words.counts.sum())
    rows = words.rows
    return rows[: max(total - width + 1, 0)] == rows[width - 1 :] if total >= width else np.zeros(0, bool)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in ascending order (by sorting, which is far quicker here than ``np.unique``)."""
    keys = np.sort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new]
