"""Text columns as flat byte arrays, and hashed n-gram matrices over them.

The operators of this package that run Python inside Spark tasks receive
Arrow batches.  These helpers view a text column as one byte array with
offsets, so that NumPy works on a whole batch instead of one text at a time,
and cut batches into pieces whose working memory is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


NGRAM_ROWS = 32  # texts counted at once
WORD_SLICE = 1 << 18  # bytes of text fingerprinted at once


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets that cut them apart (NULL is empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int, max_rows: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds at most ``max_rows`` rows and, but for a single longer text, ``max_bytes``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + max_bytes, "right"))
            stop = min(max(stop, start + 1), start + max_rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def ngram_counts(data: np.ndarray, offsets: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Counts of hashed byte ``n``-grams (``n`` up to 8), one row of ``2**bits`` buckets for each text."""
    rows, buckets = len(offsets) - 1, 1 << bits
    if len(data) < n:
        return np.zeros((rows, buckets), np.float32)
    key = np.zeros(len(data) - n + 1, np.uint64)
    for i in range(n):
        key = (key << np.uint64(8)) | data[i : len(data) - n + 1 + i]
    counts = np.empty((rows, buckets), np.float32)
    # Some rows at a time: the working arrays are several times as large as the counts.
    for start in range(0, rows, NGRAM_ROWS):
        ends = np.minimum(offsets[start : start + NGRAM_ROWS + 1], len(key))
        own = key[ends[0] : ends[-1]]
        bucket = ((own * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)
        row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        inside = np.arange(ends[0], ends[-1]) + n <= offsets[start + 1 :][row]
        some = np.bincount(row[inside] * buckets + bucket[inside], minlength=(len(ends) - 1) * buckets)
        counts[start : start + NGRAM_ROWS] = some.reshape(-1, buckets)
    return counts


# Odd multipliers for polynomial fingerprints modulo 2**64, and their inverses.
_BASES = (0x9E3779B97F4A7C15 | 1, 0xC2B2AE3D27D4EB4F | 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Fingerprints:
    """Fingerprints of any substrings of one byte array, after a single pass over it.

    With ``S[i]`` the sum of ``byte[j] * base**j`` for ``j < i``, the value
    ``(S[end] - S[start]) * base**-start`` depends on the substring alone.
    """

    def __init__(self, data: np.ndarray, which: int = 0):
        base = _BASES[which]
        with np.errstate(over="ignore"):
            powers = np.full(len(data) + 1, base, np.uint64)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
            self.inverse = np.full(len(data) + 1, pow(base, -1, 1 << 64), np.uint64)
            self.inverse[0] = 1
            np.multiply.accumulate(self.inverse, out=self.inverse)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def word_fingerprints(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of successive words, with working memory for a slice of the text instead of all of it."""
    out, a = np.empty(len(start), np.uint64), 0
    while a < len(start):
        b = max(int(np.searchsorted(end, start[a] + WORD_SLICE, "right")), a + 1)
        out[a:b] = Fingerprints(data[start[a] : end[b - 1]]).of(start[a:b] - start[a], end[a:b] - start[a])
        a = b
    return out


def with_line_ends(column: pa.Array) -> pa.Array:
    """Every text followed by a line break, so that words of neighbours in a flat array stay apart."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    return pc.binary_join_element_wise(texts, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))


def word_spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes for which the 256-entry table ``in_word`` is true."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], in_word[data], [False]]).astype(np.int8)))
    return edge[::2], edge[1::2]
