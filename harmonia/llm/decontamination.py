"""Benchmark decontamination with suffix arrays of the training text.

Each task builds a suffix array over the words of its shard of documents and
looks up every suffix of every benchmark item in it by binary search.  The
matches tell which words of a document repeat an item verbatim, and where;
documents with a match can then be removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm.tables import corpus_table, packed, stored, unpacked
from harmonia.llm.texts import Fingerprints, flat, pieces, with_line_ends

SHARD = {"max_bytes": 3_000_000, "max_rows": 20_000}
DEPTH = 3  # suffixes are ordered by their first 24 bytes; fingerprints settle the rest
MATCHES = "array<struct<item:string,first_word:int,n_words:int>>"

# ASCII letters (lower-cased) and digits and everything beyond ASCII make words; the rest separates them.
_FOLDED = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else 32 for c in range(256)], np.uint8)


@dataclass
class Words:
    """Texts as words with one space after each: the bytes, where words start, and the text each belongs to."""

    data: np.ndarray
    start: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, offsets = flat(with_line_ends(column))
        data = _FOLDED[data]
        space = data == 32
        keep = ~space | ~np.concatenate([[True], space[:-1]])
        ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
        data = data[keep]
        after = np.flatnonzero(data == 32) + 1
        start = np.concatenate([[0], after[:-1]]).astype(np.int64) if len(after) else np.zeros(0, np.int64)
        return cls(data, start, np.searchsorted(ends, start, "right") - 1)

    def keys(self, start: np.ndarray, length: np.ndarray | None = None, fill: int = 0) -> list[np.ndarray]:
        """The first bytes at each start as ``DEPTH`` big-endian numbers; bytes past ``length`` read as ``fill``."""
        padded = np.concatenate([self.data, np.zeros(8 * DEPTH, np.uint8)])
        window = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))
        out = []
        for i in range(DEPTH):
            key = window[start + 8 * i].astype(np.uint64)
            if length is not None:
                unused = np.clip(8 * (i + 1) - length, 0, 8).astype(np.uint64)
                mask = np.where(unused == 8, ~np.uint64(0), (np.uint64(1) << (np.minimum(unused, np.uint64(7)) * np.uint64(8))) - np.uint64(1))
                key = (key & ~mask) | (mask if fill else np.uint64(0))
            out.append(key)
        return out


def _search(array: list[np.ndarray], wanted: list[np.ndarray], after_equal: bool) -> np.ndarray:
    """For each wanted key, how many keys of the sorted array are less (or, ``after_equal``, not greater): one binary search for all."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(array[0]))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(array[0]) - 1)
        less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for keys, key in zip(array, wanted, strict=True):
            less |= equal & (keys[middle] < key)
            equal &= keys[middle] == key
        right = (less | equal if after_equal else less) & (low < high)
        low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
    return low


@dataclass
class TestSuffixes:
    """The suffixes of a block of benchmark items that have a whole window, ready for lookup; windows that an item repeats are kept once."""

    item: list[str | None]
    of: np.ndarray
    n_words: np.ndarray
    length: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    fingerprint: np.ndarray


def test_suffixes(ids: list[str | None], texts: pa.Array, window: int) -> TestSuffixes:
    """A window is ``window`` consecutive words; an item with fewer is one window."""
    words = Words.of(texts)
    count = np.bincount(words.text, minlength=len(ids))
    first = np.concatenate([[0], np.cumsum(count)])[words.text]
    size = np.minimum(count[words.text], window)
    whole = np.arange(len(words.start)) - first + size <= count[words.text]
    end = np.concatenate([words.start[1:], [len(words.data)]]) if len(words.start) else words.start
    at = np.flatnonzero(whole)
    start, stop = words.start[at], end[at + size[at] - 1]
    fingerprint = Fingerprints(words.data).of(start, stop)
    by = np.lexsort((fingerprint, words.text[at]))
    own, mark = words.text[at][by], fingerprint[by]
    once = np.sort(by[np.concatenate([[True], (own[1:] != own[:-1]) | (mark[1:] != mark[:-1])])[: len(by)]])
    at, start, length = at[once], start[once], (stop - start)[once]
    return TestSuffixes(ids, words.text[at], size[at], length, words.keys(start, length, 0), words.keys(start, length, 1), fingerprint[once])


def shard_matches(words: Words, tests: TestSuffixes) -> tuple[np.ndarray, ...]:
    """Runs of words in one shard that repeat an item: text, item, first word within the text, number of words."""
    none = tuple(np.zeros(0, np.int64) for _ in range(4))
    if not len(words.start) or not len(tests.of):
        return none
    keys = words.keys(words.start)
    order = np.lexsort(keys[::-1])
    array = [k[order] for k in keys]
    low, high = _search(array, tests.low, False), _search(array, tests.high, True)
    found = np.maximum(high - low, 0)
    test = np.repeat(np.arange(len(found)), found)
    if not len(test):
        return none
    word = order[np.arange(len(test)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)]
    last = word + tests.n_words[test] - 1
    inside = last < len(words.start)
    test, word, last = test[inside], word[inside], last[inside]
    start = words.start[word]
    stop = np.minimum(start + tests.length[test], len(words.data))
    same = (words.text[word] == words.text[last]) & (Fingerprints(words.data).of(start, stop) == tests.fingerprint[test])
    test, word = test[same], word[same]
    if not len(test):
        return none
    # Windows of one item at consecutive words make one longer match.
    text, item = words.text[word], tests.of[test]
    by = np.lexsort((word, item, text))
    text, item, word, size = text[by], item[by], word[by], tests.n_words[test][by]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (word[1:] != word[:-1] + 1)])
    first = np.flatnonzero(new)
    final = np.concatenate([first[1:], [len(word)]]) - 1
    return text[first], item[first], word[first] - np.searchsorted(words.text, text[first]), word[final] + size[final] - word[first]


def find_matches(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, block_bytes: int = 4_000_000) -> DataFrame:
    """Add ``n_words`` and ``matches`` to every document: which item it repeats, from which word on, for how many words.

    Words are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased.  Matches have at least ``window`` words, or all words of a
    shorter item.  A NULL or empty text has no words, and an item without
    words matches nothing.  Items come in blocks of about ``block_bytes`` of
    text, each sent to all tasks and looked up in its own pass over the
    documents; what earlier passes found is written between them, so a task
    holds one block at a time.  Existing columns of the two names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "matches")]
    items = items.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    out = T.StructType([*(docs.schema[c] for c in kept), T.StructField("n_words", T.LongType()), T.StructField("matches", T._parse_datatype_string(MATCHES))])
    matches = pa.list_(pa.struct([("item", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
    earlier = "earlier_matches"
    while earlier in map(str.lower, kept):
        earlier += "_"
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        tests = test_suffixes(rows["id"].to_pylist(), pa.concat_arrays(rows["text"].chunks) if rows.num_rows else pa.array([], pa.string()), window)

        def run(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, text, **SHARD):
                words = Words.of(piece.column(text))
                of, item, first, size = shard_matches(words, tests)
                values = pa.StructArray.from_arrays([pa.array([tests.item[i] for i in item.tolist()], pa.string()), pa.array(first, pa.int32()), pa.array(size, pa.int32())], fields=list(matches.value_type))
                ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=piece.num_rows))])
                counts = np.bincount(words.text, minlength=piece.num_rows)
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=[*kept, "n_words", "matches"])

        if not block:
            found = docs.select(kept).mapInArrow(run, out)
        else:
            both = T.StructType([*out.fields[:-1], T.StructField(earlier, out.fields[-1].dataType), out.fields[-1]])
            found = stored(found, "benchmark-matches").withColumnRenamed("matches", earlier)
            found = found.mapInArrow(_carrying(run, earlier), both).select(*kept, "n_words", F.concat(earlier, "matches").alias("matches"))
    return found


def _carrying(run, column: str):
    """``run`` with one more column passed through before the last one."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for result in run(iter([batch])):
                carried = batch.column(column).slice(done, result.num_rows)
                done += result.num_rows
                yield pa.RecordBatch.from_arrays([*result.columns[:-1], carried, result.columns[-1]], names=[*result.schema.names[:-1], column, result.schema.names[-1]])

    return wrapped


def words_hit(matches: Column) -> Column:
    """How many words of a document lie in any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["first_word"].alias("a"), (m["first_word"] + m["n_words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        start,
        lambda done, s: F.struct((done["n"] + F.greatest(s["b"] - F.greatest(s["a"], done["end"]), F.lit(0))).alias("n"), F.greatest(done["end"], s["b"]).alias("end")),
        lambda done: done["n"],
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that repeat no benchmark item, with their own columns."""
    found = find_matches(packed(docs, text), items, **options)
    return unpacked(found.where(F.size("matches") == 0), docs.columns, text)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words, words repeated from the benchmark, and the items they come from."""
    found = find_matches(corpus_table(spark, root, "documents").select("doc_id", "text"), corpus_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item"), lambda i: i.isNotNull())))
    return found.select(
        "doc_id",
        "n_words",
        words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
