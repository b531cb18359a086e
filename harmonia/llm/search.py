"""Ranked search: the best documents for each item, by hybrid term- and document-at-a-time evaluation.

The documents are indexed once: their lengths, and how often they hold each
term that some item asks for.  Every task then searches segments of that index
for all items.  For an item, the short posting lists are summed first, term at
a time.  Their accumulators become one more sorted list with a known maximum,
and join the long lists in a document-at-a-time pass that skips whatever cannot
reach the item's best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm.tables import corpus_table, stored
from harmonia.llm.texts import Fingerprints, flat, pieces, with_line_ends, word_spans

PIECE = {"max_bytes": 3_000_000, "max_rows": 20_000}
SEGMENT = 50_000  # documents searched together
BLOCK = 10_000  # documents after which the pass looks again at what it can skip

_FOLDED = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_IN_TERM = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every term of every text: the text's number, and a 64-bit fingerprint of the term.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with
    only A-Z lower-cased.
    """
    data, offsets = flat(with_line_ends(column))
    data = _FOLDED[data]
    start, end = word_spans(data, _IN_TERM)
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(start):  # long texts go in slices, cut between terms
        stop = max(at + 1, int(np.searchsorted(end, start[at] + PIECE["max_bytes"])))
        found.append(Fingerprints(data[start[at] : end[stop - 1]]).of(start[at:stop] - start[at], end[at:stop] - start[at]))
        at = stop
    return np.searchsorted(offsets, start, "right") - 1, np.concatenate(found)


@dataclass
class Items:
    """A block of items: their ids, the sorted vocabulary, and per item its terms and how often it has them."""

    ids: pa.Array
    vocabulary: np.ndarray
    first: np.ndarray
    term: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Items:
        """Texts with one id make up one item."""
        coded = pc.dictionary_encode(ids, null_encoding="encode")
        text, found = terms(texts)
        item = coded.indices.to_numpy(zero_copy_only=False)[text]
        vocabulary, term = np.unique(found, return_inverse=True)
        pair, repeats = np.unique(item.astype(np.int64) * max(1, len(vocabulary)) + term, return_counts=True)
        item, term = np.divmod(pair, max(1, len(vocabulary)))
        return cls(coded.dictionary, vocabulary, np.searchsorted(item, np.arange(len(coded.dictionary) + 1)), term, repeats)


def index_documents(docs: DataFrame, vocabulary: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """Documents with at least one term: ``doc_id``, ``n`` (all terms), and the numbers and counts of the ``vocabulary`` terms they hold."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value
        for piece in pieces(batches, "text", **PIECE):
            of, found = terms(piece.column("text"))
            n = np.bincount(of, minlength=piece.num_rows)
            term = np.searchsorted(wanted, found)
            hit = np.append(wanted, 0)[term] == found
            hit &= term < len(wanted)
            pair, count = np.unique(of[hit] * max(1, len(wanted)) + term[hit], return_counts=True)
            row, term = np.divmod(pair, max(1, len(wanted)))
            ends = pa.array(np.searchsorted(row, np.arange(piece.num_rows + 1)), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, count))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(n, pa.int64()), *lists], names=["doc_id", "n", "term", "tf"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, term array<int>, tf array<int>").where("n > 0")


@dataclass
class Postings:
    """A sorted list of documents with what each adds to the score, and the most that any adds."""

    doc: np.ndarray
    part: np.ndarray
    bound: int

    def add_to(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Add this list's parts to the scores of the given documents, skipping all others."""
        at = np.minimum(np.searchsorted(self.doc, docs), len(self.doc) - 1)
        scores += np.where(self.doc[at] == docs, self.part[at], 0)


def accumulate(lists: list[Postings]) -> Postings:
    """Term at a time: several lists summed into one."""
    doc, at = np.unique(np.concatenate([p.doc for p in lists]), return_inverse=True)
    part = np.zeros(len(doc), np.int64)
    np.add.at(part, at, np.concatenate([p.part for p in lists]))
    return Postings(doc, part, int(part.max()))


def search_segment(lists: list[Postings], documents: int, least: int, keep) -> None:
    """Find the documents that score ``least`` or more; ``keep(docs, scores)`` takes them in and returns the new least score.

    The shortest lists, as long as they hold no more postings together than a
    quarter of the documents, are summed first.
    """
    lists = sorted((p for p in lists if len(p.doc) and p.bound), key=lambda p: len(p.doc))
    short = int(np.searchsorted(np.cumsum([len(p.doc) for p in lists]), documents // 4, "right"))
    if short > 1:
        lists = [accumulate(lists[:short]), *lists[short:]]
    lists.sort(key=lambda p: p.bound)
    reach = np.cumsum([0, *(p.bound for p in lists)])  # the most that the lists before one add up to
    for start in range(0, documents, BLOCK):
        # A document that is only in lists which cannot reach the least score together need not be looked at.
        needed = int(np.searchsorted(reach, least)) - 1
        if needed >= len(lists):
            return
        inside = [p.doc[np.searchsorted(p.doc, start) : np.searchsorted(p.doc, start + BLOCK)] for p in lists[max(0, needed) :]]
        docs = np.unique(np.concatenate(inside))
        scores = np.zeros(len(docs), np.int64)
        for i in range(len(lists) - 1, -1, -1):
            if not len(docs):
                break
            lists[i].add_to(docs, scores)
            alive = scores + reach[i] >= least
            docs, scores = docs[alive], scores[alive]
        if len(docs):
            least = keep(docs, scores)


@dataclass
class Corpus:
    """What a score depends on besides the document: number of documents, all their terms, and the weight of each term."""

    documents: int
    terms: int
    weight: np.ndarray


def search_index(index: DataFrame, items: Items, corpus: Corpus, top: int, id_type: T.DataType) -> DataFrame:
    """The ``top`` best documents of each item in every task's share of the index."""
    shared = index.sparkSession.sparkContext.broadcast((items, corpus))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SEGMENT:
                yield pa.Table.from_batches(held)
                held = []
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, corpus = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.ids]
        for segment in segments(batches):
            segment = segment.combine_chunks()
            ids, n = (segment[c].to_numpy() for c in ("doc_id", "n"))
            held = segment["term"].combine_chunks()
            doc = np.repeat(np.arange(len(ids)), np.diff(held.offsets.to_numpy()))
            term, tf = held.flatten().to_numpy(), segment["tf"].combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 25 + 75 * n * corpus.documents // corpus.terms
            part = 1_000_000_000 * tf // (1000 * tf + 8 * length[doc])
            order = np.argsort(term, kind="stable")
            doc, part = doc[order], part[order]
            ends = np.searchsorted(term[order], np.arange(len(items.vocabulary) + 1))
            for i in range(len(items.ids)):
                lists = []
                for t, r in zip(*(x[items.first[i] : items.first[i + 1]].tolist() for x in (items.term, items.repeats)), strict=True):
                    if ends[t] < ends[t + 1]:
                        scaled = part[ends[t] : ends[t + 1]] * (int(corpus.weight[t]) * r)
                        lists.append(Postings(doc[ends[t] : ends[t + 1]], scaled, int(scaled.max())))

                def keep(docs: np.ndarray, scores: np.ndarray, i: int = i) -> int:
                    docs, scores = np.concatenate([best[i][0], ids[docs]]), np.concatenate([best[i][1], scores])
                    first = np.lexsort((docs, -scores))[:top]
                    best[i] = docs[first], scores[first]
                    return int(scores[first[-1]]) if len(first) == top else 1

                search_segment(lists, len(ids), int(best[i][1][-1]) if len(best[i][1]) == top else 1, keep)
        item = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        columns = [items.ids.take(pa.array(item)), *(pa.array(np.concatenate([np.zeros(0, np.int64), *(b[c] for b in best)])) for c in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    out = T.StructType([T.StructField("item_id", id_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return index.where("doc_id IS NOT NULL").mapInArrow(run, out)


def search(docs: DataFrame, items: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", block_bytes: int = 4_000_000) -> DataFrame:
    """For each item its ``top`` documents with a score above 0: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    With N documents that have terms, L terms in them all and n in one of them,
    a term in df documents weighs w = floor(1000 ln((2N+2)/(2df+1))), and tf
    occurrences add w * (10^9 tf div (1000 tf + 8 m)), where m = 25 + 75nN div L.
    A term counts as often as the item has it.  Equal scores rank by ``doc_id``,
    a whole number; a document without one counts in N, L and df but is not
    found.  A NULL text has no terms.  Items with one id are searched as one,
    repeated rows of them once.

    Items come in blocks of about ``block_bytes`` of text; the result of a block
    is written before the next one is sent to the tasks.
    """
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        wanted = Items.of(*(rows[c].combine_chunks() for c in ("item_id", "text")))
        index = stored(index_documents(docs, wanted.vocabulary, doc_id, text), "search-index")
        documents, total = index.agg(F.count("*"), F.sum("n")).first()
        weight = np.zeros(len(wanted.vocabulary), np.int64)
        for term, df in index.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # at most the block's vocabulary
            weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        best = search_index(index, wanted, Corpus(documents, total or 1, weight), top, items.schema["item_id"].dataType)
        found.append(stored(best, "search-block") if blocks > 1 else best)
    every = found[0] if found else items.selectExpr("item_id", "0L AS doc_id", "0L AS score").where("false")
    for more in found[1:]:
        every = every.unionByName(more)
    ranked = every.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
