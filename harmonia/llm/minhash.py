"""Near-duplicate documents by DartMinHash signatures and banded joins.

A text is a weighted set: its five-word shingles, each as heavy as it is
frequent.  Every shingle owns a strip of unit height for each of its
occurrences, on which darts land at random ranks that depend on the shingle
alone.  A text holds the darts of its strips; for each coordinate of the
signature it keeps the earliest.  Two texts keep the same dart at a coordinate
with a probability equal to their weighted Jaccard similarity.  Only about
``k log k`` darts are thrown for a text, however many shingles it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.components import connected_components
from harmonia.llm.tables import corpus_table, stored
from harmonia.llm.texts import flat, mixed, pieces, with_line_ends, word_fingerprints, word_spans

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 25, 5
COORDINATES = BANDS * BAND_ROWS
PIECE = {"max_bytes": 3_000_000, "max_rows": 4096}

# Letters, digits and characters beyond ASCII make words.
_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and fingerprint of every shingle, in order; a text with fewer words is one shingle."""
    data, offsets = flat(with_line_ends(pc.utf8_lower(pc.fill_null(column, ""))))
    start, end = word_spans(data, _IN_WORD)
    text = np.searchsorted(offsets, start, "right") - 1
    if not len(start):
        return text, np.zeros(0, np.uint64)
    # Words are fingerprinted first, so that what stands between them does not count.
    word = word_fingerprints(data, start, end)
    count = np.bincount(text, minlength=len(offsets) - 1)
    place = np.arange(len(text)) - np.concatenate([[0], np.cumsum(count)])[text]
    first = np.flatnonzero((place + words <= count[text]) | (place == 0))
    mark = np.zeros(len(first), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(words):
            at = np.minimum(first + i, len(word) - 1)
            own = (first + i < len(word)) & (text[at] == text[first])
            mark = mixed(mark * np.uint64(3) + np.where(own, word[at], np.uint64(i)))
    return text[first], mark


def _occurrences(text: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """How often the same shingle came before in the same text."""
    with np.errstate(over="ignore"):
        key = mixed(mark + text.astype(np.uint64) * _STEP)
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]]) if len(key) else np.zeros(0, bool)
    out = np.empty(len(key), np.int64)
    out[order] = np.arange(len(key)) - np.maximum.accumulate(np.where(new, np.arange(len(key)), 0)) if len(key) else 0
    return out


def dart_signatures(text: np.ndarray, mark: np.ndarray, rows: int, coordinates: int = COORDINATES) -> np.ndarray:
    """For each of ``rows`` texts, the earliest dart at every coordinate; all zero for a text without shingles."""
    with np.errstate(over="ignore"):
        strip = mixed(mark + (_occurrences(text, mark).astype(np.uint64) + np.uint64(1)) * _STEP)
    weight = np.bincount(text, minlength=rows)
    best = np.full(rows * coordinates, ~np.uint64(0))
    latest = coordinates * (np.log(coordinates) + 3) / np.maximum(weight, 1)
    open_rows = weight > 0
    while open_rows.any():
        at = np.flatnonzero(open_rows[text])
        owner, dart, rank = text[at], strip[at], np.zeros(len(at))
        while len(dart):
            # Gaps between the ranks of darts on a strip are exponential.
            with np.errstate(over="ignore"):
                dart = mixed(dart + _STEP)
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            hit = rank <= latest[owner]
            owner, dart, rank = owner[hit], dart[hit], rank[hit]
            name = mixed(dart ^ np.uint64(0xD6E8FEB86659FD93))
            place = owner * coordinates + (name % np.uint64(coordinates)).astype(np.int64)
            # Positive floats sort like their bits: the upper half is the rank, the lower half names the dart.
            np.minimum.at(best, place, (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (name >> np.uint64(32)))
        # A coordinate that no dart hit needs later ones.
        open_rows = (best.reshape(rows, coordinates) == ~np.uint64(0)).any(axis=1) & (weight > 0)
        latest = np.where(open_rows, latest * 2, latest)
    return np.where((weight > 0)[:, None], (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(rows, coordinates), np.uint32(0))


def content_keys(text: np.ndarray, mark: np.ndarray, rows: int) -> np.ndarray:
    """For each of ``rows`` texts, 128 bits that depend on its shingles and how often it has them, not on their order."""
    count = np.bincount(text, minlength=rows)
    end = np.cumsum(count)
    with np.errstate(over="ignore"):
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)]) for x in (mark, mixed(mark + _STEP))]
        return np.stack([x[end] - x[end - count] for x in sums], axis=1)


def signature_table(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id, key, signature, bands`` for each row whose text has a word; texts with the same shingles have the same key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", **PIECE):
            of, mark = shingles(piece.column("text"))
            signature = dart_signatures(of, mark, piece.num_rows)
            has = np.bincount(of, minlength=piece.num_rows) > 0
            signature = np.ascontiguousarray(signature[has])
            key = content_keys(of, mark, piece.num_rows)[has]
            band = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(signature), axis=0)
            with np.errstate(over="ignore"):
                for i in range(BAND_ROWS):
                    band = mixed(band * np.uint64(3) + signature[:, i::BAND_ROWS])
            ends = pa.array(np.arange(len(signature) + 1) * BANDS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").filter(pa.array(has)), pa.array([row.tobytes() for row in key], pa.binary()), pa.array([row.tobytes() for row in signature], pa.binary()), pa.ListArray.from_arrays(ends, pa.array(band.view(np.int64).ravel()))],
                names=["id", "key", "signature", "bands"],
            )

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, "id long, key binary, signature binary, bands array<long>")


def similarities(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of ``a[i]`` and ``b[i]``."""
    strips = []
    for column in (a, b):
        of, mark = shingles(column)
        with np.errstate(over="ignore"):
            strips.append((of, mixed(mixed(mark + _occurrences(of, mark).astype(np.uint64) * _STEP) + of.astype(np.uint64) * _STEP)))
    (of_a, in_a), (of_b, in_b) = strips
    common = np.bincount(of_a[np.isin(in_a, in_b)], minlength=len(a))
    return common / np.maximum(np.bincount(of_a, minlength=len(a)) + np.bincount(of_b, minlength=len(a)) - common, 1)


def similar_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame, least: float, unsure: float = 0.16) -> DataFrame:
    """The rows ``a, b`` of ``pairs`` whose texts have a similarity of at least ``least``.

    Signatures settle pairs that are clearly similar or not; four standard
    errors around ``least`` the texts themselves are compared.
    """

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, COORDINATES) for c in ("x", "y"))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array((x == y).mean(axis=1))], names=["a", "b", "share"])

    signatures = classes.select("id", "signature")
    rows = pairs.join(signatures.toDF("a", "x"), "a").join(signatures.toDF("b", "y"), "b")
    judged = stored(rows.select("a", "b", "x", "y").mapInArrow(estimate, "a long, b long, share double").where(F.col("share") >= least - unsure), "estimates")
    close = judged.where(F.col("share") < least + unsure)
    wanted = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = stored(docs.join(wanted, "id", "left_semi"), "compared-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(iter([batch]), "x", PIECE["max_bytes"], 1024):
                good = pa.array(similarities(piece.column("x"), piece.column("y")) >= least)
                yield pa.RecordBatch.from_arrays([piece.column("a").filter(good), piece.column("b").filter(good)], names=["a", "b"])

    both = close.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    exact = both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")
    return judged.where(F.col("share") >= least + unsure).select("a", "b").unionByName(exact)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id``, ``size`` and ``elements``: the shingles of each text, the second and later occurrences of one as elements of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", **PIECE):
            of, mark = shingles(piece.column("text"))
            with np.errstate(over="ignore"):
                strip = mixed(mark + (_occurrences(of, mark).astype(np.uint64) + np.uint64(1)) * _STEP)
            size = np.bincount(of, minlength=piece.num_rows)
            ends = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(size, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(strip.view(np.int64)))], names=["id", "size", "elements"])

    return docs.mapInArrow(run, "id long, size long, elements array<long>")


def rare_elements(sets: DataFrame, least: float) -> DataFrame:
    """The elements by which similar sets must meet: ``element, id, size``, how many of the set are ``left`` from there on, and ``short`` for the fewer that the smaller set needs.

    Sorted by how many sets have them, rarest first, two sets with a Jaccard
    similarity of ``least`` share one of the first ``size - least * size + 1``
    elements of the larger set and, with ``2 * least / (1 + least)`` for
    ``least``, of the smaller one.  So sets that share only a common passage do
    not meet.  Elements of a single set are counted, but need no further look.
    """
    rows = sets.select("id", "size", F.explode("elements").alias("element"))
    common = rows.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    met = rows.join(common, "element").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("met"))

    def first(share: float) -> Column:
        # Small steps off a whole number are rounding.
        return F.col("size") - F.ceil(F.col("size") * share - 1e-9) + 1

    met = met.withColumn("alone", F.col("size") - F.size("met"))
    ranked = met.select("id", "size", "alone", F.posexplode(F.slice("met", 1, F.greatest(first(least) - F.col("alone"), F.lit(0)).cast("int"))).alias("place", "rare"))
    at = F.col("place") + F.col("alone")
    return ranked.select("rare.element", "id", "size", (F.col("size") - at).alias("left"), (at < first(2 * least / (1 + least))).alias("short"))


def meeting_pairs(rare: DataFrame, least: float) -> DataFrame:
    """Distinct ids ``a < b`` of different components that meet in an element and may be similar.

    Where two sets first meet, all that they share is still to come.  So too
    few elements left in either rule the pair out.
    """
    smaller = rare.where("short").select("element", F.col("id").alias("x"), F.col("size").alias("size_x"), F.col("left").alias("left_x"), F.col("component").alias("of_x"))
    fits = (F.col("component") != F.col("of_x")) & (F.col("size_x") <= F.col("size")) & (F.col("size_x") >= F.col("size") * least - 1e-9)
    enough = F.least("left", "left_x") >= (F.col("size") + F.col("size_x")) * (least / (1 + least)) - 1e-9
    return smaller.join(rare, "element").where(fits & enough).select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One row ``id, class_id`` for each distinct non-NULL id; ``class_id`` is the smallest id of its group.

    Documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``least``; groups are what links connect.
    Texts that share a band of the signature are candidates.  In each band all
    are first compared with the one that shares most bands with others, which
    settles groups of copies.  Members of bands that are not connected by then
    are paired again by their rare shingles, of which similar texts share one,
    and every such pair is compared.  So no link is lost, and texts that share
    only a common passage are not all paired.  Texts that are NULL or have no
    word form groups of their own.
    """
    docs = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(signature_table(docs, "id", "text"), "signatures")
    # Texts with the same shingles are one class, represented by its smallest id.  Equal signatures are not
    # enough: of two texts that differ a little, only one may be similar to a third.
    classes = stored(signed.groupBy("key").agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("bands").alias("bands")), "classes")
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    reaching = members.join(shared, "band").groupBy("id").agg(F.sum("n").alias("reach"), F.collect_list("band").alias("bands"))
    members = stored(reaching.select("id", "reach", F.explode("bands").alias("band")), "band-members")

    # Of members with equal reach the smallest id is the centre, so most links lead to it at once.
    centres = members.groupBy("band").agg(F.max_by("id", F.struct("reach", -F.col("id"))).alias("centre"))
    # Grouped by id, the pairs are distinct and lie where the join with the signatures needs them.
    compared = members.join(centres, "band").where("id <> centre").groupBy("id").agg(F.collect_set("centre").alias("centres"))
    pairs = compared.select(F.col("id").alias("a"), F.explode("centres").alias("b"))
    groups = connected_components(similar_pairs(pairs, classes, docs, least))
    placed = members.select("band", "id").join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    undecided = stored(placed.join(apart, "band").groupBy("id").agg(F.first("component").alias("component")), "undecided")
    rare = stored(rare_elements(shingle_sets(docs.join(undecided, "id", "left_semi")), least).join(undecided, "id"), "rare-shingles")
    more = stored(similar_pairs(meeting_pairs(rare, least), classes, docs, least), "similar-pairs")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionByName(more))

    firsts = signed.join(classes.select("key", F.col("id").alias("first")), "key").select("id", "first")
    placed = firsts.join(groups.toDF("first", "component"), "first", "left").select("id", F.coalesce("component", "first").alias("first"))
    # An id that several rows have belongs to one group; one without a word has no place yet.
    every = placed.unionByName(docs.select("id", F.lit(None).cast("long").alias("first")))
    return every.groupBy("id").agg(F.coalesce(F.min("first"), "id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of several rows with that id one stays.  Rows without an id cannot be
    told apart and all stay.
    """
    groups = near_duplicates(docs, id, text, least)
    first = groups.where("id = class_id").select(F.col("id").alias("__id"))
    kept = docs.join(first, docs[id].cast("long") == first["__id"]).dropDuplicates(["__id"]).select(docs.columns)
    return kept.unionByName(docs.where(F.col(id).isNull()))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to, and whether it is the one to keep."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id").join(near_duplicates(docs).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"))
