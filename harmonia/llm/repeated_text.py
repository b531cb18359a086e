"""Removal of repeated passages by fingerprints of sampled places.

A byte is repeated when a string of ``length`` bytes around it also starts
earlier in the corpus.  Ranking every position of the corpus would cost many
times its size, so positions are ranked at sampled places first: of the bytes
where a string may start, only the one whose next eight bytes have the smallest
hash stands for it, and equal strings are always stood for by equal
places.  Spark groups these places by fingerprints of the text at growing lengths:

1. by their first 32 bytes; a place that is unique there is in no repeat;
2. by the rank so far together with everything its strings cover; of equal
   ones all but the earliest are repeats as a whole;
3. where equal places have unequal surroundings, by all but 8 bytes of the
   full length, which up to nine strings have in common;
4. where these are equal too, string by string at the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.tables import corpus_table, stored
from harmonia.llm.texts import Fingerprints, flat, pieces

SAMPLE = 32  # length of the first rank
OUTER = 8  # bytes by which the third rank is shorter than a string
PIECE = {"max_bytes": 2_000_000, "max_rows": 4096}
PLACE_BITS = np.uint64(32)


def sampled_places(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that one place stands for: text, first start, last start, place."""
    window = length - SAMPLE + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    at = np.arange(len(data) - SAMPLE + 1)
    # The upper half compares hashes of the next eight bytes; among equal ones the lower half prefers the first place.
    ahead = np.ndarray((len(at),), "<u8", np.ascontiguousarray(data), strides=(1,))
    least = (ahead * np.uint64(0x9E3779B97F4A7C15) >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64)
    span = 1
    while span * 2 <= window:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if window > span:
        least = np.minimum(least[: span - window], least[window - span :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    place[np.arange(len(place)) + length > offsets[1:][text]] = -1
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    last = np.concatenate([first[1:], [len(place)]]) - 1
    good = place[first] >= 0
    return text[first][good], first[good], last[good], place[first][good]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def ranked_places(rows: DataFrame, length: int) -> DataFrame:
    """``doc, row, first, last, rank, context`` for each sampled place; offsets are bytes of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", **PIECE):
            data, offsets = flat(piece.column("text"))
            text, first, last, place = sampled_places(data, offsets, length)
            rank, context = Fingerprints(data).of(place, place + SAMPLE), Fingerprints(data, 1).of(first, last + length)
            start = offsets[text]
            yield pa.RecordBatch.from_arrays([piece.column("doc").take(text), piece.column("row").take(text), pa.array(first - start, pa.int32()), pa.array(last - start, pa.int32()), _signed(rank), _signed(context)], names=["doc", "row", "first", "last", "rank", "context"])

    return rows.mapInArrow(run, "doc long, row long, first int, last int, rank long, context long")


def ranked_cores(rows: DataFrame, length: int) -> DataFrame:
    """``doc, row, start, low, high, rank, context, before, after`` for the places whose first string starts at one of the row's ``firsts``.

    Strings that start at most ``OUTER`` bytes before ``start`` share the core
    that begins there.  ``before`` and ``after`` are the bytes around it; the
    strings in question start ``low`` to ``high`` bytes before it.  Cores are
    laid out from the place, so equal strings have equal cores.
    """
    step, core = OUTER + 1, length - OUTER

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", **PIECE):
            data, offsets = flat(piece.column("text"))
            text, first, last, place = sampled_places(data, offsets, length)
            firsts = piece.column("firsts")
            wanted = np.isin(first, firsts.flatten().to_numpy() + np.repeat(offsets[:-1], np.diff(firsts.offsets.to_numpy())))
            text, place, near, far = text[wanted], place[wanted], (place - last)[wanted], (place - first)[wanted]
            cores = far // step - near // step + 1
            of = np.repeat(np.arange(len(cores)), cores)
            back = (near[of] // step + np.arange(len(of)) - np.repeat(np.cumsum(cores) - cores, cores)) * step
            start, text = place[of] - back, text[of]
            around = np.concatenate([np.zeros(OUTER, np.uint8), data, np.zeros(OUTER, np.uint8)])
            around = np.ndarray((len(data) + OUTER + 1,), "<u8", around, strides=(1,))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc").take(text), piece.column("row").take(text), pa.array(start - offsets[text], pa.int32()),
                    pa.array(np.maximum(near[of] - back, 0), pa.int32()), pa.array(np.minimum(far[of] - back, OUTER), pa.int32()),
                    _signed(Fingerprints(data).of(start, start + core)), _signed(Fingerprints(data, 1).of(start, start + core)),
                    _signed(around[start]), _signed(around[start + core + OUTER]),
                ],
                names=["doc", "row", "start", "low", "high", "rank", "context", "before", "after"],
            )

    return rows.mapInArrow(run, "doc long, row long, start int, low int, high int, rank long, context long, before long, after long")


def ranked_strings(cores: DataFrame) -> DataFrame:
    """``doc, row, first, rank, context`` for every string in question around ``cores``."""
    strings = cores.withColumn("back", F.explode(F.sequence("low", "high")))
    # The last ``back`` bytes before the core and the first bytes after it, ``OUTER`` in all.
    both = F.expr(f"shiftrightunsigned(before, 8 * ({OUTER} - back)) | shiftleft(after, 8 * back)")
    outer = F.when(F.col("back") == 0, F.col("after")).when(F.col("back") == OUTER, F.col("before")).otherwise(both)
    strings = strings.withColumn("outer", outer)
    return strings.select("doc", "row", (F.col("start") - F.col("back")).alias("first"), F.xxhash64("rank", "back", "outer").alias("rank"), F.xxhash64("outer", "context", "back").alias("context"))


def shared(ranked: DataFrame) -> DataFrame:
    """The rows of ``ranked`` whose rank others have too."""
    common = ranked.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    return ranked.join(common, "rank", "left_semi")


def all_but_first(ranked: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rows of ``ranked`` that come after the earliest with their rank and context."""
    earliest = ranks.where("n > 1").select(F.col("rank").alias("r"), F.col("context").alias("c"), "earliest")
    here = F.struct("doc", "row", "first")
    return ranked.join(earliest, (F.col("rank") == F.col("r")) & (F.col("context") == F.col("c"))).where(here > F.col("earliest"))


def numbered(docs: DataFrame) -> DataFrame:
    """``doc, row, text`` of ``docs`` (``doc, text``), where ``doc`` and ``row`` tell all rows apart.

    Spark may split the files of a table differently each time it reads them,
    so a row's place in it is no lasting key.  Rows with an id of their own
    have number 0; the others are written once with their numbers.
    """
    several = stored(docs.groupBy("doc").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc").alias("several")), "shared-ids")
    alone = docs.select("doc", F.lit(0).cast("long").alias("row"), "text")
    if several.isEmpty():
        return alone
    is_shared = F.col("doc").eqNullSafe(F.col("several"))
    placed = docs.select("doc", F.monotonically_increasing_id().alias("row"), "text")
    return alone.join(several, is_shared, "left_anti").unionByName(stored(placed.join(several, is_shared, "left_semi"), "numbered-rows"))


def with_row(rows: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with what was ``found`` for the same ``doc``, which can be NULL, and ``row``."""
    found = found.withColumnsRenamed({"doc": "of_doc", "row": "of_row"})
    return rows.join(found, F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("row") == F.col("of_row")), how).drop("of_doc", "of_row")


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``doc, row, first, last``: runs of starts of strings that also start earlier; ``rows`` has ``doc, row, text``."""
    earliest = [F.min(F.struct("doc", "row", "first")).alias("earliest"), F.count("*").alias("n")]
    places = stored(shared(ranked_places(rows, length)), "ranked-places")
    ranks = stored(places.groupBy("rank", "context").agg(*earliest), "ranks")
    # What is found is written before the texts are joined with it, so the shuffles behind it are gone by then.
    whole = stored(all_but_first(places, ranks).select("doc", "row", "first", "last"), "repeated-places")

    unequal = ranks.groupBy("rank").agg(F.count("*").alias("contexts")).where("contexts > 1").select("rank")
    # The earliest of each context speaks for all with that context.
    by_row = ranks.join(unequal, "rank", "left_semi").groupBy("earliest.doc", "earliest.row").agg(F.collect_list("earliest.first").alias("firsts"))
    cores = stored(ranked_cores(with_row(rows, by_row).select("doc", "row", "text", "firsts"), length), "ranked-cores")
    strings = stored(ranked_strings(shared(cores)), "ranked-strings")
    single = all_but_first(strings, strings.groupBy("rank", "context").agg(*earliest))
    single = stored(single.select("doc", "row", "first", F.col("first").alias("last")), "repeated-strings")
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Every document without the bytes that lie in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document; strings do not cross documents.  Repeats are judged on the input
    alone.  Returns ``id``, ``n_bytes``, ``removed`` (sorted byte ranges, end
    exclusive) and ``kept`` (the remaining bytes).  A NULL text counts as
    empty.  Rows with the same id, or none (they come first), are ordered by
    their place in the table.  ``length`` must be at least 32.
    """
    rows = numbered(docs.select(F.col(id).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text")))
    spans = repeated_spans(rows, length).groupBy("doc", "row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for piece in pieces(batches, "text", **PIECE):
            data, offsets = flat(piece.column("text"))
            runs, kept, removed = piece.column("runs"), [], []
            for i in range(piece.num_rows):
                own = data[offsets[i] : offsets[i + 1]]
                found = runs[i]
                change = np.zeros(len(own) + 1, np.int32)
                if found.is_valid:
                    first, last = (found.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(change, first, 1)
                    np.add.at(change, last + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                kept.append(own[~gone].tobytes())
                removed.append([{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays([piece.column("doc"), pa.array(np.diff(offsets)), pa.array(removed, ranges), pa.array(kept, pa.binary())], names=["doc", "n_bytes", "removed", "kept"])

    out = with_row(rows, spans, "left").select("doc", "text", "runs").mapInArrow(cut, "doc long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    return out.withColumnRenamed("doc", id)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, with a checksum of what remains."""
    found = remove_repeats(corpus_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
