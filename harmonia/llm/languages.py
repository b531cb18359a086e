"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1.  For each position of the
codewords, a binary classifier over byte trigrams tells the languages with +1
from those with -1.  A text is given to the language whose codeword costs
least under a logistic loss that weighs each classifier by its reliability on
the training texts.  When a second codeword costs nearly as little, the text
is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm.tables import bounded_sample, corpus_table, packed, unpacked
from harmonia.llm.texts import flat, ngram_counts, pieces

UNKNOWN = "und"
TRIGRAM_BITS = 14
PIECE = {"max_bytes": 1_000_000, "max_rows": 256}

# Anything in ASCII that is not a letter separates words.
_LETTERS_ONLY = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)


@dataclass
class LanguageCodes:
    """A trained identifier: codewords (language, bit), trigram weights (bucket, bit), and each bit's scale and reliability."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    reliability: np.ndarray


def codewords(count: int) -> np.ndarray:
    """One row of +1 and -1 for each of ``count`` classes: all splits in two for up to 6 classes, else random ones."""
    if count <= 6:
        splits = range(1, 1 << (count - 1))
        return np.array([[1 if i == 0 or not (s >> (i - 1)) & 1 else -1 for s in splits] for i in range(count)], np.float32).reshape(count, -1)
    bits = int(np.ceil(10 * np.log2(count)))
    rng = np.random.default_rng(0)
    drawn = [np.where(rng.permuted(np.tile(np.arange(count) % 2, (bits, 1)), axis=1).T, 1, -1).astype(np.float32) for _ in range(50)]
    # The farther apart the closest two codewords are, the more wrong bits are corrected.
    return min(drawn, key=lambda c: np.max(c @ c.T - bits * np.eye(count) * 2))


def _trigrams(column: pa.Array) -> np.ndarray:
    data, offsets = flat(pc.utf8_lower(pc.fill_null(column, "")))
    return ngram_counts(_LETTERS_ONLY[data], offsets, 3, TRIGRAM_BITS)


def _margins(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (counts @ weights) / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def fit_language_codes(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_rows: int = 8000) -> LanguageCodes:
    """Train on at most about ``max_rows`` labelled texts, shared evenly among the languages.

    Rows with a NULL text or language teach nothing.  Without any labelled
    row the identifier knows no language and answers ``und`` for every text.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    # Repeated keys could swell the sample; the limit bounds what reaches this process.
    sample = bounded_sample(rows, "lang", "key", max_rows).select("text", "lang").limit(2 * max_rows).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    names = sorted(set(sample["lang"].to_pylist()))
    code = codewords(len(names)) if names else np.zeros((0, 0), np.float32)
    total = np.ones((len(names), 1 << TRIGRAM_BITS))
    label = np.array([names.index(x) for x in sample["lang"].to_pylist()], np.int64)
    small = list(pieces(iter(sample.combine_chunks().to_batches()), "text", **PIECE))
    starts = np.cumsum([0, *(p.num_rows for p in small)])
    for piece, start in zip(small, starts[:-1], strict=True):
        own = label[start : start + piece.num_rows]
        counts = _trigrams(piece.column("text"))
        for i in np.unique(own):
            total[i] += counts[own == i].sum(axis=0)
    share = total / total.sum(axis=1, keepdims=True)
    weights = np.stack([np.log(share[code[:, b] > 0].mean(axis=0) / share[code[:, b] < 0].mean(axis=0)) for b in range(code.shape[1])], axis=1) if code.size else np.zeros((total.shape[1], 0))
    weights = weights.astype(np.float32)
    margins = [_margins(_trigrams(p.column("text")), weights) for p in small]
    margin = np.concatenate(margins) if margins else np.zeros((0, code.shape[1]))
    wanted = code[label] if len(names) else margin
    scale = np.abs(margin).mean(axis=0) + 1e-9 if len(margin) else np.ones(code.shape[1])
    right = (margin * wanted > 0).mean(axis=0) if len(margin) else np.ones(code.shape[1])
    return LanguageCodes(names, code, weights, scale.astype(np.float32), np.maximum(2 * right - 1, 0.01).astype(np.float32))


def _decode(model: LanguageCodes, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its share of the belief, and the lead over the second."""
    if len(model.languages) == 1:
        return np.zeros(len(margin), int), np.ones(len(margin)), np.ones(len(margin))
    z = (margin / model.scale)[:, None, :] * model.codewords[None]
    loss = (np.logaddexp(0, -3 * z) * model.reliability).sum(axis=2) / model.reliability.sum()
    belief = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
    belief /= belief.sum(axis=1, keepdims=True)
    order = np.sort(belief, axis=1)
    return loss.argmin(axis=1), order[:, -1], order[:, -1] - order[:, -2]


def identify_languages(docs: DataFrame, model: LanguageCodes, text: str = "text", ambiguous_below: float = 0.05) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row, reading the whole text.

    A text that is NULL or has no letter gets ``und`` with score 0.  Existing
    columns of those names are replaced.  Repeated rows get equal answers.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "ambiguous")]
    out = T.StructType([*(docs.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text, **PIECE):
            column = piece.column(text)
            known = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            if model.languages:
                best, score, lead = _decode(model, _margins(_trigrams(column), model.weights))
                names = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
            else:
                known, names, score, lead = known & False, np.full(len(column), UNKNOWN, object), np.zeros(len(column)), np.zeros(len(column))
            columns = [piece.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0), pa.float64()), pa.array(known & (lead < ambiguous_below))], names=[*kept, "lang_pred", "score", "ambiguous"])

    return docs.select(kept).mapInArrow(run, out)


def keep_identified(docs: DataFrame, model: LanguageCodes, text: str = "text") -> DataFrame:
    """The documents that are in some language, with their own columns.

    NULL texts and texts without letters go.  Ambiguous ones stay: most hold
    good text in two languages.  A model without languages rejects nothing.
    """
    if not model.languages:
        return docs
    found = identify_languages(packed(docs, text), model)
    return unpacked(found.where(F.col("lang_pred") != UNKNOWN), docs.columns, text)


def held_out(key: str = "doc_id", folds: int = 3, fold: int = 1):
    """Whether a row belongs to the fold that training never sees, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def corpus_language_model(docs: DataFrame) -> LanguageCodes:
    """The identifier learned from the labelled documents outside the held-out fold."""
    return fit_language_codes(docs.where(~held_out()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two of three folds of the labelled ones."""
    docs = corpus_table(spark, root, "documents")
    found = identify_languages(docs.select("doc_id", "text"), corpus_language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
