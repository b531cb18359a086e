"""Text quality by a support vector machine on n-gram indicators scaled by class log-count ratios.

The features of a text say which hashed byte trigrams it has, and whether it
has runs of one, two, four or eight immediate word repetitions.  Each
indicator is scaled by the log of how much more often texts of label 1 have it
than texts of label 0, each text is scaled to unit length, and a linear
hinge-loss model is fitted by dual coordinate descent.  A logistic curve,
fitted on texts the model has not seen, turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm.languages import held_out
from harmonia.llm.tables import bounded_sample, corpus_table
from harmonia.llm.texts import Fingerprints, flat, ngram_counts, pieces, with_line_ends, word_spans

TRIGRAM_BITS = 14
PIECE = {"max_bytes": 1_000_000, "max_rows": 256}
REPEATS = (1, 2, 4, 8)

_NOT_SPACE = np.array([c > 32 for c in range(256)])


@dataclass
class QualityModel:
    """Weight of each indicator, the log-count ratios that scale them, the intercept, and the logistic curve."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float


def _repetitions(column: pa.Array) -> np.ndarray:
    """For each text, whether it has a run of that many words equal to the word before them."""
    data, offsets = flat(with_line_ends(column))
    start, end = word_spans(data, _NOT_SPACE)
    out = np.zeros((len(offsets) - 1, len(REPEATS)), np.float32)
    if len(start) < 2:
        return out
    word = Fingerprints(data).of(start, end)
    text = np.searchsorted(offsets, start, "right") - 1
    same = np.concatenate([[False], (word[1:] == word[:-1]) & (text[1:] == text[:-1])])
    last_new = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    run = np.arange(len(same)) - last_new
    for i, n in enumerate(REPEATS):
        out[text[run >= n], i] = 1
    return out


def indicators(column: pa.Array) -> np.ndarray:
    trigrams = ngram_counts(*flat(column), 3, TRIGRAM_BITS) > 0
    return np.hstack([trigrams.astype(np.float32), _repetitions(column)])


def _scaled(found: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    scaled = found * ratios
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)


def _outputs(texts: list[np.ndarray], ratios: np.ndarray, weights: np.ndarray, intercept: float) -> np.ndarray:
    return np.array([ratios[i] @ weights[i] / max(np.linalg.norm(ratios[i]), 1e-9) + intercept for i in texts])


def fit_hinge(texts: list[np.ndarray], ratios: np.ndarray, sign: np.ndarray, cost: float = 1.0, epochs: int = 15) -> tuple[np.ndarray, float]:
    """Linear hinge-loss model by dual coordinate descent; an always-on feature carries the intercept.

    ``texts`` lists the indicators that each text has; ``sign`` is +1 or -1.
    """
    rows = [ratios[i] / max(np.linalg.norm(ratios[i]), 1e-9) for i in texts]
    weights, intercept, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    norm = [r @ r + 1 for r in rows]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            output = rows[i] @ weights[texts[i]] + intercept
            moved = min(max(dual[i] - (sign[i] * output - 1) / norm[i], 0), cost)
            if moved != dual[i]:
                step = (moved - dual[i]) * sign[i]
                weights[texts[i]] += step * rows[i]
                intercept += step
                dual[i] = moved
    return weights, float(intercept)


def fit_logistic(output: np.ndarray, sign: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(label 1) as a logistic function of the model's output, by Newton steps."""
    target = np.where(sign > 0, ((sign > 0).sum() + 1) / ((sign > 0).sum() + 2), 1 / ((sign < 0).sum() + 2))
    x, at = np.stack([output, np.ones(len(output))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * at)
        at = at + np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", max_rows: int = 5000) -> QualityModel | None:
    """Train on at most about ``max_rows`` labelled texts, a fifth of which only shape the logistic curve.

    Rows with a NULL text or a label other than 0 and 1 teach nothing.
    Returns None when the rows do not hold both labels.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    # Repeated keys could swell the sample; the limit bounds what reaches this process.
    sample = rows.limit(2 * max_rows).toArrow().sort_by([("key", "ascending"), ("text", "ascending")]).combine_chunks()
    sign = np.where(np.array(sample["label"].to_pylist(), np.int64) == 1, 1, -1)
    if len({*sign}) < 2:
        return None
    texts = [np.flatnonzero(row) for p in pieces(iter(sample.to_batches()), "text", **PIECE) for row in indicators(p.column("text"))]
    late = np.arange(len(sign)) % 5 == 4
    early = ~late
    if len({*sign[late]}) < 2 or len({*sign[early]}) < 2:  # too few texts to set some aside
        late = early = np.ones(len(sign), bool)
    first, rest = ([t for t, own in zip(texts, mask, strict=True) if own] for mask in (early, late))
    size = (1 << TRIGRAM_BITS) + len(REPEATS)
    counts = [1 + np.bincount(np.concatenate([np.zeros(0, int), *(t for t, s in zip(first, sign[early], strict=True) if s == side)]), minlength=size) for side in (1, -1)]
    ratios = np.log((counts[0] / counts[0].sum()) / (counts[1] / counts[1].sum()))
    weights, intercept = fit_hinge(first, ratios, sign[early])
    slope, offset = fit_logistic(_outputs(rest, ratios, weights, intercept), sign[late])
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), intercept, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 from ``threshold`` on) to every row.

    Whole texts are read.  A NULL text counts as an empty one.  Without a
    model every score is 0.5.  Existing columns of those names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted")]
    out = T.StructType([*(docs.schema[c] for c in kept), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text, **PIECE):
            score = np.full(piece.num_rows, 0.5)
            if model is not None:
                margin = _scaled(indicators(piece.column(text)), model.ratios) @ model.weights + model.intercept
                score = 1 / (1 + np.exp(-np.clip(model.slope * margin.astype(np.float64) + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), pa.array(score, pa.float64())], names=[*kept, "score"])

    return docs.select(kept).mapInArrow(run, out).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, root: str, max_rows: int = 5000) -> DataFrame:
    """The quality of every document, learned from four of five folds of the labelled ones."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    labels = corpus_table(spark, root, "labels").select("doc_id", "quality").where(F.col("quality").isin(0, 1) & ~held_out(folds=5, fold=0))
    # The chosen labels number about max_rows at most, so sending them to every task is safe.
    chosen = bounded_sample(labels, "quality", "doc_id", max_rows)
    model = fit_quality(docs.join(F.broadcast(chosen), "doc_id"), max_rows=max_rows)
    return score_quality(docs, model).select("doc_id", held_out(folds=5, fold=0).alias("held_out"), "score", "predicted")
