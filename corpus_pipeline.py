"""From raw documents to training tokens, in stages that each write a table.

``run`` applies the stages to the ``documents`` table of a corpus folder.  The
output of a stage is written as Parquet and read again as the input of the
next, so a stage that fails can start from its predecessor's table.  The
stages limit the size of the session's Arrow batches if it sets no limit.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm import bpe, decontamination, languages, minhash, personal_data
from harmonia.llm.tables import corpus_table, limit_batches, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with texts passed to Python workers in batches of limited size."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        limit_batches(spark)
        return stage(spark, docs, root)

    return limited


@in_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no language; the labelled ones teach the identifier."""
    return languages.keep_identified(docs, languages.fit_language_codes(docs))


@in_small_batches
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash.keep_one_of_each(docs)


@in_small_batches
def remove_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, corpus_table(spark, root, "benchmark"))


@in_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs)


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's tokens as ``token_ids``, and as ``lossless`` whether they decode to its text."""
    vocabulary = bpe.default_vocabulary()
    decoded = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary)
    return decoded.withColumn("lossless", F.coalesce("text", F.lit("")) == F.coalesce("decoded", F.lit(""))).drop("decoded")


STAGES = [
    ("language", identify_language),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_text),
    ("personal-data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokenized documents that pass all stages."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
