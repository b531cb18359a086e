"""Reading corpus tables and writing intermediate ones to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.session import work_dir
from harmonia.sources.tables import read_table

# With this setting Spark removes the shuffle files of a query when the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark hands rows to Python workers in batches of at most this size.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, merge_schema=False)


def limit_batches(spark: SparkSession) -> None:
    """Let Python workers get whole texts a few megabytes at a time, unless the session has a limit of its own.

    Without one a batch has 10,000 rows, however long their texts are, and
    both the executor and its workers keep the memory that it took.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    The written table cuts the lineage: a lost executor costs a re-read of
    its files, not a recomputation of everything before them.  Nothing reads
    the shuffle files of the write again, so they go as soon as it is done.
    """
    spark = df.sparkSession
    path, before = work_dir(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, label: str, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, shared evenly among the values of ``label``.

    Rows are chosen by a hash of ``key``, so the choice does not depend on
    how Spark partitions the table.  ``label`` must have few values.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not counts:
        return df
    each = max_rows / len(counts)
    share = F.coalesce(*[F.when(F.col(label).eqNullSafe(F.lit(v)), F.lit(min(1.0, each / n))) for v, n in counts.items()])
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < share * 1_000_000)


def packed(docs: DataFrame, text: str) -> DataFrame:
    """``text`` and, in one column ``row``, all other columns, whose names then clash with nothing an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(F.struct(*others).alias("row"), F.col(f"`{text}`").alias("text"))


def unpacked(rows: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The columns that ``packed`` put away, in their own order, with ``text`` as it is now."""
    return rows.select(*(F.col("text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in columns))
