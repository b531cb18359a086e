"""File sources and sinks: delimited feeds, manifests, period consolidation, exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

# Field separator of the control-character-delimited claim feed.
FEED_SEPARATOR = "\u0001"


def read_delimited(
    spark: SparkSession, path: str | Sequence[str], schema: Ty.StructType, sep: str = FEED_SEPARATOR, strip_trailing_dot: bool = True
) -> DataFrame:
    """Read headerless delimited text with a declared schema.

    Every field is read as text first so one trailing '.' can be removed
    from each value; empty fields become NULL; then each field is cast to
    its declared type (a value that does not fit becomes NULL).
    """
    text_schema = Ty.StructType([Ty.StructField(f.name, Ty.StringType()) for f in schema.fields])
    raw = (
        spark.read.option("sep", sep)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(text_schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if strip_trailing_dot:
            c = F.regexp_replace(c, r"\.$", "")
        c = F.when(c != "", c)
        cols.append(c.try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, Ty.StringType) else c.alias(f.name))
    return raw.select(*cols)


def filter_by_manifest(df: DataFrame, manifest: DataFrame, key: str = "fileid") -> DataFrame:
    """Keep rows whose load file is in the manifest (a semi join; repeats kept)."""
    return df.join(manifest.select(key).distinct(), [key], "left_semi").select(*df.columns)


def select_increment(
    staging: dict[str, DataFrame], manifest: DataFrame, dictionaries: Sequence[str], key: str = "fileid"
) -> dict[str, DataFrame]:
    """Apply a load manifest to staging tables; dictionary tables pass whole."""
    return {name: df if name in dictionaries else filter_by_manifest(df, manifest, key) for name, df in staging.items()}


def read_incremental(spark: SparkSession, path: str, start: str, end: str, tenant: str | None = None,
                     dictionary_marker: str = "_ZH_") -> DataFrame:
    """Rows from files modified in the inclusive UTC range [start, end] whose path holds the tenant id.

    Dictionary files (paths containing ``dictionary_marker``) are always
    taken.  The selection uses Parquet file metadata, so no file is copied.
    """
    df = spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_mtime"))
    in_range = (F.col("_mtime") >= F.lit(start).cast("timestamp")) & (F.col("_mtime") <= F.lit(end).cast("timestamp"))
    named = F.lit(True) if tenant is None else F.col("_file").contains(tenant)
    keep = F.col("_file").contains(dictionary_marker) | (in_range & named)
    return df.where(keep).drop("_file", "_mtime")


def take_new_files(spark: SparkSession, feed: str, match: str, table: str, progress: str, run: int, dictionaries: str = "*_ZH_*") -> tuple[DataFrame, DataFrame]:
    """Add the rows of all Parquet files (or folders) under ``feed`` that match and no earlier run took to ``table``.

    The files taken are remembered under ``progress``, by name and not by
    time, so a file that arrives late or carries an old time is taken by the
    next run and none is taken twice, also after a stop part way.  Returns the
    whole table, in which ``run`` tells the run that loaded a row, and the
    files that match ``dictionaries``, which every run reads anew.
    """
    schema = spark.read.parquet(f"{feed}/{match}").schema
    files = spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(f"{feed}/{match}")
    rows = files.withColumn("run", F.lit(run))
    rows.writeStream.option("checkpointLocation", progress).trigger(availableNow=True).start(table, format="parquet").awaitTermination()
    return spark.read.schema(rows.schema).parquet(table), spark.read.parquet(f"{feed}/{dictionaries}")


def consolidate_period(df: DataFrame, first_drop: int, last_drop: int, key: str = "fileid") -> DataFrame:
    """One period table of distinct rows from the drops numbered first..last (missing drops are skipped)."""
    return df.where(F.col(key).between(first_drop, last_drop)).distinct()


def export_delimited(df: DataFrame, path: str, sep: str = "|", timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Headerless gzip-compressed delimited text; NULL as an empty field.

    Text that holds the separator, a quote or a line break stands in double
    quotes, with its own quotes doubled.
    """
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", "false")
        .option("compression", "gzip")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .csv(path)
    )


def read_exported(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "|") -> DataFrame:
    """Read headerless delimited text back as string columns; empty fields become NULL."""
    schema = Ty.StructType([Ty.StructField(c, Ty.StringType()) for c in columns])
    return (
        spark.read.option("sep", sep)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "")
        .schema(schema)
        .csv(path)
    )


def export_verified(df: DataFrame, path: str, fmt: str = "orc") -> tuple[int, int]:
    """Write ``df`` in another columnar format, read it back and fail when row counts differ."""
    spark = df.sparkSession
    rows = Observation("written")
    df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(path)
    written = rows.get["rows"]
    read = spark.read.format(fmt).load(path).count()
    if written != read:
        raise ValueError(f"export to {path} wrote {written} rows but {read} were read back")
    return written, read
