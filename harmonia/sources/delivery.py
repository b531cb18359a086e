"""Jobs that deliver their result: written to the shared work folder, then read back."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from harmonia.session import work_dir
from harmonia.sources.files import export_delimited, read_exported

Job = Callable[..., DataFrame]


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table of the shared work folder and return that table."""
    path = f"{work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def writes_table(job: Job) -> Job:
    """The job's rows are written as a table, and the returned DataFrame reads that table.

    ``job.__wrapped__`` gives the rows without writing them.
    """

    @wraps(job)
    def run(spark: SparkSession, root: str, *args, **options) -> DataFrame:
        return write_table(job(spark, root, *args, **options), job.__name__)

    return run


def exports_text(job: Job) -> Job:
    """Like ``writes_table``, and the table is exported as headerless delimited text whose rows are counted."""

    @wraps(job)
    def run(spark: SparkSession, root: str, *args, **options) -> DataFrame:
        table = write_table(job(spark, root, *args, **options), job.__name__)
        path = f"{work_dir(spark, job.__name__)}/export"
        export_delimited(table, path)
        exported, expected = read_exported(spark, path, table.columns).count(), table.count()
        if exported != expected:
            raise ValueError(f"{job.__name__}: {expected} rows, but the exported files hold {exported}")
        return table

    return run
