"""Database import and export through Spark's JDBC source and sink.

Imports are split on a numeric column so each executor reads one range;
exports overwrite one table per entity folder.  No database is bundled: the
caller passes the URL and connection properties of an existing one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Import a table (or ``(query) alias``) in ``partitions`` parallel range reads on ``split_by``."""
    return spark.read.jdbc(
        url=url,
        table=table,
        column=split_by,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=dict(properties or {}),
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Overwrite one database table with ``df``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=props)


def export_entity_folders(
    spark: SparkSession, root: str, url: str, suffix: str = "", properties: dict[str, str] | None = None
) -> dict[str, int]:
    """Overwrite one database table per entity folder under ``root`` (table name = folder name + suffix)."""
    counts = {}
    for name in sorted(os.listdir(root)):
        path = os.path.join(root, name)
        if not os.path.isdir(path) or name.startswith((".", "_")):
            continue
        df = spark.read.parquet(path)
        write_jdbc(df, url, f"{name}{suffix}", properties)
        counts[name] = df.count()
    return counts
