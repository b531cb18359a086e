"""Resolve staging tables by name under one or more roots.

A table may be delivered as ``<root>/<name>.parquet`` (file or folder) or as a
plain folder ``<root>/<name>``, in lower or upper case.  The first root that
holds the table wins, so an override root can shadow the default staging
root table by table.
"""

from __future__ import annotations

import glob
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _candidates(root: str, name: str) -> list[str]:
    forms = []
    for n in (name, name.lower(), name.upper()):
        forms += [os.path.join(root, f"{n}.parquet"), os.path.join(root, n)]
    seen: list[str] = []
    for f in forms:
        if f not in seen:
            seen.append(f)
    return seen


def _exists(path: str) -> bool:
    if "://" not in path:
        return os.path.exists(path) or bool(glob.glob(path))
    try:
        SparkSession.active().read.format("binaryFile").load(path)  # looks for the path and opens no file
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def locate_table(roots: str | Sequence[str], name: str) -> str:
    """Path of the first layout of ``name`` found under the roots, in order; remote roots are asked through Spark."""
    if isinstance(roots, str):
        roots = [roots]
    for root in roots:
        for path in _candidates(root, name):
            if _exists(path):
                return path
    raise FileNotFoundError(f"table {name!r} not found under {list(roots)}")


def read_table(spark: SparkSession, roots: str | Sequence[str], name: str, merge_schema: bool = True) -> DataFrame:
    """Read one staging table as a DataFrame.

    Deliveries gain columns over time, so Parquet schemas are merged across
    files by default.  Merging reads every file footer; a table whose files
    share one schema can skip it with ``merge_schema=False``.
    """
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(locate_table(roots, name))


class Staging:
    """Lazy access to the staging and mapping tables under a root.

    Each table is read once per instance; nothing is scanned until an action
    runs, and Catalyst prunes columns and pushes filters into every scan.
    """

    def __init__(self, spark: SparkSession, root: str | Sequence[str], merge_schema: bool = True):
        self.spark = spark
        self.root = root
        self.merge_schema = merge_schema
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name, self.merge_schema)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def read_tenant_slice(spark: SparkSession, roots: str | Sequence[str], name: str, filters: dict[str, str]) -> DataFrame:
    """Read a built table for one tenant or source, applying each filter only where its column exists.

    ``filters`` maps a column to a SQL LIKE pattern (e.g. ``{"groupid": "H1%",
    "datasrc": "ehr%"}``); filters on absent columns are skipped, so one call
    works across tables with different layouts.  The filters reach the
    Parquet scan as pushed predicates.
    """
    df = read_table(spark, roots, name)
    present = {c.lower(): c for c in df.columns}
    for column, pattern in filters.items():
        if column.lower() in present:
            df = df.where(df[present[column.lower()]].like(pattern))
    return df
