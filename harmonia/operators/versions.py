"""Choosing versions: the newest record per key and field-by-field survivorship.

Staging tables accumulate every delivered version of a business key.  These
operators pick the current one.  All of them partition by the business key,
so the work spreads over the cluster; a ``row_number() == 1`` filter lets
Spark insert a partial group limit before the shuffle, so only one candidate
per key and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def newest_first(*cols: ColumnLike) -> list[Column]:
    """Descending order with NULLs last, the usual "latest version" order."""
    return [_col(c).desc_nulls_last() for c in cols]


def latest_record(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order: Sequence[Column],
    before: Column | None = None,
    after: Column | None = None,
) -> DataFrame:
    """One row per key: the first in ``order``.

    ``before`` filters rows before ranking (an older matching version can
    survive a newer non-matching one); ``after`` filters the chosen row (a
    newer non-matching version hides the older ones).  Rows tied on the whole
    order are resolved arbitrarily, so callers add a tie-breaker when it
    matters.
    """
    if before is not None:
        df = df.where(before)
    w = Window.partitionBy(*[_col(k) for k in keys]).orderBy(*order)
    out = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    if after is not None:
        out = out.where(after)
    return out


def best_values(df: DataFrame, groups: Sequence[str], rank: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per group: ``columns`` of its best row, which has the largest ``rank`` values, compared in order.

    The first rank value must not be NULL; a group without such a row gives
    none, nor does a NULL group.  Rows tied on all rank values resolve to the
    smallest values, NULL last.  Two aggregations with partial results take the
    place of a window, so no group has to fit in one task.
    """
    usable = df.dropna(subset=[*groups, rank[0]])
    smallest = F.min(F.struct(*(x for c in columns for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))).alias("_best")
    ties = usable.groupBy(*groups, *(F.col(r).alias(f"_rank_{r}") for r in rank)).agg(smallest)
    best = ties.groupBy(*groups).agg(F.max_by("_best", F.struct(*(f"_rank_{r}" for r in rank))).alias("_best"))
    return best.select(*groups, *(F.col(f"_best.{c}").alias(c) for c in columns))


def propagate_best(df: DataFrame, groups: Sequence[str], rank: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every row with ``columns`` of its group's best row; rows of groups without a best row drop out."""
    return df.drop(*columns).join(best_values(df, groups, rank, columns), list(groups)).select(*df.columns)


def survive_fields(
    df: DataFrame, keys: Sequence[ColumnLike], newest: Column, fields: dict[str, Column]
) -> DataFrame:
    """One row per key; each field survives from the newest version where it is not NULL.

    ``newest`` is a sort key (usually ``struct(update_time, fileid)``) whose
    largest value marks the newest version; struct ordering puts NULL parts
    first, which gives "newest first, NULL times last".  Versions tied on
    ``newest`` resolve to the largest value, so the result is deterministic.
    A single aggregation with map-side partial results replaces one window
    per field.
    """
    return df.groupBy(*[_col(k) for k in keys]).agg(
        *[newest_non_null(expr, newest).alias(name) for name, expr in fields.items()]
    )


def newest_non_null(value: Column, newest: Column) -> Column:
    """Aggregate: ``value`` from the newest row where it is not NULL (ties: the largest value)."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct(newest.alias("o"), value.alias("v"))))
