"""Column-level mapping helpers: sentinels, cascades, guards and value classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_column(c: Column, prefix: str | None = None, null_if: Sequence[str] = (), null_if_not: Sequence[str] | None = None) -> Column:
    """A copy of ``c`` with deny-listed values, or values outside an allow-list, turned NULL, then prefixed.

    Deny-list, allow-list and prefix all apply when given together.
    """
    keep = F.lit(True)
    if null_if:
        keep = keep & ~c.isin(list(null_if))
    if null_if_not is not None:
        keep = keep & c.isin(list(null_if_not))
    out = F.when(keep, c)
    return F.concat(F.lit(prefix), out) if prefix else out


def cascade(columns: Sequence[Column], null_if: Sequence[str] = (), check_each: bool = False) -> Column:
    """The first non-null of several columns.

    By default sentinels are tested after coalescing, so a sentinel in the
    first column hides later values; with ``check_each`` every candidate is
    tested first and the first clean value wins.
    """
    if check_each:
        return F.coalesce(*[F.when(~c.isin(list(null_if)), c) if null_if else c for c in columns])
    first = F.coalesce(*columns)
    return F.when(~first.isin(list(null_if)), first) if null_if else first


def keep_if(value: Column, condition: Column) -> Column:
    """``value`` where ``condition`` holds, else NULL (guards by another column, a length or a pattern)."""
    return F.when(condition, value)


def classify(value: Column, rules: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """Label by the first regular expression that matches, in order; ``default`` when none does."""
    expr = None
    for pattern, label in rules:
        expr = F.when(value.rlike(pattern), F.lit(label)) if expr is None else expr.when(value.rlike(pattern), F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def band(value: Column, bands: Sequence[tuple[float, float, str]], default: str | None = None) -> Column:
    """Label a number by the first [low, high) band holding it."""
    expr = None
    for low, high, label in bands:
        cond = (value >= low) & (value < high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
