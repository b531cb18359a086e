"""Joins that link facts to other tables: master ids, reversals, validity ranges.

All are equi-joins on a key (a range join always carries an equality key),
so Spark can hash- or sort-merge-join them without a Cartesian product.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL_PATIENT = ["groupid", "client_ds_id", "patientid"]


def master_links(xwalk: DataFrame, id_column: str = "grp_mpi") -> DataFrame:
    """Distinct (groupid, client_ds_id, patientid, master id) from a crosswalk."""
    return xwalk.select(*LOCAL_PATIENT, id_column).distinct()


def master_ids(df: DataFrame, xwalk: DataFrame, id_column: str = "grp_mpi") -> DataFrame:
    """Inner-join local patient ids to master ids; one row per distinct master id."""
    return df.join(master_links(xwalk, id_column), LOCAL_PATIENT)


def master_id_or_null(df: DataFrame, xwalk: DataFrame, id_column: str = "grp_mpi") -> DataFrame:
    """Left-join the smallest master id per local id; every input row is kept exactly once."""
    best = xwalk.groupBy(*LOCAL_PATIENT).agg(F.min(id_column).alias(id_column))
    return df.join(best, LOCAL_PATIENT, "left")


def drop_reversals(charges: DataFrame, tx: str = "tx_id", reverses: str = "orig_rev_tx_id") -> DataFrame:
    """Remove reversals and the transactions they reverse.

    A reversal row carries the id of the transaction it reverses; both rows
    drop out.  Implemented as an anti join against the set of reversed ids,
    so no row is ever compared with more than its own key.
    """
    reversed_ids = charges.where(F.col(reverses).isNotNull()).select(F.col(reverses).alias(tx)).distinct()
    return charges.where(F.col(reverses).isNull()).join(reversed_ids, [tx], "left_anti")


def join_any_key(df: DataFrame, dim: DataFrame, keys: Sequence[tuple[str, str]], same: Sequence[str] = (), how: str = "left") -> DataFrame:
    """Join rows that agree in any of several pairs of columns (one of ``df``, one of ``dim``), and in all ``same`` columns.

    Each pair is an equi-join of its own that leaves out what an earlier pair
    has joined.  So no OR condition is planned, two rows meet once however many
    of their keys agree, and equal rows of ``df`` stay separate rows.  Columns
    of ``dim`` that ``df`` has too are left out.
    """
    other = dim.select(*(F.col(c).alias(f"_dim_{c}") for c in dim.columns))
    gained = [c for c in dim.columns if c not in df.columns]

    def agree(a: str, b: str) -> Column:
        return F.col(a) == F.col(f"_dim_{b}")

    common = reduce(Column.__and__, (agree(c, c) for c in same), F.lit(True))
    parts, left_over = [], df
    for i, (a, b) in enumerate(keys):
        new = reduce(Column.__and__, (~F.coalesce(agree(*k), F.lit(False)) for k in keys[:i]), F.lit(True))
        parts.append(df.join(other, common & agree(a, b) & new).select(*df.columns, *(F.col(f"_dim_{c}").alias(c) for c in gained)))
        left_over = left_over.join(other, common & agree(a, b), "left_anti")
    if how == "left":
        parts.append(left_over.select("*", *(F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in gained)))
    return reduce(DataFrame.unionByName, parts)


def merge_components(df: DataFrame, keys: Sequence[str], element: str, value: Column, newest: Column, parts: dict[str, str], carry: Sequence[str] = ()) -> DataFrame:
    """The parts of one measurement, sent as separate rows, side by side: one row per key that has any of them.

    ``parts`` maps output column to element.  Of several values of an element
    the ``newest`` counts; a missing part is 0.  ``carry`` columns come from
    the newest row of all.  One aggregation does it, so no half is joined to
    the other.
    """
    found = df.where(F.col(element).isin(*parts.values()) & value.isNotNull())
    sums = [F.coalesce(F.max_by(value, F.when(F.col(element) == name, newest)), F.lit(0)).alias(out) for out, name in parts.items()]
    return found.groupBy(*keys).agg(*(F.max_by(c, newest).alias(c) for c in carry), *sums)


def fill_from_siblings(df: DataFrame, group: Sequence[str], column: str, newest: Column, out: str) -> DataFrame:
    """Add ``out``: the row's own ``column``, or else that of its newest sibling that has one.

    Siblings agree in all ``group`` columns, none of them NULL.  Only rows
    without a value are joined to the siblings.
    """
    known = df.where(F.col(column).isNotNull()).dropna(subset=list(group))
    given = known.groupBy(*group).agg(F.max_by(column, F.struct(newest, column)).alias(out))
    needy = F.col(column).isNull() & reduce(Column.__and__, (F.col(c).isNotNull() for c in group))
    filled = df.where(needy).join(given, list(group), "left").select(*df.columns, out)
    return df.where(~needy).withColumn(out, F.col(column)).unionByName(filled)


def split_cohort(df: DataFrame, kept: DataFrame, keys: Sequence[str], listed: DataFrame, tenant: str = "groupid") -> DataFrame:
    """Cut a shared feed to the cohort ``kept`` (distinct ``keys``) in the tenants that are ``listed``; other tenants keep every row."""
    cut = listed.select(tenant).distinct().withColumn("_listed", F.lit(True))
    member = kept.select(*keys).distinct().withColumn("_member", F.lit(True))
    return df.join(cut, tenant, "left").join(member, list(keys), "left").where("_listed IS NULL OR _member").select(*df.columns)
