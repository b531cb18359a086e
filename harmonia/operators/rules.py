"""Per-tenant rule lists kept as data.

A rule table row is (groupid, client_ds_id, data_src, entity, table_name,
column_name, column_value).  Column names ending in ``_INCLUDE`` or
``_EXCLUDE`` list values; others are switches.  Rules are applied with
semi/anti joins on (tenant, feed, value) rather than by collecting lists to
the driver and splicing them into SQL text, so the rule table never leaves
the cluster and Spark broadcasts it when its checked size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TENANT = ["groupid", "client_ds_id"]


def rule_values(rules: DataFrame, entity: str, column_name: str) -> DataFrame:
    """Distinct (groupid, client_ds_id, rule_value) for one entity and rule column."""
    return (
        rules.where((F.upper(F.col("entity")) == entity.upper()) & (F.upper(F.col("column_name")) == column_name.upper()))
        .select(*TENANT, F.trim(F.col("column_value")).alias("rule_value"))
        .distinct()
    )


def _tenants_with_rule(rules: DataFrame, entity: str, column_name: str) -> DataFrame:
    return rule_values(rules, entity, column_name).select(*TENANT).distinct()


def filter_by_rules(
    df: DataFrame,
    rules: DataFrame,
    entity: str,
    column_name: str,
    value: Column,
    mode: str = "include",
    empty_means_all: bool = False,
) -> DataFrame:
    """Keep (``include``) or drop (``exclude``) rows whose value is on the tenant's list.

    An empty list matches nothing: include keeps no row, exclude keeps all.
    With ``empty_means_all`` an include rule keeps every row of a tenant
    that has no list at all.  A NULL value never matches a list entry.
    """
    vals = rule_values(rules, entity, column_name)
    keyed = df.withColumn("_rule_value", value)
    on = [keyed[c] == vals[c] for c in TENANT] + [keyed["_rule_value"] == vals["rule_value"]]
    if mode == "include":
        hit = keyed.join(vals, on, "left_semi")
        if empty_means_all:
            listed = _tenants_with_rule(rules, entity, column_name)
            unlisted = keyed.join(listed, TENANT, "left_anti")
            hit = hit.unionByName(unlisted)
        return hit.drop("_rule_value")
    if mode == "exclude":
        return keyed.join(vals, on, "left_anti").drop("_rule_value")
    raise ValueError(f"mode must be include or exclude, not {mode!r}")


def flag_by_rules(df: DataFrame, rules: DataFrame, entity: str, column_name: str, value: Column, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's value is on its tenant's list (NULL value: false)."""
    vals = rule_values(rules, entity, column_name).withColumn(flag, F.lit(True))
    keyed = df.withColumn("_rule_value", value)
    out = keyed.join(
        vals.withColumnRenamed("rule_value", "_rv"),
        [keyed[c] == vals[c] for c in TENANT] + [keyed["_rule_value"] == F.col("_rv")],
        "left",
    )
    return out.select(keyed["*"], F.coalesce(F.col(flag), F.lit(False)).alias(flag)).drop("_rule_value")


def rule_switch(rules: DataFrame, entity: str, column_name: str, name: str) -> DataFrame:
    """One row per tenant and feed with the switch value in column ``name``.

    When a tenant lists several values the largest wins, so the result has
    one row per tenant and feed and a join to it cannot fan out.
    """
    return (
        rule_values(rules, entity, column_name)
        .groupBy(*TENANT)
        .agg(F.max("rule_value").alias(name))
    )


def with_switch(df: DataFrame, rules: DataFrame, entity: str, column_name: str, name: str) -> DataFrame:
    """Attach a per-tenant switch value (NULL when the tenant has none)."""
    return df.join(rule_switch(rules, entity, column_name, name), TENANT, "left")
