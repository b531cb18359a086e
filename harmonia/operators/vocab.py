"""Code vocabularies: local code to concept, with sentinels for missing and unmapped codes.

Dictionaries can hold a key twice.  Every lookup first reduces its
dictionary to one row per key (smallest concept id), so a join to it can
never multiply fact rows.  Dictionaries are small relative to facts; Spark
broadcasts them when their checked size is under the broadcast threshold and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Concept ids used when a code is absent or present but not in the vocabulary.
MISSING = "CH999999"
UNMAPPED = "CH999990"


def code_set(concepts: DataFrame, name: str) -> DataFrame:
    """Rows of one code set of the concept map."""
    return concepts.where(F.col("code_set") == name)


def one_per_key(
    df: DataFrame, keys: Sequence[str], pick: str = "cui", carry: Sequence[str] = ()
) -> DataFrame:
    """Reduce a dictionary to one row per key: the smallest ``pick``, with its ``carry`` columns."""
    if not carry:
        return df.groupBy(*keys).agg(F.min(pick).alias(pick))
    chosen = F.min(F.struct(F.col(pick).isNull(), F.col(pick), *[F.col(c) for c in carry])).alias("_m")
    return df.groupBy(*keys).agg(chosen).select(
        *keys, F.col(f"_m.{pick}").alias(pick), *[F.col(f"_m.{c}").alias(c) for c in carry]
    )


def lookup(
    df: DataFrame,
    dictionary: DataFrame,
    code: Column,
    out: str,
    tenant: Column | None = None,
    value: str = "cui",
    sentinels: bool = False,
) -> DataFrame:
    """Attach ``dictionary[value]`` for ``code`` as column ``out``.

    With ``tenant`` the dictionary is keyed by (groupid, local_code): the
    tenant's row wins over a NULL-groupid row.  With ``sentinels`` a NULL or
    empty code yields ``MISSING`` and an unknown code ``UNMAPPED``.
    """
    key = f"_{out}_code"
    keyed = df.withColumn(key, code)
    if tenant is not None:
        tkey = f"_{out}_tenant"
        keyed = keyed.withColumn(tkey, tenant)
        own = dictionary.where(F.col("groupid").isNotNull()).select(
            F.col("groupid").alias(tkey), F.col("local_code").alias(key), F.col(value).alias(f"_{out}_own")
        )
        shared = dictionary.where(F.col("groupid").isNull()).select(
            F.col("local_code").alias(key), F.col(value).alias(f"_{out}_shared")
        )
        joined = keyed.join(own, [tkey, key], "left").join(shared, [key], "left")
        found = F.coalesce(F.col(f"_{out}_own"), F.col(f"_{out}_shared"))
        drop = [tkey, f"_{out}_own", f"_{out}_shared"]
    else:
        d = dictionary.select(F.col("local_code").alias(key), F.col(value).alias(f"_{out}_v"))
        joined = keyed.join(d, [key], "left")
        found = F.col(f"_{out}_v")
        drop = [f"_{out}_v"]
    if sentinels:
        c = F.col(key)
        found = F.when(c.isNull() | (F.trim(c) == ""), F.lit(MISSING)).otherwise(F.coalesce(found, F.lit(UNMAPPED)))
    return joined.withColumn(out, found).drop(key, *drop)


def concept_lookup_table(concepts: DataFrame, sets: list[str]) -> DataFrame:
    """(code_set, groupid, local_code) -> smallest cui, for tenant and shared rows."""
    return one_per_key(concepts.where(F.col("code_set").isin(sets)), ["code_set", "groupid", "local_code"], "cui")


def map_codes(df: DataFrame, concepts: DataFrame, codes: dict[str, tuple[str, str]], tenant: str = "groupid") -> DataFrame:
    """Map several code columns to concepts, each through its own code set.

    ``codes`` maps output column to (source column, code set).  Each column
    is left-joined to its set's tenant rows and shared (NULL groupid) rows,
    both reduced to one row per key; a tenant row beats a shared row.  A
    NULL code gives MISSING and an unknown code UNMAPPED.
    """
    dic = concept_lookup_table(concepts, [s for _, s in codes.values()])
    own = dic.where(F.col("groupid").isNotNull()).select(
        F.col("code_set").alias("_set"), F.col("groupid").alias(tenant), F.col("local_code").alias("_code"), F.col("cui").alias("_own")
    )
    shared = dic.where(F.col("groupid").isNull()).select(
        F.col("code_set").alias("_set"), F.col("local_code").alias("_code"), F.col("cui").alias("_shared")
    )
    out = df
    for out_col, (src, set_name) in codes.items():
        o = own.where(F.col("_set") == set_name).drop("_set").withColumnRenamed("_code", src).withColumnRenamed("_own", f"_o_{out_col}")
        s = shared.where(F.col("_set") == set_name).drop("_set").withColumnRenamed("_code", src).withColumnRenamed(
            "_shared", f"_s_{out_col}"
        )
        out = out.join(o, [tenant, src], "left").join(s, [src], "left")
        out = out.withColumn(
            out_col,
            F.when(F.col(src).isNull(), F.lit(MISSING)).otherwise(
                F.coalesce(F.col(f"_o_{out_col}"), F.col(f"_s_{out_col}"), F.lit(UNMAPPED))
            ),
        ).drop(f"_o_{out_col}", f"_s_{out_col}")
    return out


def describe(df: DataFrame, codes: DataFrame, name: str, code: str, out: str) -> DataFrame:
    """Add ``out``, the description that the code table's set ``name`` gives for column ``code`` in all tenants.

    Of several descriptions the smallest counts; an unknown code gives NULL.
    """
    rows = codes.where((F.col("code_set") == name) & F.col("groupid").isNull())
    texts = rows.groupBy(F.col("code_value").alias("_code")).agg(F.min("description").alias(out))
    return df.join(texts, F.col(code) == F.col("_code"), "left").drop("_code")


def tenant_column(column: str, overrides: dict[str, str], tenant: str = "groupid") -> Column:
    """``column``, or another one for the tenants that ``overrides`` names."""
    value = F.col(column)
    for group, other in overrides.items():
        value = F.when(F.col(tenant) == group, F.col(other)).otherwise(value)
    return value
