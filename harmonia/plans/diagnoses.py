"""Diagnoses: the canonical diagnosis table, code-system normalization and the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.functions import codes as C
from harmonia.operators.conform import conform
from harmonia.operators.links import master_ids
from harmonia.operators.rules import filter_by_rules, with_switch
from harmonia.operators.vocab import code_set
from harmonia.sources.delivery import writes_table
from harmonia.sources.tables import Staging

DIAGNOSIS_COLUMNS = [
    ("groupid", "string"),
    ("client_ds_id", "int"),
    ("patientid", "string"),
    ("encounterid", "string"),
    ("dx_timestamp", "timestamp_ntz"),
    ("localdiagnosis", "string"),
    ("codetype", "string"),
    ("primarydiagnosis", "int"),
    ("sourceid", "string"),
]


def resolve_local_codes(dx: DataFrame, concepts: DataFrame) -> DataFrame:
    """Fill missing diagnosis codes from the local-id history valid on the diagnosis date.

    Adds ``_code`` and ``_code_system``.  The history lookup runs on the
    distinct (local id, day) pairs that need it, so the range join touches
    each pair once however many rows share it.
    """
    code = F.upper(F.trim(F.col("dx_code")))
    rows = dx.withColumn("_given", F.when(code != "", code)).withColumn("_day", F.to_date("dx_date"))
    need = rows.where(F.col("_given").isNull() & F.col("dx_id").isNotNull()).select("dx_id", "_day").distinct()
    # An entry without a mapped code must not hide one that has it.
    hist = code_set(concepts, "EDG_HISTORY").where(F.col("mapped_value").isNotNull()).select(
        F.col("local_code").alias("_h_id"), "eff_start", "eff_end", "mapped_value", "description"
    )
    within = (F.col("eff_start").isNull() | (F.col("_day") >= F.col("eff_start"))) & (F.col("eff_end").isNull() | (F.col("_day") <= F.col("eff_end")))
    resolved = (
        need.join(hist, (need["dx_id"] == hist["_h_id"]) & within)
        .groupBy("dx_id", "_day")
        .agg(F.min(F.struct("mapped_value", "description")).alias("_hist"))
    )
    current = (
        code_set(concepts, "EDG_CURRENT")
        .where(F.col("mapped_value").isNotNull())
        .groupBy(F.col("local_code").alias("dx_id"))
        .agg(F.min(F.struct("mapped_value", "description")).alias("_cur"))
    )
    out = rows.join(resolved, ["dx_id", "_day"], "left").join(current, ["dx_id"], "left")
    mapped = F.coalesce(F.col("_hist"), F.col("_cur"))
    return out.withColumns(
        {
            "_code": F.coalesce(F.col("_given"), mapped["mapped_value"]),
            "_code_system": F.when(F.col("_given").isNull(), mapped["description"]),
        }
    ).drop("_hist", "_cur", "_day")


def diagnoses(dx: DataFrame, concepts: DataFrame, rules: DataFrame) -> DataFrame:
    """Diagnoses with codes resolved by date, dual ICD-9/ICD-10 coding settled per tenant."""
    kept = filter_by_rules(dx, rules, "DIAGNOSIS", "DX_SOURCE_EXCLUDE", F.trim(F.col("dx_source")), mode="exclude")
    kept = kept.where(F.upper(F.trim(F.col("dx_status"))).isNull() | (F.upper(F.trim(F.col("dx_status"))) != "DELETED"))
    rows = resolve_local_codes(kept, concepts).where(F.col("_code").isNotNull() & (F.col("_code") != ""))
    declared = C.declared_dx_type(F.col("code_type"))
    rows = rows.withColumn("codetype", F.when(F.col("_given").isNotNull(), declared).otherwise(F.upper(F.col("_code_system"))))
    rows = with_switch(rows, rules, "DIAGNOSIS", "DUAL_CODE_RULE", "_dual_rule")
    # Which code systems each (tenant, encounter, line) holds: a partial aggregation joined back, so a hot
    # line is combined map-side and the join can be split by adaptive skew handling.
    line = ["groupid", "client_ds_id", "pat_enc_csn_id", "line"]
    systems = rows.groupBy(*line).agg(
        F.max((F.col("codetype") == "ICD9").cast("int")).alias("_has9"),
        F.max((F.col("codetype") == "ICD10").cast("int")).alias("_has10"),
    )
    rows = rows.join(systems, [rows[c].eqNullSafe(systems[c]) for c in line], "left").select(rows["*"], "_has9", "_has10")
    before = F.coalesce((F.col("dx_date") < F.lit(C.ICD10_CUTOVER).cast("timestamp_ntz")), F.lit(False))
    wrong_side = ((F.col("codetype") == "ICD10") & before) | ((F.col("codetype") == "ICD9") & ~before)
    drop = (F.upper(F.trim(F.col("_dual_rule"))) == "Y") & (F.col("_has9") == 1) & (F.col("_has10") == 1) & wrong_side
    rows = rows.where(~F.coalesce(drop, F.lit(False)))
    out = rows.select(
        "groupid",
        "client_ds_id",
        F.col("pat_id").alias("patientid"),
        F.col("pat_enc_csn_id").cast("string").alias("encounterid"),
        F.col("dx_date").alias("dx_timestamp"),
        F.col("_code").alias("localdiagnosis"),
        "codetype",
        F.when(F.upper(F.trim(F.col("primary_yn"))) == "Y", 1).otherwise(0).alias("primarydiagnosis"),
        F.col("dx_source").alias("sourceid"),
    ).distinct()
    return conform(out, DIAGNOSIS_COLUMNS)


def dx_dictionary_hits(concepts: DataFrame) -> DataFrame:
    """local_code -> whether it is a known ICD-9 and/or ICD-10 diagnosis code."""
    return (
        concepts.where(F.col("code_set").isin("DX_ICD9", "DX_ICD10"))
        .groupBy(F.col("local_code").alias("_dx_key"))
        .agg(
            F.max((F.col("code_set") == "DX_ICD9").cast("int")).alias("_in9"),
            F.max((F.col("code_set") == "DX_ICD10").cast("int")).alias("_in10"),
        )
    )


def with_normalized_dx(df: DataFrame, code: Column, declared: Column, dx_date: Column, concepts: DataFrame,
                       type_out: str = "codetype", mapped_out: str = "mappeddiagnosis") -> DataFrame:
    """Add the inferred code system and the dotted code for each diagnosis code."""
    keyed = df.withColumns({"_dx_key": code, "_dx_decl": declared, "_dx_day": dx_date})
    joined = keyed.join(dx_dictionary_hits(concepts), ["_dx_key"], "left")
    t = C.dx_code_type(
        F.col("_dx_key"), F.col("_dx_decl"), F.coalesce(F.col("_in9"), F.lit(0)) == 1, F.coalesce(F.col("_in10"), F.lit(0)) == 1, F.col("_dx_day")
    )
    return (
        joined.withColumn(type_out, t)
        .withColumn(mapped_out, C.dotted_dx(F.col("_dx_key"), F.col(type_out)))
        .drop("_dx_key", "_dx_decl", "_dx_day", "_in9", "_in10")
    )


def normalized_diagnoses(dx: DataFrame, concepts: DataFrame) -> DataFrame:
    """Each distinct (code, declared type, date) with its code system and dotted form."""
    base = dx.select(
        C.clean_dx_code(F.col("dx_code")).alias("dx_code"),
        C.declared_dx_type(F.col("code_type")).alias("code_type"),
        "dx_date",
    ).where(F.col("dx_code").isNotNull() & (F.col("dx_code") != "")).distinct()
    out = with_normalized_dx(base, F.col("dx_code"), F.col("code_type"), F.col("dx_date"), concepts)
    return out.select("dx_code", "code_type", "dx_date", "codetype", "mappeddiagnosis")


def mapped_diagnoses(dx_rows: DataFrame, concepts: DataFrame) -> DataFrame:
    """Canonical diagnosis rows with mapped code and code system (mapped_codetype)."""
    return with_normalized_dx(
        dx_rows,
        C.clean_dx_code(F.col("localdiagnosis")),
        C.declared_dx_type(F.col("codetype")),
        F.col("dx_timestamp"),
        concepts,
        type_out="mapped_codetype",
    )


def diagnosis_mart(dx_rows: DataFrame, xwalk: DataFrame, concepts: DataFrame) -> DataFrame:
    """Normalized, non-null diagnosis codes per master patient with a problem-list flag."""
    mapped = mapped_diagnoses(dx_rows, concepts).where(F.col("mappeddiagnosis").isNotNull())
    linked = master_ids(mapped, xwalk)
    return linked.select(
        "groupid",
        "grp_mpi",
        "encounterid",
        "dx_timestamp",
        "mappeddiagnosis",
        F.col("mapped_codetype").alias("codetype"),
        "primarydiagnosis",
        F.when(F.col("sourceid") == "PROBLEM", F.lit("Y")).otherwise(F.lit("N")).alias("problemlist_flag"),
    ).distinct()


def encounter_dx_lists(dx: DataFrame) -> DataFrame:
    """Per encounter, its distinct diagnosis codes sorted and joined, with the primary-slot code."""
    code = C.clean_dx_code(F.col("dx_code"))
    rows = dx.where(F.col("pat_enc_csn_id").isNotNull()).withColumn("_code", code).where(
        F.col("_code").isNotNull() & (F.col("_code") != "")
    )
    per_code = rows.groupBy("pat_enc_csn_id", "_code").agg(F.max((F.col("line") == 1).cast("int")).alias("_primary"))
    return per_code.groupBy("pat_enc_csn_id").agg(
        F.array_join(F.array_sort(F.collect_list("_code")), ",").alias("dx_list"),
        F.count("_code").alias("dx_count"),
        F.min(F.when(F.col("_primary") == 1, F.col("_code"))).alias("primary_code"),
    )


def top_codes_per_encounter(
    mapped: DataFrame, n: int, code: str, order: list[Column], prefix: str, missing: str, key: str = "encounterid"
) -> DataFrame:
    """The first ``n`` codes per encounter as columns prefix1..prefixN; missing slots get ``missing``.

    A window keeps at most ``n`` rows per encounter before they are pivoted,
    so no encounter's codes are ever gathered into one list.
    """
    w = Window.partitionBy(key).orderBy(*order)
    ranked = mapped.withColumn("_slot", F.row_number().over(w)).where(F.col("_slot") <= n)
    wide = ranked.groupBy(key).agg(
        *[F.max(F.when(F.col("_slot") == i, F.col(code))).alias(f"{prefix}{i}") for i in range(1, n + 1)]
    )
    return wide.select(key, *[F.coalesce(F.col(f"{prefix}{i}"), F.lit(missing)).alias(f"{prefix}{i}") for i in range(1, n + 1)])


# Jobs over a staging root --------------------------------------------------------


@writes_table
def diagnosis_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return diagnoses(s.dx_events, s.concept_map, s.rule_lists)


def normalized_diagnosis_codes(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return normalized_diagnoses(s.dx_events, s.concept_map)


@writes_table
def diagnosis_mart_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return diagnosis_mart(diagnoses(s.dx_events, s.concept_map, s.rule_lists), s.patient_xwalk, s.concept_map)


def encounter_dx_list_table(spark: SparkSession, root: str) -> DataFrame:
    return encounter_dx_lists(Staging(spark, root).dx_events)
