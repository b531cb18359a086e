"""Primary-care relationships from the provider change history (``pcp_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.operators import spans as S
from harmonia.operators.rules import filter_by_rules
from harmonia.sources.delivery import writes_table
from harmonia.sources.tables import Staging

PATIENT_KEY = ["groupid", "client_ds_id", "pat_id"]

# A provider id that ends a relationship without starting a new one.
CLOSING_PROVIDER = "-1"


def live_changes(changes: DataFrame) -> DataFrame:
    """Changes that are not deleted and have a date and a provider; exact repeats once."""
    deleted = F.upper(F.trim(F.col("deleted_yn"))) == "Y"
    return changes.where(
        ~F.coalesce(deleted, F.lit(False)) & F.col("eff_date").isNotNull() & F.col("pcp_prov_id").isNotNull()
    ).distinct()


def relationship_spans(changes: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Primary-care spans: runs of one provider collapsed, the closing id ending a relationship."""
    rows = live_changes(changes)
    if rules is not None:
        rows = filter_by_rules(
            rows, rules, "PROVIDERPATIENTRELATION", "PCP_TYPE_C_INCLUDE", F.trim(F.col("pcp_type_c")), mode="include"
        )
    spans = S.changes_to_spans(
        rows,
        PATIENT_KEY,
        "pcp_prov_id",
        "eff_date",
        # Changes tied on date, update time and file resolve by provider id, so runs are repeatable.
        [F.col("eff_date"), F.col("update_date"), F.col("fileid"), F.col("pcp_prov_id")],
        closing_value=CLOSING_PROVIDER,
        carry=["pcp_type_c"],
    )
    return spans.select(
        "groupid",
        "client_ds_id",
        F.col("pat_id").alias("patientid"),
        F.col("pcp_prov_id").alias("providerid"),
        "startdate",
        "enddate",
        F.col("pcp_type_c").alias("localrelshipcode"),
    )


def open_provider_rows(changes: DataFrame) -> DataFrame:
    return live_changes(changes).where(F.col("pcp_prov_id") != CLOSING_PROVIDER)


def snapshot_spans(changes: DataFrame) -> DataFrame:
    rows = open_provider_rows(changes)
    out = S.snapshots_to_spans(
        rows, PATIENT_KEY, "pcp_prov_id", "eff_date", F.struct("update_date", "fileid", "pcp_prov_id")
    )
    return out.select(
        "groupid", "client_ds_id", F.col("pat_id").alias("patientid"), F.col("pcp_prov_id").alias("providerid"),
        "snapshot_date", "startdate", "enddate",
    )


def merged_provider_spans(changes: DataFrame) -> DataFrame:
    rows = open_provider_rows(changes)
    rows = rows.where(F.col("term_date").isNull() | (F.col("term_date") >= F.col("eff_date")))
    out = S.merge_spans(rows, PATIENT_KEY + ["pcp_prov_id"], "eff_date", "term_date")
    return out.select(
        "groupid", "client_ds_id", F.col("pat_id").alias("patientid"), F.col("pcp_prov_id").alias("providerid"),
        "startdate", "enddate",
    )


def membership_status(versions: DataFrame, changes: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """CURRENT, PAST or NEVER in a primary-care relationship on ``as_of``, per patient."""
    people = versions.select(*PATIENT_KEY).distinct().withColumnRenamed("pat_id", "patientid")
    spans = relationship_spans(changes)
    day = F.lit(as_of).cast("date")
    agg = spans.groupBy("groupid", "client_ds_id", "patientid").agg(
        F.max(((F.col("startdate") <= day) & (F.col("enddate").isNull() | (F.col("enddate") >= day))).cast("int")).alias("_cur"),
        F.max((F.col("startdate") <= day).cast("int")).alias("_past"),
        F.min("startdate").alias("first_start"),
    )
    out = people.join(agg, ["groupid", "client_ds_id", "patientid"], "left")
    status = F.when(F.col("_cur") == 1, F.lit("CURRENT")).when(F.col("_past") == 1, F.lit("PAST")).otherwise(F.lit("NEVER"))
    return out.select(
        "groupid", "client_ds_id", "patientid", status.alias("status"),
        F.when(status != "NEVER", F.col("first_start")).alias("first_start"),
    )


# Jobs over a staging root --------------------------------------------------------


@writes_table
def provider_patient_relation_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return relationship_spans(s.pcp_changes, s.rule_lists)


def snapshot_span_table(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_spans(Staging(spark, root).pcp_changes)


def merged_span_table(spark: SparkSession, root: str) -> DataFrame:
    return merged_provider_spans(Staging(spark, root).pcp_changes)


def pcp_membership_table(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    s = Staging(spark, root)
    return membership_status(s.person_versions, s.pcp_changes, as_of)
