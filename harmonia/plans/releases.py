"""A period's release of the pharmacy plan: claim, coverage and identity tables that are checked and delivered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions.hashing import sha256_hex
from harmonia.plans.extracts import PHARMACY_CLAIM_COLUMNS, PLAN_TYPES, member_identities, pharmacy_claims, validation_report
from harmonia.plans.feeds import PERIOD_DROPS
from harmonia.session import work_dir
from harmonia.sources.delivery import write_table
from harmonia.sources.files import consolidate_period, export_delimited
from harmonia.sources.tables import Staging

COVERAGE_COLUMNS = ["member_token", "plan_type"]
IDENTITY_COLUMNS = ["member_token", "grp_mpi", "birth_year", "gender", "zip3"]


def period_release(claims: DataFrame, period: DataFrame, concepts: DataFrame, xwalk: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The tables of a release with the columns they must have.

    ``period`` holds the claims to release, and all ``claims`` tell which plans
    cover a member.  Members appear by their hashed id only.
    """
    released = write_table(pharmacy_claims(period, concepts), "period-claims")
    covered = claims.select(sha256_hex(F.col("memberid")).alias("member_token"), "plan_type").distinct()
    tables = {f"CLAIMS_{plan}": (released.where(F.col("plan_type") == plan), PHARMACY_CLAIM_COLUMNS) for plan in PLAN_TYPES}
    tables |= {f"COVERAGE_{plan}": (covered.where(F.col("plan_type") == plan), COVERAGE_COLUMNS) for plan in PLAN_TYPES}
    return tables | {"IDENTITY": (member_identities(period, xwalk), IDENTITY_COLUMNS)}


def deliver_release(tables: dict[str, tuple[DataFrame, list[str]]], claims_path: str, identity_path: str) -> DataFrame:
    """Check all tables, then export them as headerless gzip text, the identity table to a place of its own.

    Wrong columns in any table end the job before anything is exported.  Dates
    out of range are counted in the report, one row per table, and delivered.
    """
    for name, (table, columns) in tables.items():
        if table.columns != columns:
            raise ValueError(f"{name} has the columns {table.columns}, not {columns}")
    report = None
    for name, (table, columns) in tables.items():
        export_delimited(table, f"{identity_path if name == 'IDENTITY' else claims_path}/{name}")
        if "fill_date" in columns:
            bad = validation_report(table, columns, ["fill_date"]).where("check = 'dates'").select("bad_count")
            facts = table.agg(F.count("*").alias("row_count"), F.min("fill_date").alias("first_fill_date"), F.max("fill_date").alias("last_fill_date")).join(bad)
        else:
            none = F.lit(None).cast("date")
            facts = table.agg(F.count("*").alias("row_count")).select("row_count", none.alias("first_fill_date"), none.alias("last_fill_date"), F.lit(0).cast("bigint").alias("bad_count"))
        row = facts.select(F.lit(name).alias("table_name"), "row_count", "first_fill_date", "last_fill_date", F.col("bad_count").alias("bad_dates"))
        report = row if report is None else report.unionByName(row)
    return report


def claims_period_release(spark: SparkSession, root: str) -> DataFrame:
    """Release the claims of one period of load files."""
    s = Staging(spark, root)
    tables = period_release(s.rx_claims, consolidate_period(s.rx_claims, *PERIOD_DROPS), s.concept_map, s.patient_xwalk)
    return deliver_release(tables, f"{work_dir(spark, 'release')}/claims", f"{work_dir(spark, 'release-identity')}/identity")
