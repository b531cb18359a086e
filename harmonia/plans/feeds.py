"""Jobs around loads and exports: manifests, period tables, export round trips, message assembly."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.plans.labs import lab_results
from harmonia.plans.medications import PRESCRIPTION_EXTRACT_COLUMNS, prescription_extract
from harmonia.session import work_dir
from harmonia.sources.delivery import write_table
from harmonia.sources import files
from harmonia.sources.tables import Staging

# Load files of one clinical-event increment (inclusive range of file ids).
INCREMENT_FILEIDS = (303000, 303099)
# Weekly claim drops making up one period (inclusive range of file ids).
PERIOD_DROPS = (800300, 800312)


def increment_manifest(spark: SparkSession, first: int, last: int) -> DataFrame:
    """A manifest of load file ids ``first..last`` as a one-column table."""
    return spark.range(first, last + 1).select(F.col("id").alias("fileid"))


def manifest_increment(spark: SparkSession, root: str) -> DataFrame:
    """Write the clinical-event rows of the manifest's load files, and the whole concept map; returns the events."""
    s = Staging(spark, root)
    selected = files.select_increment(
        {"clinical_events": s.clinical_events, "concept_map": s.concept_map},
        increment_manifest(spark, *INCREMENT_FILEIDS),
        dictionaries=["concept_map"],
    )
    return {name: write_table(rows, name) for name, rows in selected.items()}["clinical_events"]


def claims_period(spark: SparkSession, root: str) -> DataFrame:
    """One period table of distinct claim rows from its weekly drops, written and read back."""
    table = files.consolidate_period(Staging(spark, root).rx_claims, *PERIOD_DROPS)
    path = os.path.join(work_dir(spark, "claims-period"), "rx_claims_period")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prescription_export_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the prescription extract as headerless gzip pipe-delimited text and read it back."""
    s = Staging(spark, root)
    extract = prescription_extract(s.med_orders, s.rule_lists, s.concept_map, s.patient_xwalk)
    path = os.path.join(work_dir(spark, "prescription-export"), "prescriptions")
    files.export_delimited(extract, path)
    return files.read_exported(spark, path, PRESCRIPTION_EXTRACT_COLUMNS)


def lab_result_export_check(spark: SparkSession, root: str, fmt: str = "orc") -> DataFrame:
    """Write the lab result table in another columnar format, read it back, compare counts."""
    s = Staging(spark, root)
    table = lab_results(s.clinical_events, s.rule_lists)
    path = os.path.join(work_dir(spark, "export-verified"), "labresult")
    written, read = files.export_verified(table, path, fmt)
    return spark.createDataFrame(
        [("build_labresult", written, read, written == read)], "table_name string, written_count bigint, read_count bigint, ok boolean"
    )


def assemble_messages(msh: DataFrame, pid: DataFrame, pv1: DataFrame) -> DataFrame:
    """Join header, patient and visit segments on message id; derive patient and encounter ids.

    Segment tables carry ``messageid`` and component columns named
    ``<SEG>_F<field>_C<component>``.  The patient id is the identifier
    component qualified by its assigning authority when present; the
    encounter id is the patient account number, else the message id.
    """
    rows = msh.join(pid, ["messageid"], "left").join(pv1, ["messageid"], "left")
    patient = F.when(F.col("PID_F3_C4").isNotNull() & (F.trim("PID_F3_C4") != ""), F.concat_ws(".", F.trim("PID_F3_C4"), F.trim("PID_F3_C1"))).otherwise(
        F.trim("PID_F3_C1")
    )
    encounter = F.coalesce(F.when(F.trim("PID_F18_C1") != "", F.trim("PID_F18_C1")), F.concat(F.lit("m."), F.col("messageid")))
    return rows.select(
        "messageid",
        F.try_to_timestamp(F.col("MSH_F7_C1"), F.lit("yyyyMMddHHmmss")).alias("message_time"),
        patient.alias("patientid"),
        encounter.alias("encounterid"),
        F.try_to_timestamp(F.col("PID_F7_C1"), F.lit("yyyyMMdd")).cast("date").alias("dateofbirth"),
        F.trim("PV1_F2_C1").alias("patient_class"),
        F.try_to_timestamp(F.col("PV1_F44_C1"), F.lit("yyyyMMddHHmmss")).alias("admittime"),
        F.try_to_timestamp(F.col("PV1_F45_C1"), F.lit("yyyyMMddHHmmss")).alias("dischargetime"),
    )


# The name of an extract package inside a file name: version, time and number.
PACKAGE = r"((?:17\.3|4\.0|3\.11)_[0-9]{14}_[0-9]{1,5})"


def load_file_dates(params: DataFrame, today: str) -> DataFrame:
    """The date of each load file, from the parameters of the package it came in.

    A package's context is dated by its from-date unless that is a placeholder
    before 2000, then by a to-date that is not far in the future, then by the
    as-of date.  The latest context counts.
    """

    def package(text: Column) -> Column:
        return F.nullif(F.regexp_extract(text, PACKAGE, 1), F.lit(""))

    def day(name: str) -> Column:
        text = F.min(F.when(F.col("parameter") == name, F.col("value")))
        return F.when(text.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_timestamp(text, F.lit("MM/dd/yyyy"))).cast("date").alias(name)

    loaded = F.col("parameter") == "LOADED"
    files = params.where(loaded).select("fileid", package(F.col("value")).alias("package")).where("package IS NOT NULL").distinct()
    contexts = params.where(~loaded).groupBy("fileid", "context_id").agg(
        package(F.min(F.when(F.col("parameter") == "FILENAME", F.col("value")))).alias("package"), day("FROMDATE"), day("TODATE"), day("ASOFDATE")
    )
    soon = F.date_add(F.lit(today).cast("date"), 30)
    date = F.when(F.col("FROMDATE") >= F.lit("2000-01-01").cast("date"), F.col("FROMDATE")).when(F.col("TODATE") < soon, F.col("TODATE")).otherwise(F.col("ASOFDATE"))
    packages = contexts.groupBy("package").agg(F.max(date).alias("filedate"))
    return files.join(packages, "package").groupBy("fileid").agg(F.max("filedate").alias("filedate"))


def load_file_date_table(spark: SparkSession, root: str, today: str = "2024-12-31") -> DataFrame:
    return load_file_dates(Staging(spark, root).load_params, today)
