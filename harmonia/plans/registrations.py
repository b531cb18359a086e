"""One person's registrations in agreement: all take the name and birth date of the person's best one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions.columns import cascade, classify, keep_if, map_column
from harmonia.functions.text import clean_ssn, standardize_text
from harmonia.operators.links import LOCAL_PATIENT, master_links
from harmonia.operators.versions import latest_record, newest_first, propagate_best
from harmonia.sources.tables import Staging


def unified_registrations(versions: DataFrame, xwalk: DataFrame) -> DataFrame:
    """One row per person and local id, with the values of the person's latest registration (then largest file, then local id).

    Values come as delivered, NULL included.  Registrations that belong to no
    person drop out, and so do persons whose registrations have no time.
    """
    rows = versions.select(
        "groupid", "client_ds_id", F.col("pat_id").alias("patientid"), F.col("pat_id").alias("best_patientid"), "name_last", "name_first", "birth_dt_tm", "updt_dt_tm", "fileid",
        F.col("pat_id").alias("_local"),
    )
    linked = rows.join(master_links(xwalk, "hgpid"), LOCAL_PATIENT)
    best = propagate_best(linked, ["hgpid"], ["updt_dt_tm", "fileid", "_local"], ["name_last", "name_first", "birth_dt_tm", "best_patientid"])
    return best.select("hgpid", *LOCAL_PATIENT, "best_patientid", "name_last", "name_first", "birth_dt_tm").distinct()


# What match keys are made of; it also settles ties between versions.
KEY_FIELDS = ["pat_mrn_id", "name_last", "name_first", "email", "ssn", "home_ph_area", "home_ph_exch", "home_ph_num", "birth_dt_tm", "sex_cd"]


def match_keys(versions: DataFrame) -> DataFrame:
    """Standardized keys for matching persons across tenants, from each patient's newest registration.

    A key that is malformed or a placeholder is NULL, so it never matches:
    names are letters only and no test names, phones have all three parts, and
    record numbers carry their tenant.  ``contact`` is the e-mail address or,
    without a usable one, the phone.
    """
    current = latest_record(versions, ["groupid", "client_ds_id", "pat_id"], [*newest_first("updt_dt_tm", "fileid"), *(F.col(c).asc_nulls_last() for c in KEY_FIELDS)])
    name = [standardize_text(F.upper(c), remove="[^\\p{L}]", match="^..", mismatch="^(ZZ|TEST)") for c in ("name_last", "name_first")]
    parts = [F.col(f"home_ph_{p}") for p in ("area", "exch", "num")]
    whole = (F.length(parts[0]) == 3) & (F.length(parts[1]) == 3) & (F.length(parts[2]) == 4)
    phone = keep_if(F.concat(*parts), whole)
    sex = classify(F.trim(F.lower("sex_cd")), [("^f", "F"), ("^m", "M")])
    return current.select(
        "groupid", "client_ds_id", F.col("pat_id").alias("patientid"), clean_ssn(F.col("ssn")).alias("ssn"), F.concat(name[0], F.lit(","), name[1]).alias("name"), F.to_date("birth_dt_tm").alias("birth_date"),
        F.concat(F.col("groupid"), F.lit("."), map_column(F.trim("pat_mrn_id"), null_if=["", "0", "-1"])).alias("record_number"), phone.alias("phone"),
        cascade([standardize_text(F.lower("email"), match="^[^@ ]+@[^@ ]+$"), phone], null_if=["0000000000"], check_each=True).alias("contact"), sex.alias("sex"),
    )


def match_key_table(spark: SparkSession, root: str) -> DataFrame:
    return match_keys(Staging(spark, root).person_versions)


def unified_registration_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return unified_registrations(s.person_versions, s.patient_xwalk)
