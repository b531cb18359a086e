"""Encounter entities from visit versions (``visit_versions``) and billing.

The current version of an encounter is its newest (update time, then file
id).  Rules come from the per-tenant rule table and are applied with joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions import text as T
from harmonia.operators.conform import conform
from harmonia.operators.links import drop_reversals, join_any_key, master_ids
from harmonia.operators.rules import filter_by_rules, flag_by_rules
from harmonia.operators.versions import latest_record, newest_first
from harmonia.operators.vocab import code_set, map_codes, one_per_key
from harmonia.plans.patients import patients
from harmonia.sources.delivery import write_table, writes_table
from harmonia.sources.tables import Staging

ENCOUNTER_COLUMNS = [
    ("groupid", "string"),
    ("client_ds_id", "int"),
    ("encounterid", "string"),
    ("patientid", "string"),
    ("facilityid", "string"),
    ("admittime", "timestamp_ntz"),
    ("arrivaltime", "timestamp_ntz"),
    ("dischargetime", "timestamp_ntz"),
    ("localpatienttype", "string"),
    ("localdischargedisposition", "string"),
    ("localdrg", "string"),
    ("localencountertype", "string"),
    ("localfinancialclass", "string"),
]

# Placeholder admit and discharge dates, and the end-of-day placeholder discharge time.
PLACEHOLDER_ADMIT = "1900-01-01"
PLACEHOLDER_DISCHARGE = "2100-12-31"
PLACEHOLDER_DISCHARGE_TIME = "23:59:00.000000"

# Discharge dispositions recoded to '00' before release (sensitive statuses).
SENSITIVE_DISCHARGE = ["20", "21", "22", "23", "24", "25", "26", "27", "28", "29", "40", "41", "42"]


def current_visits(visits: DataFrame) -> DataFrame:
    return latest_record(visits, ["pat_enc_csn_id"], newest_first("update_date", "fileid"))


def on_day(ts: Column, day: str) -> Column:
    return F.to_date(ts) == F.lit(day).cast("date")


def clinical_encounters(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Visits and stays from current versions, filtered by tenant rules, sentinel dates cleaned."""
    cur = current_visits(visits)
    status = F.trim(F.col("appt_status_c"))
    kept = filter_by_rules(cur.where(status.isNotNull()), rules, "CLINICALENCOUNTER", "APPT_STATUS_C", status, mode="exclude")
    kept = filter_by_rules(
        kept, rules, "CLINICALENCOUNTER", "ENC_TYPE_C_INCLUDE", F.trim(F.col("enc_type_c")), mode="include", empty_means_all=True
    )
    admit = F.when(~on_day(F.col("hosp_admsn_time"), PLACEHOLDER_ADMIT), F.col("hosp_admsn_time"))
    disch = F.col("hosp_disch_time")
    bad_disch = (
        on_day(disch, PLACEHOLDER_DISCHARGE)
        | (F.date_format(disch, "HH:mm:ss.SSSSSS") == PLACEHOLDER_DISCHARGE_TIME)
        | (disch < admit)
    )
    out = kept.select(
        "groupid",
        "client_ds_id",
        F.col("pat_enc_csn_id").cast("string").alias("encounterid"),
        F.col("pat_id").alias("patientid"),
        F.trim("department_id").alias("facilityid"),
        admit.alias("admittime"),
        F.col("checkin_time").alias("arrivaltime"),
        F.when(~F.coalesce(bad_disch, F.lit(False)), disch).alias("dischargetime"),
        F.trim("adt_pat_class_c").alias("localpatienttype"),
        F.trim("disch_disp_c").alias("localdischargedisposition"),
        F.trim("drg_code").alias("localdrg"),
        F.trim("enc_type_c").alias("localencountertype"),
        F.trim("fin_class_c").alias("localfinancialclass"),
    )
    return conform(out, ENCOUNTER_COLUMNS)


APPOINTMENT_COLUMNS = [
    ("groupid", "string"),
    ("client_ds_id", "int"),
    ("appointmentid", "string"),
    ("patientid", "string"),
    ("appointmentdate", "timestamp_ntz"),
    ("locationid", "string"),
    ("providerid", "string"),
]


def _appointment_rows(visits: DataFrame, rules: DataFrame) -> DataFrame:
    cur = current_visits(visits)
    status = F.trim(F.col("appt_status_c"))
    flagged = flag_by_rules(cur, rules, "APPOINTMENT", "APPT_STATUS_C_INCLUDE", status, "_completed")
    return flagged.select(
        "groupid",
        "client_ds_id",
        F.col("pat_enc_csn_id").cast("string").alias("appointmentid"),
        F.col("pat_id").alias("patientid"),
        F.coalesce(F.col("checkin_time"), F.col("contact_date").cast("timestamp_ntz")).alias("appointmentdate"),
        F.col("department_id").alias("locationid"),
        F.trim("visit_prov_id").alias("providerid"),
        status.alias("appt_status"),
        "_completed",
    )


def appointments(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Appointments whose current version is completed (filter after choosing the version)."""
    rows = _appointment_rows(visits, rules).where(F.col("_completed"))
    return conform(rows, APPOINTMENT_COLUMNS)


def excluded_appointments(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Appointments whose current version is not completed, with that version's status."""
    rows = _appointment_rows(visits, rules).where(~F.col("_completed"))
    return conform(rows, APPOINTMENT_COLUMNS + [("appt_status", "string")])


def facilities(visits: DataFrame) -> DataFrame:
    """One row per tenant and department seen on any encounter version."""
    fac = F.trim(F.col("department_id"))
    rows = visits.where(fac.isNotNull() & (fac != "")).withColumn("facilityid", fac)
    return rows.groupBy("groupid", "facilityid").agg(
        F.min("contact_date").alias("first_seen"),
        F.max("contact_date").alias("last_seen"),
        F.count_distinct("pat_enc_csn_id").alias("encounter_count"),
    )


def latest_completed_visits(visits: DataFrame) -> DataFrame:
    """Per encounter, the newest completed version (filtering before ranking)."""
    best = latest_record(
        visits, ["pat_enc_csn_id"], newest_first("update_date", "fileid"), before=F.trim(F.col("appt_status_c")) == "1"
    )
    return best.select("pat_enc_csn_id", "pat_id", "update_date", "fileid", "department_id")


def normalized_drg(code: Column) -> Column:
    """DRG code to three characters: left-pad shorter codes with zeros, keep the last three of longer ones."""
    t = F.trim(code)
    return F.when(F.length(t) < 3, F.lpad(t, 3, "0")).otherwise(F.substring(t, -3, 3))


def encounter_drgs(visits: DataFrame, concepts: DataFrame) -> DataFrame:
    """Per encounter the first-priority MS and APR diagnosis-related groups, side by side.

    One aggregation per encounter picks, for each vocabulary, the row with
    the smallest priority (NULLs last), then latest update, then largest
    file id.
    """
    rows = visits.where(F.col("drg_code").isNotNull()).select(
        "pat_enc_csn_id",
        normalized_drg(F.col("drg_code")).alias("code"),
        T.trim_upper(F.col("drg_type")).alias("type"),
        "drg_priority",
        "update_date",
        "fileid",
    ).where(F.col("type").isin("MS", "APR"))
    rank = F.struct(F.col("drg_priority").isNotNull(), -F.col("drg_priority"), F.col("update_date"), F.col("fileid"), F.col("code"))
    picked = rows.groupBy("pat_enc_csn_id").agg(
        F.max_by("code", F.when(F.col("type") == "MS", rank)).alias("ms_drg"),
        F.max_by("code", F.when(F.col("type") == "APR", rank)).alias("apr_drg"),
    )
    ms = one_per_key(code_set(concepts, "DRG_MS"), ["local_code"]).select(F.col("local_code").alias("ms_drg"), F.col("cui").alias("ms_drg_cui"))
    apr = one_per_key(code_set(concepts, "DRG_APR"), ["local_code"]).select(
        F.col("local_code").alias("apr_drg"), F.col("cui").alias("apr_drg_cui")
    )
    out = picked.join(ms, ["ms_drg"], "left").join(apr, ["apr_drg"], "left")
    return out.select(F.col("pat_enc_csn_id").alias("encounterid"), "ms_drg", "ms_drg_cui", "apr_drg", "apr_drg_cui")


def masked_discharge_status(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).when(t.isin(SENSITIVE_DISCHARGE), F.lit("00")).otherwise(t)


def masked_encounter_codes(encounters: DataFrame) -> DataFrame:
    return encounters.select(
        "encounterid", "groupid", masked_discharge_status(F.col("localdischargedisposition")).alias("discharge_status")
    )


def age_in_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``; a 29 February birthday falls on 1 March in other years."""
    years = F.year(on) - F.year(born)
    before_birthday = (F.month(on) < F.month(born)) | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.when(born.isNotNull() & on.isNotNull() & (on >= born), years - before_birthday.cast("int")).cast("int")


def ages_at_visit(visits: DataFrame, versions: DataFrame) -> DataFrame:
    cur = current_visits(visits).select("pat_enc_csn_id", "groupid", "client_ds_id", "pat_id", "contact_date")
    dob = patients(versions).select("groupid", "client_ds_id", F.col("patientid").alias("pat_id"), "dateofbirth")
    rows = cur.join(dob, ["groupid", "client_ds_id", "pat_id"], "left")
    return rows.select(
        F.col("pat_enc_csn_id").alias("encounterid"),
        F.col("pat_id").alias("patientid"),
        "contact_date",
        "dateofbirth",
        age_in_years(F.col("dateofbirth"), F.col("contact_date")).alias("age_years"),
    )


def visit_mart(encounters: DataFrame, xwalk: DataFrame, concepts: DataFrame) -> DataFrame:
    linked = master_ids(encounters, xwalk)
    mapped = map_codes(linked, concepts, {"visittype_cui": ("localencountertype", "VISIT_TYPE")})
    return mapped.select("groupid", "grp_mpi", "encounterid", "facilityid", "admittime", "dischargetime", "visittype_cui")


def appointment_mart(appts: DataFrame, xwalk: DataFrame) -> DataFrame:
    linked = master_ids(appts, xwalk)
    return linked.select("groupid", "grp_mpi", "appointmentid", "appointmentdate", "locationid", "providerid")


def unreversed_charges(charges: DataFrame) -> DataFrame:
    return drop_reversals(charges)


def inferred_encounters(charges: DataFrame, visits: DataFrame) -> DataFrame:
    """An encounter per billing account whose unreversed charges carry no encounter id."""
    rows = unreversed_charges(charges).where(F.col("pat_enc_csn_id").isNull() & F.col("hsp_account_id").isNotNull())
    known = visits.where(F.col("hsp_account_id").isNotNull()).select("hsp_account_id").distinct()
    rows = rows.join(known, ["hsp_account_id"], "left_anti")
    first = F.struct(F.col("service_date").isNull(), F.col("service_date"), F.col("tx_id"))
    acc = rows.groupBy("groupid", "client_ds_id", "hsp_account_id").agg(
        F.min_by(F.struct("pat_id", "service_date"), first).alias("_first"),
        F.count_distinct("tx_id").alias("charge_count"),
    )
    return acc.select(
        "groupid",
        "client_ds_id",
        F.concat(F.lit("pb."), F.col("hsp_account_id").cast("string")).alias("encounterid"),
        F.col("_first.pat_id").alias("patientid"),
        F.col("_first.service_date").cast("timestamp_ntz").alias("admittime"),
        "charge_count",
    )


def charge_encounter_links(charges: DataFrame, visits: DataFrame) -> DataFrame:
    """Each charge's encounter: its own id, else via its billing account, else a synthetic id."""
    tx = charges.dropDuplicates(["tx_id"]).select("tx_id", "groupid", "pat_enc_csn_id", "hsp_account_id")
    by_account = (
        visits.where(F.col("hsp_account_id").isNotNull())
        .groupBy("groupid", "hsp_account_id")
        .agg(F.min("pat_enc_csn_id").alias("_acct_csn"))
    )
    rows = tx.join(by_account, ["groupid", "hsp_account_id"], "left")
    enc = (
        F.when(F.col("pat_enc_csn_id").isNotNull(), F.col("pat_enc_csn_id").cast("string"))
        .when(F.col("_acct_csn").isNotNull(), F.col("_acct_csn").cast("string"))
        .when(F.col("hsp_account_id").isNotNull(), F.concat(F.lit("a."), F.col("hsp_account_id").cast("string")))
    )
    link = (
        F.when(F.col("pat_enc_csn_id").isNotNull(), F.lit("CSN"))
        .when(F.col("_acct_csn").isNotNull(), F.lit("ACCOUNT"))
        .when(F.col("hsp_account_id").isNotNull(), F.lit("SYNTHETIC"))
    )
    return rows.select("tx_id", "groupid", enc.alias("encounterid"), link.alias("link"))


def charge_visits(charges: DataFrame, visits: DataFrame) -> DataFrame:
    """Every charge row with each current visit that it names, or that bills to its account; charges without a visit stay.

    A charge that names its visit and shares its account is matched once, and
    charge rows that repeat stay repeated.
    """
    visit = current_visits(visits).select(
        "groupid", F.col("pat_enc_csn_id").alias("encounterid"), F.col("hsp_account_id").alias("visit_account"), "contact_date", F.trim("department_id").alias("facilityid")
    )
    rows = charges.select("groupid", "tx_id", "pat_enc_csn_id", "hsp_account_id", "service_date", "tx_amount")
    matched = join_any_key(rows, visit, [("pat_enc_csn_id", "encounterid"), ("hsp_account_id", "visit_account")], same=["groupid"])
    by = F.when(F.col("encounterid") == F.col("pat_enc_csn_id"), "ENCOUNTER").when(F.col("encounterid").isNotNull(), "ACCOUNT")
    return matched.select("groupid", "tx_id", "service_date", "tx_amount", "encounterid", "contact_date", "facilityid", by.alias("matched_by"))


def encounter_providers(visits: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per encounter, provider and role (visit and billing providers)."""
    cur = current_visits(visits)
    visit_roles = cur.select(
        "groupid", "client_ds_id", "pat_enc_csn_id", "pat_id", F.trim("visit_prov_id").alias("providerid"), F.lit("VISIT").alias("providerrole")
    )
    billing = unreversed_charges(charges).where(F.col("pat_enc_csn_id").isNotNull()).select(
        "groupid", "client_ds_id", "pat_enc_csn_id", "pat_id", F.trim("billing_prov_id").alias("providerid"), F.lit("BILLING").alias("providerrole")
    )
    rows = visit_roles.unionByName(billing).where(F.col("providerid").isNotNull() & (F.col("providerid") != ""))
    grouped = rows.groupBy("groupid", "client_ds_id", "pat_enc_csn_id", "providerid", "providerrole").agg(
        F.min("pat_id").alias("patientid")
    )
    times = cur.select(
        "pat_enc_csn_id",
        F.least(F.col("checkin_time"), F.col("hosp_admsn_time"), F.col("contact_date").cast("timestamp_ntz")).alias("encountertime"),
    )
    out = grouped.join(times, ["pat_enc_csn_id"], "left")
    return out.select(
        "groupid", "client_ds_id", F.col("pat_enc_csn_id").alias("encounterid"), "patientid", "providerid", "providerrole", "encountertime"
    )


# Jobs over a staging root --------------------------------------------------------


@writes_table
def clinical_encounter_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return clinical_encounters(s.visit_versions, s.rule_lists)


@writes_table
def appointment_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return appointments(s.visit_versions, s.rule_lists)


@writes_table
def excluded_appointment_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return excluded_appointments(s.visit_versions, s.rule_lists)


@writes_table
def facility_table(spark: SparkSession, root: str) -> DataFrame:
    return facilities(Staging(spark, root).visit_versions)


def latest_completed_visit_table(spark: SparkSession, root: str) -> DataFrame:
    return latest_completed_visits(Staging(spark, root).visit_versions)


def encounter_drg_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return encounter_drgs(s.visit_versions, s.concept_map)


def masked_discharge_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return masked_encounter_codes(clinical_encounters(s.visit_versions, s.rule_lists))


def age_at_visit_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return ages_at_visit(s.visit_versions, s.person_versions)


@writes_table
def visit_mart_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return visit_mart(clinical_encounters(s.visit_versions, s.rule_lists), s.patient_xwalk, s.concept_map)


@writes_table
def appointment_mart_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return appointment_mart(appointments(s.visit_versions, s.rule_lists), s.patient_xwalk)


def with_inferred_encounters(encounters: DataFrame, inferred: DataFrame) -> DataFrame:
    """The encounter table with the inferred encounters appended; what billing does not tell is NULL."""
    return encounters.unionByName(conform(inferred, ENCOUNTER_COLUMNS))


def inferred_encounter_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the encounter table with the inferred encounters appended; returns the inferred ones."""
    s = Staging(spark, root)
    inferred = write_table(inferred_encounters(s.charge_lines, s.visit_versions), "inferred_encounters")
    write_table(with_inferred_encounters(clinical_encounters(s.visit_versions, s.rule_lists), inferred), "clinical_encounters")
    return inferred


def charge_visit_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return charge_visits(s.charge_lines, s.visit_versions)


def charge_encounter_link_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return charge_encounter_links(s.charge_lines, s.visit_versions)


@writes_table
def encounter_provider_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return encounter_providers(s.visit_versions, s.charge_lines)


def provider_facility_links(visits: DataFrame) -> DataFrame:
    """Provider-to-facility links from current encounters: where each provider saw patients, and when."""
    cur = current_visits(visits).select(
        "groupid", F.trim("visit_prov_id").alias("providerid"), F.trim("department_id").alias("facilityid"), "contact_date", "pat_enc_csn_id"
    )
    rows = cur.where(
        F.col("providerid").isNotNull() & (F.col("providerid") != "") & F.col("facilityid").isNotNull() & (F.col("facilityid") != "")
    )
    return rows.groupBy("groupid", "providerid", "facilityid").agg(
        F.min("contact_date").alias("first_seen"),
        F.max("contact_date").alias("last_seen"),
        F.count("pat_enc_csn_id").alias("encounter_count"),
    )


def provider_facility_table(spark: SparkSession, root: str) -> DataFrame:
    return provider_facility_links(Staging(spark, root).visit_versions)
