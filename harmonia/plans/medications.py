"""Medication orders: the canonical order table, drug normalization, release steps, the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions import codes as C
from harmonia.functions import labs as L
from harmonia.functions import text as T
from harmonia.functions.hashing import sha256_hex
from harmonia.operators.conform import conform
from harmonia.operators.links import master_id_or_null, master_ids
from harmonia.operators.rules import filter_by_rules, rule_values
from harmonia.operators.versions import latest_record, newest_first
from harmonia.operators.vocab import code_set, one_per_key
from harmonia.sources.delivery import exports_text, writes_table
from harmonia.sources.tables import Staging

RX_ORDER_COLUMNS = [
    ("rxid", "bigint"),
    ("groupid", "string"),
    ("client_ds_id", "int"),
    ("patientid", "string"),
    ("encounterid", "bigint"),
    ("localmedcode", "string"),
    ("localdescription", "string"),
    ("localndc", "string"),
    ("issuedate", "timestamp_ntz"),
    ("startdate", "timestamp_ntz"),
    ("stopdate", "timestamp_ntz"),
    ("localdose", "string"),
    ("localroute", "string"),
    ("orderstatus", "string"),
]

# An open-ended stop date placeholder.
OPEN_END = "2100-12-31"


def current_orders(orders: DataFrame) -> DataFrame:
    return latest_record(orders, ["order_med_id"], newest_first("update_date", "fileid"))


def rx_orders(orders: DataFrame, rules: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Current version of each order; orders ever in an excluded status are dropped whole.

    The ids of orders with an excluded version are found with a broadcast
    semi join against the rule list and removed with an anti join, so the
    version ranking keeps its map-side partial limit and a hot order id is
    reduced before the shuffle.
    """
    excluded = filter_by_rules(
        orders.select("order_med_id", "groupid", "client_ds_id", "order_status_c"),
        rules, "RXORDER", "ORDER_STATUS_C_EXCLUDE", F.trim(F.col("order_status_c")), mode="include",
    ).select("order_med_id").distinct()
    cur = current_orders(orders).join(excluded, ["order_med_id"], "left_anti")
    stop = F.coalesce(F.col("discon_time"), F.col("end_date"))
    placeholder_or_inverted = F.coalesce(F.to_date(stop) == F.lit(OPEN_END).cast("date"), F.lit(False)) | F.coalesce(
        stop < F.col("start_date"), F.lit(False)
    )
    stop = F.when(~placeholder_or_inverted, stop)
    out = cur.select(
        F.col("order_med_id").alias("rxid"),
        "groupid",
        "client_ds_id",
        F.col("pat_id").alias("patientid"),
        F.col("pat_enc_csn_id").alias("encounterid"),
        F.col("medication_id").alias("localmedcode"),
        F.trim("med_name").alias("localdescription"),
        F.trim("ndc_code").alias("localndc"),
        F.col("ordering_date").alias("issuedate"),
        F.col("start_date").alias("startdate"),
        stop.alias("stopdate"),
        F.trim("dose").alias("localdose"),
        T.trim_upper(F.col("route")).alias("localroute"),
        F.trim("order_status_c").alias("orderstatus"),
        *[v.alias(k) for k, v in dict(carry or {}).items()],
    )
    return conform(out, RX_ORDER_COLUMNS + [(k, out.schema[k].dataType.simpleString()) for k in dict(carry or {})])


def med_dictionary(concepts: DataFrame) -> DataFrame:
    """(groupid, medication_id) -> drug cui and preferred NDC (smallest cui per key)."""
    return one_per_key(code_set(concepts, "MED"), ["groupid", "local_code"], "cui", carry=["mapped_value"])


def ndc_dictionary(concepts: DataFrame) -> DataFrame:
    return one_per_key(code_set(concepts, "NDC"), ["local_code"], "cui")


def with_normalized_ndc(df: DataFrame, ndc: Column, med: Column, concepts: DataFrame) -> DataFrame:
    """Add ndc11, ndc_source and drug_cui: local NDC first, then the dictionary's preferred NDC."""
    meds = med_dictionary(concepts).select(
        F.col("groupid").alias("_m_group"), F.col("local_code").alias("_m_code"), F.col("cui").alias("_m_cui"), F.col("mapped_value").alias("_m_ndc")
    )
    keyed = df.withColumns({"_local_ndc": C.ndc11(ndc), "_m_code": med, "_m_group": F.col("groupid")})
    rows = keyed.join(meds, ["_m_group", "_m_code"], "left")
    rows = rows.withColumns(
        {
            "ndc11": F.coalesce(F.col("_local_ndc"), F.col("_m_ndc")),
            "ndc_source": F.when(F.col("_local_ndc").isNotNull(), F.lit("LOCAL")).when(F.col("_m_ndc").isNotNull(), F.lit("DICTIONARY")),
        }
    )
    ndcs = ndc_dictionary(concepts).select(F.col("local_code").alias("ndc11"), F.col("cui").alias("_n_cui"))
    rows = rows.join(ndcs, ["ndc11"], "left").withColumn("drug_cui", F.coalesce(F.col("_m_cui"), F.col("_n_cui")))
    return rows.drop("_local_ndc", "_m_code", "_m_group", "_m_cui", "_m_ndc", "_n_cui")


def normalized_medications(orders: DataFrame, concepts: DataFrame) -> DataFrame:
    cur = current_orders(orders)
    out = with_normalized_ndc(cur, F.col("ndc_code"), F.col("medication_id"), concepts)
    return out.select("order_med_id", "groupid", "medication_id", "ndc_code", "ndc11", "ndc_source", "drug_cui")


def status_groups(concepts: DataFrame) -> DataFrame:
    return one_per_key(code_set(concepts, "RX_STATUS"), ["groupid", "local_code"], "mapped_value")


def active_medications(orders: DataFrame, concepts: DataFrame, as_of: str = "2024-12-31 00:00:00") -> DataFrame:
    """Whether each current order is active on ``as_of``."""
    cur = current_orders(orders)
    st = status_groups(concepts).select("groupid", F.col("local_code").alias("_status"), F.col("mapped_value").alias("status_group"))
    rows = cur.withColumn("_status", F.trim(F.col("order_status_c"))).join(st, ["groupid", "_status"], "left")
    at = F.lit(as_of).cast("timestamp_ntz")
    inactive = (
        (F.col("discon_time").isNotNull() & (F.col("discon_time") <= at))
        | (F.col("end_date").isNotNull() & (F.col("end_date") < at))
        | F.col("status_group").isin("DISCONTINUED", "COMPLETED")
    )
    return rows.select(
        "order_med_id", "groupid", "order_status_c", "status_group",
        F.when(F.coalesce(inactive, F.lit(False)), F.lit("N")).otherwise(F.lit("Y")).alias("active_flag"),
    )


def drug_code_usage(orders: DataFrame) -> DataFrame:
    """Per tenant local drug code, current orders with and without a usable NDC."""
    cur = current_orders(orders).withColumn("_ndc", C.usable_ndc_text(F.col("ndc_code")))
    return cur.groupBy("groupid", "client_ds_id", F.col("medication_id").alias("localmedcode")).agg(
        F.count("_ndc").alias("orders_with_ndc"),
        F.count_if(F.col("_ndc").isNull()).alias("orders_without_ndc"),
        F.count("*").alias("total"),
        F.count_distinct("_ndc").alias("distinct_ndcs"),
    )


def unambiguous_ndcs(orders: DataFrame) -> DataFrame:
    """A drug code's NDC only when all its current orders agree on exactly one."""
    cur = current_orders(orders)
    ndc = F.regexp_replace(F.trim(F.col("ndc_code")), "-", "")
    cur = cur.withColumn("_ndc", F.when((ndc != "") & ~ndc.rlike(r"^0+$"), ndc)).withColumn("_name", F.trim(F.col("med_name")))
    return cur.groupBy("groupid", "medication_id").agg(
        F.when(F.count_distinct("_ndc") == 1, F.max("_ndc")).alias("ndc"),
        F.count_distinct("_ndc").alias("ndc_count"),
        F.min_by("_name", F.when(F.col("_name").isNotNull(), F.struct(F.length("_name"), F.col("_name")))).alias("med_name"),
    )


# Strength written in a drug name: a number followed by one of these units.
STRENGTH_UNITS = ["MCG", "MG", "ML", "UNITS?", "G"]


def drug_doses(orders: DataFrame) -> DataFrame:
    """Strength and unit from the drug name, and total dose = dose × strength (half-even, 2 places)."""
    cur = current_orders(orders)
    name = F.upper(F.col("med_name"))
    pattern = r"([0-9]+(?:\.[0-9]+)?)\s*(" + "|".join(STRENGTH_UNITS) + r")(?![A-Z])"
    num = F.regexp_extract(name, pattern, 1)
    unit = F.regexp_replace(F.regexp_extract(name, pattern, 2), "S$", "")
    strength = F.when(num != "", num.try_cast(L.VALUE_TYPE))
    dose = L.numeric_result(F.col("dose"))
    total = F.bround(dose * strength, 2).cast(L.VALUE_TYPE)
    return cur.select(
        "order_med_id",
        "med_name",
        strength.alias("strength"),
        F.when(num != "", unit).alias("strength_unit"),
        dose.alias("dose_value"),
        total.alias("total_dose"),
    )


PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def reported_medications(reports: DataFrame) -> DataFrame:
    """Drugs that patients report taking, from the current records; deleted ones and those without a drug are left out.

    ``strength`` text is cut into its leading number and unit.  The total dose
    is dose times strength where both are plain numbers.
    """
    current = latest_record(reports, ["reportedmedid"], newest_first("update_date", "fileid")).where(~F.coalesce("deleted", F.lit(False)) & (F.col("localmedcode") != "-1"))
    text = F.trim(F.regexp_replace("strength", ",", ""))
    strength = F.regexp_extract(text, r"^[0-9.\-]*", 0)
    dose = F.trim("dose_taken")
    rows = current.withColumns(
        {"localstrength": F.nullif(strength, F.lit("")), "localstrengthunit": F.nullif(F.trim(F.substring(text, F.length(strength) + 1, F.length(text))), F.lit("")), "localdose": dose}
    )
    number = [F.when(F.col(c).rlike(PLAIN_NUMBER), F.col(c)).try_cast("decimal(18,5)") for c in ("localdose", "localstrength")]
    ended = F.when(~F.to_date("end_date").isin(*(F.lit(d).cast("date") for d in ("1900-01-01", "2100-12-31"))), F.col("end_date"))
    return rows.select(
        "reportedmedid", "groupid", "client_ds_id", "patientid", "encounterid", "localmedcode", "localdrugdescription", "localstrength", "localstrengthunit", "localdose",
        (number[0] * number[1]).try_cast(L.VALUE_TYPE).alias("localtotaldose"), "localroute", "medreportedtime", ended.alias("discontinuedate"),
    )


def order_versions(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates(["order_med_id", "update_date"])


def phone_suppressed_instructions(orders: DataFrame) -> DataFrame:
    return order_versions(orders).select("order_med_id", "update_date", T.suppress_phone(F.col("sig")).alias("sig_clean"))


def route_dictionary(concepts: DataFrame) -> DataFrame:
    return one_per_key(code_set(concepts, "ROUTE"), ["local_code"], "mapped_value")


def allowlisted_routes(orders: DataFrame, concepts: DataFrame) -> DataFrame:
    """Route text replaced by its approved form; anything not on the list becomes NULL."""
    rows = order_versions(orders).select("order_med_id", "update_date", "route").withColumn(
        "_key", F.lower(T.flatten_lines(F.col("route")))
    )
    allowed = route_dictionary(concepts).select(F.col("local_code").alias("_key"), F.col("mapped_value").alias("route_clean"))
    return rows.join(allowed, ["_key"], "left").select("order_med_id", "update_date", "route", "route_clean")


def release_barred_tenants(rules: DataFrame) -> DataFrame:
    """(groupid, client_ds_id) pairs whose orders may not be released."""
    return rule_values(rules, "RXORDER", "RELEASE_PERMITTED").where(F.upper(F.col("rule_value")) == "N").select(
        "groupid", "client_ds_id"
    ).distinct()


def releasable_orders(orders: DataFrame, rules: DataFrame, concepts: DataFrame) -> DataFrame:
    """Orders not barred by tenant rule and not for drugs without a releasable NDC."""
    rx = rx_orders(orders, rules)
    rx = rx.join(release_barred_tenants(rules), ["groupid", "client_ds_id"], "left_anti")
    restricted = (
        code_set(concepts, "MED").where(F.col("mapped_value").isNull() & F.col("groupid").isNotNull())
        .select("groupid", F.col("local_code").alias("localmedcode")).distinct()
    )
    rx = rx.join(restricted, ["groupid", "localmedcode"], "left_anti")
    return rx.select("rxid", "groupid", "client_ds_id", "patientid", "localmedcode", "issuedate", "orderstatus")


def swapped_identifiers(orders: DataFrame, rules: DataFrame, xwalk: DataFrame) -> DataFrame:
    rx = rx_orders(orders, rules)
    out = master_id_or_null(rx, xwalk)
    return out.select("rxid", "groupid", "grp_mpi", "localmedcode", "issuedate")


def medication_mart(orders: DataFrame, rules: DataFrame, concepts: DataFrame, xwalk: DataFrame) -> DataFrame:
    rx = rx_orders(orders, rules)
    rx = with_normalized_ndc(rx, F.col("localndc"), F.col("localmedcode"), concepts)
    linked = master_ids(rx, xwalk)
    return linked.select(
        "groupid", "grp_mpi", "rxid", "localmedcode", "ndc11", "drug_cui", "startdate", "stopdate", "localroute",
        F.lit("Y").alias("from_order"), F.lit("N").alias("from_admin"), F.lit("N").alias("from_reported"),
    )


PRESCRIPTION_EXTRACT_COLUMNS = [
    "groupid", "patient_token", "order_token", "encounter_token", "ndc11", "drug_cui",
    "route", "status_group", "startdate", "stopdate", "instructions",
]


def validate_columns(df: DataFrame, expected: list[str]) -> DataFrame:
    """Fail unless the columns are exactly ``expected`` in this order."""
    if df.columns != expected:
        raise ValueError(f"extract columns {df.columns} differ from {expected}")
    return df


def prescription_extract(orders: DataFrame, rules: DataFrame, concepts: DataFrame, xwalk: DataFrame) -> DataFrame:
    """The released prescription extract: mapped drugs, master ids, allow-listed text, hashed ids."""
    rx = rx_orders(orders, rules, carry={"_sig": F.col("sig")})
    rx = rx.join(release_barred_tenants(rules), ["groupid", "client_ds_id"], "left_anti")
    rx = with_normalized_ndc(rx, F.col("localndc"), F.col("localmedcode"), concepts)
    rx = master_ids(rx, xwalk)
    routes = route_dictionary(concepts).select(F.col("local_code").alias("_route"), F.col("mapped_value").alias("route"))
    rx = rx.withColumn("_route", F.lower(F.trim(F.col("localroute")))).join(routes, ["_route"], "left")
    st = status_groups(concepts).select("groupid", F.col("local_code").alias("orderstatus"), F.col("mapped_value").alias("status_group"))
    rx = rx.join(st, ["groupid", "orderstatus"], "left")
    instructions = T.suppress_phone(T.flatten_lines(F.col("_sig")))
    out = rx.select(
        "groupid",
        F.col("grp_mpi").alias("patient_token"),
        sha256_hex(F.col("rxid")).alias("order_token"),
        sha256_hex(F.col("encounterid")).alias("encounter_token"),
        "ndc11",
        "drug_cui",
        "route",
        "status_group",
        "startdate",
        "stopdate",
        instructions.alias("instructions"),
    )
    return validate_columns(out, PRESCRIPTION_EXTRACT_COLUMNS)


# Jobs over a staging root --------------------------------------------------------


@writes_table
def rx_order_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return rx_orders(s.med_orders, s.rule_lists)


def normalized_medication_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return normalized_medications(s.med_orders, s.concept_map)


def active_medication_flags(spark: SparkSession, root: str, as_of: str = "2024-12-31 00:00:00") -> DataFrame:
    s = Staging(spark, root)
    return active_medications(s.med_orders, s.concept_map, as_of)


@writes_table
def drug_code_usage_table(spark: SparkSession, root: str) -> DataFrame:
    return drug_code_usage(Staging(spark, root).med_orders)


def unambiguous_ndc_table(spark: SparkSession, root: str) -> DataFrame:
    return unambiguous_ndcs(Staging(spark, root).med_orders)


def drug_dose_table(spark: SparkSession, root: str) -> DataFrame:
    return drug_doses(Staging(spark, root).med_orders)


def phone_suppression(spark: SparkSession, root: str) -> DataFrame:
    return phone_suppressed_instructions(Staging(spark, root).med_orders)


def route_allowlist(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return allowlisted_routes(s.med_orders, s.concept_map)


def releasable_order_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return releasable_orders(s.med_orders, s.rule_lists, s.concept_map)


def master_id_orders(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return swapped_identifiers(s.med_orders, s.rule_lists, s.patient_xwalk)


@writes_table
def medication_mart_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return medication_mart(s.med_orders, s.rule_lists, s.concept_map, s.patient_xwalk)


@exports_text
def prescription_extract_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return prescription_extract(s.med_orders, s.rule_lists, s.concept_map, s.patient_xwalk)
