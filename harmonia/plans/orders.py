"""Orders other than prescriptions, from ``order_records``: treatments, cultures with their results, and doses given; and the provider table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.operators.conform import unpivot_groups
from harmonia.operators.versions import latest_record, newest_first
from harmonia.operators.vocab import describe
from harmonia.plans.charts import unless
from harmonia.plans.encounters import age_in_years
from harmonia.plans.medications import rx_orders
from harmonia.sources.delivery import write_table, writes_table
from harmonia.sources.tables import Staging

# Order statuses that count as a treatment order.
TREATMENT_STATUSES = ("5", "2", "3", "-1")
CULTURE_ORDER = "3"
DURATION_UNITS = {"1": " minutes", "2": " hours", "3": " days"}


def records_of(orders: DataFrame, kind: str) -> DataFrame:
    return orders.where(F.col("record_type") == kind)


def treatment_concepts(codes: DataFrame, code: str) -> DataFrame:
    """``best``, the concept and unit of each tenant's treatment code: the smallest of several, NULLs last."""
    smallest = F.min(F.struct(F.col("cui").isNull().alias("no_cui"), "cui", F.col("unit").isNull().alias("no_unit"), "unit")).alias("best")
    return codes.where(F.col("code_set") == "TREATMENT").groupBy("groupid", F.col("code_value").alias(code)).agg(smallest)


def treatments_given(charted: DataFrame, codes: DataFrame) -> DataFrame:
    """Treatments charted for patients, one row per patient, encounter, code and time; codes without a concept are left out.

    A treatment that was charted again counts once, with its latest value.
    """
    key = ["groupid", "client_ds_id", "patientid", "encounterid", "localcode", "administered_date"]
    rows = latest_record(charted, key, newest_first("update_date", "administered_id"))
    return rows.join(treatment_concepts(codes, "localcode"), ["groupid", "localcode"]).select(
        *key, "administered_id", F.substring("value", 1, 255).alias("administered_quantity"), F.col("best.cui").alias("cui"), F.col("best.unit").alias("local_unit")
    )


# Of a younger and an older test for the same purpose, each counts only at its ages (test, first and last year).
AGE_TESTS = [("TX000", 21, 29), ("TX001", 30, 65)]
NO_LONGER_DUE = "9999-12-31"


def health_maintenance(screenings: DataFrame, codes: DataFrame, persons: DataFrame, as_of: str) -> DataFrame:
    """When each patient last had a screening and when the next one is due, one row per patient and test.

    Patients with both tests of ``AGE_TESTS`` keep the one for their age.  The
    newest record decides whether a screening is still due; without a due day
    it has been due since two days before ``as_of``.
    """
    today = F.lit(as_of).cast("date")
    patient = ["groupid", "client_ds_id", "patientid"]
    newest = F.struct("update_date", "fileid", "order_id")
    # The tests are few per patient, so the pair is settled on one row per patient and test.
    tests = screenings.groupBy(*patient, "localcode").agg(
        F.max("update_date").alias("documented_date"), F.max("satisfied").alias("last_satisfied_date"), F.max("due").alias("due"), F.max_by("no_longer_due", newest).alias("over")
    )
    both = tests.where(F.col("localcode").isin(*(t for t, _, _ in AGE_TESTS))).groupBy(*patient).agg((F.count("*") == len(AGE_TESTS)).alias("both"))
    rows = tests.join(persons.select(*patient, age_in_years(F.col("dateofbirth"), today).alias("age")), patient).join(both, patient, "left")
    fits = F.lit(True)
    for test, first, last in AGE_TESTS:
        fits = F.when(F.col("localcode") == test, F.coalesce(F.col("age").between(first, last), F.lit(False))).otherwise(fits)
    rows = rows.where(~F.coalesce("both", F.lit(False)) | fits).join(treatment_concepts(codes, "localcode"), ["groupid", "localcode"])
    due = F.when(F.col("over"), F.lit(NO_LONGER_DUE).cast("date")).otherwise(F.coalesce("due", F.date_sub(today, 2)))
    return rows.select(*patient, "localcode", F.col("best.cui").alias("hm_cui"), "documented_date", "last_satisfied_date", due.alias("next_due_date"))


def treatment_orders(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """One treatment order per patient, encounter, code and time, with the tenant's treatment concept.

    Statuses are filtered before versions are picked, so an older version in
    a wanted status outlives a newer one in another.
    """
    rows = records_of(orders, "ORDER").where(F.col("pat_id").isNotNull() & F.col("order_status_c").isin(*TREATMENT_STATUSES))
    rows = latest_record(rows, ["groupid", "client_ds_id", "pat_id", "pat_enc_csn_id", "proc_code", "order_time"], newest_first("update_date", "order_id", "fileid"))
    return rows.join(treatment_concepts(codes, "proc_code"), ["groupid", "proc_code"]).select(
        "groupid", "client_ds_id", F.col("pat_id").alias("patientid"), F.col("pat_enc_csn_id").alias("encounterid"), "order_id", F.col("order_time").alias("order_date"),
        F.col("proc_code").alias("localcode"), F.col("best.cui").alias("cui"), F.col("best.unit").alias("local_unit"), F.col("authrzing_prov_id").alias("order_prov_id"),
    )


def culture_orders(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Current culture orders with their specimen."""
    rows = latest_record(records_of(orders, "ORDER").where(F.col("order_type_c") == CULTURE_ORDER), ["order_id"], newest_first("update_date", "fileid"))
    for name in ("source", "type"):
        rows = rows.withColumn(f"_{name}_code", unless(f"specimen_{name}_c", "-1"))
        rows = describe(rows, codes, f"SPECIMEN_{name.upper()}", f"_{name}_code", f"_{name}")
    time = F.coalesce("specimen_taken_time", "specimen_recv_time", "order_time", F.col("ordering_date").cast("timestamp_ntz"))
    return rows.select(
        "groupid", "client_ds_id", unless("pat_id", "-1").alias("patientid"), F.col("pat_enc_csn_id").alias("encounterid"), F.col("order_id").alias("order_proc_id"),
        time.alias("mborder_date"), unless("proc_code", "-1").alias("localordercode"), F.coalesce("_source", "_type").alias("specimen"),
    )


def culture_results(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Current result lines of cultures: organism, antibiotic and how well it works."""
    rows = latest_record(records_of(orders, "CULTURE").where("result_date IS NOT NULL"), ["order_id", "line"], newest_first("update_date", "fileid"))
    coded = {"organism_id": ("ORGANISM", "organism"), "antibiotic_c": ("ANTIBIOTIC", "antibiotic"), "suscept_c": ("SUSCEPT", "sensitivity"), "lab_status_c": ("LAB_STATUS", "resultstatus")}
    rows = rows.withColumns({column: unless(column, "-1") for column in coded})
    for column, (code_set, out) in coded.items():
        rows = describe(rows, codes, code_set, column, out)
    return rows.select(
        "groupid", "client_ds_id", unless("pat_id", "-1").alias("patientid"), F.col("pat_enc_csn_id").alias("encounterid"), F.col("order_id").alias("order_proc_id"),
        "line", "result_date", "organism_id", "organism", "antibiotic_c", "antibiotic", "sensitivity", "sensitivity_value", "resultstatus",
    )


def microbiology(orders: DataFrame, results: DataFrame) -> DataFrame:
    """One row per culture result with its order, and one per order that has no result yet."""
    ids = ["groupid", "client_ds_id", "patientid", "encounterid"]
    ordered = orders.withColumnsRenamed({c: f"_{c}" for c in ids})
    rows = results.join(ordered, "order_proc_id", "full").withColumns({c: F.coalesce(c, f"_{c}") for c in ids}).where("patientid IS NOT NULL")
    return rows.select(
        *ids, "order_proc_id", "line", "mborder_date", "localordercode", "specimen", "result_date", "organism_id", "organism", "antibiotic_c", "antibiotic",
        "sensitivity", "sensitivity_value", "resultstatus",
    )


def doses_given(orders: DataFrame, prescriptions: DataFrame, codes: DataFrame) -> DataFrame:
    """Doses given to patients, with the drug of their prescription; doses of unknown prescriptions are left out."""
    doses = latest_record(records_of(orders, "DOSE"), ["order_id", "line"], newest_first("update_date", "fileid")).where(F.col("pat_id").isNotNull() & (F.col("mar_action_c") == "1"))
    drugs = prescriptions.select(F.col("rxid").alias("order_id"), "localmedcode", "localdescription")
    unit = F.create_map(*[F.lit(x) for pair in DURATION_UNITS.items() for x in pair])[F.col("mar_duration_unit_c")]
    return describe(doses.join(drugs, "order_id"), codes, "MED_UNIT", "dose_unit_c", "localdoseunit").select(
        "groupid", "client_ds_id", F.concat_ws(".", F.col("order_id").cast("string"), F.col("line").cast("string")).alias("rxadministrationid"), F.col("order_id").alias("rxorderid"),
        F.col("pat_id").alias("patientid"), F.col("pat_enc_csn_id").alias("encounterid"), F.col("taken_time").alias("administrationtime"), "localmedcode", "localdescription",
        F.col("sig").alias("localtotaldose"), "localdoseunit", unless("route_c", "-1").alias("localroute"), F.col("infusion_rate").alias("localinfusionrate"),
        F.concat("mar_duration", unit).alias("localinfusionduration"),
    )


def current_providers(codes: DataFrame) -> DataFrame:
    rows = latest_record(codes.where(F.col("code_set") == "PROVIDER"), ["groupid", "client_ds_id", "code_value"], newest_first("update_date", "fileid", "code_id"))
    return rows.where(F.coalesce(~F.col("code_value").isin("-1", "*"), F.lit(True)))


def providers(codes: DataFrame) -> DataFrame:
    """Current providers with joined credentials and their first specialty."""
    rows = current_providers(codes).select(
        "groupid", "client_ds_id", F.col("code_value").alias("localproviderid"), F.col("name_last").alias("last_name"), F.col("name_first").alias("first_name"), "npi",
        F.when(F.coalesce("credential_1", "credential_2").isNotNull(), F.concat_ws(" ", "credential_1", "credential_2")).alias("credentials"),
        F.col("email").alias("emailaddress"), F.coalesce("specialty_1", "specialty_2", "specialty_3").alias("localprimaryspecialty"),
    )
    return describe(rows, codes, "SPECIALTY", "localprimaryspecialty", "specialtyname")


def provider_specialties(codes: DataFrame) -> DataFrame:
    """One row per provider and filled specialty slot; ``local_code_order`` is the slot."""
    slots = F.posexplode(F.array("specialty_1", "specialty_2", "specialty_3")).alias("slot", "localspecialty")
    rows = current_providers(codes).select("groupid", "client_ds_id", F.col("code_value").alias("localproviderid"), slots).where("localspecialty IS NOT NULL")
    return rows.select("groupid", "client_ds_id", "localproviderid", "localspecialty", (F.col("slot") + 1).alias("local_code_order"))


def provider_slots(codes: DataFrame) -> DataFrame:
    """The numbered credential and specialty slots of every current provider, one row per slot, empty ones included."""
    groups = {i: [F.col(f"credential_{i}") if i < 3 else F.lit(None).cast("string"), F.col(f"specialty_{i}")] for i in (1, 2, 3)}
    rows = current_providers(codes).withColumnRenamed("code_value", "localproviderid")
    return unpivot_groups(rows, ["groupid", "client_ds_id", "localproviderid"], groups, "slot", ["credential", "localspecialty"])


def provider_contacts(codes: DataFrame) -> DataFrame:
    """E-mail address of each provider whose newest version has a well-formed one; an older address never stands in."""
    rows = latest_record(codes.where("code_set = 'PROVIDER'"), ["groupid", "client_ds_id", "code_value"], newest_first("update_date", "fileid", "code_id"))
    rows = rows.where("code_value <> '-1' AND update_date IS NOT NULL AND email LIKE '%@%.%'")
    return rows.select(
        "groupid", "client_ds_id", F.col("code_value").alias("local_provider_id"), F.lit("PROVIDER").alias("local_contact_type"), F.col("email").alias("email_address"), "update_date"
    )


def provider_identifiers(codes: DataFrame) -> DataFrame:
    """Every national identifier that a provider has had in any version."""
    rows = codes.where("code_set = 'PROVIDER' AND npi IS NOT NULL")
    return rows.select("groupid", "client_ds_id", F.col("code_value").alias("provider_id"), F.lit("NPI").alias("id_type"), F.col("npi").alias("id_value")).distinct()


# Jobs over a staging root ----------------------------------------------------------


@writes_table
def treatment_order_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return treatment_orders(s.order_records, s.code_values)


def microbiology_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the culture order and culture result tables; returns them joined."""
    s = Staging(spark, root)
    orders = write_table(culture_orders(s.order_records, s.code_values), "culture_orders")
    results = write_table(culture_results(s.order_records, s.code_values), "culture_results")
    return microbiology(orders, results)


@writes_table
def dose_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return doses_given(s.order_records, rx_orders(s.med_orders, s.rule_lists), s.code_values)


def provider_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the provider and provider specialty tables; returns the providers."""
    codes = Staging(spark, root).code_values
    write_table(provider_specialties(codes), "provider_specialties")
    return write_table(providers(codes), "providers")


def provider_slot_table(spark: SparkSession, root: str) -> DataFrame:
    return provider_slots(Staging(spark, root).code_values)


@writes_table
def provider_contact_table(spark: SparkSession, root: str) -> DataFrame:
    return provider_contacts(Staging(spark, root).code_values)


@writes_table
def provider_identifier_table(spark: SparkSession, root: str) -> DataFrame:
    return provider_identifiers(Staging(spark, root).code_values)
