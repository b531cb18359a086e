"""Entities from a message feed: the doctors of visit messages, lab results with their orders, and results sent in parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.functions.dates import repair_partial_date
from harmonia.operators.conform import unpivot_groups
from harmonia.operators.links import merge_components
from harmonia.operators.versions import latest_record, newest_first
from harmonia.plans.orders import providers
from harmonia.sources.delivery import write_table

# The doctor slots of a visit message and the roles they stand for.
DOCTOR_SLOTS = {
    "attending": "HL7 Attending provider",
    "admitting": "HL7 Admitting provider",
    "referring": "HL7 Referring provider",
    "consulting": "HL7 Consulting provider",
}
MESSAGE_TIME = "yyyyMMddHHmmss"


def message_providers(messages: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per encounter, provider and role, from the newest message that names them.

    An encounter's id is the account number followed by the first character of
    the patient class, and its time that of admission, else of check-in.
    Messages without either drop out, and so do empty slots.
    """
    visits = messages.withColumns(
        {"encounterid": F.concat(F.col("account").cast("string"), F.left("patient_class", F.lit(1))), "encountertime": F.coalesce("admitted", "checked_in")}
    ).dropna(subset=["encounterid", "encountertime"])
    kept = ["groupid", "client_ds_id", "encounterid", "patientid", "encountertime", "update_date", "fileid"]
    slots = unpivot_groups(visits, kept, {role: [F.col(slot)] for slot, role in DOCTOR_SLOTS.items()}, "providerrole", ["providerid"])
    key = ["groupid", "client_ds_id", "encounterid", "providerid", "providerrole"]
    rows = latest_record(slots.where("providerid IS NOT NULL"), key, newest_first("update_date", "fileid"))
    names = providers(codes).select("groupid", "client_ds_id", F.col("localproviderid").alias("providerid"), "last_name", "first_name")
    return rows.join(names, ["groupid", "client_ds_id", "providerid"], "left").select(*key, "patientid", "encountertime", "last_name", "first_name")


def message_provider_table(messages: DataFrame, codes: DataFrame) -> DataFrame:
    return write_table(message_providers(messages, codes), "message_providers")


def message_results(results: DataFrame, orders: DataFrame) -> DataFrame:
    """Lab results with the patient and collection time of their message's order; results without an order drop out.

    Times may be cut short (``20190107``, ``2019010712``); what is missing
    counts as zero.  A result is dated by its own time, else by the order's,
    and drops out without either.
    """
    rows = results.distinct().join(orders.select("messageid", "patientid", "order_time"), "messageid")
    own, collected = (repair_partial_date(F.col(c), MESSAGE_TIME).cast("timestamp_ntz") for c in ("result_time", "order_time"))
    rows = rows.withColumns({"datecollected": collected, "dateavailable": own}).withColumn("labresult_date", F.coalesce("dateavailable", "datecollected"))
    return rows.where("labresult_date IS NOT NULL").select(
        "messageid", "groupid", "client_ds_id", "patientid", "localcode", "localunits", "resultstatus", F.substring("value", 1, 100).alias("localresult"),
        "datecollected", "dateavailable", "labresult_date", "resultid", "sent_time",
    )


def message_result_table(results: DataFrame, orders: DataFrame) -> DataFrame:
    return write_table(message_results(results, orders), "message_results")


def gestational_ages(results: DataFrame) -> DataFrame:
    """Gestational ages whose weeks and days came as two results of one message; a half that was not sent is 0."""
    halves = {"weeks": "GESTATION_WEEKS", "days": "GESTATION_DAYS"}
    rows = merge_components(results, ["messageid"], "element", F.col("value").try_cast("int"), F.col("sent_time"), halves, carry=["patientid"])
    text = F.concat(F.col("weeks").cast("string"), F.lit("W"), F.col("days").cast("string"), F.lit("D"))
    return rows.select("messageid", "patientid", text.alias("localresult"), (F.col("weeks") * 7 + F.col("days")).alias("gestation_days"))
