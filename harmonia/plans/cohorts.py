"""Cutting a feed that several organizations share to the patients of some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.operators.links import split_cohort
from harmonia.operators.versions import latest_record, newest_first


def cohort_encounters(encounters: DataFrame, changes: DataFrame, codes: DataFrame, kept: DataFrame) -> DataFrame:
    """Encounters of patients whose current provider belongs to an organization that the tenant keeps.

    ``kept`` lists ``groupid`` and ``organization``; a tenant without a row keeps
    every encounter.  The chain runs from the small end: kept organizations,
    their medical groups and providers, then patients, by semi joins.  A
    provider's first specialty names the medical group, and its last character
    the organization.  A provider with several rows belongs to all their groups.
    """
    groups = codes.where("code_set = 'PROVIDER'").select("groupid", F.col("code_value").alias("pcp_prov_id"), F.right("specialty_1", F.lit(1)).alias("organization"))
    providers = groups.join(kept, ["groupid", "organization"], "left_semi").select("groupid", "pcp_prov_id")
    patient = ["groupid", "client_ds_id", "pat_id"]
    current = latest_record(changes.select(*patient, "pcp_prov_id", "update_date", "fileid"), patient, newest_first("update_date", "fileid", "pcp_prov_id"))
    patients = current.join(providers, ["groupid", "pcp_prov_id"], "left_semi").select(*patient).withColumnRenamed("pat_id", "patientid")
    return split_cohort(encounters, patients, ["groupid", "client_ds_id", "patientid"], kept)
