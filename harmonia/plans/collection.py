"""Build every canonical entity for all tenants, one table per entity, resumable after a stop.

Each entity is written with Spark's file commit protocol and then marked
complete with a small marker holding its row count.  A rerun skips entities
whose marker exists and rebuilds the rest (overwriting any partial output),
so a stop part way costs only the unfinished entities and the final tables
are the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from harmonia.plans import claims, diagnoses, encounters, extracts, labs, medications, observations, patients, relations
from harmonia.session import read_marker, resumable_dir, write_marker
from harmonia.sources.tables import Staging

MARKER = "_COMPLETE"

EntityBuild = Callable[[Staging], DataFrame]

# Every canonical entity of the collection and how it is built from the staging tables.
ENTITIES: dict[str, EntityBuild] = {
    "build_patient": lambda s: patients.patients(s.person_versions),
    "build_patient_detail": lambda s: patients.patient_details(s.person_versions),
    "build_patient_identifier": lambda s: patients.patient_identifiers(s.person_versions),
    "build_patient_address": lambda s: patients.patient_addresses(s.person_versions),
    "build_patient_contact": lambda s: patients.patient_contacts(s.person_versions),
    "build_clinical_encounter": lambda s: encounters.clinical_encounters(s.visit_versions, s.rule_lists),
    "build_appointment": lambda s: encounters.appointments(s.visit_versions, s.rule_lists),
    "build_appointment_excluded": lambda s: encounters.excluded_appointments(s.visit_versions, s.rule_lists),
    "build_facility": lambda s: encounters.facilities(s.visit_versions),
    "build_diagnosis": lambda s: diagnoses.diagnoses(s.dx_events, s.concept_map, s.rule_lists),
    "build_claim": lambda s: claims.claim_lines(s.charge_lines, s.rule_lists),
    "build_procedure": lambda s: claims.procedures(s.charge_lines),
    "build_labresult": lambda s: labs.lab_results(s.clinical_events, s.rule_lists),
    "build_observation": lambda s: observations.observations(s.clinical_events, s.concept_map),
    "build_provider_patient_relation": lambda s: relations.relationship_spans(s.pcp_changes, s.rule_lists),
    "build_rx_orders": lambda s: medications.rx_orders(s.med_orders, s.rule_lists),
    "build_encounter_provider": lambda s: encounters.encounter_providers(s.visit_versions, s.charge_lines),
    "build_medmapsource": lambda s: medications.drug_code_usage(s.med_orders),
}


# Every table of the analytics mart.
MARTS: dict[str, EntityBuild] = {
    "mart_patient": lambda s: patients.patient_mart(s.person_versions, s.patient_xwalk, s.concept_map),
    "mart_visit": lambda s: encounters.visit_mart(encounters.clinical_encounters(s.visit_versions, s.rule_lists), s.patient_xwalk, s.concept_map),
    "mart_diagnosis": lambda s: diagnoses.diagnosis_mart(diagnoses.diagnoses(s.dx_events, s.concept_map, s.rule_lists), s.patient_xwalk, s.concept_map),
    "mart_procedure": lambda s: claims.procedure_mart(claims.procedures(s.charge_lines), s.patient_xwalk, s.concept_map),
    "mart_medication": lambda s: medications.medication_mart(s.med_orders, s.rule_lists, s.concept_map, s.patient_xwalk),
    "mart_assessment": lambda s: observations.assessment_mart(s.clinical_events, s.rule_lists, s.concept_map, s.unit_rules, s.patient_xwalk),
    "mart_appointment": lambda s: encounters.appointment_mart(encounters.appointments(s.visit_versions, s.rule_lists), s.patient_xwalk),
    "mart_provider": lambda s: extracts.provider_mart(s.code_values, s.visit_versions, s.charge_lines),
}


def _marker(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{MARKER}/{name}"


def build_collection(
    spark: SparkSession, root: str, out_dir: str, entities: dict[str, EntityBuild] | None = None
) -> DataFrame:
    """Write each entity under ``out_dir/<entity>``; skip entities already marked complete.

    An entity that fails raises at once; its folder carries no marker, so it
    never looks complete and is rebuilt on the next run.
    """
    entities = entities or ENTITIES
    staging = Staging(spark, root)
    counts = []
    for name, build in entities.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        done = read_marker(spark, _marker(out_dir, name))
        if done is None:
            rows = Observation(name)
            build(staging).observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
            written, read = rows.get["rows"], spark.read.parquet(path).count()
            if written != read:
                raise ValueError(f"{name}: wrote {written} rows but {read} are in {path}")
            done = str(written)
            write_marker(spark, _marker(out_dir, name), done)
        counts.append((name, int(done)))
    return spark.createDataFrame(counts, "entity string, row_count bigint")


def collection_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole collection for a staging root into the session's shared work folder."""
    return build_collection(spark, root, resumable_dir(spark, "collection", root))


def build_mart_collection(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write every table of the analytics mart under ``out_dir``, resuming after a stop; returns their rows and patients.

    The provider mart is written too, but has no patients and no row here.
    """
    counts = {r.entity: r.row_count for r in build_collection(spark, root, out_dir, MARTS).collect()}  # one row per mart
    rows = None
    for name in (n for n in MARTS if n != "mart_provider"):
        patients_seen = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}").select("groupid", "grp_mpi").distinct()
        one = patients_seen.agg(F.count("*").alias("patient_count")).select(F.lit(name).alias("mart"), F.lit(counts[name]).cast("bigint").alias("row_count"), "patient_count")
        rows = one if rows is None else rows.unionByName(one)
    return rows


def mart_collection_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole analytics mart for a staging root into the session's shared work folder."""
    return build_mart_collection(spark, root, resumable_dir(spark, "marts", root))
