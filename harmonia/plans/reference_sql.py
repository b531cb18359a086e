"""Reference SQL for queries whose result SQL can state, run by DuckDB in tests.

Each ``.sql`` file under ``sql/`` computes one job's output from the staging
tables, registered as views under their own names.  The files are
independent formulations of the same rules, used to check the Spark jobs.
"""

from __future__ import annotations

import importlib
import os
from collections.abc import Callable

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Query name -> (reference SQL file, job computing it as "module:function").
REFERENCES: dict[str, tuple[str, str]] = {
    "build_treatment_order": ("treatment_order_table.sql", "harmonia.plans.orders:treatment_order_table"),
    "build_microbiology": ("microbiology_table.sql", "harmonia.plans.orders:microbiology_table"),
    "build_provider": ("provider_table.sql", "harmonia.plans.orders:provider_table"),
    "date_batches": ("load_file_date_table.sql", "harmonia.plans.feeds:load_file_date_table"),
    "build_patient": ("patient_table.sql", "harmonia.plans.patients:patient_table"),
    "build_patient_detail": ("patient_detail_table.sql", "harmonia.plans.patients:patient_detail_table"),
    "build_patient_address": ("patient_address_table.sql", "harmonia.plans.patients:patient_address_table"),
    "build_patient_contact": ("patient_contact_table.sql", "harmonia.plans.patients:patient_contact_table"),
    "build_appointment": ("appointment_table.sql", "harmonia.plans.encounters:appointment_table"),
    "build_facility": ("facility_table.sql", "harmonia.plans.encounters:facility_table"),
    "latest_completed_visit": ("latest_completed_visit_table.sql", "harmonia.plans.encounters:latest_completed_visit_table"),
    "attach_drgs": ("encounter_drg_table.sql", "harmonia.plans.encounters:encounter_drg_table"),
    "age_at_visit": ("age_at_visit_table.sql", "harmonia.plans.encounters:age_at_visit_table"),
    "mask_sensitive_codes": ("masked_discharge_table.sql", "harmonia.plans.encounters:masked_discharge_table"),
    "link_charges_to_encounters": ("charge_encounter_link_table.sql", "harmonia.plans.encounters:charge_encounter_link_table"),
    "infer_encounters": ("inferred_encounter_table.sql", "harmonia.plans.encounters:inferred_encounter_table"),
    "build_encounter_provider": ("encounter_provider_table.sql", "harmonia.plans.encounters:encounter_provider_table"),
    "build_rx_orders": ("rx_order_table.sql", "harmonia.plans.medications:rx_order_table"),
    "build_medmapsource": ("drug_code_usage_table.sql", "harmonia.plans.medications:drug_code_usage_table"),
    "unambiguous_ndc": ("unambiguous_ndc_table.sql", "harmonia.plans.medications:unambiguous_ndc_table"),
    "flag_active_medications": ("active_medication_flags.sql", "harmonia.plans.medications:active_medication_flags"),
    "normalize_medications": ("normalized_medication_table.sql", "harmonia.plans.medications:normalized_medication_table"),
    "normalize_diagnoses": ("normalized_diagnosis_codes.sql", "harmonia.plans.diagnoses:normalized_diagnosis_codes"),
    "encounter_dx_list": ("encounter_dx_list_table.sql", "harmonia.plans.diagnoses:encounter_dx_list_table"),
    "build_provider_patient_relation": ("provider_patient_relation_table.sql", "harmonia.plans.relations:provider_patient_relation_table"),
    "snapshots_to_spans": ("snapshot_span_table.sql", "harmonia.plans.relations:snapshot_span_table"),
    "merge_spans": ("merged_span_table.sql", "harmonia.plans.relations:merged_span_table"),
    "pcp_membership_status": ("pcp_membership_table.sql", "harmonia.plans.relations:pcp_membership_table"),
    "hash_identifiers": ("hashed_patient_ids.sql", "harmonia.plans.patients:hashed_patient_ids"),
    "summarize_patients": ("master_person_summary.sql", "harmonia.plans.patients:master_person_summary"),
    "generalize_demographics": ("release_demographics.sql", "harmonia.plans.patients:release_demographics"),
    "mart_patient": ("patient_mart_table.sql", "harmonia.plans.patients:patient_mart_table"),
    "mart_visit": ("visit_mart_table.sql", "harmonia.plans.encounters:visit_mart_table"),
    "mart_appointment": ("appointment_mart_table.sql", "harmonia.plans.encounters:appointment_mart_table"),
    "swap_identifiers": ("master_id_orders.sql", "harmonia.plans.medications:master_id_orders"),
    "restrict_release": ("releasable_order_table.sql", "harmonia.plans.medications:releasable_order_table"),
    "suppress_phone_values": ("phone_suppression.sql", "harmonia.plans.medications:phone_suppression"),
    "mart_medication": ("medication_mart_table.sql", "harmonia.plans.medications:medication_mart_table"),
    "select_increment": ("manifest_increment.sql", "harmonia.plans.feeds:manifest_increment"),
    "count_tables": ("staging_table_counts.sql", "harmonia.plans.profiling:staging_table_counts"),
    "top_values": ("top_test_codes.sql", "harmonia.plans.profiling:top_test_codes"),
    "diff_rows": ("person_version_diff.sql", "harmonia.plans.profiling:person_version_diff"),
    "reconcile_counts": ("diagnosis_count_reconciliation.sql", "harmonia.plans.profiling:diagnosis_count_reconciliation"),
    "profile_table": ("person_profile.sql", "harmonia.plans.profiling:person_profile"),
    "match_rates": ("visit_match_rates.sql", "harmonia.plans.profiling:visit_match_rates"),
    "dominant_values": ("clinical_event_dominant_values.sql", "harmonia.plans.profiling:clinical_event_dominant_values"),
    "annotate_lab_results": ("lab_result_annotation.sql", "harmonia.plans.labs:lab_result_annotation"),
    "convert_units": ("lab_unit_conversion.sql", "harmonia.plans.labs:lab_unit_conversion"),
    "merge_patient_increment": ("patient_table.sql", "harmonia.plans.patients:patient_increment_merge"),
    "stream_latest_results": ("latest_results_from_stream.sql", "harmonia.streaming.latest_results:latest_results_from_stream"),
    "consolidate_period": ("claims_period.sql", "harmonia.plans.feeds:claims_period"),
    "drop_null_columns": ("inpatient_visit_null_columns.sql", "harmonia.plans.profiling:inpatient_visit_null_columns"),
    "build_observation": ("observation_table.sql", "harmonia.plans.observations:observation_table"),
    "convert_compound_units": ("compound_measurement_table.sql", "harmonia.plans.observations:compound_measurement_table"),
    "mart_diagnosis": ("diagnosis_mart_table.sql", "harmonia.plans.diagnoses:diagnosis_mart_table"),
    "export_delimited": ("prescription_export_round_trip.sql", "harmonia.plans.feeds:prescription_export_round_trip"),
    "standardize_observations": ("standardized_observation_table.sql", "harmonia.plans.observations:standardized_observation_table"),
    "mart_assessment": ("assessment_mart_table.sql", "harmonia.plans.observations:assessment_mart_table"),
    "build_collection": ("collection_row_counts.sql", "harmonia.plans.collection:collection_build"),
    "build_labmapperdict": ("lab_dictionary_table.sql", "harmonia.plans.labs:lab_dictionary_table"),
    "build_provider_contact": ("provider_contact_table.sql", "harmonia.plans.orders:provider_contact_table"),
    "build_provider_identifier": ("provider_identifier_table.sql", "harmonia.plans.orders:provider_identifier_table"),
    "number_provider_slots": ("provider_slot_table.sql", "harmonia.plans.orders:provider_slot_table"),
    "date_valued_results": ("date_valued_result_table.sql", "harmonia.plans.labs:date_valued_result_table"),
    "build_match_keys": ("match_key_table.sql", "harmonia.plans.registrations:match_key_table"),
    "unify_linked_registrations": ("unified_registration_table.sql", "harmonia.plans.registrations:unified_registration_table"),
    "match_charges_to_visits": ("charge_visit_table.sql", "harmonia.plans.encounters:charge_visit_table"),
    "date_panel_results": ("panel_dated_result_table.sql", "harmonia.plans.labs:panel_dated_result_table"),
    "release_claims_period": ("claims_period_release.sql", "harmonia.plans.releases:claims_period_release"),
    "build_provider_facility_relation": ("provider_facility_table.sql", "harmonia.plans.encounters:provider_facility_table"),
}


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, REFERENCES[name][0])) as f:
        return f.read()


def reference_job(name: str) -> Callable:
    module, func = REFERENCES[name][1].split(":")
    return getattr(importlib.import_module(module), func)


def reference_queries() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCES}
