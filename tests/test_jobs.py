"""Job-level properties: restartable streams and builds, idempotent merges, masking, plan shape."""

import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from harmonia.plans import (
    collection,
    diagnoses,
    labs,
    observations,
    patients,
    profiling,
)
from harmonia.sources.tables import Staging
from harmonia.streaming import latest_results
PLAN_ONLY_SKIP = {"claims_period", "prescription_export_round_trip", "lab_result_export_check", "build_reconciliation",
                  "patient_increment_merge", "clinical_event_profile_approx", "inpatient_visit_null_columns"}


def test_stream_keeps_newest_version_with_late_arrivals_and_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = os.path.join(base, "src"), os.path.join(base, "out"), os.path.join(base, "ckpt")
    schema = (
        "event_id bigint, person_id string, encntr_id bigint, event_cd string, result_val string, result_units string, "
        "result_status string, event_end_dt_tm timestamp_ntz, updt_dt_tm timestamp_ntz, fileid bigint"
    )

    def drop(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)

    import datetime as dt

    t = dt.datetime
    # The newest version of event 1 arrives first; an older correction arrives later.
    drop("a", [(1, "p", 9, "L1", "5", "mg", "Final", t(2020, 1, 1), t(2020, 3, 1), 3), (2, "p", 9, "L1", "7", "mg", "Final", t(2020, 1, 1), t(2020, 1, 2), 1)])
    q = latest_results.start_latest_results(spark, src, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    drop("b", [(1, "p", 9, "L1", "4", "mg", "Final", t(2020, 1, 1), t(2020, 2, 1), 2), (2, "p", 9, "L1", "8", "mg", "In Error", t(2020, 1, 1), t(2020, 1, 5), 2),
               (2, "p", 9, "L1", "8", "mg", "In Error", t(2020, 1, 1), t(2020, 1, 5), 2)])
    q = latest_results.start_latest_results(spark, src, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = {r.event_id: (r.result_val, r.result_status) for r in latest_results.current_results(spark, out).collect()}
    assert got == {1: ("5", "Final"), 2: ("8", "In Error")}
    assert latest_results.current_results(spark, out).count() == 2


def test_collection_resumes_after_a_failed_entity(spark, root):
    out = tempfile.mkdtemp(prefix="collection-test-")
    calls = []

    def failing(s):
        raise RuntimeError("entity failed")

    def counted(name, build):
        def run(s):
            calls.append(name)
            return build(s)
        return run

    first = {"build_patient": counted("build_patient", collection.ENTITIES["build_patient"]), "build_facility": failing}
    with pytest.raises(RuntimeError):
        collection.build_collection(spark, root, out, first)
    second = {
        "build_patient": counted("build_patient", collection.ENTITIES["build_patient"]),
        "build_facility": counted("build_facility", collection.ENTITIES["build_facility"]),
    }
    result = {r.entity: r.row_count for r in collection.build_collection(spark, root, out, second).collect()}
    assert calls == ["build_patient", "build_facility"]
    assert result["build_patient"] == patients.patient_table(spark, root).count()
    assert result["build_facility"] == spark.read.parquet(os.path.join(out, "build_facility")).count()


def test_incremental_merge_equals_full_rebuild_and_is_idempotent(spark, root):
    store = tempfile.mkdtemp(prefix="patient-store-test-")
    merged = patients.patient_increment_merge(spark, root, table_dir=store)
    again = patients.patient_increment_merge(spark, root, table_dir=store)
    full = patients.patient_table(spark, root)
    assert sorted(merged.collect()) == sorted(full.collect()) == sorted(again.collect())


def test_diff_of_a_table_with_itself_is_empty(spark, root):
    p = Staging(spark, root).person_versions
    assert profiling.diff_rows(p, p).count() == 0


def test_compare_profiles_zero_baseline(spark):
    base = spark.createDataFrame([(None,)], "a string").where(F.lit(False))
    new = spark.createDataFrame([(str(i),) for i in range(5)], "a string")
    rows = {r.metric: r for r in profiling.compare_profiles(base, new).collect()}
    assert rows["non_null"].difference == 5 and rows["non_null"].percent == 0.0


def test_scans_prune_columns_and_push_filters(spark, root):
    plan = labs.lab_result_table.__wrapped__(spark, root)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "event_class" in line][0]
    assert "EqualTo(event_class,LAB)" in scan
    assert "parent_event_id" not in scan and "valid_until_dt_tm" not in scan
