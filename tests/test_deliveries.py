"""Deliveries, exports and corrected readings of single values.  Records here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from harmonia.functions.units import scaled
from harmonia.plans import diagnoses, medications, patients
from harmonia.plans.collection import build_collection
from harmonia.session import resumable_dir
from harmonia.sources.files import export_delimited, read_exported


def test_new_delivery_at_the_same_path_is_not_skipped(spark, root, tmp_path):
    path = str(tmp_path / "person_versions.parquet")
    versions = spark.read.parquet(f"{root}/person_versions.parquet")
    entity = {"build_patient": lambda s: patients.patients(s.person_versions)}
    counts, folders = [], []
    for share in ("pat_id < 'P5'", "true"):
        versions.where(share).write.mode("overwrite").parquet(path)
        folders.append(resumable_dir(spark, "collection", str(tmp_path)))
        assert folders[-1] == resumable_dir(spark, "collection", str(tmp_path))
        counts.append(build_collection(spark, str(tmp_path), folders[-1], entity).first().row_count)
        full = patients.patients(spark.read.parquet(path))
        assert counts[-1] == full.count()
        merged = patients.patient_increment_merge(spark, str(tmp_path))
        assert merged.exceptAll(full.select(merged.columns)).count() == 0 and merged.count() == counts[-1]
    assert folders[0] != folders[1]


def test_written_table_equals_the_rows(spark, root):
    table, rows = patients.patient_table(spark, root), patients.patient_table.__wrapped__(spark, root)
    assert table.inputFiles() and not set(table.inputFiles()) & set(rows.inputFiles())
    assert table.exceptAll(rows).count() == rows.exceptAll(table).count() == 0


def test_exported_text_comes_back_unchanged(spark, tmp_path):
    texts = ["take 1 | daily", 'say "one"', "back\\slash", " padded ", "two\nlines", "\\", '"', None, "plain"]
    rows = spark.createDataFrame([(str(i), t, "end") for i, t in enumerate(texts)], "id string, sig string, last string")
    export_delimited(rows, str(tmp_path / "out"))
    back = read_exported(spark, str(tmp_path / "out"), rows.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_very_long_number_is_converted_exactly(spark):
    rows = spark.sql("SELECT * FROM VALUES (CAST('12345678901234567890' AS DECIMAL(38,10))), (CAST(2 AS DECIMAL(38,10))) AS t(x)")
    assert [r[0] for r in rows.select(scaled(F.col("x"), F.lit("1.5"))).collect()] == [18518518351851851835, 3]


def test_units_in_the_plural(spark, root):
    order = spark.read.parquet(f"{root}/med_orders.parquet").limit(1).withColumn("med_name", F.lit("Insulin 100 UNITS/ML"))
    row = medications.drug_doses(order).first()
    assert (float(row.strength), row.strength_unit) == (100.0, "UNIT")


def test_history_entry_without_code_hides_nothing(spark, root):
    staging = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("dx_events", "concept_map")}
    event = staging["dx_events"].limit(1).withColumns({"dx_code": F.lit(None).cast("string"), "dx_id": F.lit("D1"), "groupid": F.lit("H100"), "dx_date": F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz")})
    entry = staging["concept_map"].limit(1).withColumns({"groupid": F.lit(None).cast("string"), "code_set": F.lit("EDG_HISTORY"), "local_code": F.lit("D1"), "eff_start": F.lit("2019-01-01").cast("date"), "eff_end": F.lit(None).cast("date"), "description": F.lit("ICD10")})
    concepts = entry.withColumn("mapped_value", F.lit(None).cast("string")).unionByName(entry.withColumn("mapped_value", F.lit("E11.9")))
    assert [r._code for r in diagnoses.resolve_local_codes(event, concepts).select("_code").collect()] == ["E11.9"]
