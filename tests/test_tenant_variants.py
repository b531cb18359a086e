"""Settings per tenant, best rows of groups, providers and checked exports.  All people and codes here are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from harmonia.operators.conform import conform, unpivot_groups
from harmonia.operators.versions import propagate_best
from harmonia.plans.encounters import ENCOUNTER_COLUMNS, with_inferred_encounters
from harmonia.plans.profiling import dominant_values
from harmonia.sources.files import take_new_files

SETTINGS = "groupid string, entity string, setting string, value string"
DAY = dt.datetime(2020, 1, 1)


def test_best_values_reach_every_row_of_a_very_large_group(spark):
    large = spark.range(50_000).selectExpr("'big' AS g", "id % 100 AS at", "id % 7 AS file", "concat('n', id) AS name")
    small = spark.createDataFrame([("tie", 5, 1, None), ("tie", 5, 1, "b"), ("tie", 5, 1, "c"), ("untimed", None, 9, "x"), (None, 1, 1, "y")], "g string, at long, file long, name string")
    found = propagate_best(large.unionByName(small), ["g"], ["at", "file"], ["name"]).groupBy("g").agg(F.count("*"), F.min("name"), F.max("name")).collect()
    best = min(f"n{i}" for i in range(50_000) if i % 100 == 99 and i % 7 == 6)
    assert sorted(map(tuple, found)) == [("big", 50_000, best, best), ("tie", 3, "b", "b")]


def test_groups_of_columns_become_rows(spark):
    df = spark.createDataFrame([(1, "MD", "x", None, None)], "id int, c1 string, s1 string, c2 string, s2 string")
    rows = unpivot_groups(df, ["id"], {n: [F.col(f"c{n}"), F.col(f"s{n}")] for n in (1, 2)}, "slot", ["credential", "specialty"])
    assert [tuple(r) for r in rows.collect()] == [(1, 1, "MD", "x"), (1, 2, None, None)]


def test_new_files_are_taken_once_even_if_late(spark, tmp_path):
    def deliver(name, value, time):
        spark.createDataFrame([(value,)], "v int").coalesce(1).write.parquet(str(tmp_path / "feed" / name))
        for file in (tmp_path / "feed" / name).iterdir():
            os.utime(file, (time, time))

    def load(run):
        rows, words = take_new_files(spark, str(tmp_path / "feed"), "*H1*", str(tmp_path / "table"), str(tmp_path / "progress"), run)
        return sorted(tuple(r) for r in rows.collect()), [r.v for r in words.collect()]

    deliver("a_H1", 1, 1_700_000_000)
    deliver("a_H2", 2, 1_700_000_000)
    deliver("words_ZH_x", 9, 1_700_000_000)
    assert load(1) == ([(1, 1)], [9])
    deliver("late_H1", 3, 1_000_000_000)
    assert load(2) == ([(1, 1), (3, 2)], [9])
    assert load(3) == ([(1, 1), (3, 2)], [9])


def test_dominant_values_need_no_distinct_counts(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 950, 'x', concat('y', id)) AS mostly", "if(id < 890, 'x', NULL) AS less", "if(id < 920, NULL, id) AS missing", "DATE'2020-01-01' AS day")
    found = {(r.column_name, r.value, r.share) for r in dominant_values(df.repartition(7)).collect()}
    assert found == {("mostly", "x", 0.95), ("missing", None, 0.92), ("day", "2020-01-01", 1.0)}
    assert dominant_values(df.where("false")).count() == 0


def test_inferred_encounters_join_the_encounter_table(spark):
    encounters = spark.createDataFrame([("H1", 1, "7", "p")], "groupid string, client_ds_id int, encounterid string, patientid string")
    inferred = spark.createDataFrame([("H1", 1, "pb.9", "q", DAY, 2)], "groupid string, client_ds_id int, encounterid string, patientid string, admittime timestamp_ntz, charge_count long")
    both = with_inferred_encounters(conform(encounters, ENCOUNTER_COLUMNS), inferred)
    assert both.columns == [name for name, _ in ENCOUNTER_COLUMNS]
    assert {(r.encounterid, r.patientid, r.admittime) for r in both.collect()} == {("7", "p", None), ("pb.9", "q", DAY)}
