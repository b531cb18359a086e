"""Edge cases of the reusable operators, on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F
from harmonia.operators.rules import filter_by_rules
from harmonia.operators.versions import latest_record, newest_first, survive_fields
from harmonia.operators.vocab import MISSING, UNMAPPED, lookup

D = dt.date
TS = dt.datetime

RULE_SCHEMA = "groupid string, client_ds_id int, data_src string, entity string, table_name string, column_name string, column_value string"


def test_latest_record_filter_after_hides_older_versions(spark):
    rows = spark.createDataFrame(
        [(1, TS(2020, 1, 1), 10, "1"), (1, TS(2020, 2, 1), 11, "3"), (2, TS(2020, 1, 1), 10, "1")],
        "k int, t timestamp_ntz, f int, status string",
    )
    order = newest_first("t", "f")
    after = latest_record(rows, ["k"], order, after=F.col("status") == "1")
    before = latest_record(rows, ["k"], order, before=F.col("status") == "1")
    assert sorted(r.k for r in after.collect()) == [2]
    assert sorted((r.k, r.t.month) for r in before.collect()) == [(1, 1), (2, 1)]


def test_latest_record_is_idempotent_and_independent_of_partitioning(spark):
    rows = spark.range(0, 200).select(
        (F.col("id") % 17).alias("k"), F.col("id").alias("f"), (F.col("id") % 5).cast("timestamp").alias("t")
    )
    order = newest_first("t", "f")
    once = latest_record(rows, ["k"], order)
    twice = latest_record(once, ["k"], order)
    spread = latest_record(rows.repartition(7), ["k"], order)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(spread.collect())


def test_survive_fields_takes_newest_non_null_and_puts_null_times_last(spark):
    rows = spark.createDataFrame(
        [("a", None, 3, "x"), ("a", TS(2020, 1, 1), 1, None), ("a", TS(2019, 1, 1), 2, "y")],
        "k string, t timestamp_ntz, f int, v string",
    )
    out = survive_fields(rows, ["k"], F.struct("t", "f"), {"v": F.col("v")}).collect()
    assert out[0].v == "y"


def _rules(spark, rows):
    return spark.createDataFrame(rows, RULE_SCHEMA)


def test_filter_by_rules_empty_list(spark):
    facts = spark.createDataFrame([("H1", 1, "A"), ("H2", 2, "A"), ("H2", 2, None)], "groupid string, client_ds_id int, v string")
    rules = _rules(spark, [("H1", 1, "ehr", "E", "T", "V_INCLUDE", "A")])
    inc = filter_by_rules(facts, rules, "E", "V_INCLUDE", F.col("v"), "include")
    exc = filter_by_rules(facts, rules, "E", "V_INCLUDE", F.col("v"), "exclude")
    all_ = filter_by_rules(facts, rules, "E", "V_INCLUDE", F.col("v"), "include", empty_means_all=True)
    assert sorted(r.groupid for r in inc.collect()) == ["H1"]
    assert sorted(r.groupid for r in exc.collect()) == ["H2", "H2"]
    assert sorted(r.groupid for r in all_.collect()) == ["H1", "H2", "H2"]


def test_lookup_sentinels(spark):
    facts = spark.createDataFrame([("H1", "M"), ("H1", None), ("H1", "Q"), ("H2", "M")], "groupid string, code string")
    dic = spark.createDataFrame([("H1", "M", "C1"), (None, "M", "C0")], "groupid string, local_code string, cui string")
    out = lookup(facts, dic, F.col("code"), "cui", tenant=F.col("groupid"), sentinels=True)
    got = {(r.groupid, r.code): r.cui for r in out.collect()}
    assert got == {("H1", "M"): "C1", ("H1", None): MISSING, ("H1", "Q"): UNMAPPED, ("H2", "M"): "C0"}
