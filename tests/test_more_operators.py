"""Generic date, column, join and span helpers on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from harmonia.functions import columns as K
from harmonia.functions import dates as DT
from harmonia.operators import links

D = dt.date
TS = dt.datetime


def test_unify_mixed_dates(spark):
    df = spark.createDataFrame([("2019/03/07 10:00",), ("03/07/19",), ("07/mar/98",), ("1/2/1998",), (None,)], "v string")
    got = [r[0] for r in df.select(DT.unify_mixed_date(F.col("v"))).collect()]
    assert got == [D(2019, 3, 7), D(2019, 3, 7), D(1998, 3, 7), D(1998, 1, 2), None]


def test_repair_partial_dates(spark):
    df = spark.createDataFrame([("2019010112",), ("201901",), ("20190115",)], "v string")
    got = [r[0] for r in df.select(DT.repair_partial_date(F.col("v"), "yyyyMMdd")).collect()]
    assert got == [TS(2019, 1, 1), None, TS(2019, 1, 15)]


def test_map_column_and_cascade(spark):
    df = spark.createDataFrame([("-1", "7"), ("5", None), (None, "0")], "a string, b string")
    out = df.select(
        K.map_column(F.col("a"), prefix="x.", null_if=["-1", "0"]).alias("m"),
        K.cascade([F.col("a"), F.col("b")], null_if=["-1", "0"]).alias("c"),
        K.cascade([F.col("a"), F.col("b")], null_if=["-1", "0"], check_each=True).alias("e"),
    ).collect()
    assert [(r.m, r.c, r.e) for r in out] == [(None, None, "7"), ("x.5", "5", "5"), (None, None, None)]


def test_classify_and_band(spark):
    df = spark.createDataFrame([("heavy smoker", 3.0), ("never", 12.0), ("n/a", None)], "t string, x double")
    out = df.select(
        K.classify(F.col("t"), [("smok", "SMOKER"), ("never", "NEVER")], "UNKNOWN").alias("c"),
        K.band(F.col("x"), [(0, 5, "LOW"), (5, 100, "HIGH")]).alias("b"),
    ).collect()
    assert [(r.c, r.b) for r in out] == [("SMOKER", "LOW"), ("NEVER", "HIGH"), ("UNKNOWN", None)]


def test_join_any_key_keeps_equal_rows_and_plans_no_or(spark):
    facts = spark.createDataFrame([(1, "A", "X"), (1, "A", "X"), (2, None, "B"), (3, "Z", None), (4, "A", "B"), (5, "B", "B")], "id int, k1 string, k2 string")
    dim = spark.createDataFrame([("A", "a"), ("B", "b"), ("B", "c")], "code string, label string")
    joined = links.join_any_key(facts, dim, [("k1", "code"), ("k2", "code")])
    rows = sorted((r.id, r.label) for r in joined.where("label IS NOT NULL").collect())
    assert rows == [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (4, "a"), (4, "b"), (4, "c"), (5, "b"), (5, "c")]
    assert [r.id for r in joined.where("label IS NULL").collect()] == [3]
    assert links.join_any_key(facts, dim, [("k1", "code"), ("k2", "code")], how="inner").count() == len(rows)
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()


def test_parts_of_a_measurement_merge_with_missing_ones_as_zero(spark):
    sent = [("p", "W", 38, 1, "x"), ("p", "W", 39, 3, "y"), ("p", "D", 2, 2, "z"), ("q", "D", 5, 1, "x"), ("r", "D", None, 1, "x"), ("s", "OTHER", 5, 1, "x")]
    rows = spark.createDataFrame(sent * 2, "k string, element string, v int, at int, who string")
    merged = links.merge_components(rows, ["k"], "element", F.col("v"), F.col("at"), {"weeks": "W", "days": "D"}, carry=["who"])
    assert sorted(map(tuple, merged.collect())) == [("p", "y", 39, 2), ("q", "x", 0, 5)]


def test_a_sibling_supplies_a_missing_value(spark):
    rows = [(1, "a", None, 1), (2, "a", "old", 1), (3, "a", "new", 2), (4, "b", None, 1), (5, None, None, 1), (6, None, "own", 1), (1, "a", None, 1)]
    df = spark.createDataFrame(rows, "id int, panel string, v string, at int")
    filled = links.fill_from_siblings(df, ["panel"], "v", F.col("at"), "out")
    assert sorted((r.id, r.out) for r in filled.where("out IS NOT NULL").collect()) == [(1, "new"), (1, "new"), (2, "old"), (3, "new"), (6, "own")]
    assert filled.count() == len(rows)


def test_split_cohort_cuts_listed_tenants_only(spark):
    df = spark.createDataFrame([("H1", "p1"), ("H1", "p1"), ("H1", "p2"), ("H2", "p2"), (None, "p3")], "groupid string, pat_id string")
    kept = spark.createDataFrame([("H1", "p1"), ("H1", "p1")], "groupid string, pat_id string")
    cut = links.split_cohort(df, kept, ["groupid", "pat_id"], kept)
    assert sorted(map(str, (tuple(r) for r in cut.collect()))) == ["('H1', 'p1')", "('H1', 'p1')", "('H2', 'p2')", "(None, 'p3')"]
    assert links.split_cohort(df, kept, ["groupid", "pat_id"], kept.where("false")).count() == 5


def test_read_tenant_slice_skips_absent_columns(spark, root):
    from harmonia.sources.tables import read_tenant_slice

    visits = read_tenant_slice(spark, root, "visit_versions", {"groupid": "H1%", "datasrc": "x%"})
    groups = {r.groupid for r in visits.select("groupid").distinct().collect()}
    assert groups and all(g.startswith("H1") for g in groups)
    assert "PushedFilters: [IsNotNull(groupid), StringStartsWith(groupid,H1)]" in visits._jdf.queryExecution().executedPlan().toString()


def test_read_incremental_by_file_time_and_tenant(spark):
    import os
    import tempfile
    import time

    from harmonia.sources.files import read_incremental

    base = tempfile.mkdtemp(prefix="increment-test-")
    for name, v in [("load_H100_a", 1), ("load_H200_b", 2), ("dict_ZH_c", 3)]:
        spark.createDataFrame([(v,)], "v int").coalesce(1).write.parquet(os.path.join(base, name))
        for f in os.listdir(os.path.join(base, name)):
            os.utime(os.path.join(base, name, f), (time.time(), 1_600_000_000 if name.startswith("load_H200") else 1_700_000_000))
    got = read_incremental(spark, base + "/*", "2023-01-01 00:00:00", "2024-12-31 00:00:00", tenant="H100", dictionary_marker="_ZH_")
    assert sorted(r.v for r in got.collect()) == [1, 3]
