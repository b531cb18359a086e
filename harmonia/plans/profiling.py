"""Profiling and reconciliation: column profiles, build comparisons, row diffs, counts.

Every profile is computed from one table of value counts: all columns are
unpivoted to (column_name, value) and counted in a single aggregation with
map-side partial counts, instead of one job per column.  A dominant value
(even a third of all rows) only shrinks under partial aggregation, so hot
values do not overload one task.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from harmonia.plans.diagnoses import diagnoses
from harmonia.session import work_dir
from harmonia.sources.delivery import write_table
from harmonia.sources.tables import Staging, read_table


def as_text(c: Column, dtype: Ty.DataType) -> Column:
    """A value as text: timestamps 'yyyy-MM-dd HH:mm:ss[.ffffff]', dates 'yyyy-MM-dd', others cast."""
    if isinstance(dtype, (Ty.TimestampType, Ty.TimestampNTZType)):
        # The plain cast drops trailing zeros of the fraction; pad it back to six digits.
        text = c.cast("string")
        padded = F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(F.substring_index(text, ".", -1), 6, "0"))
        return F.when(text.contains("."), padded).otherwise(text)
    if isinstance(dtype, Ty.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def long_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value) for every cell; NULL cells give a NULL value."""
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(F.col(c), types[c]).alias("value")) for c in columns])
    return df.select(F.inline(cells))


def value_counts(df: DataFrame) -> DataFrame:
    return long_values(df).groupBy("column_name", "value").agg(F.count("*").alias("n"))


def paired_value_counts(baseline: DataFrame, new: DataFrame) -> DataFrame:
    """(column_name, value, baseline_count, new_count) over two tables of the same columns."""
    cols = [c for c in new.columns if c in baseline.columns]
    b = long_values(baseline.select(*cols)).withColumn("_side", F.lit(0))
    n = long_values(new.select(*cols)).withColumn("_side", F.lit(1))
    return b.unionByName(n).groupBy("column_name", "value").agg(
        F.count_if(F.col("_side") == 0).alias("baseline_count"), F.count_if(F.col("_side") == 1).alias("new_count")
    )


def _top_n(counts: DataFrame, count_col: str, n: int) -> DataFrame:
    w = Window.partitionBy("column_name").orderBy(F.col(count_col).desc(), F.col("value").asc_nulls_first())
    return counts.where(F.col(count_col) > 0).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)


def profile_from_counts(counts: DataFrame, count_col: str = "n", top: int = 5) -> DataFrame:
    present = counts.where(F.col(count_col) > 0)
    metrics = present.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col(count_col)).otherwise(0)).cast("bigint").alias("non_null"),
        F.count("value").alias("distinct_values"),
        F.count_if(F.col("value").isNotNull() & (F.col(count_col) == 1)).alias("singletons"),
    )
    tops = _top_n(counts, count_col, top).groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rank", "value"))), lambda s: s["value"]).alias(f"top{top}")
    )
    return metrics.join(tops, ["column_name"], "left")


def profile(df: DataFrame, top: int = 5) -> DataFrame:
    """Per column: non-null count, distinct count, values seen once, and the most common values."""
    return profile_from_counts(value_counts(df), "n", top)


def approx_profile(df: DataFrame, lg_config_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """Per column: row count, exact non-null count, approximate distinct count.

    One pass computes exact non-null counts and a mergeable HLL sketch per
    column (relative standard error about 0.8% at lg_config_k 14).  Columns
    whose estimate is small are recounted exactly in a second pass over just
    those columns, where partial aggregation keeps the work small.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = df.columns
    first = df.agg(
        F.count("*").alias("_rows"),
        *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)],
        *[F.hll_sketch_estimate(F.hll_sketch_agg(as_text(F.col(c), types[c]), lg_config_k)).alias(f"ad_{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    small = [c for i, c in enumerate(cols) if first[f"ad_{i}"] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(as_text(F.col(c), types[c])).alias(f"x_{i}") for i, c in enumerate(small)]).collect()[0]
        exact = {c: row[f"x_{i}"] for i, c in enumerate(small)}
    rows = [(c, first["_rows"], first[f"nn_{i}"], exact.get(c, first[f"ad_{i}"])) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column_name string, rows bigint, non_null bigint, distinct_values bigint")


METRICS = ["non_null", "distinct_values", "singletons"]


def _metrics_long(p: DataFrame, name: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias(name)) for m in METRICS])
    return p.select("column_name", F.inline(cells))


def compare_profiles(baseline: DataFrame, new: DataFrame) -> DataFrame:
    """Metric by metric: new minus baseline and percent change (0.0 when the baseline is 0)."""
    return profile_comparison_from_counts(paired_value_counts(baseline, new))


def profile_comparison_from_counts(counts: DataFrame) -> DataFrame:
    """``compare_profiles`` from already computed paired value counts."""
    b = _metrics_long(profile_from_counts(counts, "baseline_count"), "baseline_value")
    n = _metrics_long(profile_from_counts(counts, "new_count"), "new_value")
    j = b.join(n, ["column_name", "metric"], "full")
    bv, nv = F.coalesce(F.col("baseline_value"), F.lit(0)), F.coalesce(F.col("new_value"), F.lit(0))
    diff = nv - bv
    pct = F.when(bv == 0, F.lit(0.0)).otherwise(F.round(diff.cast("decimal(38,6)") / bv * 100, 1).cast("double"))
    return j.select("column_name", "metric", bv.alias("baseline_value"), nv.alias("new_value"), diff.alias("difference"), pct.alias("percent"))


def top_value_overlap(baseline: DataFrame, new: DataFrame, n: int = 10) -> DataFrame:
    """Per column, overlap of the two top-N value sets over the new set (precision) and the baseline's (recall)."""
    counts = paired_value_counts(baseline, new)
    tb = _top_n(counts, "baseline_count", n).select(F.col("column_name").alias("_cb"), F.col("value").alias("_vb"), F.lit(1).alias("_b"))
    tn = _top_n(counts, "new_count", n).select(F.col("column_name").alias("_cn"), F.col("value").alias("_vn"), F.lit(1).alias("_n"))
    j = tb.join(tn, (F.col("_cb") == F.col("_cn")) & F.col("_vb").eqNullSafe(F.col("_vn")), "full").select(
        F.coalesce(F.col("_cb"), F.col("_cn")).alias("column_name"), "_b", "_n"
    )
    agg = j.groupBy("column_name").agg(
        F.count_if((F.col("_b") == 1) & (F.col("_n") == 1)).alias("overlap"),
        F.count("_n").alias("_new_size"),
        F.count("_b").alias("_base_size"),
    )
    return agg.select(
        "column_name",
        "overlap",
        F.when(F.col("_new_size") > 0, F.col("overlap") / F.col("_new_size")).alias("precision"),
        F.when(F.col("_base_size") > 0, F.col("overlap") / F.col("_base_size")).alias("recall"),
    )


def value_deltas(baseline: DataFrame, new: DataFrame, min_diff: int = 5) -> DataFrame:
    """(column, value) count differences of at least ``min_diff``, largest first; NULLs group together."""
    return value_deltas_from_counts(paired_value_counts(baseline, new), min_diff)


def value_deltas_from_counts(counts: DataFrame, min_diff: int = 5) -> DataFrame:
    """``value_deltas`` from already computed paired value counts."""
    delta = F.col("new_count") - F.col("baseline_count")
    return (
        counts.withColumn("delta", delta)
        .where(F.abs(F.col("delta")) >= min_diff)
        .select("column_name", "value", "baseline_count", "new_count", "delta")
        .orderBy(F.abs(F.col("delta")).desc())
    )


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows in one table but not the other, both ways, with a side column (NULL equals NULL)."""
    cols = left.columns
    l_only = left.subtract(right.select(*cols)).select(F.lit("left_only").alias("side"), *cols)
    r_only = right.select(*cols).subtract(left).select(F.lit("right_only").alias("side"), *cols)
    return l_only.unionByName(r_only)


def match_rates(baseline: DataFrame, new: DataFrame) -> DataFrame:
    """Share of each column's distinct new values, and of distinct new rows, found in the baseline.

    Exact: value counts of both tables come from one aggregation, and whole
    rows are matched by grouping on every column (NULL equals NULL).
    """
    counts = paired_value_counts(baseline, new)
    per_col = counts.where(F.col("value").isNotNull() & (F.col("new_count") > 0)).groupBy("column_name").agg(
        (F.count_if(F.col("baseline_count") > 0) / F.count("*")).alias("match_rate")
    )
    cols = [c for c in new.columns if c in baseline.columns]
    tagged = baseline.select(*cols).withColumn("_side", F.lit(0)).unionByName(new.select(*cols).withColumn("_side", F.lit(1)))
    rows = tagged.groupBy(*cols).agg(F.max((F.col("_side") == 0).cast("int")).alias("_b"), F.max((F.col("_side") == 1).cast("int")).alias("_n"))
    row_rate = rows.where(F.col("_n") == 1).agg((F.count_if(F.col("_b") == 1) / F.count("*")).alias("match_rate")).select(
        F.lit("*row*").alias("column_name"), "match_rate"
    )
    return per_col.unionByName(row_rate)


def dominant_values(df: DataFrame, support: float = 0.9) -> DataFrame:
    """Values filling at least ``support`` of their column (NULL included).

    A sketch of frequent items, merged from all tasks, names at most
    ``1 / support`` candidates per column and misses none.  A second scan
    counts just these.  So no column's distinct values are shuffled.
    """
    texts = df.select(*(as_text(F.col(f"`{f.name}`"), f.dataType).alias(f"c{i}") for i, f in enumerate(df.schema.fields)))
    frequent = texts.stat.freqItems(texts.columns, support).first()
    candidates = [(i, v) for i, found in enumerate(frequent or []) for v in {None, *found}]
    if not candidates:
        return texts.selectExpr("'' AS column_name", "'' AS value", "0D AS share").where("false")
    counts = [F.struct(F.lit(df.columns[i]).alias("column_name"), F.lit(v).cast("string").alias("value"), F.count_if(F.col(f"c{i}").eqNullSafe(F.lit(v))).alias("n")) for i, v in candidates]
    counted = texts.agg(F.array(*counts).alias("found"), F.count("*").alias("total")).select(F.inline("found"), "total")
    return counted.select("column_name", "value", (F.col("n") / F.nullif("total", F.lit(0))).alias("share")).where(F.col("share") >= support)


def top_values(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent values of a column (NULL counts), ties by value with NULL first."""
    counts = df.groupBy(F.col(column)).agg(F.count("*").alias("row_count"))
    order = [F.col("row_count").desc(), F.col(column).asc_nulls_first()]
    topn = counts.orderBy(*order).limit(n)
    return topn.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "row_count")


def null_column_report(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which columns are entirely NULL (one aggregation), and the table without them."""
    row = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).collect()[0]
    kept = [(c, row[f"c{i}"] > 0) for i, c in enumerate(df.columns)]
    report = df.sparkSession.createDataFrame(kept, "column_name string, kept boolean")
    return report, df.select(*[c for c, k in kept if k])


def count_tables(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """Row count of every listed table under a root, as one union of counts."""
    parts = [read_table(spark, root, t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts(target_name: str, target: DataFrame, sources: list[DataFrame]) -> DataFrame:
    """Target row count against the sum of its sources, with difference and truncated percent error.

    Target and source rows are tagged and counted in one aggregation, so
    the counts meet without a join.
    """
    tagged = target.select(F.lit(0).alias("_side"))
    for s in sources:
        tagged = tagged.unionByName(s.select(F.lit(1).alias("_side")))
    counts = tagged.agg(
        F.count_if(F.col("_side") == 0).alias("target_count"), F.count_if(F.col("_side") == 1).alias("source_count")
    )
    diff = F.col("source_count") - F.col("target_count")
    truncated = F.expr("(abs(source_count - target_count) * 10000) div source_count") * F.signum(diff)
    pct = F.when(F.col("source_count") == 0, F.lit(0)).otherwise(truncated.cast("decimal(20,0)") / 100)
    return counts.select(
        F.lit(target_name).alias("target"), "target_count", "source_count", diff.alias("difference"), pct.cast("decimal(10,2)").alias("percent_error")
    )


def reconcile_builds(builds_a: dict[str, DataFrame], builds_b: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Compare every table present in both builds and save profile, delta and diff reports.

    Reports go to ``out_dir/<table>/<report>``; the returned summary has one
    row per (table, report) with the report's row count.
    """
    spark = next(iter(builds_b.values())).sparkSession
    summary = []

    def save(df: DataFrame, name: str, report: str) -> str:
        path = os.path.join(out_dir, name, report)
        rows = Observation(f"{name}-{report}")
        df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        summary.append((name, report, rows.get["rows"], path))
        return path

    for name in sorted(set(builds_a) & set(builds_b)):
        a, b = builds_a[name], builds_b[name]
        # The paired value counts feed two reports; they are written once and read back, which also cuts lineage.
        counts = spark.read.parquet(save(paired_value_counts(a, b), name, "value_counts"))
        save(profile_comparison_from_counts(counts), name, "profile_comparison")
        save(value_deltas_from_counts(counts), name, "value_deltas")
        save(diff_rows(a, b), name, "row_diff")
    return spark.createDataFrame(summary, "table_name string, report string, row_count bigint, path string")


# Jobs over a staging root --------------------------------------------------------

# Load-file cut-offs that split the visit and person feeds into an earlier build and the current one.
VISIT_BASELINE_FILEID = 202500
PERSON_LEFT_BELOW = 100400
PERSON_RIGHT_FROM = 100200

STAGING_TABLES = [
    "person_versions", "visit_versions", "clinical_events", "charge_lines", "dx_events", "pcp_changes",
    "med_orders", "rx_claims", "patient_xwalk", "concept_map", "unit_rules", "rule_lists",
]


def _visit_builds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    v = Staging(spark, root).visit_versions
    return v.where(F.col("fileid") < VISIT_BASELINE_FILEID), v


def person_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(Staging(spark, root).person_versions)


def clinical_event_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx_profile(Staging(spark, root).clinical_events)


def visit_profile_comparison(spark: SparkSession, root: str) -> DataFrame:
    return compare_profiles(*_visit_builds(spark, root))


def visit_top_value_overlap(spark: SparkSession, root: str) -> DataFrame:
    return top_value_overlap(*_visit_builds(spark, root), n=10)


def visit_value_deltas(spark: SparkSession, root: str) -> DataFrame:
    return value_deltas(*_visit_builds(spark, root), min_diff=5)


def person_version_diff(spark: SparkSession, root: str) -> DataFrame:
    p = Staging(spark, root).person_versions
    return diff_rows(p.where(F.col("fileid") < PERSON_LEFT_BELOW), p.where(F.col("fileid") >= PERSON_RIGHT_FROM))


def visit_match_rates(spark: SparkSession, root: str) -> DataFrame:
    return match_rates(*_visit_builds(spark, root))


def clinical_event_dominant_values(spark: SparkSession, root: str) -> DataFrame:
    return dominant_values(Staging(spark, root).clinical_events)


def top_test_codes(spark: SparkSession, root: str) -> DataFrame:
    return top_values(Staging(spark, root).clinical_events, "event_cd", 10)


def inpatient_visit_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Write the inpatient visits without their all-NULL columns; returns the report on the columns."""
    v = Staging(spark, root).visit_versions
    report, cleaned = null_column_report(v.where(F.col("enc_type_c") == "101"))
    write_table(cleaned, "inpatient-visits")
    return report


def staging_table_counts(spark: SparkSession, root: str) -> DataFrame:
    return count_tables(spark, root, STAGING_TABLES)


def diagnosis_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return reconcile_counts("build_diagnosis", diagnoses(s.dx_events, s.concept_map, s.rule_lists), [s.dx_events])


def build_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare an earlier build of the person and visit feeds with the current one."""
    s = Staging(spark, root)
    earlier = {
        "person_versions": s.person_versions.where(F.col("fileid") < PERSON_LEFT_BELOW),
        "visit_versions": s.visit_versions.where(F.col("fileid") < VISIT_BASELINE_FILEID),
    }
    current = {"person_versions": s.person_versions, "visit_versions": s.visit_versions}
    return reconcile_builds(earlier, current, work_dir(spark, "reconcile"))


def side_by_side(left: DataFrame, right: DataFrame, sort: Sequence[str], show: Sequence[str], rows: int = 20) -> DataFrame:
    """The first rows of two versions of a table next to each other, for review by eye.

    Each side is sorted on its own, by ``sort`` and then all other columns, so
    the same data always gives the same sample.
    """

    def first(df: DataFrame, side: str) -> DataFrame:
        order = [F.col(c).asc_nulls_first() for c in [*sort, *(c for c in df.columns if c not in sort)]]
        # Only ``rows`` rows are left to be numbered in one task.
        top = df.orderBy(*order).limit(rows)
        return top.select(F.row_number().over(Window.orderBy(*order)).alias("row_no"), *[F.col(c).alias(f"{side}_{c}") for c in show])

    return first(left, "left").join(first(right, "right"), "row_no", "full")


def person_samples(spark: SparkSession, root: str) -> DataFrame:
    """First registration versions of an earlier and a later range of load files."""
    persons = Staging(spark, root).person_versions
    show = ["pat_id", "fileid", "updt_dt_tm", "name_last", "birth_dt_tm", "zip"]
    return side_by_side(persons.where("fileid < 100400"), persons.where("fileid >= 100200"), ["pat_id", "fileid"], show)
