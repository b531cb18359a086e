"""Lab results: the canonical lab table, value extraction, unit normalization.

The versioned result feed (``clinical_events``) is reduced to the current
version of each result, read for a numeric value, comparator, unit and
result class, mapped to test and unit concepts and converted to the test's
standard unit.  Conversion rules and test dictionaries are small tables
resolved to one row per key before they meet the facts, so the fact table
is joined with map-side (broadcast) joins and shuffled only to pick versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions import labs as L
from harmonia.functions.dates import unify_mixed_date
from harmonia.functions.units import apply_function, round_half_up, scaled
from harmonia.operators.conform import conform, stamp_tenant
from harmonia.operators.links import fill_from_siblings
from harmonia.operators.rules import filter_by_rules
from harmonia.operators.versions import latest_record, newest_first
from harmonia.operators.vocab import MISSING, UNMAPPED, code_set, one_per_key
from harmonia.sources.delivery import writes_table
from harmonia.sources.tables import Staging

LAB_RESULT_COLUMNS = [
    ("labresultid", "bigint"),
    ("groupid", "string"),
    ("client_ds_id", "int"),
    ("patientid", "string"),
    ("encounterid", "bigint"),
    ("localcode", "string"),
    ("datecollected", "timestamp_ntz"),
    ("localresult", "string"),
    ("localunits", "string"),
    ("normalrange", "string"),
    ("resultstatus", "string"),
    ("localresult_numeric", "decimal(38,10)"),
    ("localresult_inferred", "decimal(38,10)"),
    ("relativeindicator", "string"),
    ("localunits_inferred", "string"),
    ("resulttype", "string"),
]

VOID_STATUS = "Canceled"


def current_events(events: DataFrame, event_class: str) -> DataFrame:
    """Current version of each result of one class: latest update, then largest file id."""
    rows = events.where(F.col("event_class") == event_class)
    return latest_record(rows, ["event_id"], newest_first("updt_dt_tm", "fileid"))


def lab_results(events: DataFrame, rules: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The canonical lab result table: current versions, voided results removed.

    Text columns of the feed named in ``carry`` are added as delivered.

    A voided newest version hides older ones because the status filter runs
    after the current version is chosen.
    """
    current = current_events(events, "LAB")
    kept = filter_by_rules(
        current, rules, "LABRESULT", "RESULT_STATUS_EXCLUDE", F.trim(F.col("result_status")), mode="exclude"
    ).where(F.col("result_status").isNull() | (F.trim(F.col("result_status")) != VOID_STATUS))
    kept = L.with_inferred_value(kept, "result_val", "_inferred")
    text = F.col("result_val")
    out = kept.select(
        F.col("event_id").alias("labresultid"),
        "groupid",
        "client_ds_id",
        F.col("person_id").alias("patientid"),
        F.col("encntr_id").alias("encounterid"),
        F.col("event_cd").alias("localcode"),
        F.col("event_end_dt_tm").alias("datecollected"),
        F.trim(text).alias("localresult"),
        F.trim(F.col("result_units")).alias("localunits"),
        F.when(
            F.col("normal_low").isNotNull() & F.col("normal_high").isNotNull(),
            F.concat(F.col("normal_low"), F.lit("-"), F.col("normal_high")),
        ).alias("normalrange"),
        F.col("result_status").alias("resultstatus"),
        L.numeric_result(text).alias("localresult_numeric"),
        F.col("_inferred").alias("localresult_inferred"),
        L.relative_indicator(text).alias("relativeindicator"),
        L.inferred_units(text).alias("localunits_inferred"),
        L.result_type(text).alias("resulttype"),
        *carry,
    )
    return conform(out, LAB_RESULT_COLUMNS + [(c, "string") for c in carry])


def lab_result_versions(events: DataFrame) -> DataFrame:
    """Distinct LAB result versions, one per (event_id, updt_dt_tm)."""
    rows = events.where(F.col("event_class") == "LAB").select("event_id", "updt_dt_tm", "result_val")
    return rows.dropDuplicates(["event_id", "updt_dt_tm"])


def extracted_lab_values(events: DataFrame) -> DataFrame:
    """Each LAB result version with the numeric value read from its text."""
    v = lab_result_versions(events)
    return L.with_inferred_value(v, "result_val", "value").select("event_id", "updt_dt_tm", "result_val", "value")


def annotated_lab_results(events: DataFrame) -> DataFrame:
    """Each LAB result version with comparator, unit written in the text and result class."""
    v = lab_result_versions(events)
    t = F.col("result_val")
    return v.select(
        "event_id",
        "updt_dt_tm",
        L.relative_indicator(t).alias("relativeindicator"),
        L.inferred_units(t).alias("localunits_inferred"),
        L.result_type(t).alias("resulttype"),
    )


def lab_test_dictionary(concepts: DataFrame) -> DataFrame:
    """(groupid, local_code) -> test cui and its standard unit; smallest cui per key."""
    return one_per_key(
        code_set(concepts, "LAB").where(F.col("groupid").isNotNull()),
        ["groupid", "local_code"],
        "cui",
        carry=["mapped_value"],
    )


def resolved_unit_rules(unit_rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unit rules reduced to one per key: test-specific (src, dest, test) and generic (src, dest).

    Several rules for one key resolve to the smallest factor.
    """
    rules = unit_rules.select(
        F.lower(F.trim("src_unit")).alias("src_unit"),
        F.lower(F.trim("dest_unit")).alias("dest_unit"),
        "test_cui",
        "conv_fact",
        "function_applied",
    )
    pick = F.min(F.struct("conv_fact", F.coalesce("function_applied", F.lit("")).alias("fn"))).alias("_r")
    specific = (
        rules.where(F.col("test_cui").isNotNull())
        .groupBy("src_unit", "dest_unit", "test_cui")
        .agg(pick)
        .select("src_unit", "dest_unit", "test_cui", F.col("_r.conv_fact").alias("spec_fact"), F.col("_r.fn").alias("spec_fn"))
    )
    generic = (
        rules.where(F.col("test_cui").isNull())
        .groupBy("src_unit", "dest_unit")
        .agg(pick)
        .select("src_unit", "dest_unit", F.col("_r.conv_fact").alias("gen_fact"), F.col("_r.fn").alias("gen_fn"))
    )
    return specific, generic


def convert_to_standard(
    df: DataFrame, value: str, unit: str, test_cui: str, std_unit: str, unit_rules: DataFrame, out: str
) -> DataFrame:
    """Add ``out``: ``value`` in ``unit`` converted to ``std_unit`` by the best unit rule.

    A test-specific rule beats a generic one.  A value already in the
    standard unit is kept.  No rule, no standard unit or no value gives
    NULL.  The result is rounded half up to two decimals.
    """
    specific, generic = resolved_unit_rules(unit_rules)
    u = F.lower(F.trim(F.col(unit)))
    s = F.lower(F.trim(F.col(std_unit)))
    keyed = df.withColumn("_cu_src", u).withColumn("_cu_dest", s)
    spec = specific.select(
        F.col("src_unit").alias("_cu_src"),
        F.col("dest_unit").alias("_cu_dest"),
        F.col("test_cui").alias(test_cui),
        "spec_fact",
        "spec_fn",
    )
    gen = generic.select(F.col("src_unit").alias("_cu_src"), F.col("dest_unit").alias("_cu_dest"), "gen_fact", "gen_fn")
    joined = keyed.join(spec, ["_cu_src", "_cu_dest", test_cui], "left").join(gen, ["_cu_src", "_cu_dest"], "left")
    has_spec = F.col("spec_fact").isNotNull()
    factor = F.when(has_spec, F.col("spec_fact")).otherwise(F.col("gen_fact"))
    fn = F.when(has_spec, F.col("spec_fn")).otherwise(F.col("gen_fn"))
    v = F.col(value)
    converted = (
        F.when(v.isNull() | F.col(std_unit).isNull(), F.lit(None))
        .when(F.col("_cu_src") == F.col("_cu_dest"), round_half_up(v, 2))
        .when(factor.isNull(), F.lit(None))
        .otherwise(round_half_up(apply_function(scaled(v, factor), fn), 2))
    )
    return joined.withColumn(out, converted.cast(L.VALUE_TYPE)).drop(
        "_cu_src", "_cu_dest", "spec_fact", "spec_fn", "gen_fact", "gen_fn"
    )


def converted_lab_units(events: DataFrame, concepts: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Current LAB results with their value converted to the test's standard unit."""
    current = current_events(events, "LAB")
    tests = lab_test_dictionary(concepts).select(
        F.col("groupid"), F.col("local_code").alias("event_cd"), F.col("cui").alias("test_cui"), F.col("mapped_value").alias("std_unit")
    )
    rows = L.with_inferred_value(current.join(tests, ["groupid", "event_cd"], "left"), "result_val", "value").select(
        "event_id",
        "test_cui",
        F.lower(F.trim("result_units")).alias("local_unit"),
        "std_unit",
        "value",
    )
    out = convert_to_standard(rows, "value", "local_unit", "test_cui", "std_unit", unit_rules, "converted")
    return out.select("event_id", "test_cui", "local_unit", "std_unit", "value", "converted")


NORMALIZED_LAB_COLUMNS = [
    "labresultid", "groupid", "patientid", "test_cui", "unit_cui", "mappedunits", "localresult_inferred", "normalizedvalue",
]


def normalized_labs(lab_rows: DataFrame, concepts: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Lab result rows plus test and unit concepts and the value in the test's standard unit.

    All input columns are kept, so callers that need other lab columns do
    not join the result back to the lab table.
    """
    tests = lab_test_dictionary(concepts).select(
        "groupid", F.col("local_code").alias("localcode"), F.col("cui").alias("_test_cui"), F.col("mapped_value").alias("mappedunits")
    )
    units = one_per_key(code_set(concepts, "UNIT").where(F.col("groupid").isNull()), ["local_code"], "cui").select(
        F.col("local_code").alias("_unit_key"), F.col("cui").alias("_unit_cui")
    )
    unit_key = F.lower(F.trim(F.col("localunits")))
    rows = (
        lab_rows.join(tests, ["groupid", "localcode"], "left")
        .withColumn("_unit_key", unit_key)
        .join(units, ["_unit_key"], "left")
    )
    rows = convert_to_standard(
        rows, "localresult_inferred", "localunits", "_test_cui", "mappedunits", unit_rules, "normalizedvalue"
    )
    return rows.select(
        *lab_rows.columns,
        F.coalesce(F.col("_test_cui"), F.lit(UNMAPPED)).alias("test_cui"),
        F.when(F.col("_unit_key").isNull() | (F.col("_unit_key") == ""), F.lit(MISSING))
        .otherwise(F.coalesce(F.col("_unit_cui"), F.lit(UNMAPPED)))
        .alias("unit_cui"),
        "mappedunits",
        "normalizedvalue",
    )


CURRENT_DAILY_COLUMNS = [
    ("groupid", "string"),
    ("client_ds_id", "int"),
    ("patientid", "string"),
    ("test_cui", "string"),
    ("result_date", "date"),
    ("labresultid", "bigint"),
    ("value", "decimal(38,10)"),
    ("unit", "string"),
]


def current_results_daily(lab_rows: DataFrame, concepts: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Each patient's current result per test and day, in the test's standard unit."""
    norm = normalized_labs(lab_rows.where(F.col("datecollected").isNotNull()), concepts, unit_rules)
    rows = norm.where(F.col("normalizedvalue").isNotNull()).withColumn("result_date", F.to_date("datecollected"))
    best = latest_record(
        rows,
        ["groupid", "client_ds_id", "patientid", "test_cui", "result_date"],
        newest_first("datecollected", "labresultid"),
    )
    out = best.select(
        "groupid", "client_ds_id", "patientid", "test_cui", "result_date", "labresultid",
        F.col("normalizedvalue").alias("value"), F.col("mappedunits").alias("unit"),
    )
    return conform(stamp_tenant(out), CURRENT_DAILY_COLUMNS)


def remapped_lab_units(labs: DataFrame, remaps: DataFrame, concepts: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Lab results with their unit corrected by tenant rules before the value is converted to the test's standard unit.

    A rule of ``remaps`` belongs to a tenant and test and has a ``tier``:
    1 replaces a unit (``from_unit``) of a local code, 2 gives a local code a
    unit where there is none, and 3 does so for all codes of the test.  The
    lowest tier that applies wins, then the smallest unit.
    """
    tests = lab_test_dictionary(concepts).select("groupid", F.col("local_code").alias("localcode"), F.col("cui").alias("_cui"), F.col("mapped_value").alias("_standard"))
    units = one_per_key(code_set(concepts, "UNIT").where("groupid IS NULL"), ["local_code"], "cui").select(F.col("local_code").alias("local_unit"), F.col("cui").alias("_unit_cui"))
    written, inferred = (F.nullif(F.lower(F.trim(c)), F.lit("")) for c in ("localunits", "localunits_inferred"))
    rows = labs.join(tests, ["groupid", "localcode"], "left").withColumns({"test_cui": F.coalesce("_cui", F.lit(UNMAPPED)), "local_unit": F.coalesce(written, inferred)})
    rows = rows.join(units, "local_unit", "left")
    # A missing unit is a value of its own here, so that every tier is an equi-join.
    rows = rows.withColumn("from_unit", F.coalesce("local_unit", F.lit("")))
    rules = remaps.withColumn("from_unit", F.when(F.col("tier") == 1, F.col("from_unit")).otherwise(""))
    for tier, keys in ((1, ["groupid", "test_cui", "localcode", "from_unit"]), (2, ["groupid", "test_cui", "localcode", "from_unit"]), (3, ["groupid", "test_cui", "from_unit"])):
        rows = rows.join(rules.where(F.col("tier") == tier).groupBy(*keys).agg(F.min("unit").alias(f"_tier_{tier}")), keys, "left")
    tier = F.when(F.col("_tier_1").isNotNull(), 1).when(F.col("_tier_2").isNotNull(), 2).when(F.col("_tier_3").isNotNull(), 3)
    rows = rows.withColumns({"tier": tier, "final_unit": F.coalesce("_tier_1", "_tier_2", "_tier_3", "local_unit")})
    rows = convert_to_standard(rows, "localresult_inferred", "final_unit", "test_cui", "_standard", unit_rules, "normalizedvalue")
    unit_cui = F.when(F.col("local_unit").isNull(), MISSING).otherwise(F.coalesce("_unit_cui", F.lit(UNMAPPED)))
    return rows.select("labresultid", "groupid", "localcode", "test_cui", "local_unit", unit_cui.alias("unit_cui"), "tier", "final_unit", "normalizedvalue")


def date_valued_results(events: DataFrame) -> DataFrame:
    """Current lab results whose whole text is a date (such as 5/7/2019), with that date."""
    rows = current_events(events, "LAB").withColumn("result_date", unify_mixed_date(F.col("result_val"))).where("result_date IS NOT NULL")
    return rows.select(F.col("event_id").alias("labresultid"), "groupid", F.col("person_id").alias("patientid"), F.col("event_cd").alias("localcode"), F.col("result_val").alias("localresult"), "result_date")


def panel_dated_results(events: DataFrame) -> DataFrame:
    """Current lab results with their collection time; one without takes that of the result last updated in its panel."""
    rows = fill_from_siblings(current_events(events, "LAB"), ["groupid", "parent_event_id"], "event_end_dt_tm", F.col("updt_dt_tm"), "datecollected")
    by = F.when(F.col("event_end_dt_tm").isNotNull(), "OWN").when(F.col("datecollected").isNotNull(), "PANEL")
    return rows.select(
        F.col("event_id").alias("labresultid"), "groupid", F.col("person_id").alias("patientid"), F.col("parent_event_id").alias("panelid"), F.col("event_cd").alias("localcode"),
        "datecollected", by.alias("dated_by"),
    )


# Jobs over a staging root --------------------------------------------------------


@writes_table
def lab_result_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return lab_results(s.clinical_events, s.rule_lists)


def lab_value_extraction(spark: SparkSession, root: str) -> DataFrame:
    return extracted_lab_values(Staging(spark, root).clinical_events)


def lab_result_annotation(spark: SparkSession, root: str) -> DataFrame:
    return annotated_lab_results(Staging(spark, root).clinical_events)


def lab_unit_conversion(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return converted_lab_units(s.clinical_events, s.concept_map, s.unit_rules)


@writes_table
def normalized_lab_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return normalized_labs(lab_results(s.clinical_events, s.rule_lists), s.concept_map, s.unit_rules).select(*NORMALIZED_LAB_COLUMNS)


def current_lab_results_by_day(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return current_results_daily(lab_results(s.clinical_events, s.rule_lists), s.concept_map, s.unit_rules)


# Local lab code dictionary ---------------------------------------------------------


def lab_code_dictionary(events: DataFrame, rules: DataFrame, concepts: DataFrame) -> DataFrame:
    """One row per tenant and local lab code seen on current results.

    For each code: how many current results use it, how many carry a
    readable number, how many distinct units are written, the most common
    unit (ties by unit), and its test concept and standard unit.  Unit
    counts are aggregated per (code, unit) first, so a dominant code only
    adds map-side partial counts.
    """
    rows = lab_results(events, rules).withColumn("_unit", F.lower(F.trim(F.col("localunits"))))
    per_unit = rows.groupBy("groupid", "localcode", "_unit").agg(
        F.count("*").alias("_n"), F.count("localresult_inferred").alias("_numeric")
    )
    per_code = per_unit.groupBy("groupid", "localcode").agg(
        F.sum("_n").alias("result_count"),
        F.sum("_numeric").alias("numeric_count"),
        F.count("_unit").alias("unit_count"),
        F.max_by("_unit", F.when(F.col("_unit").isNotNull(), F.struct(F.col("_n"), F.col("_unit")))).alias("common_unit"),
    )
    tests = lab_test_dictionary(concepts).select(
        "groupid", F.col("local_code").alias("localcode"), F.col("cui").alias("test_cui"), F.col("mapped_value").alias("std_unit")
    )
    out = per_code.join(tests, ["groupid", "localcode"], "left")
    return out.select(
        "groupid", "localcode", F.coalesce("test_cui", F.lit(UNMAPPED)).alias("test_cui"), "std_unit",
        F.col("result_count").cast("bigint"), F.col("numeric_count").cast("bigint"), "unit_count", "common_unit",
    )


def lab_dictionary_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return lab_code_dictionary(s.clinical_events, s.rule_lists, s.concept_map)


# Test concepts by unit and reference range -----------------------------------------


def reassigned_lab_tests(labs: DataFrame, codes: DataFrame) -> DataFrame:
    """The test concept of each result, where tenant rules on unit and reference range override the code map.

    ``labs`` are normalized lab rows that carry ``normal_low``.  A code has few
    rules, so they are joined as one array and tried in place: results are
    neither repeated nor shuffled again.
    """
    rule = F.struct("unit", "range_compare", "range_lower", "cui")
    rules = codes.where(F.col("code_set") == "LAB_RANGE").groupBy("groupid", F.col("code_value").alias("localcode")).agg(F.collect_set(rule).alias("_rules"))
    unit, low_text = F.lower("localunits"), F.trim("normal_low")
    low = F.when(low_text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), low_text.try_cast(L.VALUE_TYPE))

    def applies(r: Column) -> Column:
        fits_unit = (r["unit"] == "ANY") | ((r["unit"] == "NULL") & (F.coalesce(unit, F.lit("")) == "")) | F.coalesce(r["unit"] == unit, F.lit(False))
        bound, relation = r["range_lower"], r["range_compare"]
        compared = F.when(relation == "<", low < bound).when(relation == "<=", low <= bound).when(relation == "=", low == bound)
        compared = compared.when(relation == ">=", low >= bound).when(relation == ">", low > bound)
        return fits_unit & (F.col("normal_low").isNull() | bound.isNull() | F.coalesce(compared, F.lit(False)))

    fitting = labs.join(rules, ["groupid", "localcode"], "left").withColumn("_fits", F.filter("_rules", applies))
    chosen = F.array_min(F.transform("_fits", lambda r: r["cui"]))
    return fitting.select(
        "labresultid", "groupid", "localcode", F.col("test_cui").alias("mapped_cui"), F.coalesce(chosen, "test_cui").alias("test_cui"),
        F.when(F.size("_fits") > 0, "Y").otherwise("N").alias("overridden"),
    )


def reassigned_lab_test_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    labs = normalized_labs(lab_results(s.clinical_events, s.rule_lists, carry=["normal_low"]), s.concept_map, s.unit_rules)
    return reassigned_lab_tests(labs, s.code_values)


def panel_dated_result_table(spark: SparkSession, root: str) -> DataFrame:
    return panel_dated_results(Staging(spark, root).clinical_events)


def date_valued_result_table(spark: SparkSession, root: str) -> DataFrame:
    return date_valued_results(Staging(spark, root).clinical_events)
