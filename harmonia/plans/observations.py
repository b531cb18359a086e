"""Vital-sign observations: typing, compound measurements, standardization, assessment mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions import labs as L
from harmonia.functions.units import apply_function, scaled
from harmonia.operators.links import master_ids
from harmonia.operators.versions import latest_record, newest_first
from harmonia.operators.vocab import code_set, one_per_key
from harmonia.plans.labs import current_events, lab_results, normalized_labs, resolved_unit_rules
from harmonia.sources.delivery import writes_table
from harmonia.sources.tables import Staging

VOID_STATUSES = ["In Error", "Canceled"]

OBSERVATION_COLUMNS = [
    "observationid", "groupid", "client_ds_id", "patientid", "encounterid", "obsdate",
    "localcode", "obstype", "localresult", "local_obs_unit", "std_obs_unit",
]


def observation_types(concepts: DataFrame) -> DataFrame:
    """(groupid, local_code) -> observation type, standard unit and 'code|low|high|decimals' metadata."""
    return one_per_key(
        code_set(concepts, "OBS").where(F.col("groupid").isNotNull()),
        ["groupid", "local_code"],
        "cui",
        carry=["mapped_value", "description"],
    )


def observations(events: DataFrame, concepts: DataFrame, keep_meta: bool = False) -> DataFrame:
    """Vital signs from current versions, typed by the tenant's observation map; unmapped codes left out."""
    cur = current_events(events, "VITAL").where(~F.trim(F.col("result_status")).isin(VOID_STATUSES))
    types = observation_types(concepts).select(
        "groupid", F.col("local_code").alias("event_cd"), F.col("cui").alias("obstype"),
        F.col("mapped_value").alias("std_obs_unit"), F.col("description").alias("_meta"),
    )
    rows = cur.join(types, ["groupid", "event_cd"]).withColumn("localresult", F.trim("result_val"))
    rows = rows.where(F.col("localresult").isNotNull() & (F.col("localresult") != ""))
    out = rows.select(
        F.col("event_id").alias("observationid"),
        "groupid",
        "client_ds_id",
        F.col("person_id").alias("patientid"),
        F.col("encntr_id").alias("encounterid"),
        F.col("event_end_dt_tm").alias("obsdate"),
        F.col("event_cd").alias("localcode"),
        "obstype",
        "localresult",
        F.trim("result_units").alias("local_obs_unit"),
        "std_obs_unit",
        *(["_meta"] if keep_meta else []),
    )
    return out


# Two-part measurements: (code, regex with two numbers, unit of part 1, unit of part 2, standard unit).
COMPOUND_SHAPES = [
    ("V_HT", r"^([0-9]+(?:\.[0-9]+)?)\s*'\s*([0-9]+(?:\.[0-9]+)?)\s*\"$", "ft", "in", "cm"),
    ("V_WT", r"^([0-9]+(?:\.[0-9]+)?)\s*lb\s*([0-9]+(?:\.[0-9]+)?)\s*oz$", "lb", "oz", "kg"),
    ("V_GEST", r"^([0-9]+(?:\.[0-9]+)?)\s*w\s*([0-9]+(?:\.[0-9]+)?)\s*d$", "w", "d", "d"),
]


def _generic_factors(unit_rules: DataFrame) -> DataFrame:
    _, generic = resolved_unit_rules(unit_rules)
    return generic.select("src_unit", "dest_unit", "gen_fact")


def with_compound_value(df: DataFrame, code: Column, text: Column, unit_rules: DataFrame, out: str = "compound_value",
                        unit_out: str = "compound_unit") -> DataFrame:
    """Add the single standard number for two-part measurements (NULL for other shapes).

    Each part is its number times the unit rule's factor, rounded half up to
    five places; the value is the sum of the parts.
    """
    t = F.lower(F.trim(text))
    part1, part2, u1, u2, std = None, None, None, None, None
    for shape_code, pattern, unit1, unit2, std_unit in COMPOUND_SHAPES:
        hit = (code == shape_code) & t.rlike(pattern)
        p1 = F.regexp_extract(t, pattern, 1).try_cast("decimal(20,6)")
        p2 = F.regexp_extract(t, pattern, 2).try_cast("decimal(20,6)")
        if part1 is None:
            part1, part2 = F.when(hit, p1), F.when(hit, p2)
            u1, u2, std = F.when(hit, F.lit(unit1)), F.when(hit, F.lit(unit2)), F.when(hit, F.lit(std_unit))
        else:
            part1, part2 = part1.when(hit, p1), part2.when(hit, p2)
            u1, u2, std = u1.when(hit, F.lit(unit1)), u2.when(hit, F.lit(unit2)), std.when(hit, F.lit(std_unit))
    keyed = df.withColumns({"_p1": part1, "_p2": part2, "_u1": u1, "_u2": u2, unit_out: std})
    f = _generic_factors(unit_rules)
    f1 = f.select(F.col("src_unit").alias("_u1"), F.col("dest_unit").alias(unit_out), F.col("gen_fact").alias("_f1"))
    f2 = f.select(F.col("src_unit").alias("_u2"), F.col("dest_unit").alias(unit_out), F.col("gen_fact").alias("_f2"))
    rows = keyed.join(f1, ["_u1", unit_out], "left").join(f2, ["_u2", unit_out], "left")
    value = F.round(scaled(F.col("_p1"), F.col("_f1")), 5) + F.round(scaled(F.col("_p2"), F.col("_f2")), 5)
    return rows.withColumn(out, value.cast(L.VALUE_TYPE)).drop("_p1", "_p2", "_u1", "_u2", "_f1", "_f2")


def compound_measurements(events: DataFrame, unit_rules: DataFrame) -> DataFrame:
    cur = current_events(events, "VITAL")
    rows = with_compound_value(cur, F.col("event_cd"), F.col("result_val"), unit_rules)
    rows = rows.where(F.col("compound_value").isNotNull())
    return rows.select("event_id", "event_cd", "result_val", F.col("compound_unit").alias("std_unit"), F.col("compound_value").alias("value"))


def round_to(x: Column, places: Column, max_places: int = 10) -> Column:
    """Round half up to a per-row number of places (0..max_places)."""
    expr = None
    for p in range(max_places + 1):
        r = F.round(x, p)
        expr = F.when(places == p, r) if expr is None else expr.when(places == p, r)
    return expr.otherwise(x)


def standardized_observations(events: DataFrame, concepts: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Observation values standardized by their type's metadata."""
    obs = with_standard_value(observations(events, concepts, keep_meta=True), unit_rules)
    return obs.select("observationid", "obstype", "localresult", "std_obs_unit", "obsresult")


def with_standard_value(obs: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Add ``obsresult`` to observation rows that carry their type metadata (``_meta``)."""
    keep = obs.columns
    obs = with_compound_value(obs, F.col("localcode"), F.col("localresult"), unit_rules)
    meta = F.split(F.col("_meta"), r"\|")
    low, high = F.get(meta, 1).try_cast("decimal(20,6)"), F.get(meta, 2).try_cast("decimal(20,6)")
    places = F.get(meta, 3).try_cast("int")
    t = F.lower(F.col("localresult"))
    first = F.regexp_extract(t, r"(-?[0-9]+(?:\.[0-9]+)?|\.[0-9]+)", 1)
    pain_range = F.regexp_extract(t, r"^([0-9]+(?:\.[0-9]+)?)\s*-\s*([0-9]+(?:\.[0-9]+)?)$", 2)
    raw = (
        F.when(F.col("compound_value").isNotNull(), F.col("compound_value"))
        .when((F.col("localcode") == "V_PAIN") & (pain_range != ""), pain_range.try_cast(L.VALUE_TYPE))
        .otherwise(F.when(first != "", first.try_cast(L.VALUE_TYPE)))
    )
    raw = F.when((F.col("localcode") == "V_SPO2") & (raw <= 1), raw * 100).otherwise(raw)
    obs = obs.withColumn("_raw", raw.cast(L.VALUE_TYPE))
    specific, generic = resolved_unit_rules(unit_rules)
    unit = F.lower(F.trim(F.col("local_obs_unit")))
    std = F.lower(F.trim(F.col("std_obs_unit")))
    obs = obs.withColumns({"_cu_src": unit, "_cu_dest": std})
    spec = specific.select(
        F.col("src_unit").alias("_cu_src"), F.col("dest_unit").alias("_cu_dest"), F.col("test_cui").alias("obstype"), "spec_fact", "spec_fn"
    )
    gen = generic.select(F.col("src_unit").alias("_cu_src"), F.col("dest_unit").alias("_cu_dest"), "gen_fact", "gen_fn")
    obs = obs.join(spec, ["_cu_src", "_cu_dest", "obstype"], "left").join(gen, ["_cu_src", "_cu_dest"], "left")
    has_spec = F.col("spec_fact").isNotNull()
    factor = F.when(has_spec, F.col("spec_fact")).otherwise(F.col("gen_fact"))
    fn = F.when(has_spec, F.col("spec_fn")).otherwise(F.col("gen_fn"))
    v = F.col("_raw")
    no_conversion = F.col("compound_value").isNotNull() | F.col("_cu_src").isNull() | (F.col("_cu_src") == "") | (F.col("_cu_src") == F.col("_cu_dest"))
    converted = F.when(no_conversion, v).when(factor.isNotNull(), apply_function(scaled(v, factor), fn))
    converted = converted.cast(L.VALUE_TYPE)
    plausible = F.when((converted >= low) & (converted <= high), converted)
    result = round_to(plausible, places).cast(L.VALUE_TYPE)
    return obs.select(*keep, result.alias("obsresult"))


def assessment_mart(events: DataFrame, rules: DataFrame, concepts: DataFrame, unit_rules: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Labs and vital observations in one table per master patient."""
    labs = normalized_labs(lab_results(events, rules), concepts, unit_rules)
    lab_rows = labs.select(
        "groupid", "client_ds_id", "patientid",
        F.lit("LAB").alias("source"),
        F.col("labresultid").alias("resultid"),
        F.col("datecollected").alias("assessment_date"),
        F.col("test_cui").alias("assessment_code"),
        F.substring("localresult", 1, 100).alias("assessment_text"),
        F.col("localresult_inferred").alias("numeric_value"),
        F.when(F.col("resulttype").isin("POSITIVE", "NEGATIVE", "MODERATE", "NORMAL"), F.col("resulttype")).alias("qualitative_value"),
    )
    obs = with_standard_value(observations(events, concepts, keep_meta=True), unit_rules)
    obs_rows = obs.select(
        "groupid", "client_ds_id", "patientid",
        F.lit("OBS").alias("source"),
        F.col("observationid").alias("resultid"),
        F.col("obsdate").alias("assessment_date"),
        F.col("obstype").alias("assessment_code"),
        F.substring("localresult", 1, 100).alias("assessment_text"),
        F.col("obsresult").alias("numeric_value"),
        F.lit(None).cast("string").alias("qualitative_value"),
    )
    linked = master_ids(lab_rows.unionByName(obs_rows), xwalk)
    return linked.select(
        "groupid", "grp_mpi", "source", "resultid", "assessment_date", "assessment_code", "assessment_text",
        F.col("numeric_value").cast(L.VALUE_TYPE).alias("numeric_value"), "qualitative_value",
    )


# Jobs over a staging root --------------------------------------------------------


@writes_table
def observation_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return observations(s.clinical_events, s.concept_map)


def compound_measurement_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return compound_measurements(s.clinical_events, s.unit_rules)


def standardized_observation_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return standardized_observations(s.clinical_events, s.concept_map, s.unit_rules)


@writes_table
def assessment_mart_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return assessment_mart(s.clinical_events, s.rule_lists, s.concept_map, s.unit_rules, s.patient_xwalk)


def paired_vital_signs(events: DataFrame, concepts: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """The latest height and weight of each encounter and day, and the body mass index they imply."""
    measured = observations(events, concepts, keep_meta=True).where(F.col("localcode").isin("V_HT", "V_WT"))
    rows = with_standard_value(measured, unit_rules)
    rows = rows.withColumn("obsday", F.to_date("obsdate")).dropna(subset=["obsresult", "encounterid", "obsday"])

    day = ["groupid", "client_ds_id", "patientid", "encounterid", "obsday"]
    latest = latest_record(rows.select(*day, "localcode", "obsdate", "observationid", "obsresult"), [*day, "localcode"], newest_first("obsdate", "observationid"))
    found = F.struct("observationid", "obsresult")
    days = latest.groupBy(*day).agg(*[F.max(F.when(F.col("localcode") == code, found)).alias(name) for code, name in (("V_HT", "height"), ("V_WT", "weight"))])
    height, weight = (F.col(f"{c}.obsresult").cast("decimal(16,6)") for c in ("height", "weight"))
    return days.where("height IS NOT NULL AND weight IS NOT NULL").select(
        "groupid", "client_ds_id", "patientid", "encounterid", "obsday",
        F.col("height.observationid").alias("height_id"), F.col("height.obsresult").alias("height_cm"),
        F.col("weight.observationid").alias("weight_id"), F.col("weight.obsresult").alias("weight_kg"),
        F.round(F.try_divide(weight * 10000, height * height), 1).cast("decimal(38,1)").alias("bmi"),
    )


def paired_vital_sign_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return paired_vital_signs(s.clinical_events, s.concept_map, s.unit_rules)
