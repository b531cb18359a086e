"""Small cases of chart, order and lab-rule jobs.  All patients and results here are made up for the tests."""

import datetime as dt
from decimal import Decimal
from harmonia.plans.feeds import load_file_dates
from harmonia.plans.labs import reassigned_lab_tests
from harmonia.plans.observations import paired_vital_signs
from harmonia.plans.orders import doses_given, provider_specialties
from harmonia.plans.profiling import side_by_side

CODES = "code_id long, groupid string, code_set string, code_value string, description string, cui string, unit string, range_compare string, range_lower decimal(18,4)"


def day(n, hour=0):
    return dt.datetime(2020, 1, n, hour)


def test_rules_on_unit_and_range_choose_the_test(spark):
    rules = [("ANY", "<", 2.5, "low"), ("mg/dl", ">=", 2.5, "high"), ("NULL", None, None, "none")]
    codes = spark.createDataFrame([(i, "H100", "LAB_RANGE", "L1", None, cui, unit, op, None if x is None else Decimal(str(x))) for i, (unit, op, x, cui) in enumerate([*rules, rules[0]])], CODES)
    cases = [("mg/dL", "2.0", "low"), ("mg/dL", " 2.5 ", "high"), ("g", "3", None), ("g", "n/a", None), ("", "9", "none"), (None, None, "low"), ("mg/dl", None, "high")]
    labs = spark.createDataFrame([(i, "H100", "L1", u, low, "mapped") for i, (u, low, _) in enumerate(cases)] + [(50, "H200", "L1", "g", "1", "mapped")], "labresultid long, groupid string, localcode string, localunits string, normal_low string, test_cui string")
    found = {r.labresultid: (r.test_cui, r.overridden) for r in reassigned_lab_tests(labs, codes).collect()}
    assert found == {i: (cui or "mapped", "Y" if cui else "N") for i, (_, _, cui) in enumerate(cases)} | {50: ("mapped", "N")}


def test_height_and_weight_of_a_day_give_the_body_mass_index(spark):
    def event(i, code, value, at, encounter=1):
        return i, "p", encounter, "H100", 1, 1, code, "VITAL", value, "cm" if code == "V_HT" else "kg", "Final", at, at

    rows = [event(1, "V_HT", "170", day(1, 8)), event(2, "V_HT", "180", day(1, 9)), event(3, "V_WT", "81", day(1, 7)), event(4, "V_WT", "90", day(2)), event(5, "V_HT", "150", day(3), None), event(6, "V_WT", "60", day(3), None)]
    events = spark.createDataFrame(rows, "event_id long, person_id string, encntr_id long, groupid string, client_ds_id int, fileid long, event_cd string, event_class string, result_val string, result_units string, result_status string, event_end_dt_tm timestamp_ntz, updt_dt_tm timestamp_ntz")
    concepts = spark.createDataFrame([("H100", "OBS", "V_HT", "height", "cm", "V_HT|50|250|2"), ("H100", "OBS", "V_WT", "weight", "kg", "V_WT|1|400|2")], "groupid string, code_set string, local_code string, cui string, mapped_value string, description string")
    units = spark.createDataFrame([], "src_unit string, dest_unit string, test_cui string, conv_fact decimal(20,8), function_applied string")
    found = [(r.height_id, r.weight_id, r.bmi) for r in paired_vital_signs(events, concepts, units).collect()]
    assert found == [(2, 3, Decimal("25.0"))]


def test_doses_need_a_patient_an_action_and_a_prescription(spark):
    rows = [(1, "DOSE", n, pat, 5, "H100", 1, 1, day(1), action, day(2), "2", "10", "-1", None, "30", unit) for n, (pat, action, unit) in enumerate([("p", "1", "1"), ("p", "1", "9"), (None, "1", "1"), ("p", "2", "1")])]
    rows.append((2, *rows[0][1:]))
    orders = spark.createDataFrame(rows, "order_id long, record_type string, line int, pat_id string, pat_enc_csn_id long, groupid string, client_ds_id int, fileid long, update_date timestamp_ntz, mar_action_c string, taken_time timestamp_ntz, sig string, dose_unit_c string, route_c string, infusion_rate string, mar_duration string, mar_duration_unit_c string")
    drugs = spark.createDataFrame([(1, "m", "drug")], "rxid long, localmedcode string, localdescription string")
    codes = spark.createDataFrame([(1, None, "MED_UNIT", "10", "mg", None, None, None, None)], CODES)
    found = {r.rxadministrationid: (r.localdoseunit, r.localroute, r.localinfusionduration) for r in doses_given(orders, drugs, codes).collect()}
    assert found == {"1.0": ("mg", None, "30 minutes"), "1.1": ("mg", None, None)}


def test_specialties_keep_their_slot(spark):
    rows = [("H100", 1, "PROVIDER", "PR1", 1, day(1), 1, "a", None, "c"), ("H100", 1, "PROVIDER", "PR1", 1, day(2), 2, "x", None, "z"), ("H100", 1, "PROVIDER", "-1", 1, day(2), 3, "x", None, None)]
    codes = spark.createDataFrame(rows, "groupid string, client_ds_id int, code_set string, code_value string, fileid long, update_date timestamp_ntz, code_id long, specialty_1 string, specialty_2 string, specialty_3 string")
    assert sorted((r.localspecialty, r.local_code_order) for r in provider_specialties(codes).collect()) == [("x", 1), ("z", 3)]


def test_load_files_take_the_date_of_their_package(spark):
    name = "17.3_20200102030405_12"
    rows = [(1, 0, "LOADED", f"x_{name}.zip"), (2, 0, "LOADED", "manual.csv")]
    for context, dates in enumerate([("01/01/1900", "02/03/2020", "02/09/2020"), ("01/01/1900", "12/31/2100", "02/05/2020"), ("13/45/2020", None, "2/1/2021")], 1):
        rows += [(9, context, "FILENAME", f"{name}.zip"), *((9, context, p, v) for p, v in zip(("FROMDATE", "TODATE", "ASOFDATE"), dates, strict=True))]
    params = spark.createDataFrame(rows, "fileid long, context_id int, parameter string, value string")
    assert [tuple(r) for r in load_file_dates(params, "2024-12-31").collect()] == [(1, dt.date(2020, 2, 5))]


def test_samples_of_unequal_length(spark):
    rows = spark.createDataFrame([(3, "c"), (1, "a"), (None, "n"), (1, "A")], "k int, v string")
    found = side_by_side(rows, rows.where("k = 3"), ["k"], ["v"], rows=3).orderBy("row_no").collect()
    assert [tuple(r) for r in found] == [(1, "n", "c"), (2, "A", None), (3, "a", None)]
