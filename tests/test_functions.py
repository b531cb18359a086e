"""Value-level rules (identifiers, lab text, units, codes, dates) on small tables built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from harmonia.functions import codes as C
from harmonia.functions import labs as L
from harmonia.functions import text as T
from harmonia.functions.dates import decode_claim_date
from harmonia.plans.encounters import age_in_years
from harmonia.plans.labs import convert_to_standard
from harmonia.plans.patients import generalized_birth_year


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_ssn(spark):
    # Made-up identifiers for the test, not real people's numbers.
    df = one_col(spark, ["123-45-6789", " 123456789 ", "000-12-3456", "111111111", "666-12-3456", "912-34-5678",
                         "123-00-6789", "123-45-0000", "123 45 6789", "12345678", None])
    got = [r[0] for r in df.select(T.clean_ssn(F.col("v"))).collect()]
    assert got == ["123456789", "123456789", None, None, None, None, None, None, None, None, None]


def test_zip_and_contacts(spark):
    df = one_col(spark, ["02139-1234", "021391234", "02139", "2139", "O2139", None])
    assert [r[0] for r in df.select(T.zip5(F.col("v"))).collect()] == ["02139", "02139", "02139", None, None, None]
    parts = spark.createDataFrame([("617", "25", "42"), ("617", None, "42"), ("6170", "1", "1")], "a string, b string, c string")
    assert [r[0] for r in parts.select(T.phone_from_parts(F.col("a"), F.col("b"), F.col("c"))).collect()] == ["617-025-0042", None, None]


def test_phone_suppression(spark):
    # Made-up instruction text for the test.
    df = one_col(spark, ["call 617-555-1234", "(617)555-1234", "take 1 tab", "id 1234567890123", "617.555.1234 x"])
    got = [r[0] for r in df.select(T.suppress_phone(F.col("v"))).collect()]
    assert got == [None, None, "take 1 tab", "id 1234567890123", None]


@pytest.mark.parametrize(
    "text, value",
    [
        ("<0.50 mg/dl", Decimal("0.5")),
        ("1,200 mg", Decimal("1200")),
        ("3-5", None),
        ("cancelled 12", None),
        ("jan 12", None),
        ("5/7/2019", None),
        ("Positive", None),
        ("7.2 H", Decimal("7.2")),
        ("-0.0", Decimal("0")),
        (".5", Decimal("0.5")),
        ("2+", None),
        ("10 call lab for reference range", Decimal("10")),
        (">= 36.1 10*3/ul", Decimal("36.1")),
        ("17.6 µmol/L ≥ ref", Decimal("17.6")),
        ("0000000000000000000000000000006.6", Decimal("6.6")),
        ("day 3", None),
        (None, None),
    ],
)
def test_lab_values(spark, text, value):
    df = L.with_inferred_value(one_col(spark, [text]), "v", "out")
    got = df.collect()[0].out
    assert (got is None and value is None) or Decimal(got) == value


def test_lab_annotations(spark):
    df = one_col(spark, ["<= 5", "less than or equal 3", "4 mg/dL", "NEGATIVE", "Not detected", "Detected", "moderate", "", None, "≥ 7 %"])
    got = [
        (r.rel, r.unit, r.kind)
        for r in df.select(
            L.relative_indicator(F.col("v")).alias("rel"), L.inferred_units(F.col("v")).alias("unit"), L.result_type(F.col("v")).alias("kind")
        ).collect()
    ]
    assert got == [
        ("<=", "", None),
        ("<=", "", None),
        (None, "mg/dl", None),
        (None, "", "NEGATIVE"),
        (None, "", "NEGATIVE"),
        (None, "", "POSITIVE"),
        (None, "", "MODERATE"),
        (None, "", "MISSING"),
        (None, "", "MISSING"),
        (">=", "%", None),
    ]


def test_unit_conversion(spark):
    rules = spark.createDataFrame(
        [("degf", "degc", None, Decimal("1"), "F_TO_C"), ("c", "degc", None, Decimal("1"), "F_TO_C_GE60"),
         ("mg/dl", "mmol/l", None, Decimal("0.0555"), "LINEAR"), ("mg/dl", "mmol/l", "T1", Decimal("0.0259"), "LINEAR")],
        "src_unit string, dest_unit string, test_cui string, conv_fact decimal(20,8), function_applied string",
    )
    facts = spark.createDataFrame(
        [(1, Decimal("98.6"), "degF", None, "degC"), (2, Decimal("0"), "degf", None, "degC"), (3, Decimal("37"), "C", None, "degC"),
         (4, Decimal("100"), "mg/dL", "T1", "mmol/L"), (5, Decimal("100"), "mg/dL", "T2", "mmol/L"), (6, Decimal("5"), "kg", None, "kg"),
         (7, Decimal("5"), "lb", None, "kg")],
        "id int, v decimal(38,10), u string, cui string, std string",
    )
    out = convert_to_standard(facts, "v", "u", "cui", "std", rules, "x")
    got = {r.id: r.x for r in out.collect()}
    assert got == {1: Decimal("37.0000000000"), 2: Decimal("0E-10"), 3: Decimal("37.0000000000"), 4: Decimal("2.5900000000"),
                   5: Decimal("5.5500000000"), 6: Decimal("5.0000000000"), 7: None}


def test_diagnosis_codes(spark):
    df = spark.createDataFrame(
        [("25000", "ICD9", False, False), ("250", "ICD9", False, False), ("E119", "ICD10", False, False),
         ("E8889", None, True, False), ("V3925", None, False, True), ("12", None, False, False), ("R51", "SNOMED", False, False)],
        "code string, declared string, in9 boolean, in10 boolean",
    ).withColumn("d", F.lit("2016-01-01").cast("timestamp_ntz"))
    t = C.dx_code_type(F.col("code"), F.col("declared"), F.col("in9"), F.col("in10"), F.col("d"))
    got = [(r.t, r.m) for r in df.select(t.alias("t")).withColumn("m", F.lit(None)).collect()]
    mapped = [r[0] for r in df.select(C.dotted_dx(F.col("code"), t)).collect()]
    assert [g[0] for g in got] == ["ICD9", "ICD9", "ICD10", "ICD9", "ICD10", "OTHER", "SNOMED"]
    assert mapped == ["250.00", "250", "E11.9", "E888.9", "V39.25", None, None]


def test_procedure_codes(spark):
    df = spark.createDataFrame(
        [("99213", None), ("J1100", None), ("3995", None), ("39.95", "ICD9"), ("J1100", "CPT4"), ("0300", "REV")],
        "code string, declared string",
    )
    no_hits = {t: F.lit(False) for t in C.PX_TYPES}
    t = C.px_code_type(F.col("code"), F.col("declared"), no_hits)
    got = [(r.t, r.m) for r in df.select(t.alias("t"), C.formatted_px(F.col("code"), t, F.lit("0300")).alias("m")).collect()]
    assert got == [("CPT4", "99213"), ("HCPCS", "J1100"), ("ICD9", "39.95"), ("ICD9", "39.95"), ("UNKNOWN", None), ("REV", "0300")]


def test_ndc11(spark):
    df = one_col(spark, ["1234-567-8", "12345678901", "1234567890", "0000-0000-00", "12-34", None])
    assert [r[0] for r in df.select(C.ndc11(F.col("v"))).collect()] == ["01234056708", "12345678901", "01234567890", None, None, None]


def test_generalized_birth_year(spark):
    df = spark.createDataFrame([(dt.date(1920, 5, 1),), (dt.date(1850, 1, 1),), (None,), (dt.date(1990, 1, 1),)], "d date")
    assert [r[0] for r in df.select(generalized_birth_year(F.col("d"), 2020)).collect()] == [1930, 0, 9999, 1990]


def test_age_leap_day(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1)), (dt.date(2000, 5, 1), dt.date(1999, 1, 1))],
        "b date, c date",
    )
    assert [r[0] for r in df.select(age_in_years(F.col("b"), F.col("c"))).collect()] == [0, 1, None]


def test_decode_claim_dates(spark):
    df = one_col(spark, ["20190105", "1190105", "0990105", "0000000", "190105", "20190230", None])
    got = [r[0] for r in df.select(decode_claim_date(F.col("v"))).collect()]
    assert got == [dt.date(2019, 1, 5), dt.date(2019, 1, 5), dt.date(1999, 1, 5), None, None, None, None]
