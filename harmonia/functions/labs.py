"""Column expressions that read free-text lab results.

Everything here is a native Spark expression (regex and string functions),
so it runs inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(38,10)"

# A result that is wholly a decimal number: optional sign, digits, optional point.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Phrases that void a result, and phrases from which trailing text is dropped.
VOID_PHRASES = ["cancel", "not done"]
TRAILER_PHRASES = ["call", "reference range"]

# Month names and abbreviations; a number beside one is part of a date.
MONTHS = [
    "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "sept", "oct", "nov", "dec",
    "january", "february", "march", "april", "june", "july", "august", "september",
    "october", "november", "december",
]

# Units recognised in result text, in the spelling they are reported with.
RESULT_UNITS = ["mg/dl", "mmol/l", "g/dl", "u/l", "meq/l", "ng/ml", "umol/l", "µmol/l", "mg/l", "10*3/ul", "%"]

# Comparators in result text, longest spelling first, with the symbol each stands for.
COMPARATORS = [
    ("less than or equal", "<="),
    ("greater than", ">"),
    ("less than", "<"),
    ("<=", "<="),
    (">=", ">="),
    ("≤", "<="),
    ("≥", ">="),
    ("less", "<"),
    ("greater", ">"),
    ("<", "<"),
    (">", ">"),
]

NUMBER = r"[0-9]+(?:\.[0-9]+)?|\.[0-9]+"


def _regex_alt(words) -> str:
    return "|".join(w.replace("*", r"\*").replace(".", r"\.") for w in words)


def is_decimal_text(text: Column) -> Column:
    return F.trim(text).rlike(DECIMAL_TEXT)


def numeric_result(text: Column) -> Column:
    """The result as a number when the trimmed text is wholly a decimal number, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), _bounded_number(t))


def _bounded_number(num_text: Column) -> Column:
    """Cast number text to the value type; over 25 significant characters gives NULL."""
    significant = F.regexp_replace(num_text, r"^[+-]?0*", "")
    return F.when(F.length(significant) <= 25, num_text.try_cast(VALUE_TYPE))


def with_inferred_value(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the numeric value found in the free-text column ``text``, or NULL.

    1. Wholly numeric text is that number.
    2. Otherwise lower-case and trim; a void phrase gives NULL and text from
       a trailer phrase on is dropped.
    3. Thousands commas go; comparators, units with digits and plus-grades
       are removed; a number range or a date gives NULL.
    4. The first remaining number is the value, unless it stands beside a
       month name or a four-digit number, or follows "at" or "day".
    5. Over 25 significant characters gives NULL.

    The cleaning runs in its own projection and the tests read its result,
    so each regular expression runs once per row however many tests use it.
    """
    raw = F.trim(F.col(text))
    t = F.lower(raw)
    t = F.regexp_replace(t, f"({_regex_alt(TRAILER_PHRASES)}).*$", "")
    t = F.regexp_replace(t, r"(?<=[0-9]),(?=[0-9])", "")
    t = F.regexp_replace(t, r"10\*[0-9]+/[a-zµ]+", " ")
    t = F.regexp_replace(t, r"[0-9]+\++", " ")
    t = F.regexp_replace(t, r"[<>=≤≥]", " ")
    pattern = rf"^(.*?)(-?(?:{NUMBER}))(.*)$"
    staged = df.withColumns(
        {
            "_lv_raw": raw,
            "_lv_void": F.lower(raw).rlike(_regex_alt(VOID_PHRASES)),
            # Text without a digit holds no number: skip the cleaning chain for it.
            "_lv_t": F.when(raw.rlike("[0-9]"), t).otherwise(F.lit("")),
        }
    ).withColumns(
        {
            "_lv_shape": F.when(F.col("_lv_t").rlike(r"[0-9]\s*-\s*[0-9.]"), F.lit("range"))
            .when(
                F.col("_lv_t").rlike(r"[0-9]{1,4}\s*[/-]\s*[0-9]{1,2}\s*[/-]\s*[0-9]{1,4}") | F.col("_lv_t").rlike(r"[0-9]+/[0-9]+/[0-9]+"),
                F.lit("date"),
            ),
        }
    )
    months = _regex_alt(MONTHS)
    before = F.regexp_extract(F.col("_lv_t"), pattern, 1)
    num = F.regexp_extract(F.col("_lv_t"), pattern, 2)
    after = F.regexp_extract(F.col("_lv_t"), pattern, 3)
    staged = staged.withColumns({"_lv_before": before, "_lv_num": num, "_lv_after": after})
    prev_word = F.regexp_extract(F.col("_lv_before"), r"([a-z]+)\.?\s*$", 1)
    next_word = F.regexp_extract(F.col("_lv_after"), r"^\s*([a-z]+)", 1)
    next_is_year = F.col("_lv_after").rlike(r"^\s*[0-9]{4}(?![0-9])")
    beside_month = prev_word.rlike(f"^({months})$") | next_word.rlike(f"^({months})$")
    blocked = beside_month | next_is_year | prev_word.isin("at", "day")
    extracted = F.when(
        ~F.col("_lv_void") & F.col("_lv_shape").isNull() & (F.col("_lv_num") != "") & ~blocked,
        _bounded_number(F.col("_lv_num")),
    )
    value = (
        F.when(F.col("_lv_raw").isNull(), F.lit(None).cast(VALUE_TYPE))
        .when(F.col("_lv_raw").rlike(DECIMAL_TEXT), _bounded_number(F.col("_lv_raw")))
        .otherwise(extracted)
    )
    return staged.withColumn(out, value).drop(
        "_lv_raw", "_lv_void", "_lv_t", "_lv_shape", "_lv_before", "_lv_num", "_lv_after"
    )


def relative_indicator(text: Column) -> Column:
    """The first comparator in the text as a symbol (<, >, <=, >=), longer spellings first."""
    t = F.lower(F.trim(text))
    found = F.regexp_extract(t, "(" + "|".join(w for w, _ in COMPARATORS) + ")", 1)
    expr = None
    for word, symbol in COMPARATORS:
        expr = F.when(found == word, F.lit(symbol)) if expr is None else expr.when(found == word, F.lit(symbol))
    return expr


def inferred_units(text: Column) -> Column:
    """The leftmost known unit written in the text; empty string when there is none."""
    t = F.lower(F.trim(text))
    return F.coalesce(F.regexp_extract(t, f"({_regex_alt(RESULT_UNITS)})", 1), F.lit(""))


def result_type(text: Column) -> Column:
    """MISSING, NEGATIVE, POSITIVE, MODERATE or NORMAL from the result text, checked in that order."""
    t = F.lower(F.trim(text))
    return (
        F.when(t.isNull() | (t == ""), F.lit("MISSING"))
        .when(t.contains("neg") | t.contains("not detected"), F.lit("NEGATIVE"))
        .when(t.contains("pos") | t.contains("detected"), F.lit("POSITIVE"))
        .when(t.contains("moderate"), F.lit("MODERATE"))
        .when(t.contains("normal"), F.lit("NORMAL"))
    )
