"""Code-system inference and formatting for diagnoses, procedures and drugs.

The rules are expressed as ``when`` chains over a few boolean inputs
(shape tests and dictionary hits), so they compile into generated code.
Dictionary hits are computed by the caller with joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD-9 and ICD-10 diagnosis coding switched on this date.
ICD10_CUTOVER = "2015-10-01"

# Diagnosis code shapes (dots removed): ICD-9 is 3-5 characters starting with a
# digit, E or V; ICD-10 is 3-7 characters, a letter then a digit.
DX_ICD9_SHAPE = r"^[0-9EV].{2,4}$"
DX_ICD10_SHAPE = r"^[A-Z][0-9].{1,5}$"

# Procedure code shapes: CPT4 four digits and one letter or digit; HCPCS a
# letter and four digits; ICD-9 two digits, optional dot, one or two digits;
# ICD-10 seven letters or digits.
PX_SHAPES = {
    "CPT4": r"^[0-9]{4}[0-9A-Z]$",
    "HCPCS": r"^[A-Z][0-9]{4}$",
    "ICD9": r"^[0-9]{2}\.?[0-9]{1,2}$",
    "ICD10": r"^[0-9A-Z]{7}$",
}
PX_TYPES = ["CPT4", "HCPCS", "ICD9", "ICD10"]


def declared_dx_type(code_type: Column) -> Column:
    t = F.upper(F.trim(code_type))
    return F.when(t == "ICD-10-CM", F.lit("ICD10")).otherwise(t)


def clean_dx_code(code: Column) -> Column:
    return F.regexp_replace(F.upper(F.trim(code)), r"\.", "")


def dx_code_type(code: Column, declared: Column, in_icd9: Column, in_icd10: Column, dx_date: Column) -> Column:
    """ICD9, ICD10, UNKNOWN, OTHER or the declared non-ICD type of a dot-free diagnosis code."""
    is_icd_declared = declared.isin("ICD9", "ICD10")
    n = F.length(code)
    first = F.substring(code, 1, 1)
    before_cutover = dx_date < F.lit(ICD10_CUTOVER).cast("timestamp_ntz")
    undeclared = (
        F.when((n < 3) | (n > 7), F.lit("OTHER"))
        .when(first.rlike("^[0-9]$"), F.lit("ICD9"))
        .when(first.isin("E", "V"), F.when(F.coalesce(before_cutover, F.lit(False)), F.lit("ICD9")).otherwise(F.lit("ICD10")))
        .when(first.rlike("^[A-Z]$"), F.lit("ICD10"))
        .otherwise(F.lit("OTHER"))
    )
    declared_icd = (
        F.when((declared == "ICD9") & code.rlike(DX_ICD9_SHAPE), F.lit("ICD9"))
        .when((declared == "ICD10") & code.rlike(DX_ICD10_SHAPE), F.lit("ICD10"))
        .otherwise(F.lit("UNKNOWN"))
    )
    return (
        F.when(declared.isNotNull() & ~is_icd_declared, declared)
        .when(in_icd9 & ~in_icd10, F.lit("ICD9"))
        .when(in_icd10 & ~in_icd9, F.lit("ICD10"))
        .when(is_icd_declared, declared_icd)
        .otherwise(undeclared)
    )


def dotted_dx(code: Column, code_type: Column) -> Column:
    """Place the dot: after character 3, or 4 for ICD-9 E codes; no dot when nothing follows."""
    pos = F.when((code_type == "ICD9") & code.startswith("E"), F.lit(4)).otherwise(F.lit(3))
    return F.when(
        code_type.isin("ICD9", "ICD10"),
        F.when(
            F.length(code) > pos,
            F.concat(code.substr(F.lit(1), pos), F.lit("."), code.substr(pos + 1, F.lit(10))),
        ).otherwise(code),
    )


def declared_px_type(code_type: Column) -> Column:
    t = F.upper(F.trim(code_type))
    return F.when(t == "CPT", F.lit("CPT4")).otherwise(t)


def px_code_type(code: Column, declared: Column, hits: dict[str, Column]) -> Column:
    """CPT4, HCPCS, ICD9, ICD10, UNKNOWN or a declared other type (e.g. REV)."""
    fits = {t: code.rlike(PX_SHAPES[t]) for t in PX_TYPES}
    confirmed = None
    for t in PX_TYPES:
        cond = hits[t] & fits[t]
        confirmed = F.when(cond, F.lit(t)) if confirmed is None else confirmed.when(cond, F.lit(t))
    confirmed = confirmed.otherwise(F.lit("UNKNOWN"))
    by_shape = None
    for t in PX_TYPES:
        by_shape = F.when(fits[t], F.lit(t)) if by_shape is None else by_shape.when(fits[t], F.lit(t))
    by_shape = by_shape.otherwise(F.lit("UNKNOWN"))
    declared_fits = None
    for t in PX_TYPES:
        c = (declared == t) & fits[t]
        declared_fits = c if declared_fits is None else declared_fits | c
    return (
        F.when(declared.isNull(), by_shape)
        .when(~declared.isin(*PX_TYPES), declared)
        .when(declared_fits, declared)
        .otherwise(confirmed)
    )


def formatted_px(code: Column, code_type: Column, rev_form: Column) -> Column:
    """ICD-9 as two digits, a dot and the rest; revenue codes in dictionary form; others as is."""
    bare = F.regexp_replace(code, r"\.", "")
    return (
        F.when(code_type == "ICD9", F.concat(F.substring(bare, 1, 2), F.lit("."), F.substring(bare, 3, 10)))
        .when(code_type == "REV", rev_form)
        .when(code_type == "UNKNOWN", F.lit(None).cast("string"))
        .otherwise(code)
    )


def ndc11(ndc: Column) -> Column:
    """An 11-digit NDC (5-4-2) from local spelling, or NULL when invalid.

    Hyphenated: three parts left-padded to 5, 4 and 2 digits.  Plain: 11
    digits as is, 10 digits with a leading zero.  All zeros is invalid.
    """
    t = F.trim(ndc)
    parts = F.split(t, "-")
    hyphenated = t.rlike(r"^[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}$")
    joined = F.concat(
        F.lpad(F.get(parts, 0), 5, "0"), F.lpad(F.get(parts, 1), 4, "0"), F.lpad(F.get(parts, 2), 2, "0")
    )
    plain = F.when(t.rlike(r"^[0-9]{11}$"), t).when(t.rlike(r"^[0-9]{10}$"), F.concat(F.lit("0"), t))
    out = F.when(hyphenated, joined).otherwise(plain)
    return F.when(out != "00000000000", out)


def usable_ndc_text(ndc: Column) -> Column:
    """NDC text with hyphens removed when it is 10 or 11 digits and not all zeros, else NULL."""
    t = F.trim(F.regexp_replace(ndc, "-", ""))
    return F.when(t.rlike(r"^[0-9]{10,11}$") & ~t.rlike(r"^0+$"), t)
