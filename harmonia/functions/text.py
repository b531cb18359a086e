"""Cleaning identifiers and contact fields: SSNs, ZIP codes, phones, emails, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_upper(c: Column) -> Column:
    return F.upper(F.trim(c))


def standardize_text(c: Column, remove: str | None = None, match: str | None = None, mismatch: str | None = None) -> Column:
    """Trim, remove a pattern, require a pattern, reject a pattern; failures become NULL."""
    t = F.trim(c)
    if remove:
        t = F.regexp_replace(t, remove, "")
    cond = F.lit(True)
    if match:
        cond = cond & t.rlike(match)
    if mismatch:
        cond = cond & ~t.rlike(mismatch)
    return F.when(cond, t)


# Accepted SSN spellings after trimming: nine digits, or 3-2-4 digits with hyphens.
SSN_SHAPE = r"^([0-9]{9}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"


def clean_ssn(c: Column) -> Column:
    """Nine SSN digits, or NULL when the value is malformed or not issuable.

    Rejected: area 000, 666 or 900-999; group 00; serial 0000; nine equal digits.
    """
    t = F.trim(c)
    digits = F.regexp_replace(t, "-", "")
    area, group, serial = F.substring(digits, 1, 3), F.substring(digits, 4, 2), F.substring(digits, 6, 4)
    ok = (
        t.rlike(SSN_SHAPE)
        & (area != "000")
        & (area != "666")
        & ~area.startswith("9")
        & (group != "00")
        & (serial != "0000")
        & ~digits.rlike(r"^([0-9])\1{8}$")
    )
    return F.when(ok, digits)


# Accepted ZIP spellings after trimming: 5 digits, 9 digits, or 5-4.
ZIP_SHAPE = r"^([0-9]{5}|[0-9]{9}|[0-9]{5}-[0-9]{4})$"


def valid_zip(c: Column) -> Column:
    return F.trim(c).rlike(ZIP_SHAPE)


def zip5(c: Column) -> Column:
    """First five digits of a valid ZIP, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(ZIP_SHAPE), F.substring(t, 1, 5))


def phone_from_parts(area: Column, exchange: Column, number: Column) -> Column:
    """'AAA-EEE-NNNN' from unpadded parts; NULL unless every part is 1..3, 1..3, 1..4 digits."""
    a, e, n = F.trim(area), F.trim(exchange), F.trim(number)
    ok = a.rlike(r"^[0-9]{1,3}$") & e.rlike(r"^[0-9]{1,3}$") & n.rlike(r"^[0-9]{1,4}$")
    return F.when(ok, F.concat_ws("-", F.lpad(a, 3, "0"), F.lpad(e, 3, "0"), F.lpad(n, 4, "0")))


def clean_email(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.contains("@"), t)


# A phone-like number: optional "(" then 3 digits, optional separator, 3 digits,
# optional separator, 4 digits, not touching another digit.
PHONE_LIKE = r"(?<![0-9])\(?[0-9]{3}[-. )]?[0-9]{3}[-. ]?[0-9]{4}(?![0-9])"


def suppress_phone(c: Column) -> Column:
    """NULL when the text contains a phone-like number, else the text."""
    return F.when(~c.rlike(PHONE_LIKE), c)


def flatten_lines(c: Column) -> Column:
    """Replace each CR, LF or CRLF with one space, then trim."""
    return F.trim(F.regexp_replace(c, r"\r\n|\r|\n", " "))
