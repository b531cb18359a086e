"""Parsing legacy date text from claim feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_claim_date(text: Column) -> Column:
    """A date from claim-feed text, or NULL.

    ``yyyyMMdd`` (8 digits); ``CYYMMDD`` (7 digits, century digit 1 = 20xx,
    0 = 19xx); all zeros, other shapes and impossible dates give NULL.
    """
    t = F.trim(text)
    eight = F.when(t.rlike(r"^[0-9]{8}$"), t)
    century = F.substring(t, 1, 1)
    seven = F.when(
        t.rlike(r"^[01][0-9]{6}$") & (t != "0000000"),
        F.concat(F.when(century == "1", F.lit("20")).otherwise(F.lit("19")), F.substring(t, 2, 6)),
    )
    digits = F.coalesce(eight, seven)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def strip_trailing_dot(text: Column) -> Column:
    """Remove one trailing '.' from feed text (``12.50.`` -> ``12.50``)."""
    return F.regexp_replace(text, r"\.$", "")


def repair_partial_date(text: Column, fmt: str) -> Column:
    """Right-pad short digit strings with zeros, or cut long ones, to the format's width, then parse.

    '2019' under 'yyyyMMdd' becomes '20190000', which does not parse and
    gives NULL; '2019010112' becomes '20190101'.
    """
    width = len(fmt)
    t = F.trim(text)
    fitted = F.when(F.length(t) < width, F.rpad(t, width, "0")).otherwise(F.substring(t, 1, width))
    return F.try_to_timestamp(fitted, F.lit(fmt))


# Two-digit years at or above this value belong to the 1900s, below it to the 2000s.
CENTURY_PIVOT = 50


def _full_year(text: Column, pivot: int) -> Column:
    y = text.try_cast("int")
    return F.when(F.length(text) == 4, y).when(y >= pivot, y + 1900).otherwise(y + 2000)


def unify_mixed_date(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """A date from text in one of 'yyyy/MM/dd', 'MM/dd/yy' or 'dd/MMM/yy', chosen by shape; the last two may have four-digit years.

    Any time part after a space is dropped first.  Two-digit years use an
    explicit century pivot instead of the parser's sliding window.
    """
    d = F.split(F.trim(text), " ").getItem(0)
    ymd = F.when(d.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"), F.try_to_timestamp(d, F.lit("yyyy/M/d")))
    mdy_parts = F.split(d, "/")
    mdy = F.when(
        d.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})$"),
        F.try_to_timestamp(
            F.concat_ws("-", _full_year(mdy_parts.getItem(2), pivot).cast("string"), mdy_parts.getItem(0), mdy_parts.getItem(1)),
            F.lit("yyyy-M-d"),
        ),
    )
    dmy = F.when(
        d.rlike(r"^[0-9]{1,2}/[A-Za-z]{3}/([0-9]{2}|[0-9]{4})$"),
        F.try_to_timestamp(
            F.concat_ws(
                "-", _full_year(mdy_parts.getItem(2), pivot).cast("string"), F.initcap(mdy_parts.getItem(1)), mdy_parts.getItem(0)
            ),
            F.lit("yyyy-MMM-d"),
        ),
    )
    return F.coalesce(ymd, mdy, dmy).cast("date")
