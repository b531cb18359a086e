"""Unit conversion expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(38,10)"

# Conversion functions a unit rule may name (a NULL function means LINEAR).
FUNCTIONS = ["LINEAR", "LOG10", "LOG2", "F_TO_C", "F_TO_C_GE60"]


def scaled(value: Column, factor: Column) -> Column:
    """value × factor in exact decimal arithmetic (at least 10 decimals kept before final rounding).

    One multiplication holds up to 18 digits before the point.  Longer values
    are multiplied in parts, whole numbers and fractions, each of which fits.
    """
    value, factor = value.try_cast(VALUE_TYPE), factor.try_cast("decimal(20,8)")
    exact = F.try_multiply(value.try_cast("decimal(28,10)"), factor.try_cast("decimal(16,8)"))

    def product(a: Column, b: Column) -> Column:
        return F.try_multiply(a, b).try_cast("decimal(37,10)")

    whole, times = F.floor(value).try_cast("decimal(25,0)"), F.floor(factor).try_cast("decimal(8,0)")
    rest = (value - F.floor(value)).try_cast("decimal(11,10)")
    small = F.try_add(product(whole, (factor - F.floor(factor)).try_cast("decimal(9,8)")), product(rest, factor.try_cast("decimal(16,8)")))
    long = F.try_add(product(whole, times), small.try_cast("decimal(37,10)"))
    return F.when(F.abs(value) < F.lit(10**18), exact).otherwise(long.try_cast("decimal(38,11)"))


def apply_function(x: Column, function: Column) -> Column:
    """Apply a named conversion function to an already scaled value.

    Zero and NULL skip the function.  LOG10 and LOG2 take logarithms;
    F_TO_C turns Fahrenheit into Celsius; F_TO_C_GE60 does so only for
    values of at least 60 (lower values are taken to be Celsius already).
    """
    fn = F.upper(F.trim(function))
    f_to_c = (x - F.lit(32)) * F.lit(5) / F.lit(9)
    converted = (
        F.when(fn == "LOG10", F.round(F.log10(x.cast("double")), 10).try_cast(VALUE_TYPE))
        .when(fn == "LOG2", F.round(F.log2(x.cast("double")), 10).try_cast(VALUE_TYPE))
        .when(fn == "F_TO_C", f_to_c.try_cast(VALUE_TYPE))
        .when(fn == "F_TO_C_GE60", F.when(x >= 60, f_to_c).otherwise(x).try_cast(VALUE_TYPE))
        .otherwise(x.try_cast(VALUE_TYPE))
    )
    return F.when(x.isNull(), F.lit(None).cast(VALUE_TYPE)).when(x == 0, x.try_cast(VALUE_TYPE)).otherwise(converted)


def round_half_up(x: Column, places: int) -> Column:
    return F.round(x, places).try_cast(VALUE_TYPE)
