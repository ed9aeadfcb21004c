"""Strict numeric parsing, and arithmetic that never yields NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    rint,
    rtrim,
    transform,
    try_divide,
    when,
)

# Stricter than Spark's cast, which also accepts padding, "NaN", "1d" and hexadecimal floats.
DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?\z"
EXACT_INTEGER_LIMIT = 2**53

_DECIMAL_PARTS = r"\A[+-]?+([0-9]*+)\.?+([0-9]*+)[eE]?+(.*)"


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinities, and true otherwise. The result is never null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(F.abs(value) < math.inf, value)


def decimal_value(text: Column) -> Column:
    """Parse an ASCII decimal string as a double: infinite on overflow, null if malformed."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_finite_doubles(strings: Column) -> Column:
    """Parse an array of decimal strings as doubles, with null for malformed or non-finite values."""
    return transform(transform(strings, decimal_value), finite_or_null)


def to_exact_long(value: Column) -> Column:
    """Cast a double to long if it is an integer with magnitude below 2^53, else return null."""
    is_exact = (F.abs(value) < float(EXACT_INTEGER_LIMIT)) & (rint(value) == value)
    return when(is_exact, value.try_cast("long"))


def has_fraction(text: Column) -> Column:
    """Check whether a decimal string has a nonzero fractional part, even beyond double precision."""
    int_part, frac_part, exponent = (
        regexp_extract(text, _DECIMAL_PARTS, i) for i in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(int_part, frac_part), lit("0")))
    decimal_point_pos = length(int_part) + coalesce(exponent.try_cast("double"), lit(0))
    return last_nonzero_pos > greatest(decimal_point_pos, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
