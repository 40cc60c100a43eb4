"""Numeric parsing and exact percentage calculation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    pmod,
    regexp_extract,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType

_INTEGER = r"\A *([+-]?[0-9]+)(?:\.0*)? *\z"
_REAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_LEADING_INTEGER = r"\A\s*([+-]?[0-9]+)"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer such as ``1``, ``+01`` or ``1.0``; null for ``1.5`` or ``1e2``."""
    return regexp_extract(text, _INTEGER, 1).try_cast("bigint")


def parse_real(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation; null for ``4,5`` or ``NaN``."""
    number = text.try_cast("double")
    return when(text.rlike(_REAL) & (F.abs(number) < float("inf")), number)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as the declared column type, returning null for invalid values."""
    if isinstance(data_type, LongType):
        return parse_integer(text)
    if isinstance(data_type, DoubleType):
        return parse_real(text)
    return text


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Cast values of any declared type to strings that are equal exactly when the values are."""
    # Adding zero normalizes -0.0 to 0.0; they are equal but cast to different strings.
    return (value + 0 if isinstance(data_type, DoubleType) else value).cast("string")


def leading_integer(text: Column) -> Column:
    """Parse the leading integer after any whitespace, defaulting to 0. Nulls are preserved."""
    digits = regexp_extract(text, _LEADING_INTEGER, 1)
    return when(text.isNotNull(), coalesce(digits.try_cast("bigint"), lit(0)))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def percent(part: Column, total: Column) -> Column:
    """Round ``100 * part / total`` to two decimals, half away from zero; null if ``total`` is 0.

    Both inputs are integers. Integer arithmetic avoids floating-point errors when rounding ties.
    """
    numerator = F.abs(part.cast("decimal(30,0)")) * 20_000 + total
    denominator = nullif(total.cast("bigint") * 2, lit(0))
    hundredths = (numerator - numerator % denominator) / denominator
    return when(part < 0, -hundredths).otherwise(hundredths).cast("double") / 100
