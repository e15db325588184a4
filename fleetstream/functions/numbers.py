"""Numeric readings, roundings and the fuel-rate formula as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading given as JSON text counts only when it is plain decimal notation:
# an optional minus, digits, optionally a dot and digits.  No spaces, plus
# sign, exponent or bare leading dot.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"

# A GPS measure may have spaces around it, a sign and an exponent, but no
# type suffix or hexadecimal digits.
DECIMAL_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# A JSON number counts only below this magnitude: readings at or above it
# are treated as invalid, like text in exponent form.
NUMBER_LIMIT = 1e7

_NUMERIC_KINDS = r"\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def reading(value: Column) -> Column:
    """A cumulative reading from a JSON ``Value`` held as VARIANT; else 0.0."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    number = F.try_variant_get(value, "$", "double")
    return (F.when((kind == "STRING") & text.rlike(PLAIN_DECIMAL), text.cast("double"))
            .when(kind.rlike(_NUMERIC_KINDS) & (F.abs(number) < NUMBER_LIMIT), number)
            .otherwise(F.lit(0.0)))


def any_number(value: Column) -> Column:
    """A VARIANT that is a number of any size, or text in plain decimal notation, as a double; else null."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return (F.when((kind == "STRING") & text.rlike(PLAIN_DECIMAL), text.cast("double"))
            .when(kind.rlike(_NUMERIC_KINDS), F.try_variant_get(value, "$", "double")))


def plain_text(value: Column) -> Column:
    """A VARIANT as text, a number by its value: 1, 1.0 and 1e0 all give "1"."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(F.schema_of_variant(value) == "DOUBLE", F.regexp_replace(text, r"\.0\z", "")).otherwise(text)


def measure(text: Column) -> Column:
    """A GPS measure given as text or number: its finite double, else null."""
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def round_half_even(value: Column, places: int) -> Column:
    """Round half-even on the exact binary value of a double.

    ``format_number`` with a pattern uses the JDK decimal formatter, which
    decides ties on the binary expansion (0.15 is below a half, so 0.1).
    ``round`` and ``bround`` decide on the shortest decimal text instead.
    """
    pattern = "0." + "0" * places if places else "0"
    return F.call_function("format_number", value, F.lit(pattern)).cast("double")


def two_decimals(value: Column) -> Column:
    """Two-decimal text, half-up on the shortest decimal text (1.005 -> 1.01)."""
    return F.format_string("%.2f", value)


def fuel_rate(fuel: Column, distance: Column, prev_fuel: Column, prev_distance: Column) -> Column:
    """Fuel used per 100 km since the previous frame, as two-decimal text.

    Blank when there is no usable previous reading (zero fuel or distance) or
    the odometer did not advance.  Falling fuel gives a negative rate, kept.
    """
    usable = (prev_fuel != 0.0) & (prev_distance != 0.0) & (distance > prev_distance)
    rate = (fuel - prev_fuel) / (distance - prev_distance) * F.lit(100.0)
    return F.when(usable, two_decimals(rate)).otherwise(F.lit(""))
