"""Column expressions for parsing, rounding and comparing numbers."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    rint,
    substring_index,
    try_divide,
    when,
)

INTEGER_PATTERN = r"\A-?\d++(?:\.0++)?\z"
DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer such as ``12`` or ``12.0``. Return null for fractional values, invalid input or overflow."""
    return when(
        text.rlike(INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse digits with an optional minus sign and fractional part, rounding half up. Return null otherwise."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def round_metric(value: Column, places: int) -> Column:
    """Round a double the way NumPy does: scale it, round half to even and scale back."""
    factor = float(10**places)
    return rint(value * factor) / factor


def to_report_amount(amount: Column) -> Column:
    """Cast an exact sum to double for reporting, replacing null (an empty sum) with 0."""
    return coalesce(amount.cast("double"), lit(0.0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold such as 0.07 to an exact fraction, removing floating-point error."""
    return Fraction(threshold).limit_denominator(10**9)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def min_count_for_share(total: Column, share: float, at_least: int = 1) -> Column:
    """Return ``max(ceil(share * total), at_least)`` in integer arithmetic, so counts exactly at the threshold pass."""
    fraction = to_exact_fraction(share)
    min_count = ceil_div(
        total.cast("bigint") * fraction.numerator, fraction.denominator
    )
    return greatest(min_count, lit(at_least))
