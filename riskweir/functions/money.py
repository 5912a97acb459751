"""Exact arithmetic on amounts that arrive as doubles.

Floating-point sums depend on row order, so rounded totals and rankings based on them can change between runs.
Where that would affect results, amounts are summed as decimals, using their shortest decimal representation.
This covers amounts below 1e20. Larger amounts overflow the decimal type, so they are summed as doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,18)"
_DECIMAL_LIMIT = 1e20
_UNITS_PER_POUND = f"{10**18}BD"


def is_finite(amount: Column | str) -> Column:
    """Return false for NaN and both infinities; Spark orders NaN above infinity."""
    return F.abs(amount) < float("inf")


def to_decimal(amount_col: str) -> Column:
    """Cast the amount to a decimal, returning null on overflow."""
    return F.col(amount_col).try_cast(DECIMAL_TYPE)


def decimal_sum(amount_col: str, weight: Column | None = None) -> Column:
    """Sum ``amount_col`` as decimals, optionally multiplying each value by a decimal ``weight``.

    Returns null if an amount or the total overflows; callers then fall back to the floating-point sum.
    """
    term = (
        to_decimal(amount_col)
        if weight is None
        else F.try_multiply(to_decimal(amount_col), weight)
    )
    return F.when(F.max(F.abs(amount_col)) < _DECIMAL_LIMIT, F.try_sum(term))


def split_pounds_and_fraction(amount_col: str) -> tuple[Column, Column]:
    """Split into whole pounds and a fraction in units of 1e-18. Both are integers whose sums cannot overflow."""
    fraction = F.pmod(to_decimal(amount_col), F.lit(1)).cast("decimal(18,18)") * F.expr(
        _UNITS_PER_POUND
    )
    return F.floor(to_decimal(amount_col)), fraction.cast("decimal(18,0)")


def at_least_percent(
    part: tuple[Column, Column], total: tuple[Column, Column], percent: int
) -> Column:
    """Check whether ``part`` is at least ``percent``% of ``total``. Both are positive (pounds, fraction) amounts."""
    pounds_diff = 100 * part[0] - percent * total[0]
    scale = F.expr(_UNITS_PER_POUND)
    # Clamp the difference to avoid overflow. At this magnitude the fractions cannot change the result.
    return (
        F.greatest(F.least(pounds_diff, scale), -scale) * scale
        >= percent * total[1] - 100 * part[1]
    )
