"""Numeric expressions with well-defined handling of nulls, division by zero and currency."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

# This scale represents both seven decimal places and 1/3600 (one second in hours) exactly.
FIXED_POINT_SCALE = 360_000_000.0


def floor_at_zero(value: ColumnOrName) -> Column:
    """Clamp negative values to zero. Unlike `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, 0).otherwise(value)


def safe_ratio(
    numerator: ColumnOrName, divisor: ColumnOrName, otherwise: float = 0.0
) -> Column:
    """Return `numerator / divisor`, or `otherwise` if the divisor is null, zero or negative."""
    is_positive = as_column(divisor) > 0
    return F.when(is_positive, F.try_divide(numerator, divisor)).otherwise(otherwise)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half up.

    NaN and infinite values become null. Overflowing 64 bits raises an error.

    Floating-point sums depend on the order of addition, which would split ties in a ranking.
    Comparing against the half-cent threshold rounds 1.005 up, as a decimal cast would, but is much
    cheaper.
    """
    abs_amount = F.abs(as_column(amount).cast("double"))
    overflow = F.when(
        abs_amount < math.inf, F.raise_error("an amount is too large to count in cents")
    )
    cents = F.coalesce((abs_amount * 100).try_cast("bigint"), overflow)
    rounds_up = abs_amount >= (cents + 0.5) / 100
    return F.signum(amount).try_cast("int") * (cents + rounds_up.cast("int"))


def checked_sum(column: ColumnOrName) -> Column:
    """Sum an integer column, raising on overflow even when ANSI mode is disabled."""
    overflow = F.when(
        F.count(column) > 0, F.raise_error("a total does not fit in 64 bits")
    )
    return F.coalesce(F.try_sum(column), overflow)


def _fixed_point_quotient(value: ColumnOrName, divisor: Column) -> Column:
    """Sum the integer and scaled fractional parts separately, then combine them and divide."""
    number = as_column(value).cast("double")
    fraction = F.nanvl(number - F.rint(number), F.lit(0.0))
    int_sum = F.sum(F.rint(number))
    scaled_frac_sum = F.sum(F.rint(fraction * FIXED_POINT_SCALE))
    remainder = F.pmod(scaled_frac_sum, F.lit(FIXED_POINT_SCALE))
    int_sum += (scaled_frac_sum - remainder) / FIXED_POINT_SCALE
    # If the scaled total fits exactly in a double, a single division is correctly rounded.
    precise = F.try_divide(
        int_sum * FIXED_POINT_SCALE + remainder, divisor * FIXED_POINT_SCALE
    )
    fallback = F.try_divide(int_sum + remainder / FIXED_POINT_SCALE, divisor)
    return F.when(F.abs(int_sum) < 2**53 // FIXED_POINT_SCALE, precise).otherwise(
        fallback
    )


def exact_sum(value: ColumnOrName) -> Column:
    """Compute a fixed-point sum, returned as a double, for totals that will be compared.

    Unlike a floating-point sum, the result is independent of row order, and 0.1 + 0.2 equals 0.3.
    Unlike a decimal sum, it accepts values of any magnitude and uses only primitive arithmetic.
    """
    return _fixed_point_quotient(value, F.lit(1))


def exact_mean(value: ColumnOrName) -> Column:
    """Compute the mean using the same fixed-point arithmetic as `exact_sum`."""
    return _fixed_point_quotient(value, F.count(value))


def fraction_where(condition: Column) -> Column:
    """Compute the fraction of rows in a group that satisfy `condition`."""
    return F.try_divide(F.count_if(condition), F.count("*"))
