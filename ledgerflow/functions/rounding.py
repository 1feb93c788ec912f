"""Half-up rounding from exact values.

Report figures are rounded half up from the exact quotient, so a mean that ends exactly in 5
rounds up.  Rounding a double would not do that (1.005 is stored as 1.00499...), so these
helpers round integer ratios with integer arithmetic and decimals with decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import _col


def ratio_half_up(numerator: str | Column, denominator: str | Column, digits: int) -> Column:
    """round(numerator / denominator, digits) half up, exact for non-negative integers.

    Computed as floor((2 * 10^d * num + den) / (2 * den)) / 10^d.  The remainder is taken off
    before the division, which is then exact: a decimal quotient is itself rounded otherwise.
    NULL when the denominator is 0 or NULL.
    """
    scale = 10**digits
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    doubled = F.when(den != 0, den * 2).cast("decimal(38,0)")
    raised = (num * (2 * scale) + den).cast("decimal(38,0)")
    units = (raised - raised % doubled) / doubled
    return (units.cast("double") / F.lit(float(scale))).alias("rounded")


def decimal_half_up(value: str | Column, digits: int, guard_digits: int = 12) -> Column:
    """Half-up rounding of a high-precision decimal approximation of an exact value.

    The value is first rounded to ``guard_digits`` places, absorbing the last-digit error of
    the decimal division that produced it, then to ``digits`` places; the result is a double.
    """
    v = _col(value)
    return F.round(F.round(v, guard_digits), digits).cast("double")
