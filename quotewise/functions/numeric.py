"""Rounding and arithmetic helpers shared by every layer.

Prices and returns are stored as doubles with a fixed number of decimal places.
Two rounding rules are in use:

* the loaders round vendor values half to even (``rint`` on the scaled double);
* the SQL models round half away from zero (``round`` on the scaled double).

Means of values that already carry a fixed number of places are computed from
integer units (``value * 10**places`` as a long) so that the mean is exact before
it is rounded; a floating ``avg`` can land on the wrong side of a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scale(places: int) -> float:
    return float(10**places)


def round_half_even(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even; NaN becomes NULL."""
    s = _scale(places)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(F.rint(col * s) / s)


def _nearest(col: Column) -> Column:
    """The integer nearest to a double, ties away from zero, as a double.

    The same as ``round(col, 0)``, which goes through decimal text for every value and takes far longer.
    """
    size = F.abs(col)
    even = F.rint(size)
    # Adding zero turns a negative zero into a plain one.
    return F.signum(col) * (even + F.when(size - even == 0.5, 1.0).otherwise(0.0)) + 0.0


def round_half_away(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties away from zero.

    The double is scaled by 10**places, rounded to the nearest integer and
    scaled back, in that order.
    """
    s = _scale(places)
    return _nearest(col * s) / s


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is zero or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def to_units(col: Column, places: int) -> Column:
    """A fixed-point double as a long count of 10**-places units."""
    return _nearest(col * _scale(places)).cast("long")


def div_round_half_away(num: Column, den: Column) -> Column:
    """Exact integer quotient ``num / den`` rounded half away from zero.

    Both sides are integral (long or decimal(38,0)); the result is a long, NULL
    when ``den`` is zero or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    an = F.abs(n)
    ad = F.abs(d)
    q = F.call_function("div", an * 2 + ad, ad * 2)
    negative = (n < 0) != (d < 0)
    return (
        F.when(d == 0, F.lit(None).cast("long"))
        .when(negative, -q)
        .otherwise(q)
        .cast("long")
    )


def exact_mean(units_sum: Column, count: Column, places: int, out_places: int | None = None) -> Column:
    """Mean of fixed-point values from their integer-unit sum and count.

    ``units_sum`` counts 10**-places units. The mean is rounded half away from
    zero to ``out_places`` decimals (default ``places``) with integer arithmetic
    and returned as a double. NULL when ``count`` is zero.
    """
    out_places = places if out_places is None else out_places
    if out_places > places:
        raise ValueError("out_places cannot exceed the places of the units")
    den = count.cast("decimal(38,0)") * F.lit(10 ** (places - out_places)).cast("decimal(38,0)")
    q = div_round_half_away(units_sum, den)
    return F.when(count > 0, q / _scale(out_places))


def exact_ratio_pct(num_units: Column, den_units: Column, places: int = 4) -> Column:
    """``100 * num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num_units`` and ``den_units`` are integral and share a unit, so the ratio
    is unit-free. NULL when ``den_units`` is zero.
    """
    num = num_units.cast("decimal(38,0)") * F.lit(100 * 10**places).cast("decimal(38,0)")
    return div_round_half_away(num, den_units) / _scale(places)
