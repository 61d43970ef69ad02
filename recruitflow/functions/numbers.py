"""Exact decimal rounding of ratios of integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recruitflow.functions.timeparts import col_


def ratio_half_up(num, den, places: int = 2) -> Column:
    """`num / den` rounded half up (away from zero) to `places`, as a double.

    Computed on integers so that an exact tie such as 23/40 = 0.575 gives 0.58,
    which rounding the nearest double (0.57499...) would get wrong. Null when
    `den` is null or 0.
    """
    n, d = col_(num).cast("long"), col_(den).cast("long")
    scale = 10 ** places
    twice = F.abs(n) * (2 * scale) + d
    step = d * 2
    whole = ((twice - twice % step) / step).cast("long")
    return F.when(d != 0, F.signum(n) * whole / F.lit(float(scale)))
