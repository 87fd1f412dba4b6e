"""Rounding rules of the two report families.

* Two decimals: ``floor(m * 100 + 0.5) / 100`` in double arithmetic, the
  half-up rule of the scripted reports.  ``F.round(m, 2)`` differs: it
  rounds the shortest decimal text, so 4.015 would give 4.02 where the
  binary product 401.49999999999994 gives 4.01.
* Three decimals: the shortest decimal form of the double rounded half
  up, which is exactly what ``F.round`` does for doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def round_half_up_2(c) -> Column:
    """Two-decimal half-up rounding on the binary value; NULL stays NULL.

    Doubles from 1e14 on have no second decimal and stay as they are.
    """
    c = _col(c)
    rounded = F.floor(c * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0)
    return F.when(F.abs(c) >= 1e14, c).otherwise(rounded)


def round_shortest_3(c) -> Column:
    """Three-decimal half-up rounding of the shortest decimal form."""
    return F.round(_col(c), 3)


def format_fixed_3(c) -> Column:
    """Text with exactly three decimals (``'4.000'``); NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.3f", round_shortest_3(c)))
