"""Exact means.

A sum of doubles depends on the order rows arrive in, which can flip a
rounding tie between runs.  The reports therefore sum in decimal, which
is exact and order independent, and divide once at the end, also in
decimal, before the quotient becomes a double.  Ten decimals of every
input are kept, ample for star ratings, and the quotient keeps eighteen:
a mean that is exactly a rounding tie (such as 3.545) becomes the double
nearest to it, whatever the count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(28,10)"
MERGED_TYPE = "decimal(38,10)"
# The sum is widened to this type before dividing, so the quotient keeps
# eighteen decimals (Spark sizes a decimal quotient from its operands).
QUOTIENT_TYPE = "decimal(38,18)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c) -> Column:
    """Aggregate: exact decimal sum of the non-NULL values."""
    return F.sum(_col(c).cast(SUM_TYPE))


# Values from here on are summed as doubles; sums of smaller ones always fit the decimal.
LARGE = 1e6


def finite_sum(c) -> Column:
    """Aggregate: the sum of finite doubles of any size, for ``mean_of_finite``.

    Holds the exact decimal sum of the values below LARGE and the double
    sum of the others, NULL when there are none.
    """
    value = _col(c).cast("double")
    small = F.abs(value) < LARGE
    return F.struct(exact_sum(F.when(small, value)).alias("exact"), F.sum(F.when(~small, value)).alias("large"))


def merged_sums(c: str) -> Column:
    """Aggregate: several results of ``finite_sum`` as one."""
    return F.struct(F.sum(f"{c}.exact").cast(MERGED_TYPE).alias("exact"), F.sum(f"{c}.large").alias("large"))


def mean_of_finite(total: str, count) -> Column:
    """Double mean from a ``finite_sum`` and a count; exact unless large values take part."""
    exact, large = F.col(f"{total}.exact"), F.col(f"{total}.large")
    return F.when(large.isNull(), mean_of(exact, count)).otherwise(
        (F.coalesce(exact.cast("double"), F.lit(0.0)) + large) / _col(count))


def mean_of(total, count) -> Column:
    """Double mean from an exact sum and a count; NULL when the count is 0.

    The division is done in decimal and only its result is turned into a
    double, so the mean is the double nearest the exact quotient (to
    eighteen decimals), not a quotient of two rounded doubles.
    """
    n = F.when(_col(count) > 0, _col(count).cast("decimal(20,0)"))
    return (_col(total).cast(QUOTIENT_TYPE) / n).cast("double")
