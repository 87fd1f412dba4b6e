"""Publication-year validation and decades."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four ASCII digits spanning the whole value.  ``\A`` and ``\z``
# are used because ``^...$`` would also accept a trailing line feed.
FOUR_DIGITS = r"\A[0-9]{4}\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_four_digit(c) -> Column:
    """True when the whole value is four ASCII digits; NULL gives false."""
    return F.coalesce(_col(c).rlike(FOUR_DIGITS), F.lit(False))


def decade_of(year) -> Column:
    """Decade of an integer year by integer arithmetic: ``y - y % 10``."""
    y = _col(year)
    return (y - y % F.lit(10)).cast("int")
