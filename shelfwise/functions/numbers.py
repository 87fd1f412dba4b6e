"""Number parsing that never fails a job.

Spark's own string-to-number casts trim whitespace and accept ``NaN`` and
``Infinity``; the exports' rules are stricter, so every parser validates
the text with a regular expression first and then uses ``try_cast``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import trim_ascii

# A decimal number: optional sign, digits with an optional point (or a
# point followed by digits), optional exponent.  ASCII digits only.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number: optional sign and ASCII digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    c = _col(c)
    # NaN compares false and infinities are not below infinity.
    return F.when(F.abs(c) < F.lit(math.inf), c)


def parse_exact_double(c) -> Column:
    """Text written exactly as a finite decimal number, else NULL.

    No surrounding spaces are allowed; ``NaN``, ``inf`` and words give NULL.
    """
    c = _col(c)
    return finite_or_null(F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double")))


def parse_decimal(c) -> Column:
    """Trimmed text read as a finite decimal number, else NULL.

    ``' 4.1 '`` gives 4.1 and ``'1e0'`` gives 1.0; ``'4.0x'``, ``'bad'``,
    ``''``, ``'NaN'`` and overflowing exponents give NULL.
    """
    return parse_exact_double(trim_ascii(c))


def parse_exact_int(c) -> Column:
    """Text written exactly as a 32-bit integer (no spaces, no point), else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_exact_long(c) -> Column:
    """Text written exactly as a 64-bit integer (no spaces, no point), else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
