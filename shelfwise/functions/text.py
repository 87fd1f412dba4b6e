"""Text predicates and trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the exports' trim rule: every code point from
# U+0000 up to and including U+0020 (space), at either end of the value.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c) -> Column:
    """Strip control characters and spaces (U+0000..U+0020) from both ends.

    Inner whitespace is kept, and so are non-ASCII spaces such as U+3000.
    ``F.trim`` would only remove spaces, leaving tabs and carriage returns.
    """
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def is_present(c) -> Column:
    """True when the value is neither NULL nor the empty string (untrimmed)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_blank(c) -> Column:
    """True when the value is NULL or empty once trimmed with :func:`trim_ascii`.

    A value whose first character is above U+0020 is decided without
    trimming (or copying) it, which keeps the test cheap on long texts.
    """
    c = _col(c)
    return c.isNull() | F.when(F.substring(c, 1, 1) > F.lit(" "), F.lit(False)).otherwise(
        trim_ascii(c) == F.lit(""))


def strip_final_cr(c) -> Column:
    """Drop one carriage return at the very end of a line, if present."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
