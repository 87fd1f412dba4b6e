"""Dates of reviews, written like ``Tue Nov 17 11:37:35 -0800 2009``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's parser does not read day names, so the (redundant) day of week
# is left out before parsing.
WRITTEN = r"\A[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
INSTANT_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def written_instant(c) -> Column:
    """The instant of a written date; NULL unless it is a real time in exactly that form."""
    c = _col(c)
    return F.when(c.rlike(WRITTEN), F.try_to_timestamp(F.substring(c, 5, 26), F.lit(INSTANT_PATTERN)))


def written_day(c) -> Column:
    """The calendar day as written, in the date's own time zone; NULL where ``written_instant`` is."""
    c = _col(c)
    day = F.concat(F.substring(c, 5, 6), F.lit(" "), F.substring(c, 27, 4))
    return F.when(written_instant(c).isNotNull(), F.to_date(F.try_to_timestamp(day, F.lit("MMM dd yyyy"))))


def monday_of(day) -> Column:
    """The Monday on or before a day."""
    return F.trunc(_col(day), "week")
