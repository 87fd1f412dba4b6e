"""Column expressions shared by the reports and jobs.

All helpers return ``pyspark.sql.Column`` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from shelfwise.functions.text import (
    TRIM_CHARS, trim_ascii, is_present, is_blank, strip_final_cr,
)
from shelfwise.functions.numbers import (
    finite_or_null, parse_decimal, parse_exact_double, parse_exact_int,
    parse_exact_long,
)
from shelfwise.functions.rounding import (
    round_half_up_2, round_shortest_3, format_fixed_3,
)
from shelfwise.functions.years import is_four_digit, decade_of
from shelfwise.functions.fields import split_fields, field
from shelfwise.functions.means import exact_sum, finite_sum, mean_of, mean_of_finite, merged_sums

__all__ = [
    "TRIM_CHARS", "trim_ascii", "is_present", "is_blank", "strip_final_cr",
    "finite_or_null", "parse_decimal", "parse_exact_double",
    "parse_exact_int", "parse_exact_long",
    "round_half_up_2", "round_shortest_3", "format_fixed_3",
    "is_four_digit", "decade_of", "split_fields", "field",
    "exact_sum", "finite_sum", "mean_of", "mean_of_finite", "merged_sums",
]
