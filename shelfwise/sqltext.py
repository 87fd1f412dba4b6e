"""DuckDB spellings of the column rules, for SQL statements of results.

Several modules state what a query returns as a DuckDB statement over
tables named ``books``, ``reviews``, ``book_lines`` and ``review_lines``.
The tests run those statements and compare them with the Spark results.
These helpers keep the rule spellings identical across statements.
"""


def trim_sql(x: str) -> str:
    """Strip U+0000..U+0020 from both ends."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def finite_sql(x: str) -> str:
    """NULL for NaN and infinities."""
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def mean_sql(x: str) -> str:
    """Exact decimal sum divided exactly by the count, then as a double.

    The sum is taken in units of 1e-10 as a 128-bit integer, divided by
    the count to eighteen decimals in integer arithmetic, and the
    resulting decimal text is read as a double (correctly rounded).
    """
    units = f"sum(CAST(CAST({x} AS DECIMAL(28,10)) * 10000000000 AS HUGEINT))"
    quotient = f"({units} * 100000000 // count({x}))"
    text = f"lpad(CAST({quotient} AS VARCHAR), 19, '0')"
    return (f"(CASE WHEN count({x}) > 0 THEN CAST(left({text}, length({text}) - 18) || '.' "
            f"|| right({text}, 18) AS DOUBLE) END)")


def round2_sql(m: str) -> str:
    """Two decimals, half up on the binary value."""
    return f"(CAST(floor(({m}) * 100.0::DOUBLE + 0.5::DOUBLE) AS DOUBLE) / 100.0::DOUBLE)"


def round3_sql(m: str) -> str:
    """Three decimals, half up on the shortest decimal form."""
    return f"CAST(round(CAST(CAST(({m}) AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE)"


def four_digits_sql(y: str) -> str:
    """Whole value is four ASCII digits; NULL gives false."""
    return f"coalesce(regexp_full_match({y}, '[0-9]{{4}}'), false)"


def raw_fields_sql(line: str) -> str:
    """List of raw fields of a line (see ``shelfwise.functions.fields``)."""
    stripped = rf"regexp_replace({line}, '\r$', '')"
    found = (rf"""regexp_extract_all(',,' || {stripped}, """
             rf"""',((?:[^,"]|"(?:[^"]|"")*(?:"|$))*)', 1)""")
    return f"{found}[2:]"


def split_fields_sql(line: str) -> str:
    """List of field values of a line."""
    return (f"list_transform({raw_fields_sql(line)}, lambda x: "
            rf"""regexp_replace(regexp_replace(x, '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"', 'g'))""")


def parse_decimal_sql(x: str) -> str:
    """Trimmed text as a finite decimal number, else NULL."""
    t = trim_sql(x)
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def written_instant_sql(x: str) -> str:
    """Instant of a date written like 'Tue Nov 17 11:37:35 -0800 2009', else NULL."""
    form = "[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}"
    return (f"(CASE WHEN regexp_full_match({x}, '{form}') "
            f"THEN try_strptime(substr({x}, 5), '%b %d %H:%M:%S %z %Y') END)")


def written_day_sql(x: str) -> str:
    """Calendar day of such a date as written."""
    return (f"(CASE WHEN {written_instant_sql(x)} IS NOT NULL "
            f"THEN CAST(try_strptime(substr({x}, 5, 6) || ' ' || right({x}, 4), '%b %d %Y') AS DATE) END)")
