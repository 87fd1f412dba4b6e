"""Column rules: trimming, number parsing, rounding, years and CSV fields."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import (
    decade_of, format_fixed_3, is_four_digit, parse_decimal, parse_exact_double,
    parse_exact_int, round_half_up_2, round_shortest_3, split_fields, trim_ascii,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_trim_removes_control_characters_and_spaces_only(spark):
    df = one_col(spark, [" \t a b \r\n", "\x00x\x1f", "　y", None, "   "], "string")
    got = [r[0] for r in df.select(trim_ascii("x")).collect()]
    assert got == ["a b", "x", "　y", None, ""]


def test_parse_decimal_accepts_plain_and_exponent_forms(spark):
    values = [" 4.1 ", "1e0", "4.", ".5", "-2.5E-1", "4.0x", "bad", "", "NaN",
              "Infinity", "1e999", "４", None]
    got = [r[0] for r in one_col(spark, values, "string").select(parse_decimal("x")).collect()]
    assert got == [4.1, 1.0, 4.0, 0.5, -0.25, None, None, None, None, None, None, None, None]


def test_exact_parsers_reject_spaces_and_other_types(spark):
    df = one_col(spark, ["4", " 4 ", "4.0", "-1", "+7", "99999999999", "x", None], "string")
    ints = [r[0] for r in df.select(parse_exact_int("x")).collect()]
    assert ints == [4, None, None, -1, 7, None, None, None]
    dbl = [r[0] for r in df.select(parse_exact_double("x")).collect()]
    assert dbl == [4.0, None, 4.0, -1.0, 7.0, 99999999999.0, None, None]


def test_rounding_rules_match_the_worked_cases(spark):
    # Cases: 3.545 and 4.015 and 4.225 are binary values just below the
    # decimal tie; 3.5475 has a shortest form that rounds up.
    cases = [(3.545, 3.55, "3.545"), (4.015, 4.01, "4.015"), (4.225, 4.22, "4.225"),
             (4.375, 4.38, "4.375"), (3.5475, 3.55, "3.548"), (4.0, 4.0, "4.000")]
    df = one_col(spark, [c[0] for c in cases], "double")
    got = df.select(round_half_up_2("x"), format_fixed_3("x")).collect()
    assert [(r[0], r[1]) for r in got] == [(c[1], c[2]) for c in cases]
    assert df.select(round_shortest_3("x")).collect()[4][0] == 3.548


def test_rounding_keeps_null(spark):
    df = one_col(spark, [None], "double")
    assert df.select(round_half_up_2("x"), round_shortest_3("x"), format_fixed_3("x")).first() == (None, None, None)


def test_four_digit_years_and_decades(spark):
    df = one_col(spark, ["1839", "0098", " 2001 ", "2001\n", "98", "20155", "２００１", None],
                 "string")
    got = [r[0] for r in df.select(is_four_digit("x")).collect()]
    assert got == [True, True, False, False, False, False, False, False]
    years = spark.createDataFrame([(1839,), (98,), (2010,)], "y int")
    assert [r[0] for r in years.select(decade_of("y")).collect()] == [1830, 90, 2010]


def encoded(values, quotes):
    """A CSV line of the values, quoted where asked for or needed."""
    return ",".join('"' + v.replace('"', '""') + '"' if q or set(v) & set('",') else v
                    for v, q in zip(values, quotes))


LINES = {
    "a,b": ["a", "b"], "a,": ["a", ""], "": [""], '"a,b",c': ["a,b", "c"],
    '"Say ""Hi"", Bob",x': ['Say "Hi", Bob', "x"], 'a"b"c,d': ["abc", "d"],
    '"unterminated, x': ["unterminated, x"], 'x,"a""': ["x", 'a"'], '"a" "b",': ["a b", ""],
    "a,b\r": ["a", "b"], "\r": [""], '""': [""], '"""': ['"'], "a\rb,c": ["a\rb", "c"],
}


def test_split_fields_on_worked_lines(spark):
    got = [r[0] for r in one_col(spark, list(LINES), "string").select(split_fields("x")).collect()]
    assert got == list(LINES.values())


FIELDS = st.lists(st.tuples(st.text(alphabet='ab ,"\t', max_size=8), st.booleans()), min_size=1, max_size=6)


@settings(max_examples=30, deadline=None, derandomize=True)
@given(st.lists(FIELDS, min_size=1, max_size=30))
def test_split_fields_gives_the_encoded_values_back(spark, rows):
    lines = [encoded(*zip(*row)) for row in rows]
    got = [r[0] for r in one_col(spark, lines, "string").select(split_fields("x")).collect()]
    assert got == [[v for v, _ in row] for row in rows]


def test_split_fields_handles_long_lines(spark):
    # A long quoted review text with many doubled quotes and commas.
    text = '"' + ('word, ""quoted"" ' * 4000) + '"'
    line = "u1,b1," + text + ",5"
    got = one_col(spark, [line], "string").select(split_fields("x")).first()[0]
    assert got == ["u1", "b1", 'word, "quoted" ' * 4000, "5"]


def test_finite_filter_drops_nan_and_infinity(spark):
    from shelfwise.functions import finite_or_null
    df = one_col(spark, [1.5, math.nan, math.inf, -math.inf, None], "double")
    assert [r[0] for r in df.select(finite_or_null("x")).collect()] == [1.5, None, None, None, None]


def test_exact_mean_is_order_independent(spark):
    from shelfwise.functions import exact_sum, mean_of
    values = [0.1] * 7 + [0.2] * 3 + [3.3, 4.4]
    a = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    b = spark.createDataFrame([(v,) for v in reversed(values)], "x double").coalesce(1)
    ma = a.agg(mean_of(exact_sum("x"), F.count("x"))).first()[0]
    mb = b.agg(mean_of(exact_sum("x"), F.count("x"))).first()[0]
    assert ma == mb == float(sum(int(round(v * 10)) for v in values)) / 10 / len(values)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.lists(FIELDS, min_size=1, max_size=30), st.integers(min_value=1, max_value=5))
def test_leading_fields_are_the_encoded_values(spark, rows, n):
    from shelfwise.functions.fields import leading_fields, unquote
    lines = [encoded(*zip(*row)) for row in rows] + list(LINES)
    values = [[v for v, _ in row] for row in rows] + list(LINES.values())
    fields, has_at_least = leading_fields("x", n)
    df = one_col(spark, lines, "string").select(
        *[unquote(f).alias(f"f{i}") for i, f in enumerate(fields)],
        *[has_at_least(k).alias(f"h{k}") for k in range(1, n + 1)])
    for full, row in zip(values, df.collect()):
        for k in range(1, n + 1):
            assert row[f"h{k}"] == (len(full) >= k)
        for i in range(min(n, len(full))):
            assert row[f"f{i}"] == full[i]


def test_blank_test_decides_long_texts_without_trimming(spark):
    from shelfwise.functions import is_blank
    values = ["", " ", "\t\r\n", "\x00 ", " x", "x" * 50000, "\tx", "　", None]
    got = [r[0] for r in one_col(spark, values, "string").select(is_blank("x")).collect()]
    assert got == [True, True, True, True, False, False, False, False, True]


def decimal_by_rule(text):
    """Statement of the decimal rule for comparison: optional sign, digits
    with an optional point (or a point and digits), optional exponent."""
    import re
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet="0123456789.+-eE x", max_size=8), min_size=1, max_size=40))
def test_exact_double_parser_matches_the_rule(spark, texts):
    got = [r[0] for r in one_col(spark, texts, "string").select(parse_exact_double("x")).collect()]
    assert got == [decimal_by_rule(t) for t in texts]


def test_mean_is_the_double_nearest_the_exact_quotient(spark):
    # Six made-up ratings summing to 23.97: the exact mean 3.995 is a
    # rounding tie; its nearest double lies just above it, so it rounds up.
    from shelfwise.functions import exact_sum, mean_of
    values = [4.0, 4.0, 3.99, 4.0, 3.99, 3.99]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    m = df.agg(mean_of(exact_sum("x"), F.count("x")).alias("m")).select(
        "m", round_half_up_2("m").alias("r")).first()
    assert m["m"] == 3.995 and m["r"] == 4.0


def test_means_take_ratings_of_any_size(spark):
    from shelfwise.functions import finite_sum, mean_of_finite, merged_sums
    df = spark.createDataFrame([("a", 1e25), ("a", 1e25), ("b", 1e300), ("b", 4.0), ("c", 3.99), ("c", 4.0)],
                               "k string, x double")
    sums = df.groupBy("k").agg(finite_sum("x").alias("s"), F.count("x").alias("n"))
    halves = df.groupBy("k", "x").agg(finite_sum("x").alias("s"), F.count("x").alias("n"))
    merged = halves.groupBy("k").agg(merged_sums("s").alias("s"), F.sum("n").alias("n"))
    for frame in (sums, merged):
        found = dict(frame.select("k", round_half_up_2(mean_of_finite("s", "n"))).collect())
        assert found == {"a": 1e25, "b": 5e299, "c": 4.0}
