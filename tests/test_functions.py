"""Tests that compare column expressions with plain Python reference implementations."""

from __future__ import annotations

import csv
import io
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from shareshift.functions import text
from shareshift.functions.csv import split_fields
from shareshift.functions.numeric import exact_mean, round2
from shareshift.functions.regression import LineFit

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def rounded(_):
    return round2("value")


def round_half_away_from_zero(value: Decimal) -> int:
    return int(value.to_integral_value(ROUND_HALF_UP))


def test_round2_rounds_binary_value_half_away_from_zero(spark):
    values = [votes * 100.0 / 4000 for votes in range(-4000, 4001)] + [
        0.0049999999999999994,
        1e18 / 3,
    ]
    expected = [
        round_half_away_from_zero(Decimal(value * 100)) / 100 for value in values
    ]
    assert evaluate(spark, rounded, values, "double") == expected


def test_round2_never_returns_negative_zero(spark):
    assert [
        math.copysign(1, value)
        for value in evaluate(spark, rounded, [-0.001, -0.0], "double")
    ] == [1, 1]


@few_examples
@given(
    st.lists(
        st.lists(st.integers(-999, 999), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_exact_mean_matches_decimal_arithmetic(spark, groups):
    groups = [[-1, 0], [1, 0], [-1, 0, 0], *groups]
    rows = [(n, value / 100) for n, group in enumerate(groups) for value in group]
    means_df = (
        spark.createDataFrame(rows, "n int, x double")
        .groupBy("n")
        .agg(exact_mean(col("x")))
    )
    expected = {
        n: round_half_away_from_zero(Decimal(sum(group)) / len(group)) / 100
        for n, group in enumerate(groups)
    }
    assert dict(means_df.collect()) == expected


@few_examples
@given(
    st.lists(
        st.lists(st.text('a,"é\\ 𝒜', max_size=4), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, split_fields, lines, "string") == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    assert (
        evaluate(
            spark, split_fields, ['a,"b', 'a,b"c', '"a"b,c', '"a" ,c', '"""'], "string"
        )
        == [None] * 5
    )


def test_split_fields_handles_very_long_fields_and_lines(spark):
    lines = ['"' + 'a""' * 200_000 + '",b', '"x",' * 100_000]
    assert evaluate(spark, lambda line: size(split_fields(line)), lines, "string") == [
        2,
        100_001,
    ]


def test_title_case(spark):
    names = [
        "MIAMI-DADE",
        "O'BRIEN",
        "DOÑA ANA",
        "st. mary's",
        "3RD  WARD ",
        "",
        "ÉTANG",
        "ﬁELD",
        "𝒜STRAL",
    ]
    assert evaluate(spark, text.title_case, [*names, None], "string") == [
        *map(str.title, names),
        None,
    ]


def test_number_formatting(spark):
    values = [50.0, -1.2, 46.67, 0.0, 0.05, 100.0, 123456789.1]
    assert evaluate(spark, text.short_percent, [*values, None], "double") == [
        *(f"{x}%" for x in values),
        None,
    ]
    assert evaluate(spark, text.signed_percent, [*values, None], "double") == [
        *(f"{x:+.2f}%" for x in values),
        None,
    ]
    counts = [0, 999, -1234567, 2**62 + 1]
    assert evaluate(spark, text.thousands, counts, "bigint") == [
        f"{n:,}" for n in counts
    ]


def test_prose_list(spark):
    lists = [["x"], ["x", "y"], ["x", "y", "z"]]
    assert evaluate(spark, text.prose_list, lists, "array<string>") == [
        "x",
        "x and y",
        "x, y, and z",
    ]


@pytest.mark.parametrize(
    "points, expected",
    [
        (
            [(1, 2.0), (2, 5.0), (4, 6.0)],
            pytest.approx((1.214286, 1.5, 0.793956, 0.891042), abs=1e-6),
        ),
        ([(1, 2.0)], (None, None, None, None)),
        ([(7, 0.1 * n) for n in range(50)], (None, None, None, None)),
        ([(n, 0.1) for n in range(50)], (0.0, 0.1, 1.0, None)),
    ],
)
def test_line_fit(spark, points, expected):
    fit = LineFit("x", "y")
    df = spark.createDataFrame(points, "x bigint, y double")
    assert tuple(df.agg(fit.slope, fit.intercept, fit.r2, fit.r).first()) == expected
