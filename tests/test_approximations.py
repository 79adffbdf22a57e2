"""Tests that compare approximate aggregates and samples with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import desc

from shareshift.operators.county_reports import sample_counties
from shareshift.operators.quality import count_reporting_counties
from shareshift.plans import checks, counties
from shareshift.plans.marts_sql import REPORTABLE_COUNTIES, USABLE_COUNTS_PREDICATE
from tests.comparing import collect_sorted_rows, query_duckdb_rows


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_data):
    shifts_by_group = defaultdict(list)
    for row in query_duckdb_rows(any_data, f"{REPORTABLE_COUNTIES} ORDER BY dem_shift"):
        shifts_by_group["state", row["state"]].append(row["dem_shift"])
        shifts_by_group["nation", None].append(row["dem_shift"])
    quantiles = collect_sorted_rows(counties.approx_shift_quantiles(spark, any_data))
    assert len(quantiles) == 5 * len(shifts_by_group)
    for scope, state, percent, n, shift in quantiles:
        shifts = shifts_by_group[scope, state]
        min_rank = bisect_left(shifts, shift) + 1
        max_rank = bisect_right(shifts, shift)
        assert n == len(shifts) and min_rank <= max_rank
        assert min_rank - n / 100 - 1 <= n * percent / 100 <= max_rank + n / 100 + 1


def test_approx_county_counts_are_within_tolerance(spark, any_data):
    exact_counts = query_duckdb_rows(
        any_data,
        f"""SELECT year, state, count(*) AS n_rows, count(DISTINCT (state, county_name)) AS n
            FROM election_returns
            WHERE {USABLE_COUNTS_PREDICATE} AND year IS NOT NULL AND state IS NOT NULL AND county_name IS NOT NULL
            GROUP BY GROUPING SETS ((year, state), (year)) ORDER BY year, state""",
    )
    approx_counts = collect_sorted_rows(
        checks.approx_county_counts(spark, any_data),
        "year",
        "state",
        "n_rows",
        "n_counties",
        "scope",
    )
    assert [row[:3] for row in approx_counts] == [
        (row["year"], row["state"], row["n_rows"]) for row in exact_counts
    ]
    for (_, state, _, estimate, scope), row in zip(approx_counts, exact_counts):
        assert scope == ("nation" if state is None else "state")
        assert abs(estimate - row["n"]) <= max(2, 0.05 * row["n"])


def test_duplicate_rows_do_not_change_large_county_counts(spark):
    df = spark.range(200_000).selectExpr(
        "2020 AS year",
        "string(int(log10(id + 1))) AS state",
        "string(id) AS county_name",
    )
    counts = collect_sorted_rows(
        count_reporting_counties(df), "state", "n_counties", "n_rows"
    )
    counts_with_duplicates = collect_sorted_rows(
        count_reporting_counties(df.union(df).repartition(3)), "state", "n_counties"
    )
    assert [row[:2] for row in counts] == counts_with_duplicates
    assert all(
        abs(estimate - exact) <= max(2, 0.05 * exact) for _, estimate, exact in counts
    )


def test_sample_is_subset_of_population_and_includes_small_states_in_full(
    spark, any_data
):
    columns = ["state_po", "county_name", "dem_2016", "dem_2020", "dem_shift"]
    population = defaultdict(set)
    sample = defaultdict(list)
    for row in query_duckdb_rows(any_data, REPORTABLE_COUNTIES):
        population[row["state"]].add(tuple(row[name] for name in columns))
    for state, *row in collect_sorted_rows(
        counties.county_scatter_sample(spark, any_data)
    ):
        sample[state].append(row)
    assert sample.keys() == population.keys()
    for state, rows in sample.items():
        n, values = len(population[state]), {tuple(row[2:]) for row in rows}
        assert [row[:2] for row in rows] == [[i + 1, n] for i in range(min(n, 100))]
        assert len(values) == len(rows) and values <= population[state]


def test_sample_is_unbiased_and_deterministic(spark):
    n = 40_000
    mart_df = spark.range(n).selectExpr(
        "string(id % 40) AS state",
        "'ZZ' AS state_po",
        "lpad(id, 5, '0') AS county_name",
        "0D AS dem_2016",
        "0D AS dem_2020",
        "double(id) AS dem_shift",
    )
    sample = collect_sorted_rows(sample_counties(mart_df))
    assert sample == collect_sorted_rows(
        sample_counties(mart_df.orderBy(desc("dem_shift")))
    )
    mean_fraction = sum(row[-1] for row in sample) / len(sample) / n
    assert mean_fraction == pytest.approx(0.5, abs=1 / math.sqrt(len(sample)))
