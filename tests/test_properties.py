"""Property tests: input transformations that must leave the marts unchanged or change them predictably."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, col, explode, lit, when

from shareshift import Comparison
from shareshift.operators.staging import stage
from shareshift.operators.trends import build_county_trends, union_marts, state_trends
from tests.comparing import collect_sorted_rows
from tests.making import make_df, generate_dirty_tables


def build_combined_marts(staged, comparison=Comparison()):
    return union_marts(
        state_trends(staged, comparison), build_county_trends(staged, comparison)
    )


@pytest.fixture(scope="module")
def staged(spark):
    return stage(
        make_df(
            spark, "election_returns", generate_dirty_tables(seed=2)["election_returns"]
        )
    )


@pytest.fixture(scope="module")
def expected(staged):
    return collect_sorted_rows(build_combined_marts(staged))


def test_marts_are_invariant_to_row_order_and_partitioning(staged, expected):
    assert (
        collect_sorted_rows(
            build_combined_marts(staged.repartition(5, "candidatevotes"))
        )
        == expected
    )


def test_marts_are_invariant_to_splitting_non_total_rows(staged, expected):
    votes = col("candidatevotes")
    split_votes = when(col("mode") != "TOTAL", array(votes - 1, lit(1))).otherwise(
        array(votes)
    )
    assert (
        collect_sorted_rows(
            build_combined_marts(
                staged.withColumn("candidatevotes", explode(split_votes))
            )
        )
        == expected
    )


def test_non_total_rows_are_ignored_when_both_years_have_totals(staged, expected):
    state_years = (
        staged.filter("mode = 'TOTAL' AND year IN (2016, 2020)")
        .select("state", "year")
        .distinct()
    )
    states_with_totals = state_years.groupBy("state").count().filter("count = 2")
    drop_box_df = staged.join(states_with_totals, "state", "left_semi").withColumn(
        "mode", lit("DROP BOX")
    )
    assert not drop_box_df.isEmpty()
    assert (
        collect_sorted_rows(build_combined_marts(staged.unionByName(drop_box_df)))
        == expected
    )


def test_swapping_years_negates_deltas(staged):
    key_cols = ["grain", "state", "state_po", "county_name"]
    delta_cols = ["dem_shift", "rep_shift", "turnout_change"]
    swapped_df = build_combined_marts(staged, Comparison(2020, 2016)).withColumns(
        {name: -col(name) for name in delta_cols}
    )
    assert collect_sorted_rows(
        swapped_df, *key_cols, *delta_cols
    ) == collect_sorted_rows(build_combined_marts(staged), *key_cols, *delta_cols)
