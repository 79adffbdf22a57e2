"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest

from shareshift.operators import ordering
from shareshift.plans import checks, counties, findings, ingest, marts, states
from shareshift.scratch import materialize
from tests.comparing import get_query_plan, collect_sorted_rows

EXPECTED_RETURNS_SCANS = {
    marts.state_trends: 1,
    marts.state_trends_all_cycles: 1,
    marts.county_trends: 2,
    marts.county_trends_all_cycles: 2,
    marts.results_rollup: 1,
    states.select_states: 1,
    states.region_kpis: 1,
    states.turnout_trendline: 1,
    states.headline_findings: 1,
    counties.county_extremes: 2,
    counties.approx_shift_quantiles: 2,
    checks.reporting_mode_profile: 1,
    findings.county_gain_streaks: 1,
    findings.party_shifts: 1,
    ingest.infer_csv_schema: 0,
}


@pytest.mark.parametrize("job", EXPECTED_RETURNS_SCANS, ids=lambda job: job.__name__)
def test_plan_has_expected_scans_and_no_python_udfs_or_cross_joins(
    spark, small_data, as_if_large, job
):
    plan = get_query_plan(job(spark, small_data))
    assert (
        len(re.findall(r"Location: .*election_returns", plan))
        == EXPECTED_RETURNS_SCANS[job]
    )
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop|BroadcastExchange", plan
    )


def test_predicate_pushdown_and_column_pruning_apply_to_every_scan(spark, small_data):
    plan = get_query_plan(
        marts.county_trends(spark, small_data).where("state = 'ALDER'")
    )
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == 2
    for predicate in (
        "In(year, [2016,2020])",
        "GreaterThan(totalvotes,0)",
        "EqualTo(state,ALDER)",
    ):
        assert all(predicate in filters for filters in pushed_filters)
    assert not re.search("ReadSchema: .*(candidate:|office|county_fips)", plan)


def test_county_shuffle_partitions_scale_with_input_size(
    spark, small_data, medium_data, set_conf
):
    expected = collect_sorted_rows(marts.county_trends_all_cycles(spark, medium_data))
    set_conf({"spark.shareshift.inputBytesPerTask": "8000"})
    small_df, medium_df = (
        marts.county_trends_all_cycles(spark, data_dir)
        for data_dir in (small_data, medium_data)
    )
    shuffle_pattern = r"hashpartitioning\(county_name#\d+, state#\d+, (\d+)\)"
    small_partitions, medium_partitions = (
        int(re.search(shuffle_pattern, get_query_plan(mart))[1])
        for mart in (small_df, medium_df)
    )
    assert (
        medium_partitions >= 5 * small_partitions
        and collect_sorted_rows(medium_df) == expected
    )


def test_top_counties_limit_is_applied_before_shuffle(spark, small_data):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_query_plan(counties.county_movers(spark, small_data)),
    )


def test_drill_down_pushes_state_filter_below_sort(spark, small_data, monkeypatch):
    full_report = counties.county_report(spark, small_data)
    state, plans = full_report.first().state, []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    assert collect_sorted_rows(
        counties.county_report(spark, small_data, state=state)
    ) == collect_sorted_rows(full_report.where(full_report.state == state))
    pushed_filters = re.findall("PushedFilters: .*", plans[0])
    assert len(pushed_filters) == 2 and all(
        f"EqualTo(state,{state})" in filters for filters in pushed_filters
    )


def test_state_metrics_join_materialized_counties_without_shuffle(spark, small_data):
    assert not re.search(
        r"\bExchange\b",
        get_query_plan(counties.county_share_comparison(spark, small_data)),
    )
