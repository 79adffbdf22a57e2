"""Compare the output of every deterministic job against an equivalent DuckDB reference query."""

from __future__ import annotations

from functools import partial

import pytest

from shareshift.plans import (
    checks,
    checks_sql,
    counties,
    counties_sql,
    findings,
    findings_sql,
    ingest,
    ingest_sql,
    marts,
    marts_sql,
    revisions,
    revisions_sql,
    states,
    states_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql
from tests.running import LARGE_DATA_CONF

SQL_BY_JOB = {
    ingest.load_returns_csv: ingest_sql.LOADED_RETURNS,
    ingest.csv_rejects: ingest_sql.REJECTS,
    ingest.infer_csv_schema: ingest_sql.INFERRED_TYPES,
    ingest.build_marts_from_csv: ingest_sql.MARTS_FROM_CSV,
    ingest.release_diff: ingest_sql.RELEASE_DIFF,
    ingest.apply_release: ingest_sql.RETURNS_AFTER_RELEASE,
    marts.stage_returns: marts_sql.STAGED_RETURNS,
    marts.state_trends: marts_sql.STATE_TRENDS,
    marts.county_trends: marts_sql.COUNTY_TRENDS,
    marts.state_trends_all_cycles: marts_sql.STATE_TRENDS_ALL_CYCLES,
    marts.county_trends_all_cycles: marts_sql.COUNTY_TRENDS_ALL_CYCLES,
    marts.county_trends_by_lineage: marts_sql.COUNTY_TRENDS_BY_LINEAGE,
    marts.documented_marts: marts_sql.DOCUMENTED_MARTS,
    marts.publish_tested_marts: marts_sql.TESTED_MARTS,
    marts.fallback_states: marts_sql.FALLBACK_STATES,
    marts.state_vote_shares: marts_sql.STATE_VOTE_SHARES,
    marts.county_vote_shares: marts_sql.COUNTY_VOTE_SHARES,
    marts.county_history: marts_sql.COUNTY_HISTORY,
    marts.results_rollup: marts_sql.RESULTS_ROLLUP,
    marts.publish_sql_views: marts_sql.VIEW_PROFILES,
    marts.deploy_catalog: marts_sql.COLUMN_PROFILES,
    marts.export_marts: marts_sql.EXPORT_CONTENTS,
    states.state_overview: states_sql.STATE_OVERVIEW,
    states.selection_kpi_cards: states_sql.SELECTION_CARDS,
    states.select_states: states_sql.SELECTED_STATES,
    states.selection_state_tables: states_sql.SELECTION_TABLES,
    states.region_members: states_sql.REGION_MEMBERS,
    states.region_kpis: states_sql.REGION_KPIS,
    states.state_shift_ranking: states_sql.SHIFT_RANKING,
    states.turnout_ranking: states_sql.TURNOUT_RANKING,
    states.state_share_comparison: states_sql.SHARE_COMPARISON,
    states.turnout_regression: states_sql.TURNOUT_REGRESSION,
    states.turnout_trendline: states_sql.TURNOUT_TRENDLINE,
    states.turnout_correlation: states_sql.TURNOUT_CORRELATION,
    states.state_report: states_sql.REGION_TABLES,
    states.headline_findings: states_sql.HEADLINE_FINDINGS,
    states.available_states: states_sql.AVAILABLE_STATES,
    counties.county_deep_dive: counties_sql.DEEP_DIVE,
    counties.county_bar_series: counties_sql.BAR_SERIES,
    counties.county_report: counties_sql.COUNTY_TABLES,
    counties.county_summary: counties_sql.COUNTY_SUMMARY,
    counties.county_movers: counties_sql.MOVERS,
    counties.county_extremes: counties_sql.EXTREMES,
    counties.county_share_comparison: counties_sql.SHARE_COMPARISON,
    counties.state_narratives: counties_sql.NARRATIVES,
    counties.national_county_ranking: counties_sql.NATIONAL_RANKING,
    counties.shift_outliers: counties_sql.SHIFT_OUTLIERS,
    checks.reporting_mode_profile: checks_sql.MODE_PROFILE,
    checks.naive_totals_comparison: checks_sql.NAIVE_TOTALS,
    checks.total_vs_channel_check: checks_sql.TOTAL_CHANNEL_GAPS,
    checks.staging_drop_audit: checks_sql.DROP_AUDIT,
    checks.duplicate_returns: checks_sql.DUPLICATE_RESULTS,
    checks.county_total_check: checks_sql.INCONSISTENT_TOTALS,
    checks.county_coverage_gaps: checks_sql.COVERAGE_GAPS,
    checks.state_trends_audit: checks_sql.STATE_MART_AUDIT,
    checks.county_identity_conflicts: checks_sql.IDENTITY_CONFLICTS,
    checks.county_name_lineage: checks_sql.NAME_LINEAGES,
    findings.flipped_places: findings_sql.FLIPS,
    findings.counter_trend_counties: findings_sql.COUNTER_TREND,
    findings.county_turnout_change: findings_sql.TURNOUT_CHANGES,
    findings.county_turnout_regression: findings_sql.GROWTH_REGRESSION,
    findings.county_shift_contributions: findings_sql.SHIFT_CONTRIBUTIONS,
    findings.mobilization_persuasion_split: findings_sql.MOBILIZATION_SPLIT,
    findings.county_gain_streaks: findings_sql.GAIN_STREAKS,
    findings.party_shifts: findings_sql.PARTY_SHIFTS,
    findings.candidate_standings: findings_sql.CANDIDATE_STANDINGS,
    findings.channel_party_shares: findings_sql.CHANNEL_SHARES,
    revisions.merge_revisions: revisions_sql.MERGED_RETURNS,
    revisions.refresh_county_trends: revisions_sql.REFRESHED_COUNTY_TRENDS,
    revisions.revision_impact: revisions_sql.STATE_IMPACT,
    revisions.revision_history: revisions_sql.VERSION_HISTORY,
    streams.stream_csv_staging: streams_sql.STAGED_LINES,
    streams.stream_state_trends: marts_sql.STATE_TRENDS,
    streams.stream_county_trends: marts_sql.COUNTY_TRENDS,
    streams.stream_revision_upsert: revisions_sql.ACTIVE_REVISIONS,
    streams.stream_revision_activity: streams_sql.DAILY_ACTIVITY,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


def check(data_dir, session, job):
    assert_matches_sql(job(session, data_dir), data_dir, SQL_BY_JOB[job])


@parametrize_jobs
def test_matches_sql_on_sample_data(request, side_by_side, small_data, job):
    side_by_side.run(request, partial(check, small_data))


@parametrize_jobs
def test_matches_sql_on_dirty_data_with_large_data_conf(
    request, side_by_side, untidy_data, job
):
    side_by_side.run(request, partial(check, untidy_data), LARGE_DATA_CONF)


@parametrize_jobs
def test_matches_sql_on_edge_case_data(request, side_by_side, odd_data, job):
    side_by_side.run(request, partial(check, odd_data))
