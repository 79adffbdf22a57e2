"""Data quality jobs that detect errors and anomalies in the returns and their impact on the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shareshift.config import DEFAULT, Comparison
from shareshift.models.name_matching import match_renamed_counties
from shareshift.operators import identity, quality, reporting_modes, trends
from shareshift.plans.inputs import JobInputs


def reporting_mode_profile(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Profile how each state reported each election: unified totals, voting channels or both."""
    return reporting_modes.profile_reporting_modes(
        JobInputs(spark, data_dir).staged, comparison
    )


def naive_totals_comparison(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Count the votes missed by using only total rows and those double-counted by summing all rows."""
    return reporting_modes.compute_naive_total_errors(
        JobInputs(spark, data_dir).staged, comparison
    )


def total_vs_channel_check(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Find parties whose channel sum differs from the unified total in counties that report both."""
    return reporting_modes.find_total_channel_gaps(
        JobInputs(spark, data_dir).staged, comparison
    )


def staging_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and votes kept or dropped during staging, by election, state and reason."""
    return quality.audit_dropped_rows(JobInputs(spark, data_dir).returns)


def duplicate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate results that the marts would double-count."""
    return quality.find_duplicate_results(JobInputs(spark, data_dir).returns)


def county_total_check(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Find counties whose reported total varies across rows or differs from the sum of candidate votes."""
    return quality.find_inconsistent_totals(
        JobInputs(spark, data_dir).staged, comparison
    )


def approx_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting counties per election and state as a quick coverage check."""
    return quality.count_reporting_counties(JobInputs(spark, data_dir).staged)


def county_coverage_gaps(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Find counties present in the returns but missing from the county mart, with the reason."""
    return quality.find_coverage_gaps(JobInputs(spark, data_dir).returns, comparison)


def state_trends_audit(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Reconcile the state mart against aggregated county history to flag missing or mismatched states."""
    inputs = JobInputs(spark, data_dir, comparison)
    return quality.audit_state_mart(
        trends.state_trends(inputs.staged, comparison), inputs.history, comparison
    )


def county_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find county names that map to multiple FIPS codes and codes that map to multiple names."""
    return identity.find_identity_conflicts(JobInputs(spark, data_dir).returns)


def county_name_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each county's historical names through shared FIPS codes."""
    return identity.build_name_lineages(JobInputs(spark, data_dir).returns)


def county_name_matching(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Match counties whose spelling changed between the two elections, without using FIPS codes."""
    return match_renamed_counties(JobInputs(spark, data_dir).returns, comparison)
