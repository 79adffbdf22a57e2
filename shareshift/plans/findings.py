"""Jobs that analyze where vote share shifted and whether turnout or persuasion drove the change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shareshift.config import DEFAULT, Comparison
from shareshift.operators import movements, reporting_modes, trends, turnout
from shareshift.operators.selection import filter_reportable
from shareshift.plans.inputs import JobInputs


def flipped_places(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Find states and counties that flipped from one major party to the other."""
    marts = trends.build_trend_marts(JobInputs(spark, data_dir).staged, comparison)
    return movements.find_flips(trends.union_marts(*marts), comparison)


def counter_trend_counties(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Find counties that shifted against the national trend."""
    states, counties = trends.build_trend_marts(
        filter_reportable(JobInputs(spark, data_dir).staged), comparison
    )
    return movements.find_counter_trend_counties(states, counties, comparison)


def county_turnout_change(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute each county's change in votes cast and rank it within its state."""
    return turnout.compute_turnout_changes(
        JobInputs(spark, data_dir, comparison).history, comparison
    )


def county_turnout_regression(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Fit a per-state OLS regression of county shift on turnout growth."""
    return turnout.fit_growth_regression(
        JobInputs(spark, data_dir, comparison).history, comparison
    )


def county_shift_contributions(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute each county's contribution to its state's shift, split into share and turnout effects."""
    return turnout.compute_shift_contributions(
        JobInputs(spark, data_dir, comparison).history, comparison
    )


def mobilization_persuasion_split(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Decompose each state's vote gain into mobilization (turnout change) and persuasion (share change)."""
    return turnout.decompose_vote_gain(
        JobInputs(spark, data_dir, comparison).history, comparison
    )


def county_gain_streaks(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Find each county's longest streak of consecutive elections with a focus party gain."""
    return movements.find_longest_gain_streaks(
        JobInputs(spark, data_dir, comparison).history, comparison
    )


def party_shifts(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute vote share and shift for every party, including minor parties, by state and election."""
    return movements.compute_party_shifts(JobInputs(spark, data_dir).staged, comparison)


def candidate_standings(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Rank candidates within each state and election without double-counting votes."""
    return movements.compute_candidate_standings(
        JobInputs(spark, data_dir).staged, comparison
    )


def channel_party_shares(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute major party vote shares by voting channel for states that report channels."""
    return reporting_modes.compute_channel_shares(
        JobInputs(spark, data_dir).staged, comparison
    )
