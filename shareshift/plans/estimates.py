"""County modeling jobs: nearest neighbors, robust regression, vote transfers, clustering and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shareshift.config import CYCLE_YEARS, DEFAULT, Comparison
from shareshift.models import forecasts, priorities
from shareshift.models.peers import find_nearest_counties
from shareshift.models.robust_line import fit_huber_lines
from shareshift.models.trajectories import cluster_trajectories
from shareshift.models.transfers import estimate_transfer_rates
from shareshift.operators.history import build_share_vectors
from shareshift.operators.turnout import compute_growth_points
from shareshift.plans.inputs import JobInputs

FIRST_ELECTION, LAST_ELECTION = 2000, 2024


def similar_counties(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT,
    first_year: int = FIRST_ELECTION,
) -> DataFrame:
    """Find each county's five nearest neighbors by vote share through the base year, for benchmarking shifts."""
    years = range(first_year, comparison.base_year + 1, CYCLE_YEARS)
    return find_nearest_counties(
        build_share_vectors(
            JobInputs(spark, data_dir, comparison).history, years, comparison
        )
    )


def county_trajectory_clusters(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT,
    first_year: int = FIRST_ELECTION,
    last_year: int = LAST_ELECTION,
) -> DataFrame:
    """Group counties into five clusters by their vote share trajectory across elections."""
    years = range(first_year, last_year + 1, CYCLE_YEARS)
    share_vectors = build_share_vectors(
        JobInputs(spark, data_dir, comparison).history, years, comparison
    )
    return cluster_trajectories(share_vectors, len(years))


def robust_turnout_regression(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Fit a per-state Huber regression of county shift on turnout growth to limit the influence of outliers."""
    return fit_huber_lines(
        compute_growth_points(
            JobInputs(spark, data_dir, comparison).history, comparison
        )
    )


def vote_transfer_rates(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Estimate per-state vote transfer rates between parties from the base to the target election."""
    return estimate_transfer_rates(
        JobInputs(spark, data_dir, comparison).history, comparison
    )


def county_shift_estimates(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Predict shifts for holdout counties, treated as not yet reported, from the reported counties."""
    return forecasts.estimate_shifts(
        JobInputs(spark, data_dir, comparison).history, comparison
    )


def county_flip_model(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Predict the probability that each holdout county flips to the other major party."""
    return forecasts.flip_probabilities(
        JobInputs(spark, data_dir, comparison).history, comparison
    )


def investment_priorities(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Rank states and counties by potential net vote gain in competitive races."""
    inputs = JobInputs(spark, data_dir, comparison)
    return priorities.rank_investment_priorities(
        inputs.history, inputs.presets, comparison
    )
