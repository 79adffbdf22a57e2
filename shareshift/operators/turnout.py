"""County-level turnout metrics and decomposition of state shifts into turnout and persuasion effects.

All functions take the output of :func:`shareshift.operators.history.build_county_history`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.numeric import percent
from shareshift.functions.regression import LineFit
from shareshift.operators.history import (
    COUNTY_KEY,
    build_complete_panel,
    get_year_columns,
)
from shareshift.operators.joins import join_broadcast_or_salted
from shareshift.operators.ordering import with_rank
from shareshift.scratch import materialize


def compute_turnout_changes(
    history: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute each county's change in votes cast and rank it within its state; ties share a rank."""
    base_total, target_total = get_year_columns("total_votes", comparison.years)
    changes = build_complete_panel(history, comparison.years, ["total_votes"]).select(
        *COUNTY_KEY,
        base_total.alias(f"votes_{comparison.base_year}"),
        target_total.alias(f"votes_{comparison.target_year}"),
        (target_total - base_total).alias("turnout_change"),
        percent(target_total - base_total, base_total).alias("growth_pct"),
    )
    ranked = with_rank(changes, ["state"], "turnout_change", [col("county_name")])
    return ranked.select(*changes.columns, "rank")


def compute_growth_points(
    history: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute each county's percent turnout growth (``x``) and unrounded share shift (``y``)."""
    base_total, target_total = get_year_columns("total_votes", comparison.years)
    base_share, target_share = get_year_columns(
        comparison.focus.share, comparison.years
    )
    return _build_comparison_panel(history, comparison).select(
        *COUNTY_KEY,
        percent(target_total - base_total, base_total).alias("x"),
        (target_share - base_share).alias("y"),
    )


def fit_growth_regression(
    history: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute the per-state OLS fit and correlation for the output of :func:`compute_growth_points`."""
    fit = LineFit("x", "y")
    return (
        compute_growth_points(history, comparison)
        .groupBy("state")
        .agg(
            count("*").alias("n"),
            fit.slope.alias("slope"),
            fit.intercept.alias("intercept"),
            fit.r.alias("r"),
        )
    )


def compute_shift_contributions(
    history: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Decompose each state's shift into county contributions that sum to it (Kitagawa decomposition).

    ``share_effect`` comes from the change in the county's own vote share. ``turnout_effect`` is the
    change in its fraction of the state's votes times its focus party lean relative to the state.
    """
    focus, years = comparison.focus, comparison.years
    counties = materialize(_build_comparison_panel(history, comparison))
    vote_cols = [
        f"{column}_{year}" for column in (focus.votes, "total_votes") for year in years
    ]
    states = counties.groupBy("state").agg(
        *(F.sum(name).alias(f"state_{name}") for name in vote_cols)
    )

    state_totals = get_year_columns("state_total_votes", years)
    weights = [
        county_total / state_total
        for county_total, state_total in zip(
            get_year_columns("total_votes", years), state_totals
        )
    ]
    shares = get_year_columns(focus.share, years)
    state_shares = [
        percent(*pair)
        for pair in zip(get_year_columns(f"state_{focus.votes}", years), state_totals)
    ]
    relative_lean = (shares[0] + shares[1]) / 2 - (
        state_shares[0] + state_shares[1]
    ) / 2
    return (
        join_broadcast_or_salted(counties, states, ["state"], "county_name", "left")
        .select(
            *COUNTY_KEY,
            ((weights[0] + weights[1]) / 2 * (shares[1] - shares[0])).alias(
                "share_effect"
            ),
            ((weights[1] - weights[0]) * relative_lean + 0.0).alias("turnout_effect"),
        )
        .withColumn("contribution", col("share_effect") + col("turnout_effect"))
    )


def decompose_vote_gain(
    history: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Split each state's vote gain into mobilization (county shares held constant) and persuasion (the residual)."""
    base_votes, target_votes = get_year_columns(
        comparison.focus.votes, comparison.years
    )
    base_total, target_total = get_year_columns("total_votes", comparison.years)
    base_share, _ = get_year_columns(comparison.focus.share, comparison.years)
    return (
        _build_comparison_panel(history, comparison)
        .groupBy("state")
        .agg(
            count("*").alias("n_counties"),
            F.sum(target_votes - base_votes).alias("vote_gain"),
            F.sum((target_total - base_total) * base_share / 100).alias(
                "mobilization_votes"
            ),
        )
        .withColumn("persuasion_votes", col("vote_gain") - col("mobilization_votes"))
    )


def _build_comparison_panel(history: DataFrame, comparison: Comparison) -> DataFrame:
    columns = [comparison.focus.votes, comparison.focus.share, "total_votes"]
    return build_complete_panel(history, comparison.years, columns)
