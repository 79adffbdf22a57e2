"""Build the state and county marts: party vote shares in two elections and the shift between them.

Shares are rounded before subtraction so that each shift equals the difference of the displayed
shares. States and counties without a focus party share in both elections are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareshift.config import CYCLE_YEARS, DEFAULT, Comparison
from shareshift.functions.numeric import rounded_difference, round2
from shareshift.operators import reconcile
from shareshift.operators.reconcile import BASES, COUNTY_GRAIN, STATE_GRAIN, Grain
from shareshift.scratch import materialize

# SQL predicates that select the tallies for each period of an election pair.
PERIOD_PREDICATES = {"base": "year = base_year", "target": "year != base_year"}


def state_trends(
    staged: DataFrame, comparison: Comparison = DEFAULT, all_cycles: bool = False
) -> DataFrame:
    """Build the state mart, including turnout change, in a single scan of the returns.

    If ``all_cycles`` is set, compare every pair of consecutive elections instead of the two years in
    ``comparison``, and suffix the share columns with ``base`` and ``target``.
    """
    return compare_states(
        reconcile.tally_votes(staged, STATE_GRAIN, comparison), comparison, all_cycles
    )


def build_county_trends(
    staged: DataFrame, comparison: Comparison = DEFAULT, all_cycles: bool = False
) -> DataFrame:
    """Build the county mart. A second, narrow scan finds the states that fall back to channel totals."""
    fallback_states = reconcile.find_fallback_states(
        reconcile.select_total_rows(staged, comparison), comparison, all_cycles
    )
    return compare_counties(
        reconcile.tally_votes(staged, COUNTY_GRAIN, comparison),
        fallback_states,
        comparison,
        all_cycles,
    )


def build_trend_marts(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """Build the state and county marts in two scans total; the first scan runs eagerly."""
    filtered = reconcile.filter_comparison_years(staged, comparison)
    state_tallies = materialize(
        reconcile.tally_votes(filtered, STATE_GRAIN, comparison)
    )
    fallback_states = reconcile.find_fallback_states(
        state_tallies.filter("has_total"), comparison
    )
    county_tallies = reconcile.tally_votes(filtered, COUNTY_GRAIN, comparison)
    return compare_states(state_tallies, comparison), compare_counties(
        county_tallies, fallback_states, comparison
    )


def compare_states(
    tallies: DataFrame, comparison: Comparison = DEFAULT, all_cycles: bool = False
) -> DataFrame:
    """Build the state mart from state tallies, using the largest eligible denominator as votes cast."""
    paired = reconcile.assign_election_pairs(
        reconcile.with_channel_totals(tallies, STATE_GRAIN, comparison),
        comparison,
        all_cycles,
    )
    focus, rival = comparison.prefixes
    votes_cast_exprs = {
        basis: f"greatest({focus}_{basis}_cast, {rival}_{basis}_cast)"
        for basis in BASES
    }
    pivoted = (
        reconcile.mark_fallback_states(paired)
        .groupBy("base_year", *STATE_GRAIN.place, "fallback")
        .agg(
            *_pivot_shares_by_period(comparison),
            *_pivot_by_period("cast", votes_cast_exprs),
        )
    )
    turnout_change = F.expr(
        f"{_effective_value_sql('cast_target')} - {_effective_value_sql('cast_base')} AS turnout_change"
    )
    return _build_mart(pivoted, STATE_GRAIN, comparison, all_cycles, turnout_change)


def compare_counties(
    tallies: DataFrame,
    fallback_states: DataFrame,
    comparison: Comparison = DEFAULT,
    all_cycles: bool = False,
) -> DataFrame:
    """Build the county mart from the tallies of any subset of counties and the fallback states."""
    paired = reconcile.assign_election_pairs(
        reconcile.with_channel_totals(tallies, COUNTY_GRAIN, comparison),
        comparison,
        all_cycles,
    )
    pivoted = paired.groupBy("base_year", *COUNTY_GRAIN.place).agg(
        *_pivot_shares_by_period(comparison)
    )
    return _build_mart(
        reconcile.mark_fallback_counties(pivoted, fallback_states),
        COUNTY_GRAIN,
        comparison,
        all_cycles,
    )


def union_marts(states: DataFrame, counties: DataFrame) -> DataFrame:
    """Union both marts with a ``grain`` discriminator column, filling missing columns with null."""
    return counties.selectExpr("'county' AS grain", "*").unionByName(
        states.selectExpr("'state' AS grain", "*"), allowMissingColumns=True
    )


def _pivot_by_period(metric: str, exprs_by_basis: dict[str, str]) -> list[Column]:
    """Return aggregates that pivot a metric into ``<metric>_<period>_<basis>`` columns."""
    return [
        F.expr(f"max({expr}) FILTER (WHERE {predicate}) AS {metric}_{period}_{basis}")
        for period, predicate in PERIOD_PREDICATES.items()
        for basis, expr in exprs_by_basis.items()
    ]


def _pivot_shares_by_period(comparison: Comparison) -> list[Column]:
    return [
        share
        for p in comparison.prefixes
        for share in _pivot_by_period(
            p,
            {
                basis: f"try_divide({p}_{basis} * 100D, {p}_{basis}_cast)"
                for basis in BASES
            },
        )
    ]


def _effective_value_sql(metric: str) -> str:
    """Return SQL for a metric's total value or, in fallback states, the greater of its total and channel values."""
    return f"greatest({metric}_total, if(fallback, {metric}_channels, NULL))"


def _build_mart(
    pivoted: DataFrame,
    grain: Grain,
    comparison: Comparison,
    all_cycles: bool,
    *extra_cols: Column,
) -> DataFrame:
    base, target = suffixes = (
        tuple(PERIOD_PREDICATES) if all_cycles else comparison.years
    )
    year_cols = (
        ["base_year", F.expr(f"base_year + {CYCLE_YEARS} AS target_year")]
        if all_cycles
        else []
    )
    shares = {
        party.share_in(suffix): round2(_effective_value_sql(party.share_in(period)))
        for party in comparison.parties
        for period, suffix in zip(PERIOD_PREDICATES, suffixes)
    }
    shifts = [
        rounded_difference(p.share_in(target), p.share_in(base)).alias(p.shift)
        for p in comparison.parties
    ]
    has_focus_shares = " AND ".join(
        f"{_effective_value_sql(comparison.focus.share_in(period))} IS NOT NULL"
        for period in PERIOD_PREDICATES
    )
    return (
        pivoted.filter(has_focus_shares)
        .withColumns(shares)
        .select(*year_cols, *grain.place, *shares, *shifts, *extra_cols)
    )
