"""Marts built with per-county reconciliation, which retains states that report only by voting channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.nulls import all_not_null
from shareshift.functions.numeric import rounded_difference, round2, sum_where
from shareshift.operators.history import COUNTY_KEY
from shareshift.operators.joins import join_broadcast_or_salted
from shareshift.operators.reconcile import (
    COUNTY_GRAIN,
    STATE_GRAIN,
    filter_comparison_years,
)
from shareshift.scratch import materialize


def build_documented_trends(
    history: DataFrame, postal_codes: DataFrame, comparison: Comparison = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """Build the state and county marts from the county history and :func:`get_most_frequent_postal_codes` output.

    Each state total is the sum of all its counties for that year, so this state mart is a true rollup.
    """
    results = materialize(filter_comparison_years(history, comparison))
    postal_codes = materialize(postal_codes)
    metric_cols = [*comparison.shares, *comparison.shifts, "turnout_change"]
    states = _compare_elections(results, ["state"], comparison).join(
        postal_codes, "state", "left"
    )
    counties = join_broadcast_or_salted(
        _compare_elections(results, COUNTY_KEY, comparison),
        postal_codes,
        ["state"],
        "county_name",
        "left",
    )
    return states.select(*STATE_GRAIN.place, *metric_cols), counties.select(
        *COUNTY_GRAIN.place, *metric_cols
    )


def get_most_frequent_postal_codes(returns: DataFrame) -> DataFrame:
    """Return each state's most frequent postal code across all raw rows, breaking ties alphabetically."""
    counts = (
        returns.filter(all_not_null(*STATE_GRAIN.place))
        .groupBy(*STATE_GRAIN.place)
        .count()
    )
    return counts.groupBy("state").agg(
        min_by("state_po", struct(-col("count"), "state_po")).alias("state_po")
    )


def _compare_elections(
    results: DataFrame, group_cols: Sequence[str], comparison: Comparison
) -> DataFrame:
    base_year, target_year = years = comparison.years
    vote_cols = ["total_votes", *(party.votes for party in comparison.parties)]
    vote_sums = [
        sum_where(col("year") == year, name).alias(f"{name}_{year}")
        for name in vote_cols
        for year in years
    ]
    shares = {
        party.share_in(year): round2(
            f"try_divide({party.votes}_{year} * 100D, total_votes_{year})"
        )
        for party in comparison.parties
        for year in years
    }
    return (
        results.groupBy(*group_cols)
        .agg(*vote_sums)
        .filter(all_not_null(*(f"{comparison.focus.votes}_{year}" for year in years)))
        .withColumns(shares)
        .withColumns(
            {
                p.shift: rounded_difference(
                    p.share_in(target_year), p.share_in(base_year)
                )
                for p in comparison.parties
            }
        )
        .withColumn(
            "turnout_change",
            col(f"total_votes_{target_year}") - col(f"total_votes_{base_year}"),
        )
    )
