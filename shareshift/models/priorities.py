"""Rank campaign targets by attainable net votes, weighted by how competitive the state is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, desc, greatest, least, lit, rint

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.numeric import percent
from shareshift.functions.shifts import name_sort_keys, alias_columns
from shareshift.operators.history import (
    COUNTY_KEY,
    build_complete_panel,
    get_year_columns,
)
from shareshift.operators.joins import join_broadcast_or_salted
from shareshift.operators.ordering import with_position
from shareshift.operators.selection import with_preset_list
from shareshift.scratch import materialize


def rank_investment_priorities(
    history: DataFrame,
    presets: DataFrame,
    comparison: Comparison = DEFAULT,
    momentum: float = 0.5,
    close_margin: float = 5.0,
) -> DataFrame:
    """Rank states and counties by ``score``, separately within each ``level``.

    A county's attainable net votes have two components. ``persuadable_votes`` is the absolute
    margin swing between the two elections, in votes. ``mobilizable_votes`` is the focus party's
    net gain, in counties it leads, had turnout grown at the statewide rate.

    The score is their sum times the state's ``closeness``, which is 1 for a tie and 0.5 at a margin
    of ``close_margin`` points. That margin is projected by adding ``momentum`` times the last swing.
    A state's votes and score are the sums over its counties. A county is excluded if its vote counts
    are inconsistent or it lacks a row for either party in either election.
    """
    focus, rival = (party.votes for party in comparison.parties)
    has_valid_counts = (least(focus, rival) >= 0) & (
        col(focus) + col(rival) <= col("total_votes")
    )
    counties = materialize(
        build_complete_panel(
            history.filter(has_valid_counts),
            comparison.years,
            [focus, rival, "total_votes"],
        )
    )
    vote_columns = [name for name in counties.columns if name not in COUNTY_KEY]
    vote_sums = [F.sum(name).alias(name) for name in vote_columns]

    metrics = _panel_metrics(comparison)
    projected_margin = metrics["margin"] + momentum * metrics["swing"]
    states = with_preset_list(
        counties.groupBy("state").agg(*vote_sums), presets
    ).select(
        "state",
        array_join("regions", ", ").alias("regions"),
        (1 / (1 + F.pow(projected_margin / close_margin, 2))).alias("closeness"),
        metrics["growth_pct"].alias("state_growth_pct"),
    )
    total_before, total_after = get_year_columns("total_votes", comparison.years)
    turnout_shortfall = greatest(
        total_before * (1 + col("state_growth_pct") / 100) - total_after, lit(0.0)
    )
    attainable_votes = {
        "persuadable_votes": F.abs(metrics["swing"]) / 100 * total_after,
        "mobilizable_votes": greatest(metrics["margin"], lit(0.0))
        / 100
        * turnout_shortfall,
    }
    county_rows = join_broadcast_or_salted(
        counties, states, ["state"], "county_name", "left"
    ).withColumns(
        {name: rint(votes).cast("bigint") for name, votes in attainable_votes.items()}
    )
    state_rows = county_rows.groupBy("state", "regions", "closeness").agg(
        *vote_sums, *(F.sum(name).alias(name) for name in attainable_votes)
    )
    combined = county_rows.withColumn("level", lit("county")).unionByName(
        state_rows.withColumn("level", lit("state")), allowMissingColumns=True
    )
    score = col("closeness") * (col("persuadable_votes") + col("mobilizable_votes"))
    scored = combined.select(
        "level",
        *COUNTY_KEY,
        "regions",
        *alias_columns(metrics),
        *attainable_votes,
        "closeness",
        score.alias("score"),
    )
    ranked = with_position(
        scored, ["level"], [desc("score"), *name_sort_keys(COUNTY_KEY)]
    )
    return ranked.select("level", col("position").alias("rank"), *scored.columns[1:])


def _panel_metrics(comparison: Comparison) -> dict[str, Column]:
    """Build margin, swing, share shift and turnout growth expressions for a panel row, on a percentage scale."""
    totals = get_year_columns("total_votes", comparison.years)
    focus_shares, rival_shares = (
        [
            percent(*pair)
            for pair in zip(get_year_columns(party.votes, comparison.years), totals)
        ]
        for party in comparison.parties
    )
    return {
        "margin": focus_shares[1] - rival_shares[1],
        "swing": (focus_shares[1] - rival_shares[1])
        - (focus_shares[0] - rival_shares[0]),
        comparison.shift: focus_shares[1] - focus_shares[0],
        "growth_pct": percent(totals[1] - totals[0], totals[0]),
    }
