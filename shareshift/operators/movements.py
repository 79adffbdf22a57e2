"""Vote shift analyses: flips, counter-trends, gain streaks, and rollups above the county level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    lag,
    last,
    lit,
    max_by,
    pmod,
    rank,
    struct,
    transform,
    when,
    zeroifnull,
)

from shareshift.config import CYCLE_YEARS, DEFAULT, Comparison
from shareshift.functions.numeric import rounded_difference, exact_mean, percent
from shareshift.operators.history import (
    COUNTY_KEY,
    aggregate_county_votes,
    county_window,
    lag_one_election,
    aggregate_state_votes,
)
from shareshift.operators.joins import join_salted
from shareshift.operators.partitioning import input_split_scope
from shareshift.operators.reconcile import COUNTY_GRAIN, STATE_GRAIN
from shareshift.operators.selection import with_preset_list
from shareshift.scratch import materialize


def find_flips(marts: DataFrame, comparison: Comparison = DEFAULT) -> DataFrame:
    """Return the rows of the unioned marts where the lead changed from one party to the other."""
    focus, rival = comparison.parties
    margins = {
        f"margin_{year}": rounded_difference(focus.share_in(year), rival.share_in(year))
        for year in comparison.years
    }
    base_margin, target_margin = (col(name) for name in margins)
    flipped_to = when(target_margin > 0, focus.label).otherwise(rival.label)
    return (
        marts.withColumns(margins)
        .filter(base_margin * target_margin < 0)
        .select("grain", *COUNTY_GRAIN.place, *margins, flipped_to.alias("flipped_to"))
    )


def find_counter_trend_counties(
    states: DataFrame, counties: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return counties whose shift has the opposite sign to the mean state shift."""
    shift = col(comparison.shift)
    national_shift = states.agg(exact_mean(shift)).scalar()
    counter_trend = counties.withColumn("national_shift", national_shift).filter(
        shift * col("national_shift") < 0
    )
    # Join on a struct so that null postal codes match each other.
    join_key = struct(*STATE_GRAIN.place).alias("place")
    state_shifts = states.select(join_key, shift.alias("state_shift"))
    return join_salted(
        counter_trend.select("*", join_key),
        state_shifts,
        ["place"],
        "county_name",
        "left",
    ).select(*COUNTY_GRAIN.place, *comparison.shifts, "state_shift", "national_shift")


def find_longest_gain_streaks(
    history: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return each county's longest streak of gains in consecutive elections, taking the latest on a tie."""
    share = col(comparison.focus.share)
    year = col("year").cast("bigint")
    # Order by cycle offset first so off-cycle elections form separate sequences and don't break the regular one.
    cycle_window = county_window().orderBy(pmod(year, lit(CYCLE_YEARS)), year)
    is_consecutive = lag(year).over(cycle_window) == year - CYCLE_YEARS
    gained = when(is_consecutive, share > lag(share).over(cycle_window))
    streak_start = last(
        when(~col("gained").eqNullSafe(True), year), ignorenulls=True
    ).over(cycle_window)
    longest_streak = F.max("streak")
    return (
        history.filter(share.isNotNull())
        .withColumn("gained", gained)
        .withColumn("streak", ((year - streak_start) / CYCLE_YEARS).cast("int"))
        .filter(col("gained").isNotNull())
        .groupBy(*COUNTY_KEY)
        .agg(
            count("*").cast("int").alias("n_steps"),
            count_if("gained").cast("int").alias("n_gains"),
            longest_streak.alias("longest_streak"),
            when(longest_streak > 0, max_by("year", struct("streak", "year"))).alias(
                "streak_end"
            ),
        )
    )


def rollup(
    history: DataFrame, presets: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Roll up vote-weighted results by state, region and nation, with changes since the previous election.

    Counties are aggregated to states first, so overlapping regions fan out only state-level rows.
    """
    vote_cols = [*(party.votes for party in comparison.parties), "total_votes"]
    vote_sums = [F.sum(zeroifnull(name)).alias(name) for name in vote_cols]
    states = history.groupBy("year", "state").agg(
        count("*").alias("n_counties"), *vote_sums
    )
    locations = concat(
        array(
            _location_struct("state", col("state")),
            _location_struct("nation", lit(None)),
        ),
        transform("regions", lambda region: _location_struct("region", region)),
    )
    share = col(comparison.focus.share)
    return (
        with_preset_list(states, presets)
        .select("*", inline(locations))
        .groupBy("level", "place", "year")
        .agg(F.sum("n_counties").alias("n_counties"), *vote_sums)
        .withColumns(
            {
                p.share: percent(col(p.votes), col("total_votes"))
                for p in comparison.parties
            }
        )
        .withColumns(
            {
                comparison.shift: share - lag_one_election(share, "level", "place"),
                "turnout_change": col("total_votes")
                - lag_one_election("total_votes", "level", "place"),
            }
        )
    )


def compute_party_shifts(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute each party's share and shift per state and election. A new party's previous share is zero."""
    total_votes = F.sum("votes").over(Window.partitionBy("state", "year"))
    has_previous_shares = lag_one_election("share", "state").isNotNull()
    previous_share = when(
        has_previous_shares,
        coalesce(lag_one_election("share", "state", "party"), lit(0.0)),
    )
    return (
        aggregate_state_votes(staged, "party", comparison)
        .repartition("state")
        .withColumn("share", when(total_votes > 0, percent(col("votes"), total_votes)))
        .withColumn("shift", col("share") - previous_share)
    )


def compute_candidate_standings(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute each candidate's votes, rank, gap to the leader and counties won outright, per state and election.

    The aggregation is materialized eagerly.
    """
    county_votes = aggregate_county_votes(staged, "candidate", comparison)
    aggregates = [F.sum("votes").alias("votes"), count_if("won").alias("counties_won")]
    with input_split_scope(staged):
        candidates = materialize(
            county_votes.groupBy("year", "state", "candidate").agg(*aggregates)
        )
    election_window = Window.partitionBy("year", "state")
    return candidates.select(
        "year",
        "state",
        "candidate",
        "votes",
        rank()
        .over(election_window.orderBy(desc("votes")))
        .cast("bigint")
        .alias("rank"),
        (F.max("votes").over(election_window) - col("votes")).alias("behind"),
        "counties_won",
    )


def _location_struct(level: str, location: Column) -> Column:
    return struct(lit(level).alias("level"), location.cast("string").alias("place"))
