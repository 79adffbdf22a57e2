"""Profile each state's reporting modes and their effect on vote totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    grouping,
    when,
    xxhash64,
    zeroifnull,
)

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.numeric import percent, sum_where
from shareshift.operators.history import RESULT_KEY, filter_attributable_rows
from shareshift.operators.joins import join_lookup

ELECTION_KEY = ("year", "state")


def profile_reporting_modes(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Classify each election and state as reporting totals, channels or both, with county counts per style."""
    is_unified = col("mode") == comparison.total_mode
    has_total = col("total")
    has_channel = col("channel")
    is_county = col("is_county")
    # Grouping sets yield one row per county and one per mode in a single pass, avoiding distinct counts.
    grouped = (
        staged.withColumn("unified", is_unified)
        .groupingSets(
            [[*ELECTION_KEY, "county_name"], [*ELECTION_KEY, "mode"]],
            *ELECTION_KEY,
            "county_name",
            "mode",
        )
        .agg(
            (grouping("mode") == 1).alias("is_county"),
            (count_if(col("unified")) > 0).alias("total"),
            (count_if(~col("unified")) > 0).alias("channel"),
            count_if(col("unified").isNull()).alias("n_null_mode"),
        )
    )
    any_total = bool_or(has_total)
    any_channel = bool_or(has_channel)
    style = (
        when(any_total & any_channel, "both")
        .when(any_total, "total")
        .when(any_channel, "channels")
    )
    return grouped.groupBy(*ELECTION_KEY).agg(
        style.otherwise("none").alias("style"),
        count_if(~is_county & has_channel).alias("n_channels"),
        count_if(is_county & has_total & ~has_channel).alias("n_total_only"),
        count_if(is_county & has_channel & ~has_total).alias("n_channels_only"),
        count_if(is_county & has_total & has_channel).alias("n_both"),
        sum_where(is_county, "n_null_mode").alias("n_null_mode"),
    )


def compute_naive_total_errors(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute the votes missed by keeping only total rows, and those double-counted by summing every row."""
    is_unified = col("mode") == comparison.total_mode
    county_votes = (
        filter_attributable_rows(staged)
        .groupBy(*RESULT_KEY)
        .agg(
            sum_where(is_unified, "candidatevotes").alias("unified"),
            F.sum("candidatevotes").alias("summed"),
        )
    )
    state_votes = county_votes.groupBy(*ELECTION_KEY).agg(
        F.sum(coalesce("unified", "summed")).alias("counted_votes"),
        F.sum(zeroifnull("unified")).alias("total_only_votes"),
        F.sum("summed").alias("all_rows_votes"),
    )
    return state_votes.withColumns(
        {
            "missed_votes": col("counted_votes") - col("total_only_votes"),
            "doubled_votes": col("all_rows_votes") - col("counted_votes"),
        }
    )


def find_total_channel_gaps(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Find parties whose channel votes don't sum to their unified total, in counties that report both.

    Few counties report both, so a first pass over key hashes finds them and avoids shuffling the other rows.
    """
    is_unified = col("mode") == comparison.total_mode
    hashed = staged.filter(col("mode").isNotNull()).withColumn(
        "county_hash", xxhash64(*RESULT_KEY)
    )
    mixed_counties = (
        hashed.groupBy("county_hash")
        .agg((F.min(is_unified) < F.max(is_unified)).alias("mixed"))
        .filter("mixed")
    )
    return (
        join_lookup(
            hashed,
            mixed_counties.drop("mixed"),
            ["county_hash"],
            hashed.columns,
            "left_semi",
        )
        .groupBy(*RESULT_KEY, "party", "mode")
        .agg(F.sum("candidatevotes").alias("votes"))
        .groupBy(*RESULT_KEY, "party")
        .agg(
            sum_where(is_unified, "votes").alias("unified_votes"),
            sum_where(~is_unified, "votes").alias("channel_votes"),
            count_if(~is_unified).alias("n_channels"),
        )
        .withColumn("gap", col("channel_votes") - col("unified_votes"))
        .filter(col("gap") != 0)
    )


def compute_channel_shares(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute each voting channel's percentage of the vote and both parties' shares, per election and state."""
    votes = F.sum("candidatevotes")
    party_shares = [
        percent(
            zeroifnull(sum_where(col("party") == party.label, "candidatevotes")), votes
        ).alias(party.share)
        for party in comparison.parties
    ]
    channel_pct = percent(
        col("votes"), F.sum("votes").over(Window.partitionBy(*ELECTION_KEY))
    )
    return (
        staged.filter(col("mode") != comparison.total_mode)
        .groupBy(*ELECTION_KEY, "mode")
        .agg(votes.alias("votes"), *party_shares)
        .filter(col("votes") > 0)
        .select(
            *ELECTION_KEY,
            "mode",
            "votes",
            channel_pct.alias("channel_pct"),
            *(party.share for party in comparison.parties),
        )
    )
