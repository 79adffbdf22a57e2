"""Reconcile states that report one unified total with states that report by voting channel.

Keeping only total rows would drop states that report by channel, and summing every row would
double-count states that report both ways. Vote shares are therefore computed on both bases, and a
state falls back to its channels when exactly one of the two elections has any total row. When both
bases apply, the larger share is used.

Row-level votes are aggregated only by :func:`tally_votes`, whose sums and maxima support partial
aggregation before the shuffle and can be kept as streaming state. Later steps work on one row per
place and year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from shareshift.config import CYCLE_YEARS, DEFAULT, Comparison
from shareshift.functions.numeric import round2
from shareshift.operators.joins import join_salted
from shareshift.operators.partitioning import repartition_by_input

TOTAL, CHANNELS = BASES = ("total", "channels")


@dataclass(frozen=True)
class Grain:
    """The aggregation level of a mart.

    ``place`` is the key of a mart row. ``area`` is the grouping key for summing channel votes
    across postal codes; its first column holds the area's name.
    ``stated_total`` is the aggregate function applied to the ``totalvotes`` of one party's total rows:
    each row repeats its county's total, so the state grain uses ``sum`` and the county grain ``max``.
    """

    place: tuple[str, ...]
    area: tuple[str, ...]
    stated_total: str


STATE_GRAIN = Grain(("state", "state_po"), ("state",), "sum")
COUNTY_GRAIN = Grain(
    ("state", "state_po", "county_name"), ("county_name", "state"), "max"
)


def with_row_flags(staged: DataFrame, comparison: Comparison) -> DataFrame:
    """Add a ``unified`` flag (null when ``mode`` is null) and an ``is_<prefix>`` flag per party."""
    party_flags = {
        f"is_{party.prefix}": col("party") == party.label
        for party in comparison.parties
    }
    return staged.withColumns(
        {"unified": col("mode") == comparison.total_mode, **party_flags}
    )


def tally_votes(
    staged: DataFrame, grain: Grain, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Aggregate, per year and place, the vote counts needed for each party's share on both bases.

    ``dem_total`` and ``dem_channels`` hold a party's votes on each basis, or null if no rows match.
    """
    agg_exprs = [
        "count_if(unified) > 0 AS has_total",
        "sum(candidatevotes) FILTER (WHERE NOT unified) AS all_channels",
    ]
    for prefix in comparison.prefixes:
        agg_exprs += [
            f"sum(candidatevotes) FILTER (WHERE is_{prefix} AND unified) AS {prefix}_total",
            f"sum(candidatevotes) FILTER (WHERE is_{prefix} AND NOT unified) AS {prefix}_channels",
            f"{grain.stated_total}(totalvotes) FILTER (WHERE is_{prefix} AND unified) AS {prefix}_total_cast",
        ]
    return (
        with_row_flags(staged, comparison)
        .groupBy("year", *grain.place)
        .agg(*map(expr, agg_exprs))
    )


def with_channel_totals(
    tallies: DataFrame, grain: Grain, comparison: Comparison
) -> DataFrame:
    """Add the denominators for channel-based shares: the channel votes of all parties in the area.

    ``dem_channels_cast`` is null when no share can be computed on that basis. The result is partitioned by
    area, which the downstream grouping by place reuses. At county grain, the task count scales with input size.
    """
    area_votes = expr(
        f"sum(all_channels) OVER (PARTITION BY {', '.join(grain.area)}, year)"
    )
    is_valid_area = f"area_votes > 0 AND {grain.area[0]} IS NOT NULL"
    denominators = [
        f"if({is_valid_area} AND {prefix}_channels IS NOT NULL, area_votes, NULL) AS {prefix}_channels_cast"
        for prefix in comparison.prefixes
    ]
    partitioned = (
        repartition_by_input(tallies, grain.area)
        if grain == COUNTY_GRAIN
        else tallies.repartition(*grain.area)
    )
    return partitioned.withColumn("area_votes", area_votes).selectExpr(
        "*", *denominators
    )


def assign_election_pairs(
    rows: DataFrame, comparison: Comparison, all_cycles: bool = False
) -> DataFrame:
    """Label rows with the ``base_year`` of each election pair they belong to."""
    if all_cycles:
        base_years = expr(f"explode(array(year, try_subtract(year, {CYCLE_YEARS})))")
        return rows.filter("year IS NOT NULL").withColumn("base_year", base_years)
    return filter_comparison_years(rows, comparison).withColumn(
        "base_year", lit(comparison.base_year)
    )


def filter_comparison_years(rows: DataFrame, comparison: Comparison) -> DataFrame:
    return rows.filter(col("year").isin(*comparison.years))


def select_total_rows(staged: DataFrame, comparison: Comparison = DEFAULT) -> DataFrame:
    """Select the ``state`` and ``year`` of every unified total row, regardless of party or county."""
    return staged.filter(col("mode") == comparison.total_mode).select("state", "year")


def find_fallback_states(
    totals: DataFrame, comparison: Comparison = DEFAULT, all_cycles: bool = False
) -> DataFrame:
    """Find the states that fall back to channel votes per election pair, with the one year that has totals.

    ``totals`` holds the ``state`` and ``year`` of each unified total and may contain duplicates.
    A state with totals in neither year is not returned, and so is absent from the marts.
    """
    return (
        assign_election_pairs(totals, comparison, all_cycles)
        .groupBy("base_year", "state")
        .agg(expr("if(min(year) = max(year), min(year), NULL) AS total_year"))
        .filter("state IS NOT NULL AND total_year IS NOT NULL")
    )


def mark_fallback_states(paired_tallies: DataFrame) -> DataFrame:
    """Add the ``fallback`` flag to state tallies, derived from their own ``has_total`` column."""
    first_year, last_year = (
        f"{agg_func}(if(has_total, year, NULL)) OVER (PARTITION BY state, base_year)"
        for agg_func in ("min", "max")
    )
    return paired_tallies.selectExpr("*", f"{first_year} = {last_year} AS fallback")


def mark_fallback_counties(
    counties: DataFrame, fallback_states: DataFrame
) -> DataFrame:
    """Add the ``fallback`` flag to county rows by joining the result of :func:`find_fallback_states`."""
    fallback_flags = fallback_states.selectExpr(
        "base_year", "state", "true AS fallback"
    )
    return join_salted(
        counties, fallback_flags, ["base_year", "state"], "county_name", "left"
    )


def compute_state_vote_shares(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute vote shares, with one row per year, state, party and applicable basis."""
    tallies = with_channel_totals(
        tally_votes(staged, STATE_GRAIN, comparison), STATE_GRAIN, comparison
    )
    return _unpivot_vote_shares(
        mark_fallback_states(assign_election_pairs(tallies, comparison)),
        STATE_GRAIN,
        comparison,
    )


def compute_county_vote_shares(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute vote shares, with one row per year, county, party and applicable basis."""
    tallies = with_channel_totals(
        tally_votes(staged, COUNTY_GRAIN, comparison), COUNTY_GRAIN, comparison
    )
    fallback_states = find_fallback_states(
        select_total_rows(staged, comparison), comparison
    )
    return _unpivot_vote_shares(
        mark_fallback_counties(
            assign_election_pairs(tallies, comparison), fallback_states
        ),
        COUNTY_GRAIN,
        comparison,
    )


def _unpivot_vote_shares(
    flagged_tallies: DataFrame, grain: Grain, comparison: Comparison
) -> DataFrame:
    vote_structs = [
        struct(
            lit(party.label).alias("party"),
            lit(basis).alias("basis"),
            col(f"{party.prefix}_{basis}").alias("total_candidate_votes"),
            col(f"{party.prefix}_{basis}_cast").alias("total_votes"),
        )
        for party in comparison.parties
        for basis in BASES
    ]
    return (
        flagged_tallies.select(
            "year", *grain.place, "fallback", inline(array(*vote_structs))
        )
        .filter(f"total_votes IS NOT NULL AND (basis = '{TOTAL}' OR fallback)")
        .drop("fallback")
        .withColumn(
            "vote_share_pct",
            round2("try_divide(total_candidate_votes * 100D, total_votes)"),
        )
    )
