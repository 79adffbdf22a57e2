"""County results with per-county reconciliation: unified totals if present, otherwise summed voting channels.

Unlike in the marts, each result is independent of other counties and years, so these rows are
the basis for every analysis that spans more than two elections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    isnull,
)

from shareshift.config import CYCLE_YEARS, DEFAULT, Comparison
from shareshift.functions.nulls import all_not_null
from shareshift.functions.numeric import sum_where
from shareshift.operators.partitioning import (
    repartition_by_input,
    preaggregate_hot_keys,
)
from shareshift.operators.reconcile import CHANNELS, TOTAL, with_row_flags

COUNTY_KEY = ("state", "county_name")
RESULT_KEY = ("year", *COUNTY_KEY)

# Finding winners buffers one row per candidate instead of one per county, in both the aggregation and the sort.
WINNER_TASK_FACTOR = 8


def county_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by county and ``extra_keys``.

    ``county_name`` comes first because Spark sorts fastest on a high-cardinality leading key.
    """
    return Window.partitionBy("county_name", "state", *extra_keys)


def filter_attributable_rows(staged: DataFrame) -> DataFrame:
    """Keep staged rows with a non-null year, state, county name and mode."""
    return staged.filter(all_not_null(*RESULT_KEY, "mode"))


def build_county_history(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute votes and unrounded shares per county and election in a single aggregation."""

    def select_by_basis(name: str, totals_sql: str, channels_sql: str) -> Column:
        return expr(f"if(bool_or(unified), {totals_sql}, {channels_sql}) AS {name}")

    party_votes = [
        select_by_basis(
            party.votes,
            f"sum(candidatevotes) FILTER (WHERE is_{party.prefix} AND unified)",
            f"sum(candidatevotes) FILTER (WHERE is_{party.prefix})",
        )
        for party in comparison.parties
    ]
    total_votes = select_by_basis(
        "total_votes", "max(totalvotes) FILTER (WHERE unified)", "sum(candidatevotes)"
    )
    return (
        with_row_flags(filter_attributable_rows(staged), comparison)
        .groupBy(*RESULT_KEY)
        .agg(
            select_by_basis("basis", f"'{TOTAL}'", f"'{CHANNELS}'"),
            *party_votes,
            total_votes,
        )
        .filter("total_votes > 0")
        .selectExpr(
            "*",
            *(
                f"try_divide({p.votes} * 100D, total_votes) AS {p.share}"
                for p in comparison.parties
            ),
        )
    )


def aggregate_county_votes(
    staged: DataFrame, group_col: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Sum the reconciled ``votes`` per county, year and ``group_col`` (party or candidate).

    ``won`` flags the row with the most votes; a tie has no winner.

    A county has few rows per candidate, so map-side aggregation would buffer nearly all of them for
    little gain. Only hot counties are pre-aggregated, and one shuffle by county serves both sums and winners.
    """
    vote_rows = with_row_flags(filter_attributable_rows(staged), comparison).select(
        *RESULT_KEY, group_col, "unified", "candidatevotes"
    )
    unified_votes = sum_where(col("unified"), "candidatevotes")
    # Rows with totals sort first, so one window pass determines both the county's basis and its winner.
    running_window = county_window("year").orderBy(desc("by_total"), desc("votes"))
    return (
        repartition_by_input(
            preaggregate_hot_keys(vote_rows, RESULT_KEY, "candidatevotes"),
            RESULT_KEY,
            WINNER_TASK_FACTOR,
        )
        .groupBy(*RESULT_KEY, group_col)
        .agg(
            unified_votes.isNotNull().alias("by_total"),
            coalesce(unified_votes, F.sum("candidatevotes")).alias("votes"),
        )
        .withColumns(
            {
                "has_total": first("by_total").over(running_window),
                "won": count("*").over(running_window) == 1,
            }
        )
        .filter("by_total = has_total")
        .select(*RESULT_KEY, group_col, "votes", "won")
    )


def aggregate_state_votes(
    staged: DataFrame, group_col: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute the state-level sums of :func:`aggregate_county_votes` without shuffling every county's totals.

    A total row always counts, so it is aggregated directly at state level and emits only a marker row
    (null votes) for its county. Channel rows are grouped by county and dropped if the county has a marker.
    """

    def build_struct_sql(county_sql: str, group_sql: str, votes_sql: str) -> str:
        return f"named_struct('county_name', {county_sql}, '{group_col}', {group_sql}, 'votes', {votes_sql})"

    total_rows_sql = f"array({build_struct_sql('NULL', group_col, 'candidatevotes')}, {build_struct_sql('county_name', 'NULL', 'NULL')})"
    channel_rows_sql = (
        f"array({build_struct_sql('county_name', group_col, 'candidatevotes')})"
    )
    return (
        with_row_flags(filter_attributable_rows(staged), comparison)
        .selectExpr(
            "year",
            "state",
            f"inline(if(unified, {total_rows_sql}, {channel_rows_sql}))",
        )
        .groupBy(*RESULT_KEY, group_col)
        .agg(F.sum("votes").alias("votes"), bool_or(isnull("votes")).alias("marked"))
        .withColumn("has_total", bool_or("marked").over(county_window("year")))
        .filter("NOT has_total")
        .groupBy("year", "state", group_col)
        .agg(F.sum("votes").alias("votes"))
    )


def build_county_panel(
    history: DataFrame, years: Sequence[int], columns: Sequence[str]
) -> DataFrame:
    """Pivot to one row per county with a ``<column>_<year>`` column for each year, null if there is no result."""
    pivot_exprs = [
        f"max({column}) FILTER (WHERE year = {year}) AS {column}_{year}"
        for column in columns
        for year in years
    ]
    return (
        history.filter(col("year").isin(*years))
        .groupBy(*COUNTY_KEY)
        .agg(*map(expr, pivot_exprs))
    )


def build_complete_panel(
    history: DataFrame, years: Sequence[int], columns: Sequence[str]
) -> DataFrame:
    """Return the rows of :func:`build_county_panel` that contain no nulls."""
    panel = build_county_panel(history, years, columns)
    return panel.filter(all_not_null(*panel.columns))


def get_year_columns(column: str, years: Sequence[int]) -> list[Column]:
    """Return the :func:`build_county_panel` columns for ``column``, in the order of ``years``."""
    return [col(f"{column}_{year}") for year in years]


def build_share_vectors(
    history: DataFrame, years: Sequence[int], comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build a ``shares`` array for each county whose focus share is between 0 and 100 in all ``years``."""
    share_col = comparison.focus.share
    panel = build_complete_panel(
        history.filter(col(share_col).between(0, 100)), years, [share_col]
    )
    return panel.select(
        *COUNTY_KEY, array(*get_year_columns(share_col, years)).alias("shares")
    )


def lag_one_election(value: Column | str, *partition_cols: str) -> Column:
    """Return a window expression for ``value`` exactly one cycle earlier, null if that election is missing."""
    year_window = Window.partitionBy(*partition_cols).orderBy(
        col("year").cast("bigint")
    )
    return F.max(value).over(year_window.rangeBetween(-CYCLE_YEARS, -CYCLE_YEARS))
