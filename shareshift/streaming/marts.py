"""Incrementally maintain the state and county marts from a stream of returns.

Running totals are held in Spark's aggregation state. They cover every share both with and without
channel rows, so when a late total row changes whether a state's channels are counted, no raw rows
need to be reprocessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shareshift.config import DEFAULT, Comparison
from shareshift.jobs.county_mart import STATE_GROUP, StoredCountyMart, with_state_group
from shareshift.operators import views
from shareshift.operators.reconcile import (
    COUNTY_GRAIN,
    STATE_GRAIN,
    Grain,
    filter_comparison_years,
    tally_votes,
)
from shareshift.operators.staging import stage
from shareshift.operators.trends import compare_states
from shareshift.sources.stored import StoredTable
from shareshift.streaming.common import start_foreach_batch


def state_mart_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/{views.STATE_MART_VIEW}", keep_history=False
    )


def maintain_state_mart(
    returns: DataFrame,
    output_dir: str,
    comparison: Comparison = DEFAULT,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite the state mart after every micro-batch; it has only a few rows per state."""
    mart = state_mart_table(returns.sparkSession, output_dir)

    def overwrite_mart(totals_df: DataFrame) -> None:
        mart.replace(compare_states(totals_df, comparison))

    return start_foreach_batch(
        _aggregate_running_totals(returns, STATE_GRAIN, comparison),
        "complete",
        overwrite_mart,
        mart.path,
        interval,
    )


def maintain_county_mart(
    returns: DataFrame,
    output_dir: str,
    comparison: Comparison = DEFAULT,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert, update and delete the :class:`StoredCountyMart` rows affected by each micro-batch."""
    spark = returns.sparkSession
    mart = StoredCountyMart(spark, output_dir, comparison, keep_history=False)
    totals_table = StoredTable(
        spark,
        f"{output_dir}/county_tallies",
        ["year", *COUNTY_GRAIN.place],
        [STATE_GROUP],
        keep_history=False,
    )

    def merge_batch(updates_df: DataFrame) -> None:
        merged_df = totals_table.merge(
            with_state_group(updates_df).hint("rebalance", STATE_GROUP)
        )
        mart.absorb(merged_df, totals_table.read())

    return start_foreach_batch(
        _aggregate_running_totals(returns, COUNTY_GRAIN, comparison),
        "update",
        merge_batch,
        totals_table.path,
        interval,
    )


def _aggregate_running_totals(
    returns: DataFrame, grain: Grain, comparison: Comparison
) -> DataFrame:
    return tally_votes(
        filter_comparison_years(stage(returns), comparison), grain, comparison
    )
