"""Maintain the latest version of each result and daily activity counts from the revision stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shareshift.operators.revisions import (
    REVISION_KEY,
    aggregate_daily_activity,
    get_latest_revisions,
)
from shareshift.sources.stored import StoredTable
from shareshift.streaming.common import deduplicate_stream, start_foreach_batch


def latest_results_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/latest_results", REVISION_KEY, keep_history=False
    )


def activity_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output_dir}/revision_activity",
        ["state", "issued_day"],
        keep_history=False,
    )


def maintain_latest_results(
    revisions: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each result's latest revision, or delete the result if that revision is a withdrawal.

    Withdrawals stay in the aggregation state as tombstones, so they still supersede older
    revisions that arrive late.
    """
    table = latest_results_table(revisions.sparkSession, output_dir)

    def upsert(latest_df: DataFrame) -> None:
        table.merge(latest_df, deleted=col("withdrawn"))

    return start_foreach_batch(
        get_latest_revisions(revisions), "update", upsert, table.path, interval
    )


def maintain_activity(
    revisions: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the daily counts affected by each micro-batch. Duplicate revisions count once, however late they arrive."""
    table = activity_table(revisions.sparkSession, output_dir)
    projected_df = revisions.select(
        "revision_id", "state", "issued_at", "received_at", "withdrawn"
    )
    daily_counts_df = aggregate_daily_activity(
        deduplicate_stream(projected_df, ["revision_id"])
    )
    return start_foreach_batch(
        daily_counts_df, "update", table.merge, table.path, interval
    )
