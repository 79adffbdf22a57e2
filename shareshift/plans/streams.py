"""Streaming jobs that run until all available input has been processed.

Rerunning a job with the same ``output_dir`` processes only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shareshift.config import DEFAULT, Comparison
from shareshift.jobs.county_mart import StoredCountyMart
from shareshift.operators.revisions import RESULT_COLUMNS
from shareshift.scratch import resolve_output_folder
from shareshift.sources.tables import RETURNS_TABLE, REVISIONS_TABLE, stream_table
from shareshift.streaming import csv_staging, marts, revisions


def stream_csv_staging(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load and stage each incoming CSV file exactly once."""
    folder = resolve_output_folder(spark, "stream-staging", output_dir)
    csv_staging.start_csv_staging(spark, source, folder).awaitTermination()
    return csv_staging.read_staged_lines(spark, folder)


def stream_state_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Incrementally update the stored state mart as returns arrive."""
    folder = resolve_output_folder(spark, "stream-states", output_dir)
    marts.maintain_state_mart(
        stream_table(spark, data_dir, RETURNS_TABLE), folder, comparison
    ).awaitTermination()
    return marts.state_mart_table(spark, folder).read()


def stream_county_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Incrementally update the stored county mart as returns arrive."""
    folder = resolve_output_folder(spark, "stream-counties", output_dir)
    marts.maintain_county_mart(
        stream_table(spark, data_dir, RETURNS_TABLE), folder, comparison
    ).awaitTermination()
    return StoredCountyMart(spark, folder, comparison).read()


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each result from an out-of-order revision feed."""
    folder = resolve_output_folder(spark, "stream-results", output_dir)
    revisions.maintain_latest_results(
        stream_table(spark, data_dir, REVISIONS_TABLE), folder
    ).awaitTermination()
    latest_df = revisions.latest_results_table(spark, folder).read()
    return latest_df.select(*RESULT_COLUMNS, "revision_id", "issued_at")


def stream_revision_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the revision feed per state and day: volume, withdrawals and late arrivals."""
    folder = resolve_output_folder(spark, "stream-activity", output_dir)
    revisions.maintain_activity(
        stream_table(spark, data_dir, REVISIONS_TABLE), folder
    ).awaitTermination()
    return revisions.activity_table(spark, folder).read()
