"""Ingestion jobs for delivered CSV files.

``source`` is a data folder with a ``return_files`` table, a folder of CSV files or a single CSV file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shareshift.config import DEFAULT, Comparison
from shareshift.jobs import build
from shareshift.operators.quality import diff_release
from shareshift.operators.trends import union_marts
from shareshift.plans.inputs import JobInputs
from shareshift.scratch import resolve_output_folder
from shareshift.sources.deliveries import read_deliveries
from shareshift.sources.returns_csv import infer_column_types, load_returns


def load_returns_csv(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files into the typed raw table, matching columns by header and skipping invalid lines and files."""
    folder = resolve_output_folder(spark, "load", output_dir)
    return build.write_raw_returns(read_deliveries(spark, source), folder).drop(
        "file_name"
    )


def csv_rejects(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the files and lines that cannot be loaded, each with its rejection reason."""
    folder = resolve_output_folder(spark, "rejects", output_dir)
    return build.quarantine_rejects(read_deliveries(spark, source), folder).drop(
        "file_name"
    )


def infer_csv_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer each file's column types from all of its lines, to detect schema drift early."""
    return infer_column_types(read_deliveries(spark, source))


def build_marts_from_csv(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Build and write both marts from CSV files. A rerun overwrites the previous output."""
    returns = load_returns(read_deliveries(spark, source))
    return union_marts(
        *build.build_marts(
            returns, resolve_output_folder(spark, "build", output_dir), comparison
        )
    )


def release_diff(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Return the results that a release would add, remove or change in the raw table."""
    release_returns = load_returns(read_deliveries(spark, release or data_dir))
    return diff_release(JobInputs(spark, data_dir).returns, release_returns)


def apply_release(
    spark: SparkSession,
    data_dir: str,
    release: str | None = None,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Merge a release into a stored copy of the raw table, and rebuild staging and both marts."""
    folder = resolve_output_folder(spark, "release", output_dir)
    release_returns = load_returns(read_deliveries(spark, release or data_dir))
    updated_returns = build.apply_release(
        JobInputs(spark, data_dir).returns, release_returns, folder
    )
    build.build_marts(updated_returns, folder, comparison)
    return updated_returns
