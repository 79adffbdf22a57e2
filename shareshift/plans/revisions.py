"""Batch jobs that apply revisions to the election returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shareshift.config import DEFAULT, Comparison
from shareshift.jobs.county_mart import StoredCountyMart
from shareshift.jobs.revised_returns import RevisedReturns
from shareshift.operators.joins import join_null_safe
from shareshift.operators.reconcile import COUNTY_GRAIN
from shareshift.operators.revisions import (
    SAME,
    compute_state_impact,
    build_version_history,
)
from shareshift.plans.inputs import JobInputs
from shareshift.scratch import resolve_output_folder
from shareshift.sources.stored import StoredTable


def merge_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrected, late-arriving and withdrawn results into a stored copy of the raw table."""
    inputs = JobInputs(spark, data_dir)
    table = RevisedReturns(spark, resolve_output_folder(spark, "merge", output_dir))
    table.copy_if_missing(inputs.returns)
    table.merge(inputs.revisions)
    return table.read()


def refresh_county_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Refresh a stored county mart from revisions; ``status`` gives each row's change type in this run."""
    inputs = JobInputs(spark, data_dir)
    mart = StoredCountyMart(
        spark, resolve_output_folder(spark, "refresh", output_dir), comparison
    )
    if not mart.exists():
        mart.build(inputs.returns)
    changes = mart.refresh(inputs.returns, inputs.revisions).select(
        *COUNTY_GRAIN.place, "status"
    )
    return join_null_safe(mart.read(), changes, COUNTY_GRAIN.place, "left").fillna(
        {"status": SAME}
    )


def revision_impact(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compare each state's shift and turnout before and after revisions, including added and removed states."""
    inputs = JobInputs(spark, data_dir)
    return compute_state_impact(inputs.returns, inputs.revisions, comparison)


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each revised result with its validity period (SCD Type 2)."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, 'history', output_dir)}/revision_history"
    )
    return table.replace(build_version_history(JobInputs(spark, data_dir).revisions))
