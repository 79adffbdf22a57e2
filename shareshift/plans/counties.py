"""County drill-down jobs. They cover all states by default; pass ``state`` to read only that state's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shareshift.config import DEFAULT, Comparison
from shareshift.operators import county_reports, spread
from shareshift.operators.dashboard import CountyDeepDive
from shareshift.operators.views import publish_view
from shareshift.plans.inputs import JobInputs
from shareshift.scratch import resolve_output_folder
from shareshift.sources.stored import publish_tables


def county_deep_dive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Write the requested states' text, chart and table panels and return each drill-down's summary metrics.

    The written panels are also registered as temporary views named ``deep_dive_<panel>``.
    """
    deep_dive = _build_deep_dive(spark, data_dir, comparison)
    output_path = f"{resolve_output_folder(spark, 'deep-dive', output_dir)}/deep_dive"
    for name, panel in publish_tables(output_path, deep_dive.panels()).items():
        publish_view(panel, f"deep_dive_{name}")
    return deep_dive.figures()


def county_bar_series(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build each requested state's bar series: all counties or only the top and bottom, per ``show_all``."""
    return _build_deep_dive(spark, data_dir, comparison).bar_series()


def county_report(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT,
    state: str | None = None,
) -> DataFrame:
    """Build each state's full county table, ranked by shift."""
    ranked = county_reports.with_shift_position(
        JobInputs(spark, data_dir, comparison, state).counties, comparison
    )
    return county_reports.build_county_table(ranked, comparison)


def county_summary(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT,
    state: str | None = None,
) -> DataFrame:
    """Compute each state's county count, number of counties with gains and mean county shift."""
    return county_reports.summarize_counties(
        JobInputs(spark, data_dir, comparison, state).counties, comparison
    )


def county_movers(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT,
    state: str | None = None,
) -> DataFrame:
    """Return each state's top three and bottom three counties by shift."""
    return county_reports.get_top_movers(
        JobInputs(spark, data_dir, comparison, state).counties, comparison
    )


def county_extremes(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT,
    state: str | None = None,
) -> DataFrame:
    """Build a bar series of each state's top ten and bottom ten counties by shift, without duplicates."""
    return county_reports.build_extremes_bar_series(
        JobInputs(spark, data_dir, comparison, state).counties, comparison
    )


def county_share_comparison(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT,
    state: str | None = None,
) -> DataFrame:
    """Build each state's county scatter of base vs. target vote share, with bounds for the no-change line."""
    return county_reports.build_share_comparison(
        JobInputs(spark, data_dir, comparison, state).county_points, comparison
    )


def county_scatter_sample(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT,
    state: str | None = None,
) -> DataFrame:
    """Return a deterministic uniform sample of each state's counties, small enough to plot."""
    return county_reports.sample_counties(
        JobInputs(spark, data_dir, comparison, state).county_points, comparison
    )


def state_narratives(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT,
    state: str | None = None,
) -> DataFrame:
    """Generate a text summary of each state's county shifts."""
    county_points = JobInputs(spark, data_dir, comparison, state).county_points
    return county_reports.build_narratives(county_points, comparison).drop("caption")


def national_county_ranking(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Rank all counties nationally by shift."""
    return county_reports.rank_counties_nationally(
        JobInputs(spark, data_dir, comparison).counties, comparison
    )


def approx_shift_quantiles(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute approximate quantiles of county shifts per state and nationally, using sketches."""
    return spread.compute_shift_quantiles(
        JobInputs(spark, data_dir, comparison).counties, comparison
    )


def shift_outliers(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT,
    state: str | None = None,
) -> DataFrame:
    """Find counties whose shift is an outlier within their state; these may be real or reporting errors."""
    return spread.find_shift_outliers(
        JobInputs(spark, data_dir, comparison, state).county_points, comparison
    )


def _build_deep_dive(
    spark: SparkSession, data_dir: str, comparison: Comparison
) -> CountyDeepDive:
    inputs = JobInputs(spark, data_dir, comparison)
    return CountyDeepDive(inputs.counties, inputs.selections, comparison)
