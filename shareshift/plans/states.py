"""State overview reports, per region and per user selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shareshift.config import DEFAULT, Comparison
from shareshift.operators import state_reports, trends
from shareshift.operators.dashboard import (
    CHOICE_KEY,
    StateOverview,
    join_metrics_to_selections,
    join_panel_to_selections,
)
from shareshift.operators.selection import (
    list_regions,
    filter_reportable,
    resolve_selected_states,
)
from shareshift.operators.views import publish_view
from shareshift.plans.inputs import JobInputs
from shareshift.scratch import materialize, resolve_output_folder
from shareshift.sources.stored import publish_tables

REGION_KEY = ["region"]


def state_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Return each selection's KPIs, chart bounds and trend line, and write its chart and table data.

    The data is written as a single panel table, once per distinct choice. Views named ``overview_<chart>``
    expose each chart and the table by ``selection_id``.
    """
    overview = _build_overview(spark, data_dir, comparison)
    folder = resolve_output_folder(spark, "overview", output_dir)
    tables = {"choices": overview.choices(), "panel": overview.panel()}
    choices, panel = publish_tables(f"{folder}/overview", tables).values()
    panel_by_selection = join_panel_to_selections(choices, panel)
    for name, columns in state_reports.get_panel_columns(comparison).items():
        publish_view(
            panel_by_selection.select("selection_id", *columns), f"overview_{name}"
        )
    return join_metrics_to_selections(
        choices, state_reports.compute_overview_metrics(panel, CHOICE_KEY, comparison)
    )


def selection_kpi_cards(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return the display text of the four KPI cards for each selection."""
    overview = _build_overview(spark, data_dir, comparison)
    return join_panel_to_selections(overview.choices(), materialize(overview.cards()))


def select_states(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return the state mart rows for each selection; explicitly selected states override the region."""
    inputs = JobInputs(spark, data_dir, comparison)
    return resolve_selected_states(inputs.states, inputs.presets, inputs.selections)


def selection_state_tables(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return the numbered and formatted state table for each selection."""
    overview = _build_overview(spark, data_dir, comparison)
    return join_panel_to_selections(
        overview.choices(), materialize(overview.state_table())
    )


def region_members(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return each state mart row once per region that it belongs to."""
    return JobInputs(spark, data_dir, comparison).states_by_region


def region_kpis(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute the four KPIs and their display labels for every region, including empty regions."""
    inputs = JobInputs(spark, data_dir, comparison)
    kpis = state_reports.compute_kpis(inputs.states_by_region, REGION_KEY, comparison)
    return state_reports.with_labels(
        state_reports.join_metrics_to_groups(
            list_regions(inputs.presets), kpis, "region"
        )
    )


def state_shift_ranking(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Rank each region's states by ascending shift, for the shift bar chart."""
    return state_reports.bar_series(
        region_members(spark, data_dir, comparison), comparison.shift, REGION_KEY
    )


def turnout_ranking(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Rank each region's states by ascending change in votes cast, for the turnout bar chart."""
    return state_reports.bar_series(
        region_members(spark, data_dir, comparison), "turnout_change", REGION_KEY
    )


def state_share_comparison(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build each region's scatter plot data of base-year against target-year share, with the no-change line."""
    return state_reports.build_share_comparison(
        region_members(spark, data_dir, comparison), REGION_KEY, comparison
    )


def turnout_regression(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Fit a least-squares regression of shift on turnout change for each region."""
    return state_reports.fit_turnout_regression(
        region_members(spark, data_dir, comparison), REGION_KEY, comparison
    )


def turnout_trendline(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build each region's scatter plot data of shift against turnout change, with the fitted values."""
    return state_reports.build_turnout_trendline(
        region_members(spark, data_dir, comparison), REGION_KEY, comparison
    )


def turnout_correlation(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute the correlation between turnout change and shift across each region's states."""
    return state_reports.compute_turnout_correlation(
        region_members(spark, data_dir, comparison), REGION_KEY, comparison
    )


def state_report(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build each region's full state table, numbered by shift and formatted for display."""
    return state_reports.build_display_table(
        region_members(spark, data_dir, comparison), REGION_KEY, comparison
    )


def headline_findings(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return a one-row summary of gains, mean shift, the top three states and the turnout correlations."""
    return state_reports.build_headline_findings(
        region_members(spark, data_dir, comparison), comparison
    )


def available_states(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """List the states available in the state filter and the county drill-down, in display order."""
    marts = trends.union_marts(
        *trends.build_trend_marts(
            filter_reportable(JobInputs(spark, data_dir).staged), comparison
        )
    )
    picker = when(col("grain") == "state", "state_filter").otherwise("county_drill")
    return state_reports.list_states(marts.withColumn("picker", picker), ["picker"])


def _build_overview(
    spark: SparkSession, data_dir: str, comparison: Comparison
) -> StateOverview:
    inputs = JobInputs(spark, data_dir, comparison)
    return StateOverview(inputs.states, inputs.presets, inputs.selections, comparison)
