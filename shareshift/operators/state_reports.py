"""Metrics, chart series and tables computed from the state mart.

Each function processes all groups defined by ``by`` at once, such as every region or every distinct
selection. Each state appears at most once per group, so window partitions stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    min_by,
    row_number,
    when,
)

from shareshift.config import ALL_STATES, DEFAULT, SWING_STATES, Comparison
from shareshift.functions import text
from shareshift.functions.numeric import max_where
from shareshift.functions.regression import LineFit
from shareshift.functions.shifts import (
    AXIS_PADDING,
    name_sort_keys,
    alias_columns,
    share_bounds,
    shift_aggregates,
    shift_rank_key,
)
from shareshift.operators.reconcile import STATE_GRAIN

# Correlations within this tolerance are floating-point noise and are treated as zero.
ZERO_CORRELATION_TOLERANCE = 1e-9
TOP_RANK_NAMES = ("first", "second", "third")


def compute_kpis(
    states: DataFrame, by: Sequence[str] = (), comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute the state count, number of states with gains, mean shift and largest shift."""
    return states.groupBy(*by).agg(*_kpi_aggregates(comparison))


def compute_overview_metrics(
    states: DataFrame, by: Sequence[str] = (), comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute the KPIs, scatter plot axis bounds and turnout regression coefficients."""
    fit = _turnout_fit(comparison)
    return states.groupBy(*by).agg(
        *_kpi_aggregates(comparison),
        *alias_columns(share_bounds(comparison)),
        fit.slope.alias("slope"),
        fit.intercept.alias("intercept"),
    )


def join_metrics_to_groups(
    groups: DataFrame, metrics: DataFrame, join_key: str
) -> DataFrame:
    """Left join ``metrics`` to ``groups``, filling counts with zero for groups with no states."""
    return groups.join(metrics, join_key, "left").fillna(0, ["n_states", "n_gained"])


def with_labels(metrics: DataFrame) -> DataFrame:
    """Add formatted KPI labels, e.g. ``-1.20%``, ``4 of 7`` and ``AB +5.10%``."""
    missing_label = lit(text.NOT_AVAILABLE)
    top_label = concat(
        text.coalesce_unknown(col("top_state_po")),
        lit(" "),
        text.signed_percent(col("top_shift")),
    )
    return metrics.withColumns(
        {
            "avg_label": coalesce(text.signed_percent(col("avg_shift")), missing_label),
            "gained_label": text.format_k_of_n(col("n_gained"), col("n_states")),
            "top_label": coalesce(top_label, missing_label),
        }
    )


def bar_series(states: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Number states from 1 by ascending ``value_col``, such as a shift or the turnout change."""
    return states.select(
        *by, _position_column(by, asc(value_col)), *STATE_GRAIN.place, value_col
    )


def build_share_comparison(
    states: DataFrame,
    by: Sequence[str] = (),
    comparison: Comparison = DEFAULT,
    padding: int = AXIS_PADDING,
) -> DataFrame:
    """Build scatter points of base vs. target vote share, with bounds for the no-change line."""
    bounds = _bound_columns(by, comparison, padding)
    return states.select(
        *by, *STATE_GRAIN.place, *comparison.focus_shares, comparison.shift, *bounds
    )


def fit_turnout_regression(
    states: DataFrame, by: Sequence[str] = (), comparison: Comparison = DEFAULT
) -> DataFrame:
    """Fit an OLS regression of shift on turnout change; the slope is in percentage points per vote."""
    fit = _turnout_fit(comparison)
    return states.groupBy(*by).agg(
        count("*").alias("n"),
        fit.slope.alias("slope"),
        fit.intercept.alias("intercept"),
        fit.r2.alias("r2"),
    )


def build_turnout_trendline(
    states: DataFrame, by: Sequence[str] = (), comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build scatter points of shift vs. turnout change, with the fitted value for each point."""
    return states.select(
        *by,
        *STATE_GRAIN.place,
        "turnout_change",
        comparison.shift,
        _fitted_shift(by, comparison),
    )


def compute_turnout_correlation(
    states: DataFrame, by: Sequence[str] = (), comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute the Pearson correlation between turnout change and shift, and its direction."""
    r = col("r")
    return (
        states.groupBy(*by)
        .agg(count("*").alias("n"), _turnout_fit(comparison).r.alias("r"))
        .withColumn("r", when(F.abs(r) <= ZERO_CORRELATION_TOLERANCE, 0.0).otherwise(r))
        .withColumn(
            "direction",
            when(r > 0, "positive").when(r < 0, "negative").when(r == 0, "none"),
        )
    )


def build_display_table(
    states: DataFrame, by: Sequence[str] = (), comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build the full state table, ranked by descending shift, with values formatted for display."""
    ranked = states.select("*", _position_column(by, desc(comparison.shift)))
    return ranked.select(*by, *_table_columns(comparison))


def build_wide_panel(
    states: DataFrame, by: Sequence[str] = (), comparison: Comparison = DEFAULT
) -> DataFrame:
    """Add all derived columns needed by the overview charts and table in a single shuffle."""
    return states.select(
        "*",
        _position_column(by, desc(comparison.shift)),
        _position_column(by, asc(comparison.shift)).alias("shift_position"),
        _position_column(by, asc("turnout_change")).alias("turnout_position"),
        *_bound_columns(by, comparison),
        _fitted_shift(by, comparison),
    )


def get_panel_columns(
    comparison: Comparison = DEFAULT,
) -> dict[str, list[Column | str]]:
    """Return the columns that each chart and the table select from :func:`build_wide_panel`."""
    return {
        "shift_series": [
            col("shift_position").alias("position"),
            *STATE_GRAIN.place,
            comparison.shift,
        ],
        "turnout_series": [
            col("turnout_position").alias("position"),
            *STATE_GRAIN.place,
            "turnout_change",
        ],
        "share_scatter": [
            *STATE_GRAIN.place,
            *comparison.focus_shares,
            comparison.shift,
            "lo",
            "hi",
        ],
        "turnout_scatter": [
            *STATE_GRAIN.place,
            "turnout_change",
            comparison.shift,
            "fitted_shift",
        ],
        "state_table": _table_columns(comparison),
    }


def list_states(mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct states in the state or county mart, numbered alphabetically."""
    position = (
        row_number().over(Window.partitionBy(*by).orderBy("state")).cast("bigint")
    )
    return (
        mart.select(*by, "state")
        .distinct()
        .select(*by, position.alias("position"), "state")
    )


def build_headline_findings(
    states_by_region: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return one row of national metrics, top three shifts, and national and swing-state turnout correlations."""
    top_state_aggs = {
        f"{rank_name}_{label}": max_where(col("position") == position, column)
        for position, rank_name in enumerate(TOP_RANK_NAMES, 1)
        for label, column in (("state", "state"), ("shift", comparison.shift))
    }
    region_metrics = (
        states_by_region.select(
            "*", _position_column(["region"], desc(comparison.shift))
        )
        .groupBy("region")
        .agg(
            *shift_aggregates("n_states", comparison),
            *alias_columns(top_state_aggs),
            _turnout_fit(comparison).r.alias("r_all"),
        )
    )
    national_aggs = [
        max_where(col("region") == ALL_STATES, name).alias(name)
        for name in region_metrics.columns[1:]
    ]
    r_swing = max_where(col("region") == SWING_STATES, "r_all").alias("r_swing")
    return region_metrics.agg(*national_aggs, r_swing).fillna(
        0, ["n_states", "n_gained"]
    )


def _kpi_aggregates(comparison: Comparison) -> list[Column]:
    return [
        *shift_aggregates("n_states", comparison),
        min_by("state_po", shift_rank_key(comparison, STATE_GRAIN.place)).alias(
            "top_state_po"
        ),
        F.max(comparison.shift).alias("top_shift"),
    ]


def _turnout_fit(comparison: Comparison) -> LineFit:
    return LineFit("turnout_change", comparison.shift)


def _fitted_shift(by: Sequence[str], comparison: Comparison) -> Column:
    fit = LineFit("turnout_change", comparison.shift, over=Window.partitionBy(*by))
    return (fit.intercept + fit.slope * col("turnout_change")).alias("fitted_shift")


def _bound_columns(
    by: Sequence[str], comparison: Comparison, padding: int = AXIS_PADDING
) -> list[Column]:
    return [
        bound.over(Window.partitionBy(*by)).alias(name)
        for name, bound in share_bounds(comparison, padding).items()
    ]


def _table_columns(comparison: Comparison) -> list[Column | str]:
    percent_cols = [
        text.short_percent(col(name)).alias(name)
        for name in comparison.shifts + comparison.shares
    ]
    return [
        "position",
        *STATE_GRAIN.place,
        *percent_cols,
        text.thousands(col("turnout_change")).alias("turnout_change"),
    ]


def _position_column(by: Sequence[str], sort_key: Column) -> Column:
    window = Window.partitionBy(*by).orderBy(
        sort_key, *name_sort_keys(STATE_GRAIN.place)
    )
    return row_number().over(window).cast("bigint").alias("position")
