"""Batch computation of the two dashboard pages for a table of user selections.

Many selections are identical, so each panel is computed once per distinct request and then
joined back to the selections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, least, lit, when

from shareshift.config import DEFAULT, Comparison
from shareshift.operators import county_reports, state_reports
from shareshift.operators.county_reports import N_EXTREMES
from shareshift.operators.joins import (
    fits_broadcast_limit,
    join_lookup,
    join_broadcast_or_salted,
    join_salted,
    salt_hot_keys,
)
from shareshift.operators.selection import resolve_selected_states, with_choice_key
from shareshift.scratch import materialize

CHOICE_KEY = ["choice"]


class StateOverview:
    """The state page. Results are keyed by ``choice``, which :meth:`choices` maps to selection IDs."""

    def __init__(
        self,
        states: DataFrame,
        presets: DataFrame,
        selections: DataFrame,
        comparison: Comparison = DEFAULT,
    ) -> None:
        self._comparison = comparison
        self._selections = with_choice_key(selections)
        self._distinct = self._selections.drop("selection_id").distinct()
        self._members = resolve_selected_states(
            states, presets, self._distinct, "choice"
        )

    def choices(self) -> DataFrame:
        return self._selections.select("selection_id", "choice")

    def panel(self) -> DataFrame:
        """Return the wide table that backs every chart, the state table and the KPIs."""
        return state_reports.build_wide_panel(
            self._members, CHOICE_KEY, self._comparison
        )

    def state_table(self) -> DataFrame:
        return state_reports.build_display_table(
            self._members, CHOICE_KEY, self._comparison
        )

    def cards(self) -> DataFrame:
        """Return the labels of the four KPI cards for every choice, including choices with no states."""
        kpis = state_reports.compute_kpis(self._members, CHOICE_KEY, self._comparison)
        labelled = state_reports.with_labels(
            state_reports.join_metrics_to_groups(self._distinct, kpis, "choice")
        )
        states_label = col("n_states").cast("string").alias("states_label")
        return labelled.select(
            "choice", states_label, "avg_label", "gained_label", "top_label"
        )


def join_panel_to_selections(
    choices: DataFrame, materialized_panel: DataFrame
) -> DataFrame:
    """Join a state page panel to every ``selection_id`` that requested it.

    If the panel is too large to broadcast, hot choices are salted by ``selection_id``. Each narrow
    selection row fans out to dozens, so an explicit repartition stops Spark from coalescing partitions.
    """
    if fits_broadcast_limit(materialized_panel):
        return choices.join(broadcast(materialized_panel), CHOICE_KEY).drop("choice")
    salted_choices, replicated_panel, join_keys = salt_hot_keys(
        choices, materialized_panel, CHOICE_KEY, ["selection_id"]
    )
    n_partitions = int(choices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted_choices.repartition(n_partitions, *join_keys)
        .join(replicated_panel, join_keys)
        .drop(*join_keys)
    )


def join_metrics_to_selections(choices: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row of metrics per selection, including empty selections."""
    joined = join_lookup(choices, metrics, CHOICE_KEY, ["selection_id"], "left")
    return joined.fillna(0, ["n_states", "n_gained"]).drop("choice")


class CountyDeepDive:
    """The county page for the states that users drill into. State names are treated as data, never as SQL."""

    def __init__(
        self,
        counties: DataFrame,
        selections: DataFrame,
        comparison: Comparison = DEFAULT,
    ) -> None:
        self._comparison = comparison
        self._drills = selections.select(
            "selection_id", col("drill_state").alias("state"), "show_all"
        ).filter(col("state").isNotNull())
        requests = self._drills.groupBy("state").agg(
            bool_or("show_all").alias("wants_all"),
            bool_or(~col("show_all")).alias("wants_ends"),
        )
        self._counties = materialize(
            join_salted(counties, requests, ["state"], "county_name")
        )

    def figures(self) -> DataFrame:
        """Return one row of drill-down metrics per selection whose state has county results."""
        metrics = county_reports.compute_drilldown_metrics(
            self._counties, self._comparison
        )
        n_counties = col("n_counties")
        n_charted = when(col("show_all"), n_counties).otherwise(
            least(n_counties, lit(2 * N_EXTREMES))
        )
        return join_broadcast_or_salted(
            self._drills, metrics, ["state"], "selection_id"
        ).select(
            "selection_id",
            *metrics.drop("lo", "hi").columns,
            n_charted.alias("n_charted"),
            "lo",
            "hi",
        )

    def bar_series(self) -> DataFrame:
        """Return the bar series for each requested ``state`` and ``show_all`` pair, lowest shift first."""
        show_all_counties = self._counties.filter("wants_all")
        return self._bar_series(
            county_reports.with_shift_position(show_all_counties, self._comparison)
        )

    def panels(self) -> dict[str, DataFrame]:
        ranked_counties = county_reports.with_shift_position(
            self._counties, self._comparison
        )
        return {
            "summaries": county_reports.build_narratives(
                self._counties, self._comparison
            ),
            "bar_series": self._bar_series(ranked_counties.filter("wants_all")),
            "share_scatter": county_reports.build_share_comparison(
                self._counties, self._comparison
            ),
            "county_table": county_reports.build_county_table(
                ranked_counties, self._comparison
            ),
        }

    def _bar_series(self, ranked_counties: DataFrame) -> DataFrame:
        full_series = county_reports.build_full_bar_series(
            ranked_counties, self._comparison
        )
        extremes_series = county_reports.build_extremes_bar_series(
            self._counties.filter("wants_ends"), self._comparison
        )
        series = full_series.withColumn("show_all", lit(True)).unionByName(
            extremes_series.withColumn("show_all", lit(False))
        )
        return series.select("state", "show_all", *full_series.columns[1:])
