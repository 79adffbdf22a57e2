"""DuckDB SQL equivalents of :mod:`shareshift.plans.states` for the default comparison."""

from __future__ import annotations

from shareshift.plans.marts_sql import REPORTABLE_COUNTIES, REPORTABLE_STATES

MEAN_SHIFT = "(round(sum(round(dem_shift * 100)) / count(dem_shift)) / 100 + 0.0)"
N_GAINED = "count(*) FILTER (dem_shift > 0)"

_TURNOUT_VARIES = "count(DISTINCT turnout_change) > 1"
_SHIFT_IS_CONSTANT = "count(DISTINCT dem_shift) = 1"
_SLOPE = f"CASE WHEN {_TURNOUT_VARIES} THEN if({_SHIFT_IS_CONSTANT}, 0, regr_slope(dem_shift, turnout_change)) END"
_INTERCEPT = f"""CASE WHEN {_TURNOUT_VARIES}
  THEN if({_SHIFT_IS_CONSTANT}, min(dem_shift), regr_intercept(dem_shift, turnout_change)) END"""
_PEARSON_R = f"CASE WHEN {_TURNOUT_VARIES} AND NOT {_SHIFT_IS_CONSTANT} THEN corr(dem_shift, turnout_change) END"
_KPI_AGGREGATES = f"""count(dem_shift) AS n_states, {N_GAINED} AS n_gained, {MEAN_SHIFT} AS avg_shift,
  first(state_po ORDER BY dem_shift DESC, state, state_po) AS top_state_po,
  max(dem_shift) AS top_shift"""


def bounds_sql(over_clause: str = "") -> str:
    return f"""trunc(min(least(dem_2016, dem_2020)) {over_clause})::BIGINT - 2 AS lo,
      trunc(max(greatest(dem_2016, dem_2020)) {over_clause})::BIGINT + 2 AS hi"""


def bar_series_sql(members_sql: str, group_col: str, value_col: str) -> str:
    return f"""
    SELECT {group_col},
           row_number() OVER (PARTITION BY {group_col} ORDER BY {value_col}, state, state_po) AS position,
           state, state_po, {value_col}
    FROM ({members_sql})"""


def display_table_sql(members_sql: str, group_col: str) -> str:
    percent_cols = (
        "dem_shift",
        "rep_shift",
        "dem_2016",
        "dem_2020",
        "rep_2016",
        "rep_2020",
    )
    return f"""
    SELECT {group_col},
           row_number() OVER (PARTITION BY {group_col} ORDER BY m.dem_shift DESC, state, state_po)
             AS position,
           state, state_po, {", ".join(f"m.{name} || '%' AS {name}" for name in percent_cols)},
           format('{{:,}}', m.turnout_change) AS turnout_change
    FROM ({members_sql}) m"""


REGION_MEMBERS = f"""
WITH states AS ({REPORTABLE_STATES})
SELECT 'All States' AS region, * FROM states
UNION
SELECT region, s.* FROM states s JOIN region_presets p ON s.state = p.state"""

SELECTED_STATES = f"""
SELECT selection_id, m.* EXCLUDE (region)
FROM dashboard_selections d JOIN ({REGION_MEMBERS}) m
  ON m.region = if(len(picked_states) > 0, 'All States', d.region)
WHERE len(picked_states) = 0 OR list_contains(picked_states, m.state)"""

STATE_OVERVIEW = f"""
SELECT selection_id, {_KPI_AGGREGATES}, {bounds_sql()}, {_SLOPE} AS slope, {_INTERCEPT} AS intercept
FROM dashboard_selections LEFT JOIN ({SELECTED_STATES}) USING (selection_id)
GROUP BY selection_id"""

_LABELS = """if(n_states = 0, 'N/A', printf('%+.2f%%', avg_shift)) AS avg_label,
  n_gained || ' of ' || n_states AS gained_label,
  if(n_states = 0, 'N/A', printf('%s %+.2f%%', coalesce(top_state_po, 'Unknown'), top_shift)) AS top_label"""

SELECTION_CARDS = f"SELECT selection_id, n_states::VARCHAR AS states_label, {_LABELS} FROM ({STATE_OVERVIEW})"

REGION_KPIS = f"""
SELECT *, {_LABELS}
FROM (
  SELECT region, {_KPI_AGGREGATES}
  FROM (SELECT region FROM region_presets UNION SELECT 'All States')
  LEFT JOIN ({REGION_MEMBERS}) USING (region) GROUP BY region
)"""

SHIFT_RANKING = bar_series_sql(REGION_MEMBERS, "region", "dem_shift")
TURNOUT_RANKING = bar_series_sql(REGION_MEMBERS, "region", "turnout_change")

SHARE_COMPARISON = f"""
SELECT region, state, state_po, dem_2016, dem_2020, dem_shift,
       {bounds_sql("OVER (PARTITION BY region)")}
FROM ({REGION_MEMBERS})"""

TURNOUT_REGRESSION = f"""
SELECT region, count(*) AS n, {_SLOPE} AS slope, {_INTERCEPT} AS intercept,
       CASE WHEN {_TURNOUT_VARIES} THEN if({_SHIFT_IS_CONSTANT}, 1, regr_r2(dem_shift, turnout_change)) END AS r2
FROM ({REGION_MEMBERS}) GROUP BY region"""

TURNOUT_TRENDLINE = f"""
SELECT region, state, state_po, turnout_change, dem_shift,
       intercept + slope * turnout_change AS fitted_shift
FROM ({REGION_MEMBERS}) JOIN ({TURNOUT_REGRESSION}) USING (region)"""

TURNOUT_CORRELATION = f"""
SELECT region, n, if(abs(raw) <= 1e-9, 0, raw) AS r,
       ['negative', 'none', 'positive'][sign(r) + 2] AS direction
FROM (SELECT region, count(*) AS n, {_PEARSON_R} AS raw FROM ({REGION_MEMBERS}) GROUP BY region)"""

REGION_TABLES = display_table_sql(REGION_MEMBERS, "region")
SELECTION_TABLES = display_table_sql(SELECTED_STATES, "selection_id")

HEADLINE_FINDINGS = f"""
WITH members AS ({REGION_MEMBERS})
SELECT n_states, n_gained, avg_shift,
       states[1] AS first_state, shifts[1] AS first_shift,
       states[2] AS second_state, shifts[2] AS second_shift,
       states[3] AS third_state, shifts[3] AS third_shift,
       r_all, (SELECT {_PEARSON_R} FROM members WHERE region = 'Swing States') AS r_swing
FROM (
  SELECT count(*) AS n_states, {N_GAINED} AS n_gained, {MEAN_SHIFT} AS avg_shift, {_PEARSON_R} AS r_all,
         list(state ORDER BY dem_shift DESC, state) AS states,
         list(dem_shift ORDER BY dem_shift DESC) AS shifts
  FROM members WHERE region = 'All States'
)"""

AVAILABLE_STATES = f"""
SELECT picker, row_number() OVER (PARTITION BY picker ORDER BY state) AS position, state
FROM (
  SELECT 'state_filter' AS picker, state FROM ({REPORTABLE_STATES})
  UNION SELECT 'county_drill', state FROM ({REPORTABLE_COUNTIES})
)"""
