"""DuckDB reference queries for :mod:`shareshift.plans.counties`, using the default comparison."""

from __future__ import annotations

from shareshift.plans.marts_sql import REPORTABLE_COUNTIES
from shareshift.plans.states_sql import MEAN_SHIFT, N_GAINED, bounds_sql


def title_case_sql(column: str) -> str:
    # DuckDB's upper() only maps characters one-to-one, so expand Latin ligatures explicitly.
    ligature_cases = " ".join(
        f"WHEN '{letter}' THEN '{letter.title()}'" for letter in "ßﬀﬁﬂﬃﬄﬅﬆ"
    )
    return rf"""array_to_string(
      [CASE run[1] {ligature_cases} ELSE upper(run[1]) END || lower(run[2:])
       FOR run IN regexp_extract_all({column}, '\pL+|\PL')], '')"""


def prose_list_sql(items: str) -> str:
    return f"""CASE len({items}) WHEN 1 THEN {items}[1] WHEN 2 THEN {items}[1] || ' and ' || {items}[2]
      ELSE {items}[1] || ', ' || {items}[2] || ', and ' || {items}[3] END"""


NUMBERED_COUNTIES = f"""
SELECT *, count(*) OVER (PARTITION BY state) + 1 - from_top AS from_bottom
FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY dem_shift DESC, county_name, state_po)
              AS from_top
  FROM ({REPORTABLE_COUNTIES})
)"""

COUNTY_TABLES = f"""
SELECT state, from_top - 1 AS position, state_po, county_name, dem_shift, rep_shift,
       dem_2016, dem_2020, rep_2016, rep_2020
FROM ({NUMBERED_COUNTIES})"""

COUNTY_SUMMARY = f"""
SELECT state, count(*) AS n_counties, {N_GAINED} AS n_gained, {MEAN_SHIFT} AS avg_shift
FROM ({REPORTABLE_COUNTIES}) GROUP BY state"""

DEEP_DIVE = f"""
SELECT selection_id, state, n_counties, n_gained, avg_shift, top_county, bottom_county,
       if(show_all, n_counties, n_at_ends) AS n_charted, lo, hi
FROM dashboard_selections JOIN (
  SELECT state, count(*) AS n_counties, {N_GAINED} AS n_gained, {MEAN_SHIFT} AS avg_shift,
         min(county_name) FILTER (from_top = 1) AS top_county,
         min(county_name) FILTER (from_bottom = 1) AS bottom_county,
         count(*) FILTER (least(from_top, from_bottom) <= 10) AS n_at_ends, {bounds_sql()}
  FROM ({NUMBERED_COUNTIES}) GROUP BY state
) ON drill_state = state"""

BAR_SERIES = f"""
SELECT state, show_all,
       row_number() OVER (PARTITION BY state, show_all ORDER BY from_bottom) AS position,
       state_po, county_name, dem_shift
FROM (SELECT DISTINCT drill_state, show_all FROM dashboard_selections)
JOIN ({NUMBERED_COUNTIES}) ON drill_state = state
WHERE show_all OR least(from_top, from_bottom) <= 10"""

MOVERS = f"""
SELECT state, side, rank::INT AS rank, state_po, county_name, dem_shift
FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([from_top, from_bottom]) AS rank
      FROM ({NUMBERED_COUNTIES}))
WHERE rank <= 3"""

EXTREMES = f"""
SELECT state, row_number() OVER (PARTITION BY state ORDER BY from_bottom)::INT AS position,
       state_po, county_name, dem_shift
FROM ({NUMBERED_COUNTIES}) WHERE least(from_top, from_bottom) <= 10"""

SHARE_COMPARISON = f"""
SELECT state, state_po, county_name, dem_2016, dem_2020, dem_shift,
       {bounds_sql("OVER (PARTITION BY state)")}
FROM ({REPORTABLE_COUNTIES})"""

NARRATIVES = f"""
WITH titled AS (
  SELECT *, if(county_name IS NULL, 'Unknown', coalesce({title_case_sql("county_name")}, '')) AS title
  FROM ({NUMBERED_COUNTIES})
), facts AS (
  SELECT state, count(*) AS n, {N_GAINED} AS gained, {MEAN_SHIFT} AS mean,
         list(title || if(dem_shift >= 0, ' (+', ' (') || dem_shift || '%)' ORDER BY from_top)
           FILTER (from_top <= 3) AS best,
         list(title || ' (' || dem_shift || '%)' ORDER BY from_bottom)
           FILTER (from_bottom <= 3) AS worst
  FROM titled GROUP BY state
)
SELECT state, concat_ws(
  chr(10) || chr(10),
  concat('**', {title_case_sql("state")}, ' Analysis**'),
  printf('Democrats gained vote share in %d of %d counties between 2016 and 2020, ', gained, n)
    || printf('with an average shift of %+.2f%% across the state.', mean),
  'The strongest gains came in ' || {prose_list_sql("best")} || '.',
  'The smallest shifts occurred in ' || {prose_list_sql("worst")} || '.'
) AS summary
FROM facts"""

NATIONAL_RANKING = f"""
SELECT state, state_po, county_name, dem_shift,
       row_number() OVER (ORDER BY dem_shift DESC, state, county_name, state_po) AS position,
       rank() OVER (ORDER BY dem_shift DESC) AS rank,
       count(*) OVER (ORDER BY dem_shift)::DOUBLE * 100 / count(*) OVER () AS percentile
FROM ({REPORTABLE_COUNTIES})"""

SHIFT_OUTLIERS = f"""
WITH counties AS (
  SELECT *, round(dem_shift * 100)::BIGINT AS points FROM ({REPORTABLE_COUNTIES})
), medians AS (
  SELECT state, list(points ORDER BY points)[(count(*) + 1) // 2] AS middle
  FROM counties GROUP BY state HAVING count(*) >= 5
), deviations AS (
  SELECT *, abs(points - middle) AS deviation FROM counties JOIN medians USING (state)
), typicals AS (
  SELECT state, list(deviation ORDER BY deviation)[(count(*) + 1) // 2] AS typical
  FROM deviations GROUP BY state
)
SELECT state, state_po, county_name, dem_shift,
       middle / 100 AS median_shift, typical / 100 AS typical_deviation
FROM deviations JOIN typicals USING (state) WHERE deviation > 5 * typical"""
