"""DuckDB reference queries for :mod:`shareshift.plans.checks`, using the default comparison."""

from shareshift.plans.marts_sql import (
    ATTRIBUTABLE_ROWS,
    COUNTY_HISTORY,
    COUNTY_TRENDS,
    LINEAGE_NAMES,
    STATE_TRENDS,
    USABLE_COUNTS_PREDICATE,
    percent_sql,
)

MODE_PROFILE = f"""
WITH marked AS (
  SELECT *, count(if(mode = 'TOTAL', 1, NULL)) OVER county > 0 AS total,
         count(if(mode <> 'TOTAL', 1, NULL)) OVER county > 0 AS channel
  FROM election_returns WHERE {USABLE_COUNTS_PREDICATE} WINDOW county AS (PARTITION BY year, state, county_name)
)
SELECT year, state,
       ['none', 'total', 'channels', 'both'][1 + bool_or(total)::INT + 2 * bool_or(channel)::INT]
         AS style,
       count(DISTINCT nullif(mode, 'TOTAL')) AS n_channels,
       count(DISTINCT [county_name]) FILTER (total AND NOT channel) AS n_total_only,
       count(DISTINCT [county_name]) FILTER (channel AND NOT total) AS n_channels_only,
       count(DISTINCT [county_name]) FILTER (total AND channel) AS n_both,
       count(*) - count(mode) AS n_null_mode
FROM marked GROUP BY year, state"""

NAIVE_TOTALS = f"""
SELECT year, state, sum(candidatevotes) FILTER (counted)::BIGINT AS counted_votes,
       sum(if(mode = 'TOTAL', candidatevotes, 0))::BIGINT AS total_only_votes,
       sum(candidatevotes)::BIGINT AS all_rows_votes,
       counted_votes - total_only_votes AS missed_votes,
       all_rows_votes - counted_votes AS doubled_votes
FROM ({ATTRIBUTABLE_ROWS}) GROUP BY year, state"""

TOTAL_CHANNEL_GAPS = f"""
SELECT year, state, county_name, party,
       sum(candidatevotes) FILTER (mode = 'TOTAL')::BIGINT AS unified_votes,
       sum(candidatevotes) FILTER (mode <> 'TOTAL')::BIGINT AS channel_votes,
       count(DISTINCT nullif(mode, 'TOTAL')) AS n_channels, channel_votes - unified_votes AS gap
FROM election_returns WHERE {USABLE_COUNTS_PREDICATE} GROUP BY year, state, county_name, party HAVING gap <> 0"""

DROP_AUDIT = """
SELECT year, state,
       CASE WHEN totalvotes IS NULL THEN 'null_total' WHEN totalvotes <= 0 THEN 'nonpositive_total'
            WHEN candidatevotes IS NULL THEN 'null_votes' ELSE 'kept' END AS outcome,
       count(*) AS n_rows, coalesce(sum(candidatevotes), 0)::BIGINT AS votes
FROM election_returns GROUP BY ALL"""

DUPLICATE_RESULTS = """
SELECT year, state, county_name, candidate, party, mode, count(*) AS n_rows,
       count(DISTINCT [candidatevotes, totalvotes]) AS n_versions,
       count(DISTINCT county_fips) AS n_codes,
       min(candidatevotes) AS min_votes, max(candidatevotes) AS max_votes
FROM election_returns GROUP BY ALL HAVING count(*) > 1"""

INCONSISTENT_TOTALS = f"""
SELECT year, state, county_name, sum(candidatevotes)::BIGINT AS summed_votes,
       min(totalvotes) AS min_total, max(totalvotes) AS max_total, summed_votes - max_total AS gap
FROM election_returns WHERE {USABLE_COUNTS_PREDICATE} AND mode = 'TOTAL'
GROUP BY year, state, county_name HAVING gap <> 0 OR min_total <> max_total"""

COVERAGE_GAPS = f"""
WITH compared AS (
  FROM election_returns WHERE year IN (2016, 2020) AND state IS NOT NULL
), states AS (
  SELECT state, count(DISTINCT year) FILTER ({USABLE_COUNTS_PREDICATE} AND mode = 'TOTAL') AS total_years
  FROM compared GROUP BY state
), counties AS (
  SELECT state, county_name, count(DISTINCT year) AS years,
         count(DISTINCT year) FILTER ({USABLE_COUNTS_PREDICATE} AND party = 'DEMOCRAT' AND mode IS NOT NULL)
           AS democratic_years
  FROM compared WHERE county_name IS NOT NULL GROUP BY ALL
)
SELECT state, county_name,
       CASE WHEN years < 2 THEN 'year_missing' WHEN democratic_years < 2 THEN 'no_democratic_row'
            ELSE ['state_without_totals', 'other', 'channels_ignored'][total_years + 1] END AS reason
FROM counties JOIN states USING (state) ANTI JOIN ({COUNTY_TRENDS}) USING (state, county_name)"""

STATE_MART_AUDIT = f"""
WITH shares AS (
  SELECT state, year, {percent_sql("coalesce(sum(dem_votes), 0)", "sum(total_votes)")} AS share
  FROM ({COUNTY_HISTORY}) GROUP BY ALL
), summed AS (
  SELECT state, b.share - a.share AS summed_shift
  FROM shares a JOIN shares b USING (state) WHERE a.year = 2016 AND b.year = 2020
)
SELECT state, state_po, dem_shift AS mart_shift, summed_shift,
       CASE WHEN dem_shift IS NULL THEN 'missing' WHEN summed_shift IS NULL THEN 'unchecked'
            WHEN abs(dem_shift - summed_shift) > 0.02 THEN 'differs' ELSE 'agrees' END AS status
FROM (FROM ({STATE_TRENDS}) WHERE state IS NOT NULL) FULL JOIN summed USING (state)"""

IDENTITY_CONFLICTS = """
SELECT state, county_name, county_fips,
       count(*) OVER (PARTITION BY state, county_name) AS n_codes,
       count(*) OVER (PARTITION BY state, county_fips) AS n_names,
       min(year) AS first_year, max(year) AS last_year
FROM election_returns
WHERE state IS NOT NULL AND county_name IS NOT NULL AND county_fips IS NOT NULL
GROUP BY state, county_name, county_fips QUALIFY n_codes > 1 OR n_names > 1"""

NAME_LINEAGES = f"""
WITH lineages AS ({LINEAGE_NAMES})
SELECT state, county_name, lineage_name, n_names, n_codes
FROM lineages JOIN (
  SELECT state, lineage_name,
         count(DISTINCT county_name) AS n_names, count(DISTINCT county_fips) AS n_codes
  FROM lineages JOIN election_returns USING (state, county_name) GROUP BY ALL
) USING (state, lineage_name)"""
