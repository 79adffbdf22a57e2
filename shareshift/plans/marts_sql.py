"""DuckDB SQL equivalents of :mod:`shareshift.plans.marts`, for the default comparison."""

from __future__ import annotations

USABLE_COUNTS_PREDICATE = "totalvotes > 0 AND candidatevotes IS NOT NULL"
REPORTABLE_PREDICATE = "state <> 'DISTRICT OF COLUMBIA'"
RETURN_COLUMNS = "year, state, state_po, county_name, candidate, party, mode, candidatevotes, totalvotes"


def round_sql(value: str) -> str:
    return f"(round(({value}) * 100) / 100 + 0.0)"


def percent_sql(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE * 100 / ({denominator}))"


def staged_sql(returns: str = "election_returns", keep: str = "") -> str:
    return f"""
    SELECT {keep} {RETURN_COLUMNS},
           {round_sql(percent_sql("candidatevotes", "totalvotes"))} AS vote_share_pct
    FROM {returns} WHERE {USABLE_COUNTS_PREDICATE}"""


def vote_shares_sql(county: bool, returns: str = "election_returns") -> str:
    """Return SQL for the vote shares on every eligible basis, for each pair of consecutive elections."""
    county_key = ", county_name" if county else ""
    return f"""
    WITH paired AS (
      SELECT *, year - unnest([0, 4]) AS base_year, if(mode = 'TOTAL', 'total', 'channels') AS basis
      FROM {returns} WHERE {USABLE_COUNTS_PREDICATE} AND year IS NOT NULL AND mode IS NOT NULL
    ), marked AS (
      SELECT *,
             count(DISTINCT if(basis = 'total', year, NULL))
               OVER (PARTITION BY base_year, state) AS total_years,
             sum(candidatevotes)
               OVER (PARTITION BY base_year, year, basis, state {county_key}) AS all_parties
      FROM paired
    ), summed AS (
      SELECT base_year, year, state, state_po {county_key}, party, basis,
             sum(candidatevotes)::BIGINT AS total_candidate_votes,
             if(basis = 'total', {"max" if county else "sum"}(totalvotes), min(all_parties))::BIGINT
               AS total_votes
      FROM marked
      WHERE basis = 'total'
         OR total_years = 1 AND state IS NOT NULL {"AND county_name IS NOT NULL" if county else ""}
      GROUP BY base_year, year, state, state_po {county_key}, party, basis
    )
    SELECT *, {round_sql(percent_sql("total_candidate_votes", "total_votes"))} AS vote_share_pct
    FROM summed WHERE total_votes > 0 AND party IN ('DEMOCRAT', 'REPUBLICAN')"""


def all_cycles_sql(county: bool, returns: str = "election_returns") -> str:
    """Return SQL that joins each election's maximum shares and vote totals to those of the next election."""
    location_columns = "state, state_po, county_name" if county else "state, state_po"
    return f"""
    WITH elections AS (
      SELECT base_year, year, struct_pack({location_columns}) AS place, max(total_votes) AS votes,
             max(vote_share_pct) FILTER (party = 'DEMOCRAT') AS dem,
             max(vote_share_pct) FILTER (party = 'REPUBLICAN') AS rep
      FROM ({vote_shares_sql(county, returns)}) GROUP BY base_year, year, {location_columns}
      HAVING dem IS NOT NULL
    )
    SELECT a.base_year, b.year AS target_year, unnest(a.place),
           a.dem AS dem_base, b.dem AS dem_target, a.rep AS rep_base, b.rep AS rep_target,
           {round_sql("b.dem - a.dem")} AS dem_shift, {round_sql("b.rep - a.rep")} AS rep_shift
           {"" if county else ", b.votes - a.votes AS turnout_change"}
    FROM elections a JOIN elections b
      ON a.base_year = b.base_year AND a.year + 4 = b.year AND a.place IS NOT DISTINCT FROM b.place"""


def trends_sql(county: bool, returns: str = "election_returns") -> str:
    comparison_returns = f"(FROM {returns} WHERE year IN (2016, 2020))"
    return f"""
    SELECT * EXCLUDE (base_year, target_year)
             RENAME (dem_base AS dem_2016, dem_target AS dem_2020,
                     rep_base AS rep_2016, rep_target AS rep_2020)
    FROM ({all_cycles_sql(county, comparison_returns)})"""


STAGED_RETURNS = staged_sql()
STATE_TRENDS = trends_sql(county=False)
COUNTY_TRENDS = trends_sql(county=True)
STATE_TRENDS_ALL_CYCLES = all_cycles_sql(county=False)
COUNTY_TRENDS_ALL_CYCLES = all_cycles_sql(county=True)

STATE_VOTE_SHARES = f"""
SELECT * EXCLUDE (base_year) FROM ({vote_shares_sql(county=False)}) WHERE base_year = 2016"""

COUNTY_VOTE_SHARES = f"""
SELECT * EXCLUDE (base_year) FROM ({vote_shares_sql(county=True)}) WHERE base_year = 2016"""

REPORTABLE_STATES = f"SELECT * FROM ({STATE_TRENDS}) WHERE {REPORTABLE_PREDICATE}"
REPORTABLE_COUNTIES = f"SELECT * FROM ({COUNTY_TRENDS}) WHERE {REPORTABLE_PREDICATE}"

FALLBACK_STATES = f"""
SELECT state, years[1] AS total_year
FROM (SELECT state, list(DISTINCT year) AS years FROM election_returns
      WHERE {USABLE_COUNTS_PREDICATE} AND mode = 'TOTAL' AND year IN (2016, 2020) GROUP BY state)
WHERE len(years) = 1 AND state IS NOT NULL"""

ATTRIBUTABLE_ROWS = f"""
SELECT *,
       mode = 'TOTAL'
         OR NOT bool_or(mode = 'TOTAL') OVER (PARTITION BY year, state, county_name) AS counted
FROM election_returns
WHERE {USABLE_COUNTS_PREDICATE} AND year IS NOT NULL AND state IS NOT NULL
  AND county_name IS NOT NULL AND mode IS NOT NULL"""

COUNTED_ROWS = f"SELECT * FROM ({ATTRIBUTABLE_ROWS}) WHERE counted"

COUNTY_HISTORY = f"""
SELECT *, {percent_sql("dem_votes", "total_votes")} AS dem_share,
       {percent_sql("rep_votes", "total_votes")} AS rep_share
FROM (
  SELECT year, state, county_name, if(mode = 'TOTAL', 'total', 'channels') AS basis,
         sum(candidatevotes) FILTER (party = 'DEMOCRAT')::BIGINT AS dem_votes,
         sum(candidatevotes) FILTER (party = 'REPUBLICAN')::BIGINT AS rep_votes,
         coalesce(max(totalvotes) FILTER (mode = 'TOTAL'), sum(candidatevotes))::BIGINT
           AS total_votes
  FROM ({COUNTED_ROWS}) GROUP BY ALL
) WHERE total_votes > 0"""

RESULTS_ROLLUP = f"""
WITH history AS ({COUNTY_HISTORY}), placed AS (
  SELECT 'state' AS level, state AS place, h.* FROM history h
  UNION ALL SELECT 'region', region, h.*
    FROM history h JOIN (SELECT DISTINCT * FROM region_presets) p ON h.state = p.state
  UNION ALL SELECT 'nation', NULL, h.* FROM history h
), sums AS (
  SELECT level, place, year, count(*) AS n_counties,
         coalesce(sum(dem_votes), 0)::BIGINT AS dem_votes,
         coalesce(sum(rep_votes), 0)::BIGINT AS rep_votes, sum(total_votes)::BIGINT AS total_votes
  FROM placed GROUP BY ALL
), shares AS (
  SELECT *, {percent_sql("dem_votes", "total_votes")} AS dem_share,
         {percent_sql("rep_votes", "total_votes")} AS rep_share
  FROM sums
)
SELECT a.*, a.dem_share - b.dem_share AS dem_shift, a.total_votes - b.total_votes AS turnout_change
FROM shares a LEFT JOIN shares b
  ON a.level = b.level AND a.place IS NOT DISTINCT FROM b.place AND a.year - 4 = b.year"""

VIEW_PROFILES = f"""
SELECT view_name, state, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value
FROM (
  SELECT 'stg_election' AS view_name, state, vote_share_pct AS value FROM ({STAGED_RETURNS})
  UNION ALL SELECT 'mart_state_trends', state, dem_shift FROM ({STATE_TRENDS})
  UNION ALL SELECT 'mart_county_trends', state, dem_shift FROM ({COUNTY_TRENDS})
) GROUP BY ALL"""

EXPORT_CONTENTS = f"""
SELECT dataset, state, count(*) AS n_rows, min(dem_shift) AS min_shift, max(dem_shift) AS max_shift
FROM (
  SELECT 'state_trends' AS dataset, state, dem_shift FROM ({REPORTABLE_STATES})
  UNION ALL SELECT 'county_trends', state, dem_shift FROM ({REPORTABLE_COUNTIES})
) GROUP BY ALL"""

LINEAGE_NAMES = """
WITH RECURSIVE named AS (
  SELECT DISTINCT state, county_name, county_fips FROM election_returns
  WHERE state IS NOT NULL AND county_name IS NOT NULL
), links AS (
  SELECT DISTINCT state, a.county_name AS here, b.county_name AS there
  FROM named a JOIN named b USING (state, county_fips)
), reached(state, county_name, other) AS (
  SELECT state, county_name, county_name FROM named
  UNION
  SELECT r.state, r.county_name, l.there
  FROM reached r JOIN links l ON r.state = l.state AND r.other = l.here
)
SELECT state, county_name, min(other) AS lineage_name FROM reached GROUP BY ALL"""

RENAMED_COUNTIES = f"""
WITH lineages AS ({LINEAGE_NAMES})
FROM lineages ANTI JOIN (
  SELECT state, lineage_name FROM election_returns JOIN lineages USING (state, county_name)
  WHERE {USABLE_COUNTS_PREDICATE} AND year IN (2016, 2020)
  GROUP BY state, lineage_name, year HAVING count(DISTINCT county_name) > 1
) USING (state, lineage_name)"""

COUNTY_TRENDS_BY_LINEAGE = trends_sql(
    county=True,
    returns=f"""(
      SELECT r.* REPLACE (coalesce(l.lineage_name, r.county_name) AS county_name)
      FROM election_returns r LEFT JOIN ({RENAMED_COUNTIES}) l
        ON r.state = l.state AND r.county_name = l.county_name)""",
)

DOCUMENTED_MARTS = f"""
WITH places AS (
  SELECT if(grouping(county_name) = 1, 'state', 'county') AS grain, state, county_name, year,
         sum(total_votes)::BIGINT AS votes,
         {round_sql(percent_sql("sum(dem_votes)", "sum(total_votes)"))} AS dem,
         {round_sql(percent_sql("sum(rep_votes)", "sum(total_votes)"))} AS rep
  FROM ({COUNTY_HISTORY}) GROUP BY year, state, ROLLUP (county_name) HAVING dem IS NOT NULL
), codes AS (
  SELECT state, state_po FROM election_returns WHERE state_po IS NOT NULL GROUP BY state, state_po
  QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, state_po) = 1
)
SELECT a.grain, a.state, state_po, a.county_name,
       a.dem AS dem_2016, b.dem AS dem_2020, a.rep AS rep_2016, b.rep AS rep_2020,
       {round_sql("b.dem - a.dem")} AS dem_shift, {round_sql("b.rep - a.rep")} AS rep_shift,
       b.votes - a.votes AS turnout_change
FROM places a JOIN places b ON a.state = b.state AND a.county_name IS NOT DISTINCT FROM b.county_name
LEFT JOIN codes c ON a.state = c.state
WHERE a.year = 2016 AND b.year = 2020"""

TESTED_MARTS = f"""
SELECT * EXCLUDE (turnout_change, s),
       state IS NULL OR state_po IS NULL OR grain = 'county' AND county_name IS NULL AS unnamed,
       count(*) OVER (PARTITION BY grain, state, county_name) > 1 AS split_place,
       list_min(s) < 0 OR list_max(s) > 100 AS out_of_range,
       s[1] + s[3] > 100.01 OR s[2] + s[4] > 100.01 AS overfull,
       if(unnamed OR split_place OR out_of_range OR overfull, 'quarantined', 'published') AS status
FROM (
  SELECT *, [coalesce(x, 0)::DECIMAL(30, 2) FOR x IN [dem_2016, dem_2020, rep_2016, rep_2020]] AS s
  FROM (SELECT 'county' AS grain, * FROM ({COUNTY_TRENDS})
        UNION ALL BY NAME SELECT 'state' AS grain, * FROM ({STATE_TRENDS}))
)"""


def column_profile_sql(view: str, query: str, schema_ddl: str) -> str:
    """Return SQL that profiles the result of ``query``, with one row per column in ``schema_ddl``."""
    profile_queries = [
        f"""SELECT '{view}' AS view_name, {column_no} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type,
                   count(*) AS n_rows, count(*) - count({name}) AS n_nulls, count(DISTINCT {name}) AS n_distinct
            FROM profiled"""
        for column_no, (name, data_type) in enumerate(
            map(str.split, schema_ddl.split(",")), 1
        )
    ]
    return f"(WITH profiled AS MATERIALIZED ({query}) {' UNION ALL '.join(profile_queries)})"


_LOCATION_SCHEMA = "state string, state_po string"
_TRENDS_SCHEMA = "dem_2016 double, dem_2020 double, rep_2016 double, rep_2020 double, dem_shift double, rep_shift double"
_STAGED_SCHEMA = f"""year int, {_LOCATION_SCHEMA}, county_name string, candidate string, party string, mode string,
  candidatevotes bigint, totalvotes bigint, vote_share_pct double"""

COLUMN_PROFILES = f"""
{column_profile_sql("stg_election", STAGED_RETURNS, _STAGED_SCHEMA)}
UNION ALL {column_profile_sql("mart_state_trends", STATE_TRENDS, f"{_LOCATION_SCHEMA}, {_TRENDS_SCHEMA}, turnout_change bigint")}
UNION ALL {column_profile_sql("mart_county_trends", COUNTY_TRENDS, f"{_LOCATION_SCHEMA}, county_name string, {_TRENDS_SCHEMA}")}"""
