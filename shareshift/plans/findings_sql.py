"""DuckDB SQL equivalents of :mod:`shareshift.plans.findings`, for the default comparison."""

from shareshift.plans.marts_sql import (
    COUNTED_ROWS,
    COUNTY_HISTORY,
    COUNTY_TRENDS,
    REPORTABLE_COUNTIES,
    REPORTABLE_STATES,
    STATE_TRENDS,
    USABLE_COUNTS_PREDICATE,
    percent_sql,
    round_sql,
)
from shareshift.plans.states_sql import MEAN_SHIFT

COUNTY_PAIRS = f"""
WITH history AS ({COUNTY_HISTORY})
SELECT state, county_name, a.total_votes AS votes_2016, b.total_votes AS votes_2020,
       a.dem_votes AS dem_2016, b.dem_votes AS dem_2020,
       a.rep_votes AS rep_2016, b.rep_votes AS rep_2020,
       a.dem_share AS share_2016, b.dem_share AS share_2020,
       {percent_sql("b.total_votes - a.total_votes", "a.total_votes")} AS x,
       b.dem_share - a.dem_share AS y
FROM history a JOIN history b USING (state, county_name) WHERE a.year = 2016 AND b.year = 2020"""

GROWTH_POINTS = f"SELECT * FROM ({COUNTY_PAIRS}) WHERE y IS NOT NULL"

FLIPS = f"""
SELECT grain, state, state_po, county_name,
       {round_sql("dem_2016 - rep_2016")} AS margin_2016,
       {round_sql("dem_2020 - rep_2020")} AS margin_2020,
       if(dem_2020 > rep_2020, 'DEMOCRAT', 'REPUBLICAN') AS flipped_to
FROM (SELECT 'state' AS grain, * FROM ({STATE_TRENDS})
      UNION ALL BY NAME SELECT 'county' AS grain, * FROM ({COUNTY_TRENDS}))
WHERE dem_2016 > rep_2016 AND dem_2020 < rep_2020 OR dem_2016 < rep_2016 AND dem_2020 > rep_2020"""

COUNTER_TREND = f"""
WITH states AS ({REPORTABLE_STATES})
FROM (
  SELECT c.state, c.state_po, county_name, c.dem_shift, c.rep_shift, s.dem_shift AS state_shift,
         (SELECT {MEAN_SHIFT} FROM states) AS national_shift
  FROM ({REPORTABLE_COUNTIES}) c LEFT JOIN states s
    ON c.state = s.state AND c.state_po IS NOT DISTINCT FROM s.state_po
) WHERE sign(dem_shift) * sign(national_shift) = -1"""

TURNOUT_CHANGES = f"""
SELECT state, county_name, votes_2016, votes_2020, votes_2020 - votes_2016 AS turnout_change,
       x AS growth_pct,
       rank() OVER (PARTITION BY state ORDER BY votes_2020 - votes_2016 DESC) AS rank
FROM ({COUNTY_PAIRS})"""

GROWTH_REGRESSION = f"""
SELECT state, count(*) AS n,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS r
FROM ({GROWTH_POINTS}) GROUP BY state"""

SHIFT_CONTRIBUTIONS = f"""
WITH weighted AS (
  SELECT *, votes_2016 / sum(votes_2016) OVER (PARTITION BY state) AS weight_2016,
         votes_2020 / sum(votes_2020) OVER (PARTITION BY state) AS weight_2020
  FROM ({GROWTH_POINTS})
), effects AS (
  SELECT state, county_name, (weight_2016 + weight_2020) / 2 * y AS share_effect,
         (weight_2020 - weight_2016) / 2 * (
           share_2016 + share_2020
           - sum(weight_2016 * share_2016 + weight_2020 * share_2020) OVER (PARTITION BY state)
         ) AS turnout_effect
  FROM weighted
)
SELECT *, share_effect + turnout_effect AS contribution FROM effects"""

MOBILIZATION_SPLIT = f"""
SELECT state, count(*) AS n_counties, sum(dem_2020 - dem_2016)::BIGINT AS vote_gain,
       sum((votes_2020 - votes_2016) * share_2016 / 100) AS mobilization_votes,
       vote_gain - mobilization_votes AS persuasion_votes
FROM ({GROWTH_POINTS}) GROUP BY state"""

GAIN_STREAKS = f"""
WITH history AS (FROM ({COUNTY_HISTORY}) WHERE dem_share IS NOT NULL), steps AS (
  SELECT state, county_name, b.year,
         b.dem_votes::HUGEINT * a.total_votes > a.dem_votes::HUGEINT * b.total_votes AS gained
  FROM history a JOIN history b USING (state, county_name) WHERE a.year + 4 = b.year
), runs AS (
  SELECT state, county_name, count(*) AS length, max(year) AS last_year
  FROM (SELECT *, year - 4 * row_number()
                    OVER (PARTITION BY state, county_name, year % 4 ORDER BY year) AS run
        FROM steps WHERE gained)
  GROUP BY state, county_name, run
  QUALIFY row_number() OVER (PARTITION BY state, county_name ORDER BY length DESC, last_year DESC) = 1
)
SELECT state, county_name, count(*)::INT AS n_steps, count(*) FILTER (gained)::INT AS n_gains,
       coalesce(min(length), 0)::INT AS longest_streak, min(last_year) AS streak_end
FROM steps LEFT JOIN runs USING (state, county_name) GROUP BY state, county_name"""

PARTY_SHIFTS = f"""
WITH sums AS (
  SELECT year, state, party, sum(candidatevotes)::BIGINT AS votes,
         sum(sum(candidatevotes)) OVER (PARTITION BY year, state) AS whole
  FROM ({COUNTED_ROWS}) GROUP BY year, state, party
), shares AS (
  SELECT year, state, party, votes, if(whole > 0, {percent_sql("votes", "whole")}, NULL) AS share
  FROM sums
)
SELECT a.*, if(e.year IS NULL, NULL, a.share - coalesce(b.share, 0)) AS shift
FROM shares a
LEFT JOIN (SELECT DISTINCT year, state FROM sums WHERE whole > 0) e
  ON a.state = e.state AND a.year - 4 = e.year
LEFT JOIN shares b
  ON a.state = b.state AND a.year - 4 = b.year AND a.party IS NOT DISTINCT FROM b.party"""

CANDIDATE_STANDINGS = f"""
WITH counties AS (
  SELECT year, state, candidate, sum(candidatevotes) AS county_votes,
         count(*) OVER (PARTITION BY year, state, county_name ORDER BY sum(candidatevotes) DESC)
           AS at_least_as_many
  FROM ({COUNTED_ROWS}) GROUP BY year, state, county_name, candidate
), states AS (
  SELECT year, state, candidate, sum(county_votes)::BIGINT AS votes,
         count(*) FILTER (at_least_as_many = 1) AS counties_won
  FROM counties GROUP BY ALL
)
SELECT year, state, candidate, votes, rank() OVER election AS rank,
       first(votes) OVER election - votes AS behind, counties_won
FROM states WINDOW election AS (PARTITION BY year, state ORDER BY votes DESC)"""

CHANNEL_SHARES = f"""
SELECT year, state, mode, votes,
       {percent_sql("votes", "sum(votes) OVER (PARTITION BY year, state)")} AS channel_pct,
       {percent_sql("dem", "votes")} AS dem_share, {percent_sql("rep", "votes")} AS rep_share
FROM (
  SELECT year, state, mode, sum(candidatevotes)::BIGINT AS votes,
         sum(if(party = 'DEMOCRAT', candidatevotes, 0)) AS dem,
         sum(if(party = 'REPUBLICAN', candidatevotes, 0)) AS rep
  FROM election_returns WHERE {USABLE_COUNTS_PREDICATE} AND mode <> 'TOTAL' GROUP BY ALL HAVING votes > 0
)"""
