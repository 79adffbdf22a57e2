"""DuckDB SQL equivalents of :mod:`shareshift.plans.revisions`, for the default comparison."""

from __future__ import annotations

from shareshift.plans.marts_sql import COUNTY_TRENDS, STATE_TRENDS, trends_sql

KEY_COLUMNS = "year, state, county_fips, county_name, candidate, party, mode"


def null_safe_equals_sql(columns: str) -> str:
    """Return a null-safe equality predicate on ``columns`` between the table aliases ``a`` and ``b``."""
    return " AND ".join(
        f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in columns.split(", ")
    )


ACTIVE_REVISIONS = f"""
SELECT {KEY_COLUMNS}, state_po, candidatevotes, totalvotes, revision_id, issued_at FROM return_revisions
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY issued_at DESC, revision_id DESC) = 1
    AND NOT withdrawn"""

MERGED_RETURNS = f"""
SELECT {KEY_COLUMNS}, state_po, candidatevotes, totalvotes, NULL::BIGINT AS revision_id
FROM election_returns a ANTI JOIN return_revisions b ON {null_safe_equals_sql(KEY_COLUMNS)}
UNION ALL
SELECT * EXCLUDE (issued_at) FROM ({ACTIVE_REVISIONS})"""

REFRESHED_COUNTY_TRENDS = f"""
SELECT a.*,
       CASE WHEN b.dem_shift IS NULL THEN 'added'
            WHEN {null_safe_equals_sql("dem_2016, dem_2020, rep_2016, rep_2020, dem_shift, rep_shift")}
            THEN 'same' ELSE 'changed' END AS status
FROM ({trends_sql(county=True, returns=f"({MERGED_RETURNS})")}) a
LEFT JOIN ({COUNTY_TRENDS}) b ON {null_safe_equals_sql("state, state_po, county_name")}"""

STATE_IMPACT = f"""
SELECT coalesce(a.state, b.state) AS state, coalesce(a.state_po, b.state_po) AS state_po,
       a.dem_shift AS old_shift, b.dem_shift AS new_shift,
       a.turnout_change AS old_turnout_change, b.turnout_change AS new_turnout_change,
       CASE WHEN a.dem_shift IS NULL THEN 'added' WHEN b.dem_shift IS NULL THEN 'removed'
            WHEN {null_safe_equals_sql("dem_shift, turnout_change")} THEN 'same' ELSE 'changed' END AS status
FROM ({STATE_TRENDS}) a
FULL JOIN ({trends_sql(county=False, returns=f"({MERGED_RETURNS})")}) b
  ON {null_safe_equals_sql("state, state_po")}"""

VERSION_HISTORY = f"""
SELECT revision_id, {KEY_COLUMNS}, withdrawn, candidatevotes, row_number() OVER result AS version_no,
       issued_at AS valid_from, lead(issued_at) OVER result AS valid_to,
       CASE WHEN NOT withdrawn AND NOT lag(withdrawn) OVER result
            THEN candidatevotes - lag(candidatevotes) OVER result END AS vote_change
FROM (SELECT DISTINCT ON (revision_id) * FROM return_revisions)
WINDOW result AS (PARTITION BY {KEY_COLUMNS} ORDER BY issued_at, revision_id)"""
