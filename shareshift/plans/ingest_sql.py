"""DuckDB SQL equivalents of :mod:`shareshift.plans.ingest`, for the default comparison."""

from __future__ import annotations

from shareshift.plans.marts_sql import RETURN_COLUMNS, trends_sql
from shareshift.schema import RETURN_TYPES


def fields_sql(line: str) -> str:
    """Return SQL that parses a CSV line into unquoted fields, or null if the line is malformed."""
    field_pattern = '("([^"]|"")*"|[^",]*),'
    return f"""
    CASE WHEN regexp_full_match({line} || ',', '({field_pattern})+') THEN
      [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
       FOR f IN regexp_extract_all({line} || ',', '{field_pattern}', 1)]
    END"""


_HAS_VALID_HEADER = " AND ".join(
    f"len([n FOR n IN names IF lower(n) = '{name}']) = 1" for name in RETURN_TYPES
)
_RAW_COLUMNS = ", ".join(
    f"nullif(fields[list_position([lower(n) FOR n IN names], '{name}')], 'NA') AS {name}"
    for name in RETURN_TYPES
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast({name} AS {data_type}) AS {name}"
    for name, data_type in RETURN_TYPES.items()
)

VALIDATED_FILES = rf"""
SELECT *, CASE WHEN repeated THEN 'repeated_file'
               WHEN ({_HAS_VALID_HEADER}) IS NOT TRUE THEN 'bad_header' END AS file_reason
FROM (
  SELECT *, CASE WHEN lines[1] <> '' THEN {fields_sql("lines[1]")} END AS names
  FROM (
    SELECT file_id, file_name,
           file_id > min(file_id) OVER (PARTITION BY file_name, csv_text) AS repeated,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM return_files
  )
)"""

DATA_LINES = f"""
SELECT *, {fields_sql("raw_line")} AS fields
FROM (SELECT file_id, file_name, file_reason, names,
             generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS raw_line
      FROM ({VALIDATED_FILES}))
WHERE line_no > 1 AND raw_line <> ''"""

VALIDATED_LINES = f"""
SELECT *, CASE WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_fields'
               WHEN NOT (regexp_full_match(year, '-?[0-9]{{1,9}}')
                         AND regexp_full_match(candidatevotes, '-?[0-9]{{1,18}}')
                         AND regexp_full_match(totalvotes, '-?[0-9]{{1,18}}')) THEN 'bad_number'
          END AS reason
FROM (SELECT *, {_RAW_COLUMNS} FROM ({DATA_LINES}) WHERE file_reason IS NULL)"""

LOADED_LINES = f"""
SELECT file_id, file_name, line_no, {_TYPED_COLUMNS} FROM ({VALIDATED_LINES}) WHERE reason IS NULL"""

LOADED_RETURNS = f"SELECT file_id, line_no, {RETURN_COLUMNS} FROM ({LOADED_LINES})"

REJECTS = f"""
SELECT file_id, line_no, reason, raw_line FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, file_reason, NULL FROM ({VALIDATED_FILES}) WHERE file_reason IS NOT NULL"""

INFERRED_TYPES = rf"""
WITH headers AS (
  SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
  FROM ({VALIDATED_FILES})
), cells AS (
  SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
  FROM ({DATA_LINES}) WHERE len(fields) = len(names)
)
SELECT file_id, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(nullif(cell, 'NA'), '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(nullif(cell, 'NA'), '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (cell <> 'NA') AS n_values, count(*) FILTER (cell = 'NA') AS n_nulls
FROM headers LEFT JOIN cells USING (file_id, column_no) GROUP BY ALL"""

MARTS_FROM_CSV = f"""
WITH loaded AS MATERIALIZED ({LOADED_RETURNS})
SELECT 'county' AS grain, * FROM ({trends_sql(county=True, returns="loaded")})
UNION ALL BY NAME
SELECT 'state' AS grain, * FROM ({trends_sql(county=False, returns="loaded")})"""

RELEASE_DIFF = f"""
WITH delivered AS MATERIALIZED ({LOADED_RETURNS}), kept AS (
  FROM election_returns r SEMI JOIN delivered d
    ON (r.year, r.state, r.county_name) IS NOT DISTINCT FROM (d.year, d.state, d.county_name)
), old_results AS (
  SELECT struct_pack(year, state, county_name, candidate, party, mode) AS result,
         sum(candidatevotes)::BIGINT AS old_votes, max(totalvotes) AS old_total
  FROM kept GROUP BY 1
), new_results AS (
  SELECT struct_pack(year, state, county_name, candidate, party, mode) AS result,
         sum(candidatevotes)::BIGINT AS new_votes, max(totalvotes) AS new_total
  FROM delivered GROUP BY 1
)
SELECT unnest(coalesce(o.result, n.result)),
       CASE WHEN o.result IS NULL THEN 'added' WHEN n.result IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_votes, new_votes, old_total, new_total
FROM old_results o FULL JOIN new_results n ON o.result IS NOT DISTINCT FROM n.result
WHERE change <> 'changed' OR (old_votes, old_total) IS DISTINCT FROM (new_votes, new_total)"""

RETURNS_AFTER_RELEASE = f"""
WITH delivered AS MATERIALIZED ({LOADED_RETURNS})
SELECT {RETURN_COLUMNS}, file_id, line_no FROM delivered
UNION ALL
SELECT {RETURN_COLUMNS}, NULL, NULL FROM election_returns r ANTI JOIN delivered d
  ON (r.year, r.state, r.county_name) IS NOT DISTINCT FROM (d.year, d.state, d.county_name)"""
