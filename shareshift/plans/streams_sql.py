"""DuckDB SQL for the final results of :mod:`shareshift.plans.streams` that have no batch equivalent."""

from shareshift.plans.ingest_sql import LOADED_LINES
from shareshift.plans.marts_sql import staged_sql

STAGED_LINES = staged_sql(f"({LOADED_LINES})", keep="file_name, line_no,")

DAILY_ACTIVITY = """
SELECT state, make_timestamp(epoch_us(issued_at))::DATE AS issued_day, count(*) AS n_revisions,
       count(*) FILTER (withdrawn) AS n_withdrawn,
       count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000) AS n_late,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT ON (revision_id) * FROM return_revisions) GROUP BY ALL"""
