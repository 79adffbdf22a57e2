"""The names under which readers who use SQL find the raw returns, staging and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shareshift.config import DEFAULT, Comparison
from shareshift.operators.staging import stage
from shareshift.operators.trends import build_county_trends, state_trends

RAW_VIEW = "election_data"
STAGED_VIEW = "stg_election"
STATE_MART_VIEW = "mart_state_trends"
COUNTY_MART_VIEW = "mart_county_trends"
DOCUMENTED_MART_VIEWS = ("documented_state_trends", "documented_county_trends")


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Give ``rows`` a name in this session, in place of any earlier view, and pass them on."""
    rows.createOrReplaceTempView(name)
    return rows


def publish_views(returns: DataFrame, comparison: Comparison = DEFAULT) -> None:
    """Publish all four relations. The views hold plans and no rows, so filters reach the scan."""
    staged = publish_view(stage(publish_view(returns, RAW_VIEW)), STAGED_VIEW)
    publish_view(state_trends(staged, comparison), STATE_MART_VIEW)
    publish_view(build_county_trends(staged, comparison), COUNTY_MART_VIEW)
