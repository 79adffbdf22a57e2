"""Publish the mart rows that pass data quality checks, and quarantine the rest with their quality flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, greatest, least, lit, when, zeroifnull

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.nulls import all_not_null
from shareshift.functions.numeric import to_hundredths
from shareshift.operators import views
from shareshift.operators.reconcile import COUNTY_GRAIN, STATE_GRAIN, Grain
from shareshift.operators.trends import union_marts
from shareshift.scratch import materialize
from shareshift.sources.stored import publish_tables

SOUND_STATES = "tested_state_trends"
SOUND_COUNTIES = "tested_county_trends"
QUARANTINE = "quarantined_trends"
QUALITY_FLAGS = ("unnamed", "split_place", "out_of_range", "overfull")

# Maximum sum of two rounded shares of the same total, in basis points.
MAX_TOTAL_SHARE_BPS = 10_001


def with_quality_flags(
    mart: DataFrame, grain: Grain, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Add the four ``QUALITY_FLAGS`` columns, which are never null. Null shares are treated as 0.

    ``split_place`` flags a place with rows under several postal codes, so its window partitions are small.
    """
    share_bps = {name: to_hundredths(zeroifnull(name)) for name in comparison.shares}
    share_sums = [
        sum(share_bps[party.share_in(year)] for party in comparison.parties)
        for year in comparison.years
    ]
    return mart.withColumns(
        {
            "unnamed": ~all_not_null(*grain.place),
            "split_place": count("*").over(Window.partitionBy(*grain.area)) > 1,
            "out_of_range": (least(*share_bps.values()) < 0)
            | (greatest(*share_bps.values()) > 10_000),
            "overfull": greatest(*share_sums) > MAX_TOTAL_SHARE_BPS,
        }
    )


def publish_validated_marts(
    states: DataFrame,
    counties: DataFrame,
    output_dir: str,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Overwrite the validated marts and the quarantine table, register them as SQL views, and return all written rows."""
    states = materialize(with_quality_flags(states, STATE_GRAIN, comparison))
    counties = materialize(with_quality_flags(counties, COUNTY_GRAIN, comparison))
    is_invalid = greatest(*QUALITY_FLAGS)
    tables = {
        SOUND_STATES: states.filter(~is_invalid).drop(*QUALITY_FLAGS),
        SOUND_COUNTIES: counties.filter(~is_invalid).drop(*QUALITY_FLAGS),
        QUARANTINE: union_marts(states, counties).filter(is_invalid),
    }
    published = {
        name: views.publish_view(df, name)
        for name, df in publish_tables(output_dir, tables).items()
    }
    valid_df = union_marts(
        published[SOUND_STATES], published[SOUND_COUNTIES]
    ).withColumns(dict.fromkeys(QUALITY_FLAGS, lit(False)))
    status = when(is_invalid, "quarantined").otherwise("published")
    return valid_df.unionByName(published[QUARANTINE]).withColumn("status", status)
