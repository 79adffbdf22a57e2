"""Mart aggregates shared by the state and county reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    struct,
)

from shareshift.config import Comparison
from shareshift.functions.numeric import exact_mean

# Percentage points by which a scatter plot's no-change line extends past the data at each end.
AXIS_PADDING = 2


def shift_aggregates(count_alias: str, comparison: Comparison) -> list[Column]:
    """Return aggregates for the row count, the count of strictly positive shifts and the unweighted mean shift."""
    shift = col(comparison.shift)
    return [
        count("*").alias(count_alias),
        count_if(shift > 0).alias("n_gained"),
        exact_mean(shift).alias("avg_shift"),
    ]


def share_bounds(
    comparison: Comparison, padding: int = AXIS_PADDING
) -> dict[str, Column]:
    """Return the ``lo`` and ``hi`` endpoints of the no-change line, based on both years' truncated shares."""
    return {
        "lo": F.min(least(*comparison.focus_shares).cast("bigint") - padding),
        "hi": F.max(greatest(*comparison.focus_shares).cast("bigint") + padding),
    }


def alias_columns(aggregates: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in aggregates.items()]


def name_sort_keys(name_columns: Sequence[str]) -> list[Column]:
    """Return the tie-breaking sort keys used in all reports: ascending by code point, nulls last."""
    return [asc_nulls_last(name) for name in name_columns]


def shift_rank_key(comparison: Comparison, name_columns: Sequence[str]) -> Column:
    """Build an ordering key for ``min_by`` and ``max_by``: shift descending, then :func:`name_sort_keys`."""
    tie_breakers = [key for name in name_columns for key in (isnull(name), col(name))]
    return struct(-col(comparison.shift), *tie_breakers)
