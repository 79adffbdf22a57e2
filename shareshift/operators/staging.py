"""Staging: filter the raw returns to rows with usable vote counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shareshift.functions.numeric import round2
from shareshift.schema import RETURN_TYPES, require_return_columns

USABLE_COUNTS_PREDICATE = "totalvotes > 0 AND candidatevotes IS NOT NULL"
ROW_SHARE_EXPR = "try_divide(candidatevotes * 100D, totalvotes)"


def has_usable_counts() -> Column:
    return expr(USABLE_COUNTS_PREDICATE)


def stage(returns: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Filter to usable rows and select the ``keep`` columns, the nine return columns and each row's vote share.

    No cleaning is applied: duplicates, negative votes and inconsistent spellings all reach the marts,
    and the quality checks report on them.
    """
    require_return_columns(returns)
    return returns.filter(has_usable_counts()).select(
        *keep, *RETURN_TYPES, round2(ROW_SHARE_EXPR).alias("vote_share_pct")
    )
