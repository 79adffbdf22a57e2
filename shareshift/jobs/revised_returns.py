"""Merge revisions into a persisted copy of the raw returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shareshift.operators.joins import join_null_safe
from shareshift.operators.revisions import (
    REVISION_KEY,
    to_revised_schema,
    get_latest_revisions,
)
from shareshift.sources.stored import StoredTable


class RevisedReturns:
    """The revised returns table, plus a ledger table with the latest revision for each key.

    The ledger keeps withdrawals as tombstones, so feeds can be merged in any order: a late-arriving
    older revision neither overwrites a newer one nor restores a withdrawn result.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._returns = StoredTable(
            spark, f"{output_dir}/revised_returns", REVISION_KEY
        )
        self._ledger = StoredTable(
            spark, f"{output_dir}/winning_revisions", REVISION_KEY
        )

    def copy_if_missing(self, returns: DataFrame) -> None:
        if not self._returns.exists():
            self._returns.replace(to_revised_schema(returns))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert revisions and delete withdrawn results. Idempotent; only changed results are written."""
        latest_revisions = get_latest_revisions(revisions)
        if self._ledger.exists():
            existing_revisions = join_null_safe(
                self._ledger.read(),
                latest_revisions.select(*REVISION_KEY),
                REVISION_KEY,
                "left_semi",
            )
            latest_revisions = get_latest_revisions(
                latest_revisions.unionByName(existing_revisions)
            )
        self._returns.merge(
            self._ledger.merge(latest_revisions), deleted=col("withdrawn")
        )

    def read(self) -> DataFrame:
        return self._returns.read()
