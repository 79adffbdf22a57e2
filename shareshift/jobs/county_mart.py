"""A persisted county mart that is updated incrementally by recomputing only stale counties.

A county is stale if its own returns changed, or if its state started or stopped falling back to
per-channel votes. To detect the latter, the mart is stored with the states and years that had
total rows when it was computed. It is partitioned by a hash bucket of the state, so an update
reads only the partitions of the affected states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit, pmod

from shareshift.config import DEFAULT, Comparison
from shareshift.operators import reconcile, views
from shareshift.operators.joins import (
    broadcast_if_small,
    collect_if_few_rows,
    fits_broadcast_limit,
    join_null_safe,
    join_salted,
    join_skewed,
)
from shareshift.operators.reconcile import COUNTY_GRAIN
from shareshift.operators.revisions import (
    REMOVED,
    REVISION_KEY,
    SAME,
    compare_versions,
    get_latest_revisions,
)
from shareshift.operators.staging import stage
from shareshift.operators.trends import compare_counties
from shareshift.scratch import materialize
from shareshift.sources.stored import StoredTable

STATE_GROUP = "state_group"
NUM_STATE_GROUPS = 16


def with_state_group(df: DataFrame) -> DataFrame:
    """Add the partition column for county tables, a hash bucket of the state."""
    return df.withColumn(STATE_GROUP, pmod(F.hash("state"), lit(NUM_STATE_GROUPS)))


class StoredCountyMart:
    """The county mart stored in ``output_dir``. Every method is safe to rerun after an interruption."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        comparison: Comparison = DEFAULT,
        keep_history: bool = True,
    ) -> None:
        self._comparison = comparison
        self._rows = StoredTable(
            spark,
            f"{output_dir}/{views.COUNTY_MART_VIEW}",
            COUNTY_GRAIN.place,
            [STATE_GROUP],
            keep_history,
        )
        self._totals = StoredTable(
            spark, f"{output_dir}/years_with_totals", keep_history=keep_history
        )
        self._unrevised_totals = StoredTable(
            spark, f"{output_dir}/unrevised_total_rows"
        )

    def read(self) -> DataFrame:
        return self._rows.read().drop(STATE_GROUP)

    def exists(self) -> bool:
        return self._rows.exists() and self._totals.exists()

    def build(self, returns: DataFrame) -> None:
        """Compute and write the full mart, along with the count of total-mode rows per state and year."""
        staged = self._staged(returns)
        counts = (
            reconcile.select_total_rows(staged, self._comparison)
            .groupBy("state", "year")
            .count()
        )
        self._replace(
            self._tally(staged), self._unrevised_totals.replace(counts).drop("count")
        )

    def refresh(self, returns: DataFrame, revisions: DataFrame) -> DataFrame:
        """Apply all ``revisions`` to date to the ``returns`` from which the mart was built.

        The returns are scanned once for the revised counties, and again only if a state's fallback
        status changed. Returns the added, changed and removed rows, labelled by ``status``.
        """
        latest_revisions = materialize(
            get_latest_revisions(
                reconcile.filter_comparison_years(revisions, self._comparison)
            )
        )
        revised_counties = _CountyKeySet(latest_revisions)
        superseded_keys = broadcast_if_small(
            latest_revisions.select(*REVISION_KEY, lit(-1).alias("count")), stored=True
        )
        affected_returns = revised_counties.only(
            reconcile.filter_comparison_years(returns, self._comparison)
        )
        # "count" is a row-count delta: -1 for a superseded row, 1 for a revision, and null otherwise.
        old_df = self._staged(
            join_null_safe(affected_returns, superseded_keys, REVISION_KEY, "left"),
            "count",
        )
        new_df = self._staged(
            latest_revisions.filter("NOT withdrawn").withColumn("count", lit(1)),
            "count",
        )
        combined_df = materialize(old_df.unionByName(new_df))

        count_deltas = combined_df.filter(
            col("mode") == self._comparison.total_mode
        ).select("state", "year", "count")
        counts = (
            self._unrevised_totals.read()
            .union(count_deltas)
            .groupBy("state", "year")
            .agg(F.sum("count").alias("n"))
        )
        years_with_totals = _materialize_state_years(counts.filter("n > 0").drop("n"))
        stale_filter = _StaleCountyFilter(
            revised_counties, self._switched_states(years_with_totals)
        )
        unrevised_df = revised_counties.all_but(
            self._staged(stale_filter.in_switched_states(returns))
        )
        current_df = combined_df.filter("count IS DISTINCT FROM -1").drop("count")
        return self._update(
            stale_filter,
            self._tally(current_df.unionByName(unrevised_df)),
            years_with_totals,
        )

    def absorb(self, changed_tallies: DataFrame, all_tallies: DataFrame) -> None:
        """Update the mart for appended returns, given the changed tallies and all tallies to date with their state group."""
        if not self.exists():
            self._replace(
                all_tallies,
                _materialize_state_years(
                    all_tallies.filter("has_total").select("state", "year").distinct()
                ),
            )
            return
        reported_state_years = changed_tallies.filter("has_total").select(
            "state", "year"
        )
        years_with_totals = _materialize_state_years(
            reported_state_years.unionByName(self._totals.read()).distinct()
        )
        stale_filter = _StaleCountyFilter(
            _CountyKeySet(changed_tallies), self._switched_states(years_with_totals)
        )
        self._update(stale_filter, stale_filter.among(all_tallies), years_with_totals)

    def _staged(self, returns: DataFrame, *extra_columns: str) -> DataFrame:
        return reconcile.filter_comparison_years(
            stage(returns, extra_columns), self._comparison
        )

    def _tally(self, staged: DataFrame) -> DataFrame:
        return reconcile.tally_votes(staged, COUNTY_GRAIN, self._comparison)

    def _fallback(self, years_with_totals: DataFrame) -> DataFrame:
        return reconcile.find_fallback_states(years_with_totals, self._comparison)

    def _replace(self, tallies: DataFrame, years_with_totals: DataFrame) -> None:
        mart = compare_counties(
            tallies, self._fallback(years_with_totals), self._comparison
        )
        self._rows.replace(with_state_group(mart).hint("rebalance", STATE_GROUP))
        self._totals.replace(years_with_totals)

    def _switched_states(self, years_with_totals: DataFrame) -> DataFrame:
        old_and_new_fallbacks = self._fallback(self._totals.read()).unionByName(
            self._fallback(years_with_totals)
        )
        return (
            old_and_new_fallbacks.groupBy("state")
            .count()
            .filter(col("count") == 1)
            .select("state")
        )

    def _update(
        self,
        stale_filter: _StaleCountyFilter,
        tallies: DataFrame,
        years_with_totals: DataFrame,
    ) -> DataFrame:
        recomputed_df = compare_counties(
            tallies, self._fallback(years_with_totals), self._comparison
        )
        diff_df = compare_versions(
            stale_filter.among(self._rows.read()), recomputed_df, COUNTY_GRAIN.place
        )
        changes = materialize(
            diff_df.filter(col("status") != SAME).select(
                *COUNTY_GRAIN.place, "new.*", "status"
            )
        )
        # Merge the mart rows first, so a rerun after a failure between the writes detects the same fallback changes.
        self._rows.merge(with_state_group(changes), deleted=col("status") == REMOVED)
        self._totals.replace(years_with_totals)
        return changes


def _materialize_state_years(state_years: DataFrame) -> DataFrame:
    local_df = collect_if_few_rows(state_years)
    return materialize(state_years) if local_df is None else local_df.coalesce(1)


class _CountyKeySet:
    """The county keys of a persisted table. If they are too large to broadcast, joins salt the hot keys."""

    def __init__(self, stored: DataFrame) -> None:
        self.keys = stored.select(*COUNTY_GRAIN.area)
        self._small = fits_broadcast_limit(self.keys)

    def only(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def all_but(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._small:
            return join_null_safe(df, broadcast(self.keys), COUNTY_GRAIN.area, how)
        return join_skewed(df, self.keys.distinct(), COUNTY_GRAIN.area, df.columns, how)


class _StaleCountyFilter:
    """Selects the rows that belong to the given counties or to any of the given states.

    There are almost always few enough states to use an ``IN`` predicate that is pushed down to the scans.
    """

    def __init__(self, counties: _CountyKeySet, states: DataFrame) -> None:
        local_df = collect_if_few_rows(states)
        self._counties = counties
        self._states = states if local_df is None else local_df
        self._names = (
            None if local_df is None else [row.state for row in local_df.collect()]
        )
        affected_states = with_state_group(
            counties.keys.select("state").union(self._states)
        )
        self._groups = affected_states.agg(collect_set(STATE_GROUP)).first()[0]

    def in_switched_states(self, df: DataFrame) -> DataFrame:
        if self._names is None:
            return join_salted(df, self._states, ["state"], "county_name", "left_semi")
        return df.filter(col("state").isin(self._names))

    def among(self, stored: DataFrame) -> DataFrame:
        """Return the stale rows of a table partitioned by state group."""
        pruned_df = stored.filter(col(STATE_GROUP).isin(self._groups))
        return self._counties.only(pruned_df).unionByName(
            self._counties.all_but(self.in_switched_states(pruned_df))
        )
