"""Source tables of a data folder, and the derived DataFrames that most jobs use as input."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shareshift.config import DEFAULT, Comparison
from shareshift.operators import trends
from shareshift.operators.history import build_county_history
from shareshift.operators.reconcile import COUNTY_GRAIN
from shareshift.operators.selection import filter_reportable, explode_regions
from shareshift.operators.staging import stage
from shareshift.scratch import materialize
from shareshift.sources import tables
from shareshift.sources.presets import build_us_region_presets
from shareshift.sources.returns import is_catalog_table, read_returns


@dataclass(frozen=True)
class JobInputs:
    """Job inputs from a data folder or a returns-only source. Each table is read lazily on first access.

    If ``state`` is set, staging and everything downstream are filtered to that state, starting at the scan.
    """

    spark: SparkSession
    data_dir: str
    comparison: Comparison = DEFAULT
    state: str | None = None

    @cached_property
    def returns(self) -> DataFrame:
        return read_returns(self.spark, self.data_dir)

    @cached_property
    def revisions(self) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, tables.REVISIONS_TABLE)

    @cached_property
    def selections(self) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, tables.SELECTIONS_TABLE)

    @cached_property
    def presets(self) -> DataFrame:
        """The data folder's region presets, falling back to the built-in US presets."""
        if is_catalog_table(self.data_dir) or not tables.table_exists(
            self.spark, self.data_dir, tables.PRESETS_TABLE
        ):
            return build_us_region_presets(self.spark)
        return tables.read_table(self.spark, self.data_dir, tables.PRESETS_TABLE)

    @cached_property
    def staged(self) -> DataFrame:
        staged = stage(self.returns)
        return (
            staged
            if self.state is None
            else staged.filter(staged["state"] == self.state)
        )

    @property
    def history(self) -> DataFrame:
        return build_county_history(self.staged, self.comparison)

    @property
    def states(self) -> DataFrame:
        """The reportable rows of the state mart."""
        return filter_reportable(trends.state_trends(self.staged, self.comparison))

    @property
    def states_by_region(self) -> DataFrame:
        return explode_regions(self.states, self.presets)

    @property
    def counties(self) -> DataFrame:
        """The reportable rows of the county mart."""
        return filter_reportable(
            trends.build_county_trends(self.staged, self.comparison)
        )

    @cached_property
    def county_points(self) -> DataFrame:
        """The focus party's columns of :attr:`counties`, materialized for reports that read them repeatedly."""
        return materialize(
            self.counties.select(
                *COUNTY_GRAIN.place,
                *self.comparison.focus_shares,
                self.comparison.shift,
            )
        )
