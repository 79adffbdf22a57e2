"""Build the raw table, the staging table and both marts from delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from shareshift.config import DEFAULT, Comparison
from shareshift.operators import views
from shareshift.operators.history import COUNTY_KEY, RESULT_KEY
from shareshift.operators.joins import join_lookup
from shareshift.operators.staging import stage
from shareshift.operators.trends import build_trend_marts
from shareshift.schema import RETURN_TYPES
from shareshift.sources.deliveries import Deliveries
from shareshift.sources.returns import get_loaded_returns_table
from shareshift.sources.returns_csv import find_rejects, load_returns
from shareshift.sources.stored import StoredTable, publish_tables

QUARANTINE_TABLE = "csv_quarantine"


def write_raw_returns(deliveries: Deliveries, output_dir: str) -> DataFrame:
    """Write the loaded records to the raw returns table, so other jobs can use ``output_dir`` as their source."""
    return get_loaded_returns_table(deliveries.files.sparkSession, output_dir).replace(
        load_returns(deliveries)
    )


def quarantine_rejects(deliveries: Deliveries, output_dir: str) -> DataFrame:
    """Overwrite the quarantine table with all input rejected by the load."""
    return StoredTable(
        deliveries.files.sparkSession, f"{output_dir}/{QUARANTINE_TABLE}"
    ).replace(find_rejects(deliveries))


def apply_release(returns: DataFrame, release: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite all rows of each county and year in ``release`` in a persisted copy of ``returns``.

    Later calls update the existing copy, so releases are cumulative and reapplying one is
    idempotent. Rows that did not come from a release have a null ``file_id`` and ``line_no``.
    """
    table = get_loaded_returns_table(returns.sparkSession, output_dir)
    columns = [*RETURN_TYPES, "file_id", "line_no"]
    existing_df = (
        table.read().select(*columns)
        if table.exists()
        else returns.select(*RETURN_TYPES)
    )
    # Existing and new rows are written separately; a union with this empty DataFrame widens both to one schema.
    schema_df = (
        release.select(*columns)
        .unionByName(existing_df, allowMissingColumns=True)
        .limit(0)
    )

    def get_retained_rows(new_df: DataFrame) -> DataFrame:
        retained_df = join_lookup(
            existing_df,
            _release_years_by_county(new_df),
            RESULT_KEY,
            existing_df.columns,
            "left_anti",
            listed="year",
        )
        return schema_df.unionByName(retained_df, allowMissingColumns=True)

    return table.replace(
        schema_df.unionByName(release.select(*columns)), further=get_retained_rows
    )


def build_marts(
    returns: DataFrame, output_dir: str, comparison: Comparison = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """Write the staging table and then both marts, register each as a SQL view, and return the two marts.

    Staging is partitioned by year, so the source is parsed once and the marts read only two partitions.
    """
    spark = returns.sparkSession
    staged = StoredTable(
        spark, f"{output_dir}/{views.STAGED_VIEW}", partition_by=["year"]
    ).replace(stage(returns))
    states, counties = build_trend_marts(
        views.publish_view(staged, views.STAGED_VIEW), comparison
    )
    marts = publish_tables(
        output_dir, {views.STATE_MART_VIEW: states, views.COUNTY_MART_VIEW: counties}
    )
    states, counties = (views.publish_view(df, name) for name, df in marts.items())
    return states, counties


def _release_years_by_county(release: DataFrame) -> DataFrame:
    """Return one row per county in the release, with its distinct years as the array column ``year``."""
    # Null years must match too, and collect_list drops nulls unless they are wrapped in a struct.
    years = collect_list(struct("year"))["year"]
    return (
        release.select(*RESULT_KEY)
        .distinct()
        .groupBy(*COUNTY_KEY)
        .agg(years.alias("year"))
    )
