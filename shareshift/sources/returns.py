"""Read raw election returns from any supported source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shareshift.filesystem import StorageDirectory
from shareshift.scratch import materialize
from shareshift.sources.deliveries import read_folder_deliveries
from shareshift.sources.returns_csv import load_returns
from shareshift.sources.stored import StoredTable
from shareshift.sources.tables import RETURNS_TABLE, table_exists, read_table

CATALOG_PREFIX = "table:"


def get_loaded_returns_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the raw table written by the CSV load, partitioned by year so jobs scan only the elections they compare."""
    return StoredTable(spark, f"{folder}/{RETURNS_TABLE}", partition_by=["year"])


def is_catalog_table(source: str) -> bool:
    return str(source).startswith(CATALOG_PREFIX)


def read_returns(spark: SparkSession, source: str) -> DataFrame:
    """Read returns from ``table:<name>``, a data folder, the output folder of a load, or CSV files.

    CSV files are parsed eagerly into a scratch table, since most jobs scan the returns twice.
    """
    if is_catalog_table(source):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    if table_exists(spark, source, RETURNS_TABLE):
        return read_table(spark, source, RETURNS_TABLE)
    loaded_table = get_loaded_returns_table(spark, source)
    if loaded_table.exists():
        return loaded_table.read()
    return materialize(load_returns(read_folder_deliveries(spark, [source])))


def resolve_table_identifier(spark: SparkSession, source: str) -> list[str]:
    """Return a session-independent multipart SQL identifier for a catalog table or a data folder's returns."""
    if is_catalog_table(source):
        return source.removeprefix(CATALOG_PREFIX).split(".")
    return [
        "parquet",
        StorageDirectory(spark, source).absolute(f"{RETURNS_TABLE}.parquet"),
    ]
