"""Read input tables from ``<data_dir>/<name>.parquet``, which may be a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shareshift.filesystem import StorageDirectory

RETURNS_TABLE = "election_returns"
FILES_TABLE = "return_files"
REVISIONS_TABLE = "return_revisions"
SELECTIONS_TABLE = "dashboard_selections"
PRESETS_TABLE = "region_presets"

BYTES_PER_BATCH = 2**40
MIN_SPLIT_BYTES = 4 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return StorageDirectory(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is too small for one split per core."""
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    file_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df.repartition(cores) if file_bytes < cores * MIN_SPLIT_BYTES else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing and new files in micro-batches of bounded size."""
    path = table_path(data_dir, name)
    # The file stream source needs a folder or a glob, so use a glob that matches only this path.
    path_glob = f"{path[:-1]}[{path[-1]}]"
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path_glob)
    )
