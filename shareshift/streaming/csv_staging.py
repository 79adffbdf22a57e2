"""Incrementally ingest and stage CSV files with exactly-once semantics.

Each micro-batch adds one partition to the staged lines and one to the digests of processed files.
A partition is written to a temporary directory and renamed once complete, so readers never see a
partial batch, and a batch replayed after a restart skips the partitions it already committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shareshift.filesystem import StorageDirectory
from shareshift.operators.staging import stage
from shareshift.schema import RETURN_TYPES
from shareshift.sources.deliveries import (
    CSV_FILE_GLOB,
    Deliveries,
    read_folder_deliveries,
    read_table_deliveries,
)
from shareshift.sources.returns_csv import parse_returns
from shareshift.sources.tables import FILES_TABLE, table_exists, stream_table
from shareshift.streaming.common import start_foreach_batch_with_id

STAGED_LINES = "staged_lines"
STAGED_FILES = "staged_files"
STAGED_COLUMN_TYPES = {
    "file_name": "string",
    "line_no": "bigint",
    **RETURN_TYPES,
    "vote_share_pct": "double",
}
FILES_PER_BATCH = 10_000
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_csv_staging(
    spark: SparkSession, source: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends the valid lines of each new file to the staging table.

    ``source`` is either a data directory with a files table or a directory of CSV files. For the
    latter, only the paths of new files are streamed. The batch reader then reads the files in
    splits, so there is no limit on file size.
    """
    is_table_source = table_exists(spark, source, FILES_TABLE)
    if is_table_source:
        file_stream = stream_table(spark, source, FILES_TABLE)
    else:
        options = {
            "pathGlobFilter": CSV_FILE_GLOB,
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": FILES_PER_BATCH,
        }
        file_stream = spark.readStream.load(
            str(source), "binaryFile", BINARY_FILE_SCHEMA, **options
        ).select("path")

    def stage_batch(batch_df: DataFrame, number: int) -> None:
        paths = [] if is_table_source else [row.path for row in batch_df.collect()]
        if is_table_source or paths:
            deliveries = (
                read_table_deliveries(batch_df)
                if is_table_source
                else read_folder_deliveries(batch_df.sparkSession, paths)
            )
            _stage_new_files(deliveries, folder, number)

    return start_foreach_batch_with_id(
        file_stream, "append", stage_batch, f"{folder}/{STAGED_LINES}", interval
    )


def read_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read_batches(spark, f"{folder}/{STAGED_LINES}", STAGED_COLUMN_TYPES)


def _stage_new_files(deliveries: Deliveries, folder: str, number: int) -> None:
    files_df = deliveries.marked_files()
    seen_digests_df = _read_batches(
        files_df.sparkSession, f"{folder}/{STAGED_FILES}", {"digest": "string"}
    )
    files_df = files_df.join(
        seen_digests_df.selectExpr("digest", "true AS seen"), "digest", "left"
    )
    lines_df = parse_returns(
        deliveries.chunks_without(files_df.filter("repeated OR seen"))
    )
    # Commit the lines before the digests: if the job stops in between, the replay still treats the same files as new.
    _add_batch(
        stage(lines_df, keep=("file_name", "line_no")),
        f"{folder}/{STAGED_LINES}",
        number,
    )
    _add_batch(
        files_df.filter("NOT repeated AND seen IS NULL").select("digest"),
        f"{folder}/{STAGED_FILES}",
        number,
    )


def _add_batch(rows: DataFrame, path: str, number: int) -> None:
    table_dir = StorageDirectory(rows.sparkSession, path)
    partition_name = f"batch={number}"
    temp_name = f"_pending-{uuid.uuid4().hex}"
    if not table_dir.has(partition_name):
        rows.write.parquet(f"{table_dir.path}/{temp_name}")
        table_dir.rename(temp_name, partition_name)


def _read_batches(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    return (
        spark.read.schema(schema)
        .parquet(*([path] if StorageDirectory(spark, path).has("") else []))
        .select(*types)
    )
