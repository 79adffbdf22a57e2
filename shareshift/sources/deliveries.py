"""Read delivered text files as *chunks*: blocks of consecutive lines that can be parsed independently.

Lines end in LF or CRLF, and a leading byte order mark is stripped. Text is parsed in the stage
that reads it; duplicate deliveries are detected using only digests and file IDs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    inline_outer,
    input_file_name,
    isnull,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    sha2,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from shareshift.filesystem import input_files
from shareshift.operators.joins import broadcast_if_few_rows, join_lookup
from shareshift.operators.ordering import with_position
from shareshift.scratch import materialize
from shareshift.sources.tables import FILES_TABLE, table_exists, read_table

CHUNK_LINES = 1000
MAX_SINGLE_TASK_BYTES = 32 * 2**20
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
CSV_FILE_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
COMPRESSED_FILE_GLOB = "*.[cC][sS][vV]{.gz,.bz2}"


class Deliveries(NamedTuple):
    """Metadata and chunked contents of the delivered files.

    ``files`` has ``file_id, file_name, header, digest``; equal digests mean equal name and text.
    ``chunks`` has ``file_id, file_name, header, lines`` and the 1-based line number ``first_line``.
    """

    files: DataFrame
    chunks: DataFrame

    def marked_files(self) -> DataFrame:
        """Return the files with a ``repeated`` flag, true where a lower ``file_id`` has the same digest."""
        first_ids_df = (
            self.files.groupBy("digest")
            .agg(F.min("file_id").alias("first_id"))
            .drop("digest")
        )
        joined_df = self.files.join(
            first_ids_df, col("file_id") == col("first_id"), "left"
        )
        return joined_df.withColumn("repeated", isnull("first_id")).drop("first_id")

    def chunks_without(self, excluded_files_df: DataFrame) -> DataFrame:
        return self.chunks.join(
            broadcast_if_few_rows(excluded_files_df.select("file_id")),
            "file_id",
            "left_anti",
        )

    def first_chunks(self) -> DataFrame:
        """Return the chunks of the deduplicated files, keeping the lowest ``file_id`` per digest."""
        return self.chunks_without(self.marked_files().filter("repeated"))


def read_deliveries(spark: SparkSession, source: str) -> Deliveries:
    """Read deliveries from a data folder's delivered-files table, a folder of CSV files or a single file."""
    if table_exists(spark, source, FILES_TABLE):
        return read_table_deliveries(read_table(spark, source, FILES_TABLE))
    return read_folder_deliveries(spark, [source])


def read_table_deliveries(
    table_df: DataFrame, max_task_bytes: int = MAX_SINGLE_TASK_BYTES
) -> Deliveries:
    """Read deliveries from a table with one row per file: ``file_id, file_name, csv_text``.

    Chunks of files larger than ``max_task_bytes`` are repartitioned before parsing. If there are no
    such files but the table has too few partitions to keep the cores busy, all chunks are repartitioned.
    """
    text = col("csv_text")
    size = octet_length("csv_text")
    body = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    body = replace(body, lit("\r\n"), lit("\n"))
    header = substring_index(body, "\n", 1).alias("header")
    stats_cols = [size.alias("size"), spark_partition_id().alias("task")]
    files_df = materialize(
        table_df.select("file_id", "file_name", header, _digest(text), *stats_cols)
    )

    def to_chunks(df: DataFrame) -> DataFrame:
        def build_chunk(start: Column) -> Column:
            return struct(
                start.alias("first_line"),
                F.slice("all_lines", start, CHUNK_LINES).alias("lines"),
            )

        chunks = transform(
            sequence(lit(1), F.size("all_lines"), lit(CHUNK_LINES)), build_chunk
        )
        return (
            df.select("file_id", "file_name", split(body, "\n").alias("all_lines"))
            .withColumns({"header": get("all_lines", 0), "chunks": chunks})
            .select("file_id", "file_name", "header", inline_outer("chunks"))
        )

    max_file_bytes, n_tasks = files_df.agg(
        zeroifnull(F.max("size")), approx_count_distinct("task")
    ).first()
    cores = table_df.sparkSession.sparkContext.defaultParallelism
    if max_file_bytes > max_task_bytes:
        repartitioned_df = to_chunks(
            table_df.filter(size > max_task_bytes)
        ).repartition("file_id", "first_line")
        chunks_df = to_chunks(table_df.filter(size <= max_task_bytes)).union(
            repartitioned_df
        )
    else:
        chunks_df = (
            to_chunks(table_df)
            if 2 * n_tasks > cores
            else to_chunks(table_df).repartition(cores, "file_id", "first_line")
        )
    return Deliveries(files_df.drop("size", "task"), chunks_df)


def read_folder_deliveries(spark: SparkSession, paths: Sequence[str]) -> Deliveries:
    """Read deliveries from CSV files or, recursively, from folders, assigning file IDs in path order.

    Files of any size are read line by line, in splits if the compression codec is splittable. The
    digest covers the decoded lines, so neither compression nor a byte order mark changes it.
    """

    def read_text(file_glob: str, separator: str) -> DataFrame:
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path)) for path in paths
        ]
        text_df = spark.read.text(
            escaped_paths,
            lineSep=separator,
            pathGlobFilter=file_glob,
            recursiveFileLookup=True,
        )
        location = input_file_name().alias("location")
        return text_df.select(
            location, "_metadata.file_size", "_metadata.file_block_start", "value"
        )

    lines_df = read_text(CSV_FILE_GLOB, "\n")
    listing_df = _list_files_with_ids(lines_df, paths)
    chunks_df = _with_first_line_number(materialize(_chunk_lines(lines_df)))
    files_df = materialize(
        _build_file_metadata(
            listing_df,
            chunks_df,
            _detect_trailing_newlines(read_text(COMPRESSED_FILE_GLOB, ",")),
        )
    )

    def strip_carriage_return(line: Column, index: Column) -> Column:
        is_terminated = col("first_line") + index <= col("ended_lines")
        return when(
            is_terminated & line.endswith("\r"), left(line, length(line) - 1)
        ).otherwise(line)

    normalized_df = join_lookup(
        chunks_df, files_df.drop("digest"), ["location"], ["first_line"], stored=True
    ).select(
        "file_id",
        "file_name",
        "header",
        "first_line",
        transform("lines", strip_carriage_return).alias("lines"),
    )
    return Deliveries(files_df.drop("location", "ended_lines"), normalized_df)


def explode_lines(chunks_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode chunks into one row per line, with the text as ``raw_line`` and a 1-based per-file ``line_no``."""
    lines_df = chunks_df.select(
        *keep_cols, "first_line", posexplode_outer("lines").alias("offset", "raw_line")
    )
    return lines_df.select(
        *keep_cols,
        (col("first_line").cast("bigint") + col("offset")).alias("line_no"),
        "raw_line",
    )


def _digest(content: Column) -> Column:
    return sha2(concat(sha2("file_name", 256), content), 256).alias("digest")


def _list_files_with_ids(scan_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return ``file_id, file_name, location`` for all input files, including empty ones that the scan skips."""
    locations_df = input_files(scan_df)
    if locations_df.isEmpty():
        raise FileNotFoundError(
            f"there are no CSV files at {', '.join(map(str, paths))}"
        )
    file_name = url_decode(
        replace(substring_index("location", "/", -1), lit("+"), lit("%2B"))
    )
    numbered_df = with_position(locations_df, [], [col("location")])
    return numbered_df.select(
        col("position").alias("file_id"), file_name.alias("file_name"), "location"
    )


def _chunk_lines(lines_df: DataFrame) -> DataFrame:
    """Group each split's consecutive lines into ``lines`` arrays; ``before`` counts the task's preceding lines."""
    split_cols = ["location", "file_size", "file_block_start"]

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_read = 0
        for batch in batches:
            is_chunk_start = np.arange(batch.num_rows) % CHUNK_LINES == 0
            for name in split_cols:
                is_chunk_start[1:] |= (
                    np.diff(batch[name].dictionary_encode().indices) != 0
                )
            starts = np.flatnonzero(is_chunk_start)
            line_arrays = pa.ListArray.from_arrays(
                pa.array([*starts, batch.num_rows], pa.int32()), batch["value"]
            )
            chunks = batch.select(split_cols).take(starts)
            yield chunks.append_column(
                "before", pa.array(rows_read + starts)
            ).append_column("lines", line_arrays)
            rows_read += batch.num_rows

    schema = "location string, file_size long, file_block_start long, before long, lines array<string>"
    return lines_df.select(*split_cols, "value").mapInArrow(chunk_batches, schema)


def _with_first_line_number(chunks_df: DataFrame) -> DataFrame:
    """Add ``first_line`` using the cumulative line count of the file's preceding splits."""
    split_cols = ["location", "file_block_start"]
    cumulative_lines = F.sum("n").over(
        Window.partitionBy("location").orderBy("file_block_start")
    )
    offsets_df = (
        chunks_df.groupBy(*split_cols)
        .agg(F.sum(F.size("lines")).alias("n"), F.min("before").alias("first"))
        .select(
            *split_cols,
            (cumulative_lines - col("n") - col("first") + 1).alias("offset"),
        )
    )
    return chunks_df.join(broadcast_if_few_rows(offsets_df), split_cols).withColumn(
        "first_line", col("before") + col("offset")
    )


def _detect_trailing_newlines(fields_df: DataFrame) -> DataFrame:
    """Compute ``ends_in_lf`` for each compressed file from its last comma-delimited field.

    The line reader doesn't report whether the last line was terminated. For uncompressed files,
    this is inferred from the file size instead.
    """
    ordered_df = fields_df.withColumn(
        "read_order", struct("file_block_start", monotonically_increasing_id())
    )
    return ordered_df.groupBy("location").agg(
        max_by(col("value").endswith("\n"), "read_order").alias("ends_in_lf")
    )


def _build_file_metadata(
    listing_df: DataFrame, chunks_df: DataFrame, trailing_newlines_df: DataFrame
) -> DataFrame:
    """Compute each file's ``header``, ``digest`` and number of newline-terminated lines (``ended_lines``)."""
    line = col("raw_line")
    stats_df = (
        explode_lines(chunks_df, "location", "file_size")
        .groupBy("location", "file_size")
        .agg(
            count("*").alias("n_lines"),
            F.sum(octet_length(line) + 1).alias("n_bytes"),
            # XOR of numbered line hashes is order-independent, so no task has to read a whole file.
            array(
                bit_xor(xxhash64("line_no", line)), bit_xor(xxhash64(line, "line_no"))
            ).alias("hashes"),
        )
    )
    headers_df = chunks_df.filter("first_line = 1").select(
        "location", get("lines", 0).alias("raw_line")
    )
    size_implies_lf = (col("file_size") - col("n_bytes")).isin(
        0, len(BYTE_ORDER_MARK.encode())
    )
    n_terminated = col("n_lines") - (~coalesce("ends_in_lf", size_implies_lf)).cast(
        "int"
    )
    header = when(n_terminated > 0, regexp_replace(line, r"\r\z", "")).otherwise(
        coalesce(line, lit(""))
    )
    digest = _digest(concat_ws(":", n_terminated, col("hashes").cast("string")))
    joined_df = listing_df.join(
        stats_df.join(headers_df, "location"), "location", "left"
    ).join(trailing_newlines_df, "location", "left")
    return joined_df.select(
        *listing_df.columns,
        header.alias("header"),
        digest,
        n_terminated.alias("ended_lines"),
    )
