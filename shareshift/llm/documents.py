"""Helpers for preparing documents as operator input and filtering them by operator results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from shareshift.operators.joins import broadcast_if_small, join_null_safe
from shareshift.scratch import materialize
from shareshift.session import apply_missing_settings

ROW_KEY = ("doc_id", "text_hash")
ROW_KEY_SCHEMA = "doc_id long, text_hash long"

# Keep Arrow batches small: they use off-heap memory in the executor and again in each Python worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

Batches = Iterator[pa.RecordBatch]


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        col_name
    )


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which identify a document even when ids are null or duplicated."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*row_key_columns(), sanitize_text())


def map_batches(
    df: DataFrame, task: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size small enough for text, unless the session already sets one."""
    apply_missing_settings(df.sparkSession, SMALL_BATCH_CONF)
    return df.mapInArrow(partial(_run_and_release_memory, task), schema)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``excluded``, preserving all columns."""
    keys = broadcast_if_small(excluded.select(*ROW_KEY).distinct())
    return join_null_safe(_pack_rows(docs), keys, ROW_KEY, "left_anti").select("row.*")


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions`` (one per input row), preserving all columns.

    Kept rows with the same id and text are deduplicated to a single row.
    """
    key_stats = decisions.groupBy(*ROW_KEY).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_keys = materialize(key_stats.filter("NOT kept OR rows > 1"))
    unique_docs = exclude_documents(docs, flagged_keys)
    duplicate_keys = flagged_keys.filter("kept").select(*ROW_KEY)
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = join_null_safe(
        _pack_rows(docs),
        broadcast_if_small(duplicate_keys, stored=True),
        ROW_KEY,
        "left_semi",
    )
    return unique_docs.union(duplicates.dropDuplicates(list(ROW_KEY)).select("row.*"))


def _run_and_release_memory(
    task: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run ``task``, then release unused Arrow memory.

    Python workers are reused, so Arrow's allocator would otherwise retain the peak memory of earlier tasks.
    """
    yield from task(batches)
    pa.default_memory_pool().release_unused()


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the row key and nest the original row in a struct to avoid column name collisions."""
    return docs.select(*row_key_columns(), struct("*").alias("row"))
