"""Partitioning helpers that scale the task count with input size and mitigate skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from shareshift.session import preferring

TASK_BYTES_SETTING = "spark.shareshift.inputBytesPerTask"
DEFAULT_TASK_BYTES = 8 * 2**20
UNKNOWN_SIZE = 2**63 - 1

HOT_KEY_ROWS = 100_000
SAMPLED_ROWS_PER_HOT_KEY = 20
MAX_HOT_KEYS = 1024


def repartition_by_input(
    rows: DataFrame, keys: Sequence[str], factor: int = 1
) -> DataFrame:
    """Partition by ``keys``, into a task per ``spark.shareshift.inputBytesPerTask`` of the files behind ``rows``.

    Spark merges partitions by their compressed size and never adds any, which overloads steps that
    hold their rows in memory. An input with less than that per core is left to Spark. Nothing runs yet.
    A step that holds more per byte of input asks for ``factor`` times as many tasks.
    """
    spark = rows.sparkSession
    num_tasks = _estimate_task_count(rows, factor)
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return rows.repartition(*keys)
    return rows.repartition(num_tasks, *keys)


def input_split_scope(rows: DataFrame) -> AbstractContextManager[None]:
    """A block in which the files of ``rows`` are scanned in splits of half ``spark.shareshift.inputBytesPerTask``.

    A task that writes to many partitions holds its rows to sort them, and a split of Spark's usual
    size can unpack to gigabytes.
    """
    num_tasks = max(
        _estimate_task_count(rows, factor=2),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return preferring(
        rows.sparkSession, {"spark.sql.files.minPartitionNum": str(num_tasks)}
    )


def preaggregate_hot_keys(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Sum hot-key rows that differ only in ``value``, to avoid skew when partitioning by ``keys``.

    Hot keys are detected eagerly from a sample, which affects only the data layout, not the final result.
    """
    key_hash = xxhash64(*keys)
    sample = rows.select(*keys).sample(SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS, seed=0)
    counts = (
        sample.groupBy(key_hash.alias("key"))
        .count()
        .filter(col("count") >= SAMPLED_ROWS_PER_HOT_KEY)
    )
    hot_keys = [row.key for row in counts.orderBy(desc("count")).take(MAX_HOT_KEYS)]
    if not hot_keys:
        return rows
    aggregated = (
        rows.filter(key_hash.isin(hot_keys))
        .groupBy(*rows.drop(value).columns)
        .agg(F.sum(value).alias(value))
    )
    return rows.filter(~key_hash.isin(hot_keys)).unionByName(aggregated)


def _estimate_task_count(rows: DataFrame, factor: int) -> int:
    task_bytes = int(
        rows.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    return math.ceil(factor * _get_input_bytes(rows) / task_bytes)


def _get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables. Spark's estimate for ``rows`` would multiply with each join."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(
        size
        for table in tables
        if (size := int(str(table.stats().sizeInBytes()))) < UNKNOWN_SIZE
    )
