"""Row numbering, ranking and lag/lead for groups that are too large for a single task.

A window function sends a whole group to a single task, and one state may hold a third of all
counties. To avoid that skew, rows are range-partitioned into evenly sized, sorted partitions, and
the per-partition results are combined using a few summary rows from each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shareshift.operators.joins import (
    broadcast_if_few_rows,
    broadcast_if_small,
    join_null_safe,
)
from shareshift.scratch import materialize

TOP, BOTTOM = "top", "bottom"
MAX_WINDOW_ROWS = 10_000


def with_position(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    partitioned = _range_partition(rows, [*group_keys, *order])
    return _add_group_positions(partitioned, partitioned, group_keys).drop(
        "_slice", "_row"
    )


def with_rank(
    rows: DataFrame,
    group_keys: Sequence[str],
    value: str,
    tiebreakers: Sequence[Column],
) -> DataFrame:
    """Like :func:`with_position` ordered by ``value`` descending, plus a ``rank`` shared by tied rows.

    ``tiebreakers`` must uniquely order tied rows, which also lets a long run of ties span partitions.
    """
    partitioned = _range_partition(rows, [*group_keys, desc(value), *tiebreakers])
    tie_positions = _add_group_positions(
        partitioned, partitioned, [*group_keys, value]
    ).withColumnRenamed("position", "_tie")
    return (
        _add_group_positions(tie_positions.drop("group_size"), partitioned, group_keys)
        .withColumn("rank", col("position") - col("_tie") + 1)
        .drop("_slice", "_row", "_tie")
    )


def with_neighbours(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Deduplicate rows and add ``position``, plus the lag (``previous``) and lead (``next``) of the ``carry`` columns.

    Groups of up to ``max_window_rows`` rows use one shuffle and a regular window. Only larger
    groups, detected by counting rows per key hash, are range-partitioned.
    """
    hashed = rows.withColumn("_group", xxhash64(*group_keys))
    large_groups = materialize(
        hashed.groupBy("_group").count().filter(col("count") > max_window_rows)
    )
    window_keys = ["_group", *group_keys]
    carried = struct(*carry)

    def apply_window(small_group_rows: DataFrame) -> DataFrame:
        deduplicated = small_group_rows.repartition("_group").distinct()
        return deduplicated.withColumns(
            _neighbour_columns(
                carried, Window.partitionBy(*window_keys).orderBy(*order)
            )
        )

    if large_groups.isEmpty():
        return apply_window(hashed).drop("_group")
    large_groups = broadcast_if_small(large_groups, stored=True)
    partitioned = _range_partition(
        join_null_safe(hashed, large_groups, ["_group"], "left_semi").distinct(),
        [*window_keys, *order],
    )
    linked = _link_neighbours_across_partitions(partitioned, window_keys, carried)
    return (
        apply_window(join_null_safe(hashed, large_groups, ["_group"], "left_anti"))
        .unionByName(linked)
        .drop("_group")
    )


def top_k_per_group(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered by ``rank``.

    Spark limits each task to ``k`` rows per group before the shuffle, so group size doesn't
    matter as long as ``k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def top_and_bottom_k_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    value: str,
    tiebreakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the ``k`` highest and ``k`` lowest rows of each group in one pass, with ``side`` and ``rank``.

    Ties are broken by ``tiebreakers``, nulls last. The bottom order is the exact reverse of the top order.
    """
    is_top = col("side") == TOP
    order = [when(is_top, -col(value)).otherwise(col(value))]
    for name in tiebreakers:
        order += [
            when(is_top, col(name)).asc_nulls_last(),
            when(~is_top, col(name)).desc_nulls_first(),
        ]
    return top_k_per_group(
        rows.withColumn("side", explode(lit([TOP, BOTTOM]))),
        [*group_keys, "side"],
        order,
        k,
    )


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID ``_slice`` and a ``_row`` ID consecutive within it.

    Partition boundaries come from a sample, so the result is materialized: all downstream reads
    and task retries must see the same boundaries.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_rows.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _add_group_positions(
    rows: DataFrame, partitioned: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``group_size`` to ``rows``, which is ``partitioned`` with any extra columns.

    The windows process only one summary row per partition and group.
    """
    partition_keys = ["_slice", *group_keys]
    group_window = Window.partitionBy(*group_keys)
    preceding_count = F.sum("n").over(group_window.orderBy("_slice")) - col("n")
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(count("*").alias("n"), F.min("_row").alias("first"))
        .select(
            *partition_keys,
            (preceding_count - col("first") + 1).alias("_offset"),
            F.sum("n").over(group_window).alias("group_size"),
        )
    )
    joined = join_null_safe(rows, broadcast_if_few_rows(offsets), partition_keys)
    return joined.withColumn("position", col("_row") + col("_offset")).drop("_offset")


def _neighbour_columns(carried: Column, window: WindowSpec) -> dict[str, Column]:
    return {
        "position": row_number().over(window).cast("bigint"),
        "previous": lag(carried).over(window),
        "next": lead(carried).over(window),
    }


def _link_neighbours_across_partitions(
    partitioned: DataFrame, group_keys: Sequence[str], carried: Column
) -> DataFrame:
    """Compute lag and lead per partition and group, filling in boundary rows from the adjacent partitions."""
    partition_keys = ["_slice", *group_keys]
    group_window = Window.partitionBy(*group_keys).orderBy("_slice")
    boundaries = (
        partitioned.groupBy(*partition_keys)
        .agg(
            count("*").alias("n"),
            min_by(carried, "_row").alias("head"),
            max_by(carried, "_row").alias("tail"),
        )
        .select(
            *partition_keys,
            (F.sum("n").over(group_window) - col("n")).alias("_before"),
            lag("tail").over(group_window).alias("_previous"),
            lead("head").over(group_window).alias("_next"),
        )
    )
    local_columns = _neighbour_columns(
        carried, Window.partitionBy(*partition_keys).orderBy("_row")
    )
    return join_null_safe(
        partitioned, broadcast_if_small(boundaries), partition_keys
    ).select(
        *partitioned.drop("_slice", "_row").columns,
        (local_columns["position"] + col("_before")).alias("position"),
        coalesce(local_columns["previous"], "_previous").alias("previous"),
        coalesce(local_columns["next"], "_next").alias("next"),
    )
