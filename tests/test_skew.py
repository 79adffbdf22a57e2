"""Operators must return correct results on skewed data, where one key holds a large fraction of the rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    nullif,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from shareshift.operators.components import find_connected_components
from shareshift.operators.joins import (
    broadcast_if_small,
    join_lookup,
    join_broadcast_or_salted,
    join_null_safe,
    join_salted,
    join_skewed,
)
from shareshift.operators.ordering import with_neighbours, with_position, with_rank
from tests.comparing import get_query_plan, collect_sorted_rows

N = 3000


@pytest.fixture
def lopsided(spark, as_if_large):
    """Return a skewed DataFrame in which most keys are null and half of the values are equal."""
    row_id = col("id")
    key = when(row_id % 5 == 0, (row_id % 35).cast("string"))
    value = when(row_id % 2 == 0, 0).otherwise(pmod(F.hash(row_id), lit(40)) - 20)
    return spark.range(N).select("id", key.alias("key"), value.alias("value"))


def max_partition_fraction(df) -> float:
    return (
        max(row["count"] for row in df.groupBy(spark_partition_id()).count().collect())
        / N
    )


@pytest.mark.parametrize("by", [["key"], []], ids=["per key", "overall"])
def test_positions_and_ranks_match_window_functions(lopsided, by):
    window = Window.partitionBy(*by)
    expected = lopsided.select(
        "id",
        row_number().over(window.orderBy(desc("value"), "id")).alias("position"),
        count("*").over(window).alias("group_size"),
        rank().over(window.orderBy(desc("value"))).alias("rank"),
    )
    assert collect_sorted_rows(
        with_rank(lopsided, by, "value", [col("id")]), *expected.columns
    ) == collect_sorted_rows(expected)
    numbered_df = with_position(lopsided, by, [desc("value"), col("id")])
    assert collect_sorted_rows(
        numbered_df, "id", "position", "group_size"
    ) == collect_sorted_rows(expected.drop("rank"))


@pytest.mark.parametrize(
    "max_window", [1, 500, 2 * N], ids=["all sliced", "hot key sliced", "none sliced"]
)
def test_neighbours_match_lag_and_lead(lopsided, max_window):
    df = lopsided.withColumn("value", nullif("value", lit(0)))
    window = Window.partitionBy("key").orderBy("id")
    expected = df.select(
        "id",
        row_number().over(window).alias("position"),
        lag("value").over(window).alias("before"),
        lead("value").over(window).alias("after"),
    )
    actual = with_neighbours(
        df.union(df), ["key"], [col("id")], ["value"], max_window
    ).select(
        "id",
        "position",
        col("previous.value").alias("before"),
        col("next.value").alias("after"),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_salted_join_distributes_hot_key_across_partitions(lopsided, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "32"})
    df = lopsided.fillna("hot")
    key_counts = df.groupBy("key").agg(count("*").alias("size"))
    unsalted_df = df.join(key_counts, "key")
    salted_df = join_salted(df, key_counts, ["key"], "id")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert (
        max_partition_fraction(salted_df)
        < 0.25
        < 0.75
        < max_partition_fraction(unsalted_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_distributes_hot_keys_and_is_null_safe(lopsided, set_conf, how):
    set_conf({"spark.sql.shuffle.partitions": "16"})
    lookup = (
        lopsided.groupBy("key")
        .count()
        .filter("key IS DISTINCT FROM '5'" if how != "left_anti" else "key = '5'")
    )
    joined_df = join_skewed(
        lopsided, lookup.withColumnRenamed("count", "size"), ["key"], ["id"], how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        join_null_safe(lopsided, lookup, ["key"], how)
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_broadcast_and_salted_strategies_return_same_rows(lopsided, set_conf):
    key_counts = lopsided.groupBy("key").count()
    for limit, plan_fragment in (("1000", "BroadcastHashJoin"), ("50", "_salt")):
        set_conf({"spark.shareshift.broadcastBytes": limit})
        joined_df = join_broadcast_or_salted(
            lopsided, key_counts, ["key"], "id", "left"
        )
        assert plan_fragment in get_query_plan(joined_df) and collect_sorted_rows(
            joined_df
        ) == collect_sorted_rows(lopsided.join(key_counts, "key", "left"))


def test_lookup_is_broadcast_only_below_limit(lopsided, set_conf):
    lookup = lopsided.select("key").distinct()
    for limit, join_strategy in (
        ("1000", "BroadcastHashJoin"),
        ("50", "SortMergeJoin"),
    ):
        set_conf({"spark.shareshift.broadcastBytes": limit})
        assert join_strategy in get_query_plan(
            join_null_safe(lopsided, broadcast_if_small(lookup), ["key"])
        )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_partition_above_broadcast_limit(lopsided, set_conf, how):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = join_null_safe(
        lopsided, broadcast_if_small(lopsided.groupBy("key").count()), ["key"], how
    )
    assert len(joined_df.collect()) == (0 if how == "left_anti" else N)
    assert re.search(r"SortMergeJoin\(skew=true\)", get_query_plan(joined_df))


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit, kind", [("64", "bigint"), ("8000", "bigint"), ("8000", "int")]
)
def test_lookup_join_is_exact_above_broadcast_limit(
    lopsided, set_conf, how, limit, kind
):
    set_conf({"spark.shareshift.broadcastBytes": limit})
    df = lopsided.union(lopsided)
    join_keys = ["key", "id"]
    lookup = df.filter("id % 7 = 0").select("key", col("id").cast(kind))
    assert collect_sorted_rows(
        join_lookup(df, lookup, join_keys, ["value"], how)
    ) == collect_sorted_rows(join_null_safe(df, lookup, join_keys, how))


def test_large_lookup_join_does_not_shuffle_unmatched_rows(
    spark, as_if_large, set_conf
):
    set_conf({"spark.shareshift.broadcastBytes": "4000"})
    df = spark.range(N, numPartitions=1)
    unmatched_df = join_lookup(
        df, df.filter("id % 10 = 0"), ["id"], ["id"], "left_anti"
    )
    assert (
        unmatched_df.count() == 0.9 * N and max_partition_fraction(unmatched_df) > 0.85
    )


def test_connected_components_of_long_chains_and_large_stars(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    undirected_edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    undirected_edges += [("star", 500, leaf) for leaf in range(7, 1000) if leaf != 500]
    undirected_edges += [("pairs", n, n + 1) for n in range(0, 20, 2)] * 2
    edges = [(scope, max(a, b), min(a, b)) for scope, a, b in undirected_edges]
    roots = find_connected_components(
        spark.createDataFrame(edges, "scope string, child int, parent int"), ["scope"]
    )
    assert collect_sorted_rows(roots) == [
        *(("chain", n, 0) for n in range(1, 300)),
        *(("pairs", n + 1, n) for n in range(0, 20, 2)),
        *(("star", n, 7) for n in range(8, 1000)),
    ]
