"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
passes is logarithmic in the length of the longest chain, the edge count never grows, and neither
a component nor a node's neighbours are ever collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from shareshift.operators.joins import join_skewed
from shareshift.scratch import materialize, replace_materialized


def find_connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one edge per non-root ``child``, pointing to the minimum node in its component.

    Every input edge must point from a ``child`` to a smaller ``parent``. Nodes with different
    values in the ``scope`` columns are treated as distinct.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges, scope):
        edges = replace_materialized(edges, _large_star(edges, scope))
        edges = replace_materialized(edges, _small_star(edges, scope))
    return edges


def _get_min_parents(
    edges: DataFrame, scope: Sequence[str], node_column: str
) -> DataFrame:
    return edges.groupBy(*scope, col("child").alias(node_column)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = join_skewed(
        edges,
        _get_min_parents(edges, scope, "parent"),
        [*scope, "parent"],
        ["child"],
        "left",
    )
    return joined.select(
        *scope, "child", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Keep only each child's minimum parent, and link its other parents to that node."""
    joined = join_skewed(
        edges,
        _get_min_parents(edges, scope, "child"),
        [*scope, "child"],
        ["parent"],
        "left",
    )
    child = when(col("parent") == col("least"), col("child")).otherwise(col("parent"))
    return joined.select(
        *scope, child.alias("child"), col("least").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        *scope, posexplode(array("child", "parent")).alias("end", "node")
    )
    is_unconverged = (F.min("end") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy(*scope, "node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
