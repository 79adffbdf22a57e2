"""Test the query plan properties that trajectory clustering needs in order to scale."""

from __future__ import annotations

import re

from shareshift.models.trajectories import cluster_trajectories
from tests.running import executed_plans


def test_clustering_plans_avoid_sorts_and_recomputed_distances(spark):
    shares_expr = (
        "transform(sequence(1, 7), year -> double(pmod(hash(id, year), 100))) AS shares"
    )
    trajectories_df = spark.range(200).selectExpr(
        "'A' AS state", "string(id) AS county_name", shares_expr
    )
    with executed_plans(spark) as plans:
        clusters_df = cluster_trajectories(trajectories_df, 7)
    assert sum("POW" in plan.upper() for plan in plans) >= 5
    assert not any(
        re.search(r"\bSort\b|Condition : .*(?i:pow)", plan) for plan in plans
    )
    assert {row.cluster for row in clusters_df.collect()} == set(range(5))
