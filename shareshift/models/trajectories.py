"""Cluster counties by the shape of their vote share trajectory, using deterministic k-means.

Several seeded restarts are initialized, updated and scored on the full data in the same passes.
Only centroids and per-cluster sums are collected to the driver. Sampling is hash-based and sums
use integer arithmetic, so the result does not depend on row order or partitioning.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    lit,
    log,
    posexplode,
    rint,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from shareshift.operators.history import COUNTY_KEY
from shareshift.scratch import materialize

NUM_RESTARTS = 10

# Trajectories are stored as fixed-point integers with this many units per percentage point.
FIXED_POINT_SCALE = 10_000

# A restart has converged when a pass reduces its squared error by less than this fraction. Any pass
# that does not converge shrinks the error by at least a fixed factor, so no iteration limit is needed.
TOLERANCE = 2e-3


def cluster_trajectories(
    records: DataFrame, n_years: int, k: int = 5, seed: int = 0
) -> DataFrame:
    """Return each county's ``mean_share`` and the ``cluster`` of its mean-centred ``shares``."""
    shares = [col("shares")[index] for index in range(n_years)]
    centered_shares = [
        rint((share - col("mean_share")) * FIXED_POINT_SCALE).cast("bigint")
        for share in shares
    ]
    county_hash = xxhash64(lit(seed), *COUNTY_KEY)
    counties = materialize(
        records.withColumn("mean_share", sum(shares) / n_years).select(
            *COUNTY_KEY,
            "mean_share",
            array(*centered_shares).alias("path"),
            county_hash.alias("lot"),
        )
    )
    centroids = _init_centroids(counties, k, n_years)
    converged_runs = []
    if not centroids.size:
        return counties.select(*COUNTY_KEY, "mean_share", lit(0).alias("cluster"))
    while len(centroids):
        centroids, errors, improvements = _update_centroids(counties, centroids)
        converged = improvements <= TOLERANCE * np.maximum(errors, 1.0)
        converged_runs += zip(errors[converged], centroids[converged])
        centroids = centroids[~converged]
    _, best_centroids = min(converged_runs, key=lambda run: run[0])
    return _assign_clusters(counties, best_centroids[None]).select(
        *COUNTY_KEY, "mean_share", "cluster"
    )


def _assign_clusters(counties: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per county and restart (``start``), with the nearest ``cluster`` and squared distance (``cost``).

    Centroids are passed as data rather than inlined, so every pass reuses the same generated code.
    """
    _, k, n_dims = centroids.shape
    centroid_arrays = from_json(
        lit(json.dumps(centroids.reshape(len(centroids), -1).tolist())),
        "array<array<double>>",
    )
    cost_exprs = [
        " + ".join(
            f"pow(path[{dim}] - centres[{cluster * n_dims + dim}], 2)"
            for dim in range(n_dims)
        )
        for cluster in range(k)
    ]
    return (
        counties.select("*", posexplode(centroid_arrays).alias("start", "centres"))
        .selectExpr("*", f"array({', '.join(cost_exprs) or '1D'}) AS costs")
        .selectExpr(
            "*",
            "array_min(costs) AS cost",
            "int(array_position(costs, array_min(costs))) - 1 AS cluster",
        )
    )


def _init_centroids(counties: DataFrame, k: int, n_dims: int) -> np.ndarray:
    """Initialize centroids with k-means++, returning fewer than ``k`` only if distinct trajectories run out.

    Each county gets an exponential sampling key (``clock``) with rate equal to its cost. Taking the
    minimum samples in proportion to cost, which lets very small clusters be found.

    Each restart has its own aggregate expression, since grouping by restart would sort all rows. A
    ``where`` on the cost would duplicate its expression in a method too large for the JVM to compile.
    """
    centroids = np.empty((NUM_RESTARTS, 0, n_dims))
    sample_exprs = [
        f"min(struct(clock, path)) FILTER (WHERE start = {restart} AND cost > 0)"
        for restart in range(NUM_RESTARTS)
    ]
    for cluster in range(k):
        uniform = (
            shiftrightunsigned(xxhash64("lot", "start", lit(cluster)), 11) + 1
        ) / 2.0**53
        candidates = _assign_clusters(counties, centroids).withColumn(
            "clock", try_divide(-log(uniform), "cost")
        )
        sampled = candidates.selectExpr(*sample_exprs).first()
        if None in tuple(sampled):
            break
        centroids = np.concatenate(
            [centroids, [[trajectory] for _, trajectory in sampled]], axis=1
        )
    return centroids


def _update_centroids(
    counties: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one k-means iteration and return the new centroids, squared error and error reduction per restart."""
    coords = [col("path")[dim] for dim in range(centroids.shape[2])]
    cluster_stats = (
        _assign_clusters(counties, centroids)
        .groupBy("start", "cluster")
        .agg(
            count("*").alias("n"),
            array(*(F.sum(coord) for coord in coords)).alias("sums"),
            F.sum(sum(coord * coord for coord in coords).cast("decimal(20, 0)")).alias(
                "squares"
            ),
        )
    )
    new_centroids = centroids.copy()
    errors = np.zeros(len(centroids))
    improvements = np.zeros(len(centroids))
    for row in sorted(cluster_stats.collect()):
        new_centroids[row.start, row.cluster] = mean = np.array(row.sums) / row.n
        improvements[row.start] += row.n * np.sum(
            (mean - centroids[row.start, row.cluster]) ** 2
        )
        errors[row.start] += float(row.squares) - row.n * mean @ mean
    return new_centroids, errors, improvements
