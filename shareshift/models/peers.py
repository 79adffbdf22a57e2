"""Exact k-nearest-neighbour search over county voting records, without a cross join.

1. Recursively partition the space into cells until none exceeds the size limit.
2. For each county, use its own cell to compute a radius guaranteed to contain its neighbours.
3. Route the county as a query to every cell within that radius and search each one.
4. Keep the top k candidates across cells.

Counties in a large group of identical records are each other's neighbours and skip the search,
so its cost does not grow with the number of duplicates. Each task holds one cell's counties in
memory and streams queries and results in batches.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pandas_udf, pmod, xxhash64

from shareshift.models.cells import KDTreePartitioner
from shareshift.operators.history import COUNTY_KEY
from shareshift.operators.joins import join_skewed
from shareshift.operators.ordering import top_k_per_group
from shareshift.scratch import materialize

COUNTIES_PER_CELL = 200_000
MIN_COUNTIES_PER_CELL = 256
LEVELS_PER_PASS = 10
SAMPLE_PER_CELL = 256
# Target cell size as a fraction of the limit, leaving headroom for sampling error.
TARGET_FILL_RATIO = 0.75

# Within a task, distances are computed per leaf, in blocks of points.
RADIUS_LEAF_SIZE = 96
SEARCH_LEAF_SIZE = 16
BLOCK_SIZE = 2048

# Pads each radius so that floating-point rounding cannot exclude a neighbour.
RADIUS_TOLERANCE_FACTOR = 1 + 1e-9

PEER_KEY = ("peer_state", "peer_county")
QUERY_SCHEMA = "state string, county_name string, shares array<double>, radius double, cell int, away boolean"
NEIGHBOR_SCHEMA = "state string, county_name string, peer_state string, peer_county string, distance double"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_counties(
    records: DataFrame, k: int = 5, counties_per_cell: int = COUNTIES_PER_CELL
) -> DataFrame:
    """Return the ``k`` nearest other counties for each county, by Euclidean distance on ``shares``."""
    records = materialize(records.withColumn("lot", xxhash64(*COUNTY_KEY)))
    duplicate_shares = materialize(
        records.groupBy("shares").count().where(col("count") > k).select("shares")
    )
    if duplicate_shares.isEmpty():
        candidates = _find_candidate_neighbors(
            records.withColumn("crowded", lit(False)), k + 1, counties_per_cell
        )
    else:
        points, duplicate_pairs = _cap_duplicate_points(
            records, duplicate_shares, k + 1
        )
        candidates = _find_candidate_neighbors(
            points, k + 1, counties_per_cell
        ).unionByName(duplicate_pairs)
    is_not_self = (col("state") != col("peer_state")) | (
        col("county_name") != col("peer_county")
    )
    order = [col(name) for name in ("distance", *PEER_KEY)]
    return top_k_per_group(
        candidates.where(is_not_self), COUNTY_KEY[::-1], order, k
    ).select(*COUNTY_KEY, "rank", *PEER_KEY, "distance")


def _cap_duplicate_points(
    records: DataFrame, duplicate_shares: DataFrame, n_neighbors: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points to search, and the zero-distance pairs for counties in ``duplicate_shares``.

    No query needs more than ``n_neighbors`` copies of a record, so only that many are kept.
    """
    duplicates = join_skewed(
        records, duplicate_shares, ["shares"], ["lot"], "left_semi"
    )
    representatives = materialize(
        top_k_per_group(
            duplicates, ["shares"], [col(name) for name in COUNTY_KEY], n_neighbors
        ).drop("rank")
    )
    others = join_skewed(records, duplicate_shares, ["shares"], ["lot"], "left_anti")
    points = others.withColumn("crowded", lit(False)).unionByName(
        representatives.withColumn("crowded", lit(True))
    )
    peers = representatives.select(*COUNTY_KEY, "shares").toDF(*PEER_KEY, "shares")
    duplicate_pairs = join_skewed(records, peers, ["shares"], ["lot"])
    return materialize(points), duplicate_pairs.select(
        *COUNTY_KEY, *PEER_KEY, lit(0.0).alias("distance")
    )


def _find_candidate_neighbors(
    points: DataFrame, n_neighbors: int, counties_per_cell: int
) -> DataFrame:
    """Return a superset of the ``n_neighbors`` nearest points (self included) for each point not flagged ``crowded``."""
    cells = build_bounded_cells(points, counties_per_cell)
    n_partitions = 2 ** len(cells.levels)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield from _route_queries_to_cells(
                _concat_batches(buffered), cells, n_neighbors
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if batch["away"].true_count:
                break
        if buffered and not buffered[0]["away"][0].as_py():
            combined = _concat_batches(buffered)
            yield from _search_cell(
                combined.slice(0, combined["away"].false_count),
                chain(buffered, batches),
                n_neighbors,
            )

    # The search is CPU-bound, so use one partition per cell regardless of data size.
    shares = col("shares").cast("array<double>")
    partitioned = points.select(
        *COUNTY_KEY, shares, "crowded", _cell_id_column(cells).alias("cell")
    ).repartitionById(n_partitions, "cell")
    queries = partitioned.mapInArrow(route_partition, QUERY_SCHEMA).repartitionById(
        n_partitions, "cell"
    )
    return queries.sortWithinPartitions("away").mapInArrow(
        search_partition, NEIGHBOR_SCHEMA
    )


def _route_queries_to_cells(
    cell_batch: pa.RecordBatch, cells: KDTreePartitioner, n_neighbors: int
) -> Iterator[pa.RecordBatch]:
    """Emit each county as a query for its own cell and, flagged ``away``, for every other cell within its radius.

    Counties flagged ``crowded`` serve only as candidates, so they get a negative radius that matches nothing.
    """
    leaf_index = _LeafIndex(_to_point_matrix(cell_batch), n_neighbors, RADIUS_LEAF_SIZE)
    local_cell = cell_batch["cell"][0].as_py()
    radii = np.where(
        cell_batch["crowded"].to_numpy(zero_copy_only=False),
        -1.0,
        leaf_index.safe_radii(),
    )
    counties = cell_batch.select([*COUNTY_KEY, "shares"]).append_column(
        "radius", pa.array(radii)
    )

    def build_queries(rows: np.ndarray, target_cells: np.ndarray) -> pa.RecordBatch:
        queries = counties.take(rows).append_column(
            "cell", pa.array(target_cells, pa.int32())
        )
        return queries.append_column("away", pa.array(target_cells != local_cell))

    for block in _block_slices(len(radii)):
        rows = np.arange(*block.indices(len(radii)))
        yield build_queries(rows, np.full(len(rows), local_cell))
        for block_rows, cell_ids in cells.within(
            leaf_index.points[block], radii[block]
        ):
            if (is_remote := cell_ids != local_cell).any():
                yield build_queries(rows[block_rows[is_remote]], cell_ids[is_remote])


def _search_cell(
    cell_batch: pa.RecordBatch,
    query_batches: Iterator[pa.RecordBatch],
    n_neighbors: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the nearest counties in ``cell_batch`` within each query's radius."""
    leaf_index = _LeafIndex(_to_point_matrix(cell_batch), n_neighbors, SEARCH_LEAF_SIZE)
    for batch in query_batches:
        for query_idx, peer_idx, distance in leaf_index.nearest(
            _to_point_matrix(batch), batch["radius"].to_numpy()
        ):
            key_columns = [
                side[name].take(rows)
                for side, rows in ((batch, query_idx), (cell_batch, peer_idx))
                for name in COUNTY_KEY
            ]
            yield pa.record_batch(
                [*key_columns, pa.array(distance)], [*COUNTY_KEY, *PEER_KEY, "distance"]
            )


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    (combined,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return combined


def _to_point_matrix(counties: pa.RecordBatch) -> np.ndarray:
    return counties["shares"].flatten().to_numpy().reshape(len(counties), -1)


def build_bounded_cells(points: DataFrame, counties_per_cell: int) -> KDTreePartitioner:
    """Partition points into cells of at most ``counties_per_cell``, with enough cells to use every core.

    Sizes are checked against the full data. While any cell is too large, executors split every cell
    using a sample of its points. Only the splits are collected to the driver.
    """
    cells = KDTreePartitioner(np.empty((0, 0)), np.empty(0), 0)
    largest_size = points.count()
    per_core = (
        largest_size
        / points.sparkSession.sparkContext.defaultParallelism
        / TARGET_FILL_RATIO
    )
    size_limit = min(counties_per_cell, max(math.ceil(per_core), MIN_COUNTIES_PER_CELL))
    while largest_size > size_limit:
        depth = min(
            math.ceil(math.log2(largest_size / (TARGET_FILL_RATIO * size_limit))),
            LEVELS_PER_PASS,
        )
        hash_bucket = pmod(xxhash64("lot", lit(len(cells.levels))), lit(largest_size))
        sample = points.where(hash_bucket < SAMPLE_PER_CELL * 2**depth).select(
            _cell_id_column(cells).alias("cell"), "shares", "lot"
        )
        cells = _subdivide_cells(cells, sample, depth)
        largest_size = (
            points.select(_cell_id_column(cells).alias("cell"))
            .groupBy("cell")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    return cells


def _cell_id_column(cells: KDTreePartitioner) -> Column:
    @pandas_udf("int")
    def locate_cell(shares: pd.Series, tiebreaker: pd.Series) -> pd.Series:
        return pd.Series(cells.locate(np.stack(shares), tiebreaker.to_numpy()))

    return locate_cell("shares", "lot")


def _subdivide_cells(
    cells: KDTreePartitioner, sample: DataFrame, depth: int
) -> KDTreePartitioner:
    def fit_subtree(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        subtree = KDTreePartitioner(
            np.stack(cell_pdf["shares"]),
            cell_pdf["lot"].to_numpy(),
            min(depth, int(math.log2(len(cell_pdf)))),
        )
        rows = [
            (level, cell_pdf["cell"].iloc[0] * 2**level + node, *split)
            for level, splits in enumerate(subtree.levels)
            for node, split in enumerate(zip(*splits))
        ]
        return pd.DataFrame(rows)

    splits = (
        sample.groupBy("cell")
        .applyInPandas(
            fit_subtree, "level int, cell long, axis long, cut double, lot long"
        )
        .toArrow()
    )
    for level in range(depth):
        _, *columns = splits.filter(splits["level"].to_numpy() == level).columns
        cells = cells.halved(*(column.to_numpy() for column in columns))
    return cells


class _LeafIndex:
    """In-memory k-d tree over one task's points, which limits comparisons to nearby leaves."""

    def __init__(self, points: np.ndarray, n_neighbors: int, leaf_size: int) -> None:
        self.points, self.wanted = points, n_neighbors
        n = len(self.points)
        tiebreakers = np.arange(n)
        self.cells = KDTreePartitioner(
            self.points,
            tiebreakers,
            int(math.log2(max(n // max(leaf_size, n_neighbors), 1))),
        )
        self.leaf = self.cells.locate(self.points, tiebreakers)
        order = np.argsort(self.leaf)
        sizes = np.bincount(self.leaf)
        # One row of members per leaf; unused slots are padded with points at infinity.
        is_filled = np.arange(sizes.max()) < sizes[:, None]
        self.members = np.zeros(is_filled.shape, dtype=np.int64)
        self.members[is_filled] = order
        self.places = np.where(is_filled[..., None], self.points[self.members], np.inf)

    def safe_radii(self) -> np.ndarray:
        """Return a radius for each point that contains ``self.wanted`` points from its own leaf."""
        radii = np.full(len(self.points), np.finfo(float).max)
        if len(self.points) >= self.wanted:
            for block in _block_slices(len(self.points)):
                distances = self._distances(self.points[block], self.leaf[block])
                radii[block] = (
                    np.partition(distances, self.wanted - 1)[:, self.wanted - 1]
                    * RADIUS_TOLERANCE_FACTOR
                )
        return radii

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(query_idx, point_idx, distance)`` blocks of each query's nearest points within its radius."""
        for block in _block_slices(len(queries)):
            for rows, leaves in self.cells.within(queries[block], radii[block]):
                rows = rows + block.start
                hits = [
                    self._hits(queries, radii, rows[chunk], leaves[chunk])
                    for chunk in _block_slices(len(rows))
                ]
                query_idx, point_idx, distance = (
                    np.concatenate(parts) for parts in zip(*hits)
                )
                order = np.lexsort((distance, query_idx))
                rank = np.arange(len(order)) - np.searchsorted(
                    query_idx[order], query_idx[order]
                )
                top_k = order[rank < self.wanted]
                yield query_idx[top_k], point_idx[top_k], distance[top_k]

    def _hits(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        distances = self._distances(queries[rows], leaves)
        pair_idx, slot_idx = np.nonzero(distances <= radii[rows, None])
        return (
            rows[pair_idx],
            self.members[leaves[pair_idx], slot_idx],
            distances[pair_idx, slot_idx],
        )

    def _distances(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        diffs = self.places[leaves] - queries[:, None, :]
        return np.sqrt(np.einsum("qmd,qmd->qm", diffs, diffs))


def _block_slices(n: int) -> Iterator[slice]:
    return (slice(start, start + BLOCK_SIZE) for start in range(0, n, BLOCK_SIZE))
