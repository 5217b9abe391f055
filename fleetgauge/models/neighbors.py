"""Exact k-nearest neighbor search without a cross join.

A k-d tree partitions the points into cells. A search within a point's own cell gives an upper bound on its
neighbor distances, so only the other cells within that radius are probed. Each probe returns only its top
candidates. Cells are large to minimize the number of probes; each task subdivides its cell into leaves.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from fleetgauge.models.kd_tree import KdTree

CELL_SIZE = 65_536
_LEAF_SIZE = 128
# Limits the collected sample to about half a million points, and the tree to under a megabyte.
# Cells that are still too large at this depth are hashed into shards, and probes are replicated to every shard.
_MAX_DEPTH = 15
_SAMPLE_PER_CELL = 16
_DISTANCES_PER_BLOCK = 1 << 20


def find_nearest_neighbors(
    points: DataFrame, count: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the `count` nearest neighbors of each `sensor_id` by Euclidean distance on `point`.

    The input is scanned several times, so it should be materialized.
    """
    points = points.selectExpr(
        "sensor_id", "array_append(point, double(xxhash64(sensor_id))) AS point"
    )
    tree, num_shards = _build_kd_tree(points, cell_size)

    @arrow_udf("bigint")
    def assign_cell(point: pa.Array) -> pa.Array:
        return pa.array(tree.cells_of(_to_matrix(point)))

    def build_probes(cell_points: pa.Table) -> pa.Table:
        cell_id = cell_points["cell"][0].as_py()
        coordinates = _to_matrix(cell_points["point"])[:, :-1]
        # Request one extra neighbor because each point matches itself.
        _, distances = _search_within_radius(
            cell_points["point"], cell_points["point"], count + 1, np.inf
        )
        radii = distances[:, -1]
        queries_by_cell = dict(tree.cells_within(coordinates, radii)) | {
            cell_id: np.arange(len(cell_points))
        }
        query_indexes = np.concatenate(list(queries_by_cell.values()))
        target_cells = np.repeat(
            list(queries_by_cell), list(map(len, queries_by_cell.values()))
        )
        rows = cell_points.select(["sensor_id", "point"]).take(query_indexes)
        return rows.append_column("cell", pa.array(target_cells)).append_column(
            "reach", pa.array(radii[query_indexes])
        )

    def search_cell(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        query_indexes = neighbor_indexes = np.zeros(0, dtype=int)
        distances = np.zeros(0)
        if len(cell_points):
            radii = queries["reach"].to_numpy()
            nearest, distances = _search_within_radius(
                queries["point"], cell_points["point"], count + 1, radii
            )
            in_radius = np.isfinite(distances) & (distances <= radii[:, None])
            query_indexes = in_radius.nonzero()[0]
            neighbor_indexes = nearest[in_radius]
            distances = distances[in_radius]
        columns = [
            queries["sensor_id"].take(query_indexes),
            cell_points["sensor_id"].take(neighbor_indexes),
            distances,
        ]
        return pa.table(columns, names=["sensor_id", "neighbor_id", "distance"])

    shard = expr(f"pmod(hash(sensor_id), {num_shards})")
    cells = points.withColumns({"cell": assign_cell("point"), "shard": shard}).groupBy(
        "cell", "shard"
    )
    probes = cells.applyInArrow(
        build_probes, "sensor_id string, point array<double>, cell bigint, reach double"
    )
    probes = probes.withColumn("shard", expr(f"explode(sequence(0, {num_shards - 1}))"))
    cogrouped = probes.groupBy("cell", "shard").cogroup(cells)
    pairs = cogrouped.applyInArrow(
        search_cell, "sensor_id string, neighbor_id string, distance double"
    )
    rank_no = "row_number() OVER (PARTITION BY sensor_id ORDER BY distance, neighbor_id) AS rank_no"
    ranked = pairs.filter("sensor_id != neighbor_id").selectExpr(
        "sensor_id", rank_no, "neighbor_id", "distance"
    )
    return ranked.filter(col("rank_no") <= count)


def _build_kd_tree(points: DataFrame, cell_size: int) -> tuple[KdTree, int]:
    """Return a k-d tree built from a sample, and the shards per cell needed to meet `cell_size`."""
    num_points = max(points.count(), 1)
    # Use smaller cells for small inputs so that every core gets one.
    cell_size = min(
        cell_size,
        max(
            num_points // points.sparkSession.sparkContext.defaultParallelism,
            _LEAF_SIZE,
        ),
    )
    depth = min(math.ceil(math.log2(max(num_points / cell_size, 1))), _MAX_DEPTH)
    sample_size = _SAMPLE_PER_CELL << depth
    sample = (
        points.select("point")
        .sample(min(sample_size / num_points, 1.0), seed=0)
        .take(2 * sample_size)
    )
    depth = min(depth, max(len(sample), 1).bit_length() - 1)
    return KdTree(np.array([row.point for row in sample]), depth), math.ceil(
        num_points / (cell_size << depth)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _search_within_radius(
    query_points: pa.Array, target_points: pa.Array, count: int, radius
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and ascending distances of each query's nearest targets within `radius`.

    Unfilled slots have infinite distance. Each query's own leaf is searched first, and its radius shrinks
    as closer neighbors are found, which prunes most other leaves.
    """
    queries = _to_matrix(query_points)
    targets = _to_matrix(target_points)
    tree = KdTree(targets, max(len(targets) // _LEAF_SIZE, 1).bit_length() - 1)
    query_leaves = tree.cells_of(queries)
    target_leaves = tree.cells_of(targets)
    indexes = np.zeros((len(queries), count), dtype=int)
    distances = np.full((len(queries), count), np.inf)
    radii = np.full(len(queries), radius)

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        members = np.flatnonzero(target_leaves == leaf)
        candidates, candidate_dists = _brute_force_knn(
            queries[rows, :-1], targets[members, :-1], count
        )
        candidates = np.hstack([indexes[rows], members[candidates]])
        candidate_dists = np.hstack([distances[rows], candidate_dists])
        top_k = np.argsort(candidate_dists, axis=1)[:, :count]
        indexes[rows], distances[rows] = np.take_along_axis(
            candidates, top_k, 1
        ), np.take_along_axis(candidate_dists, top_k, 1)
        radii[rows] = np.minimum(radii[rows], distances[rows, -1])

    for leaf in np.unique(query_leaves):
        search_leaf(leaf, np.flatnonzero(query_leaves == leaf))
    for leaf, rows in tree.cells_within(queries[:, :-1], radii):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    return indexes, distances


def _brute_force_knn(
    queries: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of each query's nearest targets, computed in blocks to limit memory use."""
    count = min(count, len(targets))
    block_size = max(_DISTANCES_PER_BLOCK // len(targets), 1)
    # Center on the targets' median so that a matrix product can rank them without losing precision.
    center = np.median(targets, axis=0)
    neg_centered = (center - targets).T
    half_sq_norms = ((targets - center) ** 2).sum(axis=1) / 2
    indexes = np.empty((len(queries), count), dtype=int)
    distances = np.empty((len(queries), count))
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        indexes[block] = np.argpartition(
            (queries[block] - center) @ neg_centered + half_sq_norms, count - 1
        )[:, :count]
        distances[block] = np.linalg.norm(
            queries[block, None] - targets[indexes[block]], axis=2
        )
    return indexes, distances
