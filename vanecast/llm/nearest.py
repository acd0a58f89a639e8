"""Exact top-k search by inner product, as a Voronoi k-nearest-neighbour join.

The join follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012).
Queries and data are assigned to their nearest pivot. Per-cell statistics bound the distance from a query
to its neighbours, each vector is replicated only to the query groups for which it is a candidate, and
each group is processed independently.

An inner product is not a metric, so the bounds are computed after projecting all vectors onto a unit
sphere with one extra dimension, where the nearest vector is the one with the highest score. Scores are
computed on the original integer vectors. Exact bounds cannot prune vectors without cluster structure;
such vectors are replicated to every group, in tiles of the same bounded size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from vanecast.llm.arrays import to_list_array, lengths_to_offsets
from vanecast.llm.execution import (
    Batches,
    checkpoint_and_release,
    constant,
    map_batches,
)

SCORES_SCHEMA = "query_id long, vec_id long, score long"
# Larger than any rounding error in a distance on the unit sphere, so that ties are never pruned.
BOUND_TOLERANCE = 1e-5
MAX_SQUARED_NORM = 2.0**62
QUERIES_PER_PRODUCT = 64


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`. Null and non-finite components become null."""
    return transform(
        embedding,
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class TileLayout:
    """Partitioning settings for the join. They never affect the result.

    At most `pivots` vectors are collected and broadcast, half of them queries. A task compares about
    `query_rows` queries with about `data_rows` vectors.
    """

    pivots: int = 512
    query_rows: int = 2048
    data_rows: int = 8192


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int = 5, layout: TileLayout = TileLayout()
) -> DataFrame:
    """Return up to `k` highest inner products for each query, as `query_id, rank, vec_id, score`.

    Both inputs have `vec_id` and an integer array `vector`; other columns are ignored. Ties are broken
    by the smaller id, and a query never matches the row with its own id.

    Rows are dropped if the id, the vector or a component is null, or if the norm is so large (2^31) that
    a score could overflow. Duplicate ids are deduplicated, keeping the greatest vector. Shorter vectors,
    including empty ones, are zero-padded. If either input is empty, the result is empty.
    """
    tiles = tile_vectors(queries, data, k, layout)
    if tiles is None:
        scores = data.sparkSession.createDataFrame([], SCORES_SCHEMA)
    else:
        query_tiles, data_tiles = (
            df.groupBy("group", "query_block", "data_block") for df in tiles
        )
        scores = query_tiles.cogroup(data_tiles).applyInArrow(
            lambda left, right: _top_k_scores(left, right, k), SCORES_SCHEMA
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def tile_vectors(
    queries: DataFrame, data: DataFrame, k: int, layout: TileLayout
) -> tuple[DataFrame, DataFrame] | None:
    """Return the queries and their candidate vectors, replicated per tile, or None if either input is empty."""
    sc = data.sparkSession.sparkContext
    queries, data = _prepare_vectors(queries), _prepare_vectors(data)
    samples = [
        _sample_vectors(df, max(layout.pivots // 2, 1)) for df in (queries, data)
    ]
    if not all(map(len, samples)):
        return None
    width, max_squared_norm = data.agg(
        F.max(F.size("vector")), F.max("squared_norm")
    ).first()
    sphere = _SphereProjection(width, max(max_squared_norm, 1.0) ** 0.5)
    pivots = np.unique(
        np.vstack([sphere.lift(samples[0], True), sphere.lift(samples[1], False)]),
        axis=0,
    )
    broadcast_pivots = sc.broadcast(pivots)

    def add_cell_columns(df: DataFrame, is_query: bool) -> DataFrame:
        assign_fn = partial(
            _assign_cells, sphere=sphere, pivots=broadcast_pivots, is_query=is_query
        )
        schema = "vec_id long, vector array<long>, cell int, distance double"
        return map_batches(df.select("vec_id", "vector"), assign_fn, schema)

    queries = checkpoint_and_release(add_cell_columns(queries, True))
    data_cells = checkpoint_and_release(
        add_cell_columns(data, False).select("cell", "distance")
    )
    # Use k + 1 neighbours, since the nearest may be the query itself.
    routes = _RoutingTable.of(
        pivots,
        _collect_cell_stats(queries),
        _collect_cell_stats(data_cells),
        _collect_nearest_members(data_cells, k + 1),
        k + 1,
        layout,
    )

    route_fn = partial(_route_to_groups, sphere=sphere, routes=sc.broadcast(routes))
    routed_data = map_batches(
        data.select("vec_id", "vector"),
        route_fn,
        "vec_id long, vector array<long>, groups array<int>",
    )
    routed_data = routed_data.select(
        "vec_id", "vector", explode("groups").alias("group")
    )
    group = constant(routes.group_of_cell.tolist(), "array<int>")[col("cell")]
    routed_queries = queries.select("vec_id", "vector", group.alias("group"))
    block_counts = {
        "query_block": routes.query_blocks,
        "data_block": routes.data_blocks,
    }
    return _replicate_to_tiles(
        routed_queries, block_counts, "query_block", "data_block"
    ), _replicate_to_tiles(routed_data, block_counts, "data_block", "query_block")


@dataclass(frozen=True)
class _SphereProjection:
    width: int
    greatest_norm: float

    def lift(self, vectors: pa.Array, is_query: bool) -> np.ndarray:
        points = _to_matrix(vectors, self.width).astype(np.float64)
        if is_query:
            points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1.0)
            return np.column_stack([points, np.zeros(len(points))])
        points /= self.greatest_norm
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )


@dataclass(frozen=True)
class _RoutingTable:
    """Groups of query cells, and the distance bounds used to route vectors to them.

    `cells` lists the query cells by group, with each group starting at its entry in `group_offsets`. For
    each cell, `limits` bounds the distance from a query to its k-th neighbour, and `reaches` bounds the
    distance from the pivot to that neighbour.
    """

    pivots: np.ndarray
    cells: np.ndarray
    limits: np.ndarray
    reaches: np.ndarray
    group_offsets: np.ndarray
    group_of_cell: np.ndarray
    query_blocks: list[int]
    data_blocks: list[int]

    @classmethod
    def of(
        cls,
        pivots: np.ndarray,
        query_stats: dict,
        data_stats: dict,
        nearest_members: dict,
        n_neighbours: int,
        layout: TileLayout,
    ):
        distances = _pivot_distances(pivots, pivots)
        order = _nearest_neighbour_order(
            distances[np.ix_(query_stats["cell"], query_stats["cell"])]
        )
        cells, radii, sizes = (
            query_stats[name][order] for name in ("cell", "radius", "rows")
        )

        # By the triangle inequality, each collected member is at most this far from a query cell's pivot.
        upper_bounds = np.sort(
            distances[np.ix_(cells, nearest_members["cell"])]
            + nearest_members["distance"],
            axis=1,
        )
        diameter = np.full(len(cells), 2.0)
        knn_bounds = (
            radii
            + (
                upper_bounds[:, n_neighbours - 1]
                if upper_bounds.shape[1] >= n_neighbours
                else diameter
            )
            + BOUND_TOLERANCE
        )
        search_radii = radii + knn_bounds

        groups = _group_cells(sizes, layout.query_rows)
        group_offsets = np.flatnonzero(np.diff(groups, prepend=-1))
        group_of_cell = np.zeros(len(pivots), np.int64)
        group_of_cell[cells] = groups
        is_candidate_cell = (
            distances[np.ix_(cells, data_stats["cell"])] - data_stats["radius"]
            <= search_radii[:, None]
        )
        max_data_rows = (
            np.logical_or.reduceat(is_candidate_cell, group_offsets)
            @ data_stats["rows"]
        )
        query_blocks = -(-np.add.reduceat(sizes, group_offsets) // layout.query_rows)
        data_blocks = -(-max_data_rows // layout.data_rows)
        return cls(
            pivots,
            cells,
            knn_bounds,
            search_radii,
            group_offsets,
            group_of_cell,
            query_blocks.tolist(),
            data_blocks.tolist(),
        )

    def groups_needing(self, points: np.ndarray) -> pa.ListArray:
        distances = _pivot_distances(points, self.pivots)
        nearest_pivot_dist = distances.min(axis=1, keepdims=True)
        query_pivot_dist = distances[:, self.cells]
        inter_pivot_dist = _pivot_distances(self.pivots, self.pivots[self.cells])[
            distances.argmin(axis=1)
        ]
        # Every query in a cell lies beyond the hyperplane that bisects its pivot and the point's nearest pivot.
        near_boundary = (
            query_pivot_dist**2 - nearest_pivot_dist**2
            <= 2 * inter_pivot_dist * self.limits + BOUND_TOLERANCE
        )
        group_mask = np.logical_or.reduceat(
            near_boundary & (query_pivot_dist <= self.reaches),
            self.group_offsets,
            axis=1,
        )
        return to_list_array(
            np.nonzero(group_mask)[1].astype(np.int32),
            lengths_to_offsets(group_mask.sum(axis=1)),
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    vectors = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    deduplicated = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return checkpoint_and_release(deduplicated.withColumn("squared_norm", squared_norm))


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Array:
    return (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )


def _collect_cell_stats(assignments: DataFrame) -> dict[str, np.ndarray]:
    return _collect_numpy_columns(
        assignments.groupBy("cell").agg(
            F.count("*").alias("rows"), F.max("distance").alias("radius")
        )
    )


def _collect_nearest_members(
    assignments: DataFrame, count: int
) -> dict[str, np.ndarray]:
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    return _collect_numpy_columns(
        assignments.withColumn("place", rank).filter(col("place") <= count)
    )


def _collect_numpy_columns(df: DataFrame) -> dict[str, np.ndarray]:
    table = df.toArrow().sort_by("cell")
    return {name: table[name].to_numpy() for name in table.column_names}


def _nearest_neighbour_order(distances: np.ndarray) -> list[int]:
    """Order the cells greedily, following each with the nearest unvisited cell."""
    order = [0]
    visited = np.zeros(len(distances), np.bool_)
    while len(order) < len(distances):
        visited[order[-1]] = True
        order.append(int(np.where(visited, np.inf, distances[order[-1]]).argmin()))
    return order


def _group_cells(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack consecutive cells into groups and return their group ids. Only a single oversized cell can exceed `capacity`."""
    groups, group, group_size = [], 0, 0
    for size in sizes:
        if group_size and group_size + size > capacity:
            group, group_size = group + 1, 0
        groups.append(group)
        group_size += size
    return np.array(groups)


def _replicate_to_tiles(
    df: DataFrame,
    block_counts: dict[str, list[int]],
    block_col: str,
    other_block_col: str,
) -> DataFrame:
    """Hash-partition each group's rows into blocks, and replicate them for every block of the other join side."""
    n_blocks, n_other_blocks = (
        constant(block_counts[name], "array<long>")[col("group")]
        for name in (block_col, other_block_col)
    )
    partitioned = df.withColumn(block_col, pmod(xxhash64("vec_id", "group"), n_blocks))
    return partitioned.withColumn(
        other_block_col, explode(sequence(lit(0), n_other_blocks - 1))
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert the vectors to an integer matrix, truncating or zero-padding each row to `width`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _split_batches(batches: Batches, max_rows: int = 2048) -> Batches:
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _assign_cells(
    batches: Batches, sphere: _SphereProjection, pivots: Broadcast, is_query: bool
) -> Batches:
    for batch in _split_batches(batches):
        distances = _pivot_distances(
            sphere.lift(batch["vector"], is_query), pivots.value
        )
        with_cell = batch.append_column(
            "cell", pa.array(distances.argmin(axis=1), pa.int32())
        )
        yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))


def _route_to_groups(
    batches: Batches, sphere: _SphereProjection, routes: Broadcast
) -> Batches:
    for batch in _split_batches(batches):
        yield batch.append_column(
            "groups", routes.value.groups_needing(sphere.lift(batch["vector"], False))
        )


def _top_k_scores(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return the `k` highest-scoring rows of `data` for each query."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("vec_id")
        vectors = data["vector"].combine_chunks()
        width = int(vectors.value_lengths().to_numpy().max())
        data_matrix = _to_matrix(vectors, width)
        query_matrix = _to_matrix(queries["vector"].combine_chunks(), width)
        # Matrix multiplication is much faster on doubles, and is exact as long as every sum stays below 2^53.
        if (
            width
            * int(np.abs(data_matrix).max(initial=0))
            * int(np.abs(query_matrix).max(initial=0))
            < 2**53
        ):
            data_matrix = data_matrix.astype(np.float64)
            query_matrix = query_matrix.astype(np.float64)
        data_ids = data["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        masked_score = np.iinfo(np.int64).min
        for start in range(0, len(query_matrix), QUERIES_PER_PRODUCT):
            batch_ids = query_ids[start : start + QUERIES_PER_PRODUCT]
            scores = query_matrix[start : start + QUERIES_PER_PRODUCT] @ data_matrix.T
            scores[batch_ids[:, None] == data_ids] = masked_score
            for _ in range(min(k, len(data_ids))):
                best_idx = np.arange(len(scores)), scores.argmax(axis=1)
                results.append(
                    np.stack(
                        [
                            batch_ids,
                            data_ids[best_idx[1]],
                            scores[best_idx].astype(np.int64),
                        ]
                    )[:, scores[best_idx] > masked_score]
                )
                scores[best_idx] = masked_score
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
