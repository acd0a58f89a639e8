"""Signature self-join for the final stage of near-duplicate detection, avoiding quadratic output.

Rows are sorted by signature, as in a sort-merge join, but the task that generates candidate pairs also
verifies them and emits only enough edges to preserve the connected components. A skewed bucket is split into
blocks, and each pair of blocks is compared in its own tile, so no task holds more than two blocks of a bucket.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from vanecast.llm.execution import Batches, map_batches

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def link_buckets(
    members: DataFrame, find_similar_pairs: Callable[[pa.RecordBatch], PairBatches]
) -> DataFrame:
    """Return edges `left, right` with the same connected components as all similar pairs within the buckets.

    `members` has long columns `bucket` and `node`, plus any that `find_similar_pairs` needs. Each member
    belongs to one `block` of its bucket and is compared with that block and with blocks 0 to `partners` - 1.
    `find_similar_pairs` receives the rows of complete tiles, sorted by `tile`, and yields the row indices of
    similar pairs within the same tile.
    """
    other_blocks = array_remove(sequence(lit(0), col("partners") - 1), col("block"))
    tile_key = xxhash64("bucket", least("block", "other"), greatest("block", "other"))
    tiled = members.withColumn("other", explode_outer(other_blocks)).withColumn(
        "tile", tile_key
    )
    tiled = tiled.drop("bucket", "block", "partners", "other").repartition("tile")
    # A total order makes task retries deterministic: they see the same batches and return the same edges.
    tiled = tiled.sortWithinPartitions("tile", "node")

    def build_edges(batches: Batches) -> Batches:
        for batch in _align_batches_to_tiles(batches):
            yield _build_spanning_edges(
                batch["node"].to_numpy(), find_similar_pairs(batch)
            )

    return map_batches(tiled, build_edges, "left long, right long")


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Re-batch the rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _build_spanning_edges(row_nodes: np.ndarray, pairs: PairBatches) -> pa.RecordBatch:
    nodes, node_indices = np.unique(row_nodes, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        roots = _union_roots(roots, node_indices[left], node_indices[right])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"left": nodes[non_roots], "right": nodes[roots[non_roots]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each pair using vectorized union-find, and return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
