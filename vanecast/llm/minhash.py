"""Cluster similar sets with MinHash LSH banding, verifying every edge by its exact Jaccard similarity."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from vanecast.llm.arrays import mix_hashes, lengths_to_offsets, offsets_to_row_indices
from vanecast.llm.buckets import PairBatches, link_buckets
from vanecast.llm.components import connected_components
from vanecast.llm.execution import checkpoint_and_release, skew_aware_join

BLOCK_SETS = 512
# When sizing blocks, a set weighs one unit per this many shingles, rounded up.
SHINGLES_PER_UNIT = 512
SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Choose the longest (most selective) bands that still achieve `recall` for pairs at `similarity`."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            bands = (
                1
                if similarity == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
            )
            if bands * rows <= max_hashes:
                break
        return cls(bands, rows)

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set of 64-bit shingle hashes. Sets must be non-empty."""
        multipliers = (
            np.random.RandomState(0).randint(
                0, 1 << 32, (self.bands, self.rows), np.uint32
            )
            | 1
        )
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        keys = np.empty((self.bands, len(offsets) - 1), np.uint64)
        for band in range(self.bands):
            keys[band] = band + 1
            for multiplier in multipliers[band]:
                keys[band] = mix_hashes(keys[band]) + np.minimum.reduceat(
                    high_bits * multiplier, offsets[:-1]
                )
        return keys.T


def similar_set_components(
    sets: DataFrame, similarity: float, block_size: int = BLOCK_SETS
) -> DataFrame:
    """Return `node, component` for each set that collides with another at a Jaccard of at least `similarity`.

    `sets` has one row per `node` (long), with its distinct `shingles`, its band keys (`bands`) and its
    duplicate count (`copies`). Each bucket member is first compared with the bucket's leader, the set with
    the most copies. This resolves two-member buckets and large groups of near-duplicates in linear time.
    Only members that do not match the leader are then compared with all the others, so no edge between two
    components is missed.
    """
    weight = ceil(size("shingles") / SHINGLES_PER_UNIT)
    members = sets.select("node", "copies", weight.alias("weight"), "bands")
    members = members.select(
        "node", "copies", "weight", explode("bands").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.max(struct("copies", "node"))["node"].alias("leader"),
        count("*").alias("size"),
    )
    non_leaders = skew_aware_join(members, buckets.filter(col("size") > 1), "bucket")
    non_leaders = checkpoint_and_release(
        non_leaders.filter(col("node") != col("leader")).drop("copies")
    )

    shingles = sets.select("node", "shingles")
    pairs = non_leaders.select("node", "leader").distinct().join(shingles, "node")
    pairs = pairs.join(shingles.toDF("leader", "leader_shingles"), "leader")
    n_common = size(array_intersect("shingles", "leader_shingles"))
    jaccard = n_common / (size("shingles") + size("leader_shingles") - n_common)
    verified = checkpoint_and_release(
        pairs.select("node", "leader", (jaccard >= similarity).alias("settled"))
    )

    blocks = _assign_blocks(
        non_leaders.filter(col("size") > 2).join(verified, ["node", "leader"]),
        block_size,
    )
    edges = link_buckets(
        blocks.join(shingles, "node"),
        partial(_find_similar_pairs, similarity=similarity),
    )
    return connected_components(
        edges.union(verified.filter("settled").select("node", "leader"))
    )


def _assign_blocks(non_leaders: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each bucket into blocks for pairwise comparison.

    Blocks of members that did not match the leader come first and are compared with all blocks. Blocks of
    members that matched (`settled`) follow and are compared only with the unmatched blocks.
    """
    is_matched = col("settled")
    block_counts = non_leaders.groupBy("bucket").agg(
        ceil(F.sum(when(is_matched, 0).otherwise(col("weight"))) / block_size).alias(
            "n_open"
        ),
        ceil(F.sum(when(is_matched, col("weight")).otherwise(0)) / block_size).alias(
            "n_settled"
        ),
    )
    n_unmatched = col("n_open")
    n_matched = col("n_settled")
    node_hash = xxhash64("node")
    return skew_aware_join(
        non_leaders, block_counts.filter(n_unmatched > 0), "bucket"
    ).select(
        "bucket",
        "node",
        when(is_matched, n_unmatched + pmod(node_hash, n_matched))
        .otherwise(pmod(node_hash, n_unmatched))
        .alias("block"),
        when(is_matched, n_unmatched)
        .otherwise(n_unmatched + n_matched)
        .alias("partners"),
    )


def _find_similar_pairs(rows: pa.RecordBatch, similarity: float) -> PairBatches:
    tiles = rows["tile"].to_numpy()
    sizes = rows["shingles"].value_lengths().to_numpy()
    shingles = rows["shingles"].flatten().to_numpy()
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(
        [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1), len(tiles)]
    ):
        n_common = _intersection_sizes(
            shingles[offsets[start] : offsets[end]], offsets[start : end + 1]
        )
        jaccard = n_common / (sizes[start:end, None] + sizes[start:end] - n_common)
        left, right = np.nonzero(np.triu(jaccard >= similarity, 1))
        yield start + left, start + right


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using products of their incidence matrix."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    set_indices = offsets_to_row_indices(offsets)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    n_sets = len(offsets) - 1
    n_columns = np.count_nonzero(counts > 1)
    n_common = np.zeros((n_sets, n_sets))
    for start in range(0, n_columns, SHINGLES_PER_PRODUCT):
        in_chunk = (columns >= start) & (columns < start + SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (n_sets, min(SHINGLES_PER_PRODUCT, n_columns - start)), np.float32
        )
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        n_common += incidence @ incidence.T
    return n_common
