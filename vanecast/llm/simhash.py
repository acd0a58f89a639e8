"""Near-duplicate document detection with SimHash and deletion-variant signatures.

Fingerprints are split into d // 2 + 1 segments, so any two within Hamming distance d have a segment that
differs in at most one bit. Each segment is indexed once per bit with that bit as a wildcard. Similar
fingerprints then share a signature, and the signatures are far more selective than the d + 1 exact-match
segments of the standard scheme.
"""

from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from vanecast.llm.arrays import (
    NON_WHITESPACE_MASK,
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
)
from vanecast.llm.buckets import PairBatches, link_buckets
from vanecast.llm.components import connected_components
from vanecast.llm.execution import (
    checkpoint_and_release,
    constant,
    skew_aware_join,
    pack_row,
    row_key,
    make_text_udf,
    unpack_row,
)
from vanecast.runtime import broadcast_if_small

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
FINGERPRINTS_PER_BLOCK = 8192


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for every row of `docs` (`doc_id, text`).

    Texts are split on ASCII whitespace and A-Z is lowercased. A bit of the fingerprint (a long) is set
    if it is set in more than half of the shingles' XXH64 hashes, so a tie gives 0. A text shorter than
    a shingle counts as one shingle. Fingerprints within Hamming distance `max_distance` are connected,
    and `component_id` is the smallest id in the connected component. `block_size` only controls when
    the fingerprints that share a signature are split across multiple tasks.

    A null text or one without words has fingerprint 0 and is matched like any other. Texts are never
    truncated. Rows with a null id still connect other rows, but `component_id` is null only if every id
    in the component is null. Duplicate rows are preserved, other columns are ignored, and empty input
    gives empty output.
    """
    return _assign_components(docs, shingle_words, max_distance, block_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs` to one row per group of `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls last. If several rows share that id, only one is kept.
    """
    grouped = _assign_components(
        docs, shingle_words, max_distance, FINGERPRINTS_PER_BLOCK
    )
    min_id_groups = grouped.filter(
        col("doc_id").eqNullSafe(col("component_id"))
    ).groupBy("component", "doc_id")
    retained_keys = min_id_groups.agg(F.min("row_key").alias("row_key")).select(
        struct("doc_id", "row_key").alias("key")
    )
    rows = pack_row(docs, struct("doc_id", row_key()).alias("key"))
    rows = rows.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return unpack_row(
        rows.filter(col("copy") == 1).join(checkpoint_and_release(retained_keys), "key")
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = Words.of(texts, NON_WHITESPACE_MASK)
    joined_words = pc.binary_join(
        to_list_array(words.strings(), words.offsets[[0, -1]]), b" "
    )[0].as_py()
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)

    nonempty_rows = np.flatnonzero(np.diff(words.offsets))
    n_shingles = np.maximum(
        np.diff(words.offsets)[nonempty_rows] - shingle_words + 1, 1
    )
    shingle_starts = concat_ranges(words.offsets[nonempty_rows], n_shingles)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words,
        np.repeat(words.offsets[nonempty_rows + 1], n_shingles),
    )

    def compute_hash_bits(start: int, end: int) -> np.ndarray:
        spans = zip(
            byte_offsets[shingle_starts[start:end]].tolist(),
            (byte_offsets[shingle_ends[start:end]] - 1).tolist(),
        )
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined_words[a:b], SHINGLE_SEED) for a, b in spans],
            "<u8",
        )
        hash_chunks = np.ascontiguousarray(hashes.view("<u2").reshape(-1, 4).T)
        return (
            hash_chunks[:, None] >> np.arange(16, dtype=np.uint16)[:, None] & 1
        ).reshape(FINGERPRINT_BITS, -1)

    bit_counts = reduce_rows(
        np.add,
        np.zeros((len(nonempty_rows), FINGERPRINT_BITS), np.int64),
        lengths_to_offsets(n_shingles),
        compute_hash_bits,
    )
    result = np.zeros(len(texts), np.int64)
    result[nonempty_rows] = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    ).view("<i8")[:, 0]
    return pa.array(result)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Return edges (`left, right`) between the distinct values of `fingerprint`.

    The edges produce the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    segments = fingerprints_df.select(
        "fingerprint", inline(_segment_masks(max_distance))
    )

    # A signature matches two values of its segment, so segment counts are enough to detect skewed buckets.
    segment_value = col("fingerprint").bitwiseAND(col("mask")).alias("fingerprint")
    frequent_segments = (
        segments.groupBy("mask", "first", "last", segment_value)
        .count()
        .filter(2 * col("count") > block_size)
    )
    skewed_buckets = (
        _explode_signatures(frequent_segments)
        .groupBy("bucket")
        .agg(ceil(2 * F.max("count") / block_size).alias("blocks"))
    )

    members = _explode_signatures(segments).join(
        broadcast_if_small(checkpoint_and_release(skewed_buckets)), "bucket", "left"
    )
    n_blocks = coalesce("blocks", lit(1))
    members = members.select(
        "bucket",
        col("fingerprint").alias("node"),
        pmod(xxhash64("fingerprint"), n_blocks).alias("block"),
        n_blocks.alias("partners"),
    )
    return link_buckets(members, partial(_find_close_pairs, max_distance=max_distance))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "long"
    )
    rows = checkpoint_and_release(
        docs.select("doc_id", row_key(), fingerprint_udf("text").alias("fingerprint"))
    )
    # Deduplicate by fingerprint so that all copies of a text become a single graph node.
    nodes = checkpoint_and_release(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        link_fingerprints(nodes, max_distance, block_size)
    )
    assignments = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    assignments = assignments.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return rows.join(
        skew_aware_join(assignments, component_ids, "component").drop("first_id"),
        "fingerprint",
    )


def _segment_masks(max_distance: int) -> Column:
    """Return a constant array of each segment's bitmask and its first and last bit positions."""
    n_segments = max_distance // 2 + 1
    segments = [
        {
            "mask": np.uint64((1 << end) - (1 << start)).view(np.int64).item(),
            "first": start,
            "last": end - 1,
        }
        for start, end in pairwise(
            FINGERPRINT_BITS * index // n_segments for index in range(n_segments + 1)
        )
    ]
    return constant(segments, "array<struct<mask: long, first: int, last: int>>")


def _explode_signatures(segments: DataFrame) -> DataFrame:
    """Explode each segment to one row per bit, where `bucket` hashes the segment with that bit masked out."""
    variants = segments.withColumn("wildcard", explode(sequence("first", "last")))
    return variants.withColumn(
        "bucket",
        expr("xxhash64(wildcard, fingerprint & mask & ~shiftleft(1L, wildcard))"),
    )


def _find_close_pairs(rows: pa.RecordBatch, max_distance: int) -> PairBatches:
    tiles = rows["tile"].to_numpy()
    simhashes = rows["node"].to_numpy().view(np.uint64)
    left = np.arange(len(tiles))
    for offset in count(1):
        left = left[: np.searchsorted(left, len(tiles) - offset)]
        left = left[tiles[left] == tiles[left + offset]]
        if not len(left):
            return
        matches = left[
            np.bitwise_count(simhashes[left] ^ simhashes[left + offset]) <= max_distance
        ]
        yield matches, matches + offset
