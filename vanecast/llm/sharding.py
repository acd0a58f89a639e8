"""Partition documents with a k-d tree into shards of nearly equal byte size and similar metadata.

Each node is split along its widest dimension, at the byte-weighted median, or at the nearby quantile if
it has an odd number of shards to fill. All medians of a level are found together by iteratively refining
histograms, which scans a few numbers per document and shuffles only counts. The finished tree is a
column expression, so the texts are shuffled only once, on write.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructType

from vanecast.llm.execution import (
    checkpoint_and_release,
    constant,
    pack_row,
    row_key,
    unpack_row,
)
from vanecast.runtime import broadcast_if_small

ROW_OVERHEAD_BYTES = 16

# A document's sort key along a dimension is packed into one long: its scaled value, text hash and row hash.
# The hashes break ties, so a split can divide many documents that share a value, or even a text.
VALUE_BITS, TEXT_BITS, ROW_BITS = 20, 24, 18
SORT_KEY_UPPER_BOUND = 1 << VALUE_BITS + TEXT_BITS + ROW_BITS

# Each pass uses 2^13 histogram bins in total, or 2^4 per node if that is more.
HISTOGRAM_BITS, LEAST_BIN_BITS = 13, 4

# Bit width of the hash that orders the rows within a shard.
LOT_BITS = 40


def stored_size_bytes() -> Column:
    """Return a document's size in a shard: the UTF-8 bytes of its text plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 512 << 20,
    shards: int | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add a zero-based `shard` column to `docs` (`doc_id, text` and the `dimensions`).

    The shard count is `shards` if given, and is otherwise derived from `target_bytes`. Numeric dimensions
    are min-max scaled. Others are ordered by a hash, which keeps equal values together. A split deviates
    from its median by less than `tolerance` of a shard, or by half the size of the document, or duplicates
    of one text, at the boundary. Duplicates with equal dimension values stay together, unless their total
    size exceeds both a quarter of a shard and the largest document.

    A null or empty text counts as the overhead only, and null or non-finite metadata sorts first. Ties are
    broken by hashes of text and id, so only exact duplicate rows cannot be separated. A long text is never
    split; with too few documents, some shards stay empty. An existing `shard` is replaced. Empty input
    returns an empty result.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError("sharding needs a dimension and a positive size or count")
    points = checkpoint_and_release(docs.select(*_point_columns(docs, dimensions)))
    axes = range(len(dimensions))
    stats = points.agg(
        coalesce(F.sum("size"), lit(0)).alias("bytes"),
        coalesce(F.max("size"), lit(0)).alias("largest"),
        *_min_max_aggregates("values", axes),
    ).first()
    shards = shards or max(math.ceil(stats.bytes / target_bytes), 1)
    limits = _CutLimits(
        tolerance * stats.bytes / shards, max(stats.bytes / shards / 4, stats.largest)
    )

    root_columns = {"places": _sort_keys(stats.lows, stats.highs), "node": lit(0)}
    points = points.withColumns(root_columns)
    rows = pack_row(docs, *_point_columns(docs, dimensions)).withColumns(root_columns)
    # The shard range of each node in the current level. The children of node n are 2n and 2n + 1.
    nodes = [range(shards)]
    while any(len(node) > 1 for node in nodes):
        child_id = _child_node_id(_find_splits(points, nodes, axes, limits), len(nodes))
        points = points.withColumn("node", child_id)
        rows = rows.withColumn("node", child_id)
        nodes = [half for node in nodes for half in _bisect_shards(node)]
    sharded = unpack_row(
        rows, shard=constant([node.start for node in nodes], "array<int>")[col("node")]
    )
    return sharded.withMetadata("shard", {"shards": shards})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard, sorted by a hash of id and text.

    Shards are equal in size, so equal ranges of that hash are too. If there are fewer shards than shuffle
    partitions, each such range is written by a separate task.
    """
    shards = sharded.schema["shard"].metadata["shards"]
    tasks_per_shard = math.ceil(
        int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards
    )
    sort_hash = pmod(row_key(), lit(1 << LOT_BITS))
    partition_id = col("shard") * tasks_per_shard + shiftright(
        sort_hash * tasks_per_shard, LOT_BITS
    )
    repartitioned = sharded.repartitionById(
        shards * tasks_per_shard, partition_id.cast("int")
    )
    repartitioned.sortWithinPartitions("shard", sort_hash, "doc_id").write.partitionBy(
        "shard"
    ).parquet(path, compression="zstd")


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of `write_shards` and add `slot`, a contiguous zero-based row index within each shard.

    An existing `slot` is replaced. `schema` is required only if the written dataset may be empty.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    file_metadata = df.metadataColumn("_metadata")
    rows = pack_row(
        df,
        "shard",
        file_metadata["file_name"].alias("file"),
        file_metadata["row_index"].alias("row_in_file"),
    )
    partition_id = regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    cumulative_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy(partition_id, "file")
    )
    file_offsets = (
        rows.groupBy("shard", "file")
        .count()
        .select("shard", "file", (cumulative_rows - col("count")).alias("first"))
    )
    with_offsets = rows.join(
        broadcast_if_small(checkpoint_and_release(file_offsets)), ["shard", "file"]
    )
    return unpack_row(with_offsets, slot=col("first") + col("row_in_file"))


@dataclass(frozen=True)
class _CutLimits:
    """Maximum bytes in the bin at a split boundary, for arbitrary documents and for duplicates of one text."""

    any_bytes: float
    copy_bytes: float


@dataclass
class _SplitSearch:
    """Search state for a node's split point, which lies `wanted` bytes past sort key `low` and at or before `high`."""

    axis: int
    low: int
    high: int
    wanted: float
    cut: int | None = None

    @property
    def within_one_text(self) -> bool:
        return self.low >> ROW_BITS == self.high >> ROW_BITS

    def histogram(self, bin_bits: int) -> dict:
        shift = max(
            (self.high - self.low).bit_length() - bin_bits,
            0 if self.within_one_text else ROW_BITS,
        )
        return {"axis": self.axis, "low": self.low, "high": self.high, "shift": shift}

    def narrow(self, bins: Sequence[Row], limits: _CutLimits) -> None:
        """Narrow the search to the bin containing the median, and split at its nearer edge if it is small enough."""
        for current_bin in bins:
            if self.wanted <= current_bin.bytes:
                break
            self.wanted -= current_bin.bytes
        self.low, self.high = current_bin.low, current_bin.high
        if self.low == self.high or current_bin.bytes <= (
            limits.copy_bytes if self.within_one_text else limits.any_bytes
        ):
            self.cut = (
                self.high if 2 * self.wanted >= current_bin.bytes else self.low - 1
            )


def _point_columns(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    def encode_dimension(name: str) -> Column:
        column = col(f"`{name}`")
        if isinstance(docs.schema[name].dataType, NumericType):
            return when(
                F.abs(column.cast("double")) < float("inf"), column.cast("double")
            )
        return when(column.isNotNull(), F.hash(column).cast("double"))

    text_hash = pmod(xxhash64("text"), lit(1 << TEXT_BITS))
    row_hash = pmod(row_key(), lit(1 << ROW_BITS))
    tiebreaker = shiftleft(text_hash, ROW_BITS) + row_hash
    return [
        stored_size_bytes().alias("size"),
        array(*map(encode_dimension, dimensions)).alias("values"),
        tiebreaker.alias("tie"),
    ]


def _min_max_aggregates(array_col: str, axes: range) -> list[Column]:
    return [
        array(*(agg_fn(col(array_col)[axis]) for axis in axes)).alias(name)
        for name, agg_fn in (("lows", F.min), ("highs", F.max))
    ]


def _sort_keys(lows: list[float | None], highs: list[float | None]) -> Column:
    def build_sort_key(axis: int, low: float, high: float) -> Column:
        # Halve the operands first, because the difference between two finite doubles can overflow.
        normalized = (col("values")[axis] / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
        quantized = coalesce(floor(normalized * ((1 << VALUE_BITS) - 2)) + 1, lit(0))
        return shiftleft(quantized, TEXT_BITS + ROW_BITS) + col("tie")

    return array(
        *(
            build_sort_key(axis, low or 0.0, high or 0.0)
            for axis, (low, high) in enumerate(zip(lows, highs))
        )
    )


def _bisect_shards(shards: range) -> tuple[range, range]:
    middle = (len(shards) + 1) // 2
    return shards[:middle], shards[middle:]


def _find_splits(
    points: DataFrame, nodes: list[range], axes: range, limits: _CutLimits
) -> dict[int, _SplitSearch]:
    splits = {}
    for node_stats in (
        points.groupBy("node")
        .agg(F.sum("size").alias("bytes"), *_min_max_aggregates("places", axes))
        .collect()
    ):
        if len(shards := nodes[node_stats.node]) > 1:
            widths = [
                high - low for low, high in zip(node_stats.lows, node_stats.highs)
            ]
            axis = widths.index(max(widths))
            target_bytes = (
                node_stats.bytes * len(_bisect_shards(shards)[0]) / len(shards)
            )
            splits[node_stats.node] = _SplitSearch(
                axis, node_stats.lows[axis], node_stats.highs[axis], target_bytes
            )

    while pending := {
        node: split for node, split in splits.items() if split.cut is None
    }:
        bin_bits = max(HISTOGRAM_BITS - len(pending).bit_length(), LEAST_BIN_BITS)
        histogram_specs = [
            pending[node].histogram(bin_bits) if node in pending else None
            for node in range(len(nodes))
        ]
        node_spec = constant(
            histogram_specs,
            "array<struct<axis: int, low: long, high: long, shift: int>>",
        )[col("node")]
        with_sort_key = points.withColumn("own", node_spec).withColumn(
            "place", col("places")[col("own.axis")]
        )
        bins = (
            with_sort_key.groupBy(
                "node",
                expr(
                    "IF(place BETWEEN own.low AND own.high, place >> own.shift, NULL) AS bin"
                ),
            )
            .agg(
                F.sum("size").alias("bytes"),
                F.min("place").alias("low"),
                F.max("place").alias("high"),
            )
            .collect()
        )
        for node, node_bins in groupby(
            sorted(row for row in bins if row.bin is not None), lambda row: row.node
        ):
            pending[node].narrow(list(node_bins), limits)
    return splits


def _child_node_id(splits: dict[int, _SplitSearch], n_nodes: int) -> Column:
    """Return each row's node id in the next level. A node that is not split sends all rows to its first child."""
    axes = constant(
        [splits[node].axis if node in splits else 0 for node in range(n_nodes)],
        "array<int>",
    )
    split_points = constant(
        [
            splits[node].cut if node in splits else SORT_KEY_UPPER_BOUND
            for node in range(n_nodes)
        ],
        "array<long>",
    )
    node = col("node")
    return 2 * node + (col("places")[axes[node]] > split_points[node]).cast("int")
