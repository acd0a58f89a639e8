"""Detect benchmark passages in training documents using spaced seeds and DataFrame functions only.

A seed is a hash of the tokens at a mask's 1 positions; tokens at its 0 positions may differ. Documents and
benchmark items are joined on their seeds, and each hit is verified by comparing the surrounding tokens.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vanecast.llm.execution import (
    checkpoint_and_release,
    skew_aware_join,
    pack_row,
    text_key,
    unpack_row,
)
from vanecast.runtime import is_small

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Row limit for broadcast joins. Seeds and text keys are a few dozen bytes each.
BROADCAST_ROWS = 1_000_000
# Bloom filter used when there are too many seeds to broadcast: its size in 64-bit words, and bits set per seed.
FILTER_WORDS, FILTER_BITS = 1 << 21, 3


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Defines a leak as `window` aligned tokens of which at most `substitutions` differ.

    For every placement of the substitutions, one of the `masks` must fit in the window with none of its
    1 positions on a substitution. Masks that do not guarantee this are rejected, so no leak is missed.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self):
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError("a mask is made of 0 and 1, and starts and ends with 1")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(mismatches) for positions in placements):
                raise ValueError(
                    f"the masks would miss a passage that differs at {mismatches}"
                )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id, contaminated, n_items, matched_tokens` for every row of `docs` (`doc_id, text`).

    Tokens are lowercased runs of letters and digits, so punctuation and formatting do not affect matching.
    A window may extend past the end of either text, in which case the missing tokens count as
    substitutions. An item of `benchmark` (`item_id, text`) that is too short for this must match in full,
    and one shorter than every mask never matches. `n_items` is the number of distinct item texts that the
    document overlaps, and `matched_tokens` is the highest number of matching tokens in a single overlap.

    Texts are never truncated, and null or empty texts never match. Ids do not affect matching and may be
    null. Duplicate documents produce duplicate rows, while duplicate items count once. Other columns are
    ignored. If the benchmark is empty, no document is flagged.
    """
    leaks = _find_leaks(docs, benchmark, config).groupBy("text_key")
    leaks = leaks.agg(
        count("*").alias("n_items"), F.max("matched_tokens").alias("matched_tokens")
    )
    joined = skew_aware_join(
        docs.select("doc_id", text_key()), leaks, "text_key", "left"
    )
    joined = joined.fillna(0, ["n_items", "matched_tokens"])
    return joined.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "matched_tokens",
    )


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id, item_id, matched_tokens` for each overlapping document and item (see `flag_contaminated`)."""
    items = benchmark.select("item_id", text_key().alias("item_key")).distinct()
    leaks = _find_leaks(docs, benchmark, config).join(items, "item_key")
    return (
        docs.select("doc_id", text_key())
        .join(leaks, "text_key")
        .select("doc_id", "item_id", "matched_tokens")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of `docs` that `flag_contaminated` does not flag, with their columns unchanged."""
    leaked_keys = _broadcast_if_small(
        _find_leaks(docs, benchmark, config).select("text_key").distinct()
    )
    return unpack_row(
        pack_row(docs, text_key()).join(leaked_keys, "text_key", "left_anti")
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return `text_key, item_key, matched_tokens`, with one row per distinct pair of overlapping texts."""
    texts = docs.select(text_key(), "text")
    items = benchmark.select(text_key().alias("item_key"), "text").dropna().distinct()
    items = checkpoint_and_release(items.select("item_key", _token_hashes()))
    item_seeds = checkpoint_and_release(
        _seeds(items, "item_key", config).withColumnRenamed("position", "item_position")
    )

    # Hits with the same shift between document and item belong to one alignment.
    hits = _join_on_seed(
        _seeds(texts.select("text_key", _token_hashes()), "text_key", config),
        item_seeds,
    )
    hits = hits.groupBy(
        "text_key", "item_key", (col("position") - col("item_position")).alias("shift")
    )
    hits = checkpoint_and_release(
        hits.agg(
            F.min("item_position").alias("first"), F.max("item_position").alias("last")
        )
    )

    hit_texts = texts.join(
        _broadcast_if_small(hits.select("text_key").distinct()), "text_key", "left_semi"
    ).distinct()
    start = greatest(col("first") - config.window, -col("shift"), lit(0))
    length = col("last") + config.window - start
    aligned = hits.join(hit_texts.select("text_key", _token_hashes()), "text_key")
    aligned = aligned.withColumn(
        "around", F.slice("tokens", start + col("shift") + 1, length)
    ).drop("tokens")
    matches = zip_with(
        "around",
        F.slice("tokens", start + 1, length),
        lambda left, right: left == right,
    )
    aligned = aligned.join(items, "item_key").select(
        "text_key",
        "item_key",
        least(size("tokens"), lit(config.window - config.substitutions)).alias(
            "needed"
        ),
        array_compact(
            transform(matches, lambda is_match, position: when(is_match, position))
        ).alias("places"),
    )
    # An alignment is a leak if any `needed` successive matching positions fit within one window.
    spans = transform(
        "places",
        lambda position, index: get("places", index + col("needed") - 1) - position,
    )
    matched_tokens = when(array_min(spans) < config.window, size("places"))
    leaks = aligned.groupBy("text_key", "item_key").agg(
        F.max(matched_tokens).alias("matched_tokens")
    )
    return leaks.filter(col("matched_tokens").isNotNull())


def _token_hashes() -> Column:
    words = regexp_extract_all(lower("text"), lit(TOKEN_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word)).alias("tokens")


def _seeds(tokenized: DataFrame, key_col: str, config: OverlapConfig) -> DataFrame:
    """Return one seed row per mask and token position at which the mask fits."""
    position = col("position")

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_tokens = (
            get("tokens", position + offset) for offset in _mask_offsets(mask)
        )
        return when(
            position + len(mask) <= size("tokens"),
            xxhash64(lit(mask_index), *seed_tokens),
        )

    # Use an outer explode. With a plain one, Spark would tokenize every text again just to filter out empty ones.
    positions = tokenized.select(
        key_col, "tokens", posexplode_outer("tokens").alias("position", "token")
    )
    seeds = explode(
        array(
            *(
                hash_seed(mask_index, mask)
                for mask_index, mask in enumerate(config.masks)
            )
        )
    )
    return positions.select(key_col, "position", seeds.alias("seed")).filter(
        col("seed").isNotNull()
    )


def _join_on_seed(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join on `seed`. If the benchmark is too large to broadcast, apply a Bloom filter before the shuffle."""
    if is_small(item_seeds, BROADCAST_ROWS):
        return doc_seeds.join(broadcast(item_seeds), "seed")
    word_index = pmod(shiftright("seed", 6 * FILTER_BITS), lit(FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(seed >> {6 * index} & 63))"
            for index in range(FILTER_BITS)
        )
    )
    bloom_filter = item_seeds.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("set_bits")
    )
    probed = doc_seeds.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word"
    )
    candidates = probed.filter(bitmask.bitwiseAND(col("set_bits")) == bitmask).select(
        *doc_seeds.columns
    )
    return candidates.join(item_seeds.hint("merge"), "seed")


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and hint a broadcast join if it is small enough, or a sort-merge join otherwise."""
    df = checkpoint_and_release(df)
    return broadcast(df) if is_small(df, BROADCAST_ROWS) else df.hint("merge")
