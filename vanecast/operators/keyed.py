"""Filter, rank and deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    lag,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from vanecast.functions.numeric import is_lower_beyond_tolerance

# Maximum number of 64-bit words that `prefilter_by_keys` broadcasts, regardless of the number of keys.
_FILTER_WORDS = 2**20


def only(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows where each column named in `filters` equals the given value. None values are ignored."""
    for name, value in filters.items():
        df = df if value is None else df.filter(col(name) == value)
    return df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `df` whose key is in `keys_df`, plus possible false positives, without shuffling `df`.

    Use before an exact join or filter. Each key sets one bit in a bounded bitmap (a single-hash Bloom filter),
    so more keys only raise the false positive rate. Key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_bit_set, "left_semi")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    position_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, ranked by `order_by` and numbered from 1 in `position_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit before
    the shuffle, so a hot key shuffles at most `limit` rows per input partition.
    """
    ranked = df.withColumn(
        position_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(position_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key, ranked by `order_by`. Nulls are never filled from other rows."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def filter_near_minimum(
    scores: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Keep the rows within tolerance of their key's minimum `score_col`. Nulls sort last and tie with each other.

    Intended for aggregated scores, where each key has one row per competing model.
    """
    min_score = col("_least")
    scores_with_min = scores.withColumn(
        "_least", F.min(score_col).over(Window.partitionBy(*keys))
    )
    return scores_with_min.filter(
        min_score.isNull() | ~is_lower_beyond_tolerance(min_score, col(score_col))
    ).drop("_least")


def with_tie_rank(
    scores: DataFrame, keys: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add a dense rank of `score_col` within each key, treating near-equal values as ties.

    Nulls sort last. Intended for aggregated scores, where each key has one row per competing model.
    """
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(score_col))
    value = col(score_col)
    previous = col("_previous")
    is_new_rank = is_lower_beyond_tolerance(previous, value) | (
        value.isNull() & previous.isNotNull()
    )
    return (
        scores.withColumn("_previous", lag(score_col).over(window))
        .withColumn(rank_col, count_if(is_new_rank).over(window))
        .drop("_previous")
    )
