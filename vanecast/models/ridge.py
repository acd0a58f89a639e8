"""Distributed ridge regression, fitted per key on any number of samples.

Samples are packed into blocks of bounded size. Single-block keys, which cover most locations, are
fitted locally within a task. For larger keys, the blocks stay distributed and only their partial sums
are aggregated. The same code therefore handles a million small models or a few large pooled ones.

Each fit mean-imputes and standardises the inputs, leaves the intercept unpenalised and selects the
penalty with the lowest leave-one-out error.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    flatten,
    floor,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from vanecast.models import ridge_math
from vanecast.models.ridge_math import BlockLayout
from vanecast.runtime import broadcast_if_small, materialize, small_arrow_batches

# Pickle the numeric helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(ridge_math)

BLOCK_ROWS = 4096


def fit_ridge(
    samples: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    labels: Mapping[str | int, Column],
    block_id: Column,
    totals: Mapping[str, Column] | None = None,
    refit: bool = True,
    keep_empty: bool = False,
) -> DataFrame:
    """Fit one linear model per key and label, validating on samples where `is_train` is false.

    All `labels` share the same `inputs`, and each label uses only the samples where it is non-null.
    `block_id` splits a key's samples into blocks of a few thousand rows; it is null for single-block
    keys. `totals` are extra expressions to sum per key, such as baseline errors.

    Returns the keys, the `totals`, the `label` name, `n_samples`, `n_train` and `n_holdout`.
    `holdout_mae` is the holdout error of the training fit and `label_mae` is that of predicting
    zero; both are null if either split is empty. `alpha`, `weights`, `fill_values` and `intercept`, in
    original units, are refitted on all samples unless `refit` is false. Labels with no samples are
    omitted unless `keep_empty` is true.
    """
    layout, totals = BlockLayout(len(inputs), len(labels), refit), totals or {}
    columns = [*map(col, inputs), *labels.values(), col("is_train")]
    blocks = materialize(
        samples.groupBy(*keys, block_id.alias("_block")).agg(
            flatten(
                collect_list(array(*(value.cast("double") for value in columns)))
            ).alias("samples"),
            *(F.sum(value).alias(name) for name, value in totals.items()),
        )
    )
    schema = _schema_with_array_field(
        blocks.select(*keys, *totals), "models", from_arrow_type(ridge_math.MODEL_TYPE)
    )
    single_block = blocks.where("_block IS NULL").drop("_block")
    multi_block = blocks.where("_block IS NOT NULL")

    # Each row holds an entire block, so a default-sized Arrow batch would contain millions of samples.
    with small_arrow_batches(samples.sparkSession):
        fits = single_block.mapInArrow(
            partial(ridge_math.fit_whole_blocks, layout), schema
        )
        if not multi_block.isEmpty():
            aggregated = _run_aggregation_passes(
                multi_block, list(keys), list(totals), layout
            )
            fits = fits.unionByName(
                aggregated.mapInArrow(partial(ridge_math.fit_from_sums, layout), schema)
            )
        fits = materialize(fits)

    exploded_fits = inline(arrays_zip(lit(list(labels)), "models")).alias(
        "label", "_fit"
    )
    models = fits.select(*keys, *totals, exploded_fits).select(
        *keys, *totals, "label", "_fit.*"
    )
    with_counts = models.withColumn("n_samples", col("n_train") + col("n_holdout"))
    return with_counts if keep_empty else with_counts.where("n_samples > 0")


def block_id_from_position() -> Column:
    """Derive a sample's block ID from its `position`, or null if its key's `total` fits in one block."""
    return when(col("total") > BLOCK_ROWS, floor(col("position") / BLOCK_ROWS))


def _run_aggregation_passes(
    blocks: DataFrame, keys: list[str], totals: list[str], layout: BlockLayout
) -> DataFrame:
    """Aggregate the `totals` and the `sums` of every pass across each key's blocks."""
    empty_sums = array().cast("array<array<double>>").alias("sums")
    aggregated = materialize(
        blocks.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in totals), empty_sums
        )
    )
    schema = _schema_with_array_field(blocks.select(*keys), "addends", DoubleType())
    for _ in ridge_math.PASSES:
        pass_sums = (
            blocks.select(*keys, "samples")
            .join(broadcast_if_small(aggregated.select(*keys, "sums")), keys)
            .mapInArrow(partial(ridge_math.run_next_pass, layout), schema)
            .select(*keys, posexplode("addends").alias("_index", "_addend"))
            .groupBy(*keys, "_index")
            .agg(F.sum("_addend").alias("_sum"))
            .groupBy(*keys)
            .agg(
                sort_array(collect_list(struct("_index", "_sum")))["_sum"].alias(
                    "_added"
                )
            )
        )
        updated = aggregated.join(pass_sums, keys).withColumn(
            "sums", array_append("sums", col("_added"))
        )
        aggregated = materialize(updated.drop("_added"))
    return aggregated


def _schema_with_array_field(
    df: DataFrame, name: str, element_type: DataType
) -> StructType:
    return StructType([*df.schema, StructField(name, ArrayType(element_type))])
