"""Size-bounded training samples and held-out calibration folds for the classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from vanecast.llm.execution import checkpoint_and_release, skew_aware_join, text_key


def is_calibration_fold(n_folds: int) -> Column:
    """Select one in `n_folds` texts for calibration. Hashing the text keeps duplicates from leaking into training."""
    return pmod(xxhash64("text"), lit(n_folds)) == 0


def text_summary_columns() -> list[Column]:
    """Return the text key and byte size columns that `collect_balanced_sample` requires."""
    return [text_key(), coalesce(octet_length("text"), lit(0)).alias("size")]


def collect_balanced_sample(
    docs: DataFrame, labelled: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, list]:
    """Collect up to `max_rows` distinct, untruncated texts from `docs`, at most `max_bytes` in total, and their labels.

    `labelled` has the `text_summary_columns` and a `label` for each candidate row. Texts are sampled by
    hash, in roughly equal numbers per label, so the sample is independent of ids and row order. Keys are
    sampled before the texts are fetched, so only the selected texts are shuffled.
    """
    eligible = labelled.filter(col("label").isNotNull() & (col("size") <= max_bytes))
    candidates = checkpoint_and_release(
        eligible.select("text_key", "size", "label").distinct()
    )
    sort_key = pmod(xxhash64("text_key"), lit(1 << 40)).cast("double") * col("count")
    with_label_counts = skew_aware_join(
        candidates, candidates.groupBy("label").count(), "label"
    )
    sampled = with_label_counts.orderBy(sort_key, "text_key", "label").limit(max_rows)

    selected_rows, remaining_bytes = [], max_bytes
    for row in sampled.collect():
        if row.size <= remaining_bytes:
            selected_rows.append(row)
            remaining_bytes -= row.size
    keys = pa.table(
        {"text_key": pa.array([row.text_key for row in selected_rows], pa.string())}
    )
    keys_df = broadcast(docs.sparkSession.createDataFrame(keys))
    text_by_key = dict(
        docs.select(text_key(), "text")
        .join(keys_df, "text_key", "left_semi")
        .distinct()
        .collect()
    )
    return pa.array(
        [text_by_key[row.text_key] for row in selected_rows], pa.string()
    ), [row.label for row in selected_rows]
