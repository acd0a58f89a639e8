"""Language identification with a subword classifier whose confidence is calibrated on held-out texts."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    when,
)

from vanecast.llm.execution import constant, pack_row, make_text_udf, unpack_row
from vanecast.llm.sampling import (
    collect_balanced_sample,
    is_calibration_fold,
    text_summary_columns,
)
from vanecast.llm.subwords import SubwordClassifier

UNDETERMINED = "und"
CALIBRATION_FOLDS = 10
CONFIDENCE_BINS = 100


@dataclass(frozen=True)
class LanguageModel:
    """A broadcast `SubwordClassifier` and its calibrated accuracy for each confidence bin."""

    classifier: Broadcast
    accuracies: list[float]

    def identify(self, docs: DataFrame, min_score: float = 0.8) -> DataFrame:
        """Add `lang_pred`, `score` and `rejected` to `docs` (`text`), based only on each row's full text.

        `lang_pred` is the most likely language seen in training, with ties broken alphabetically. `score` is
        the calibrated probability that it is correct, and predictions below `min_score` are `rejected`.
        Null texts and texts without letters get `und` with score 0, as do all texts if the model has no labels.
        All rows, including duplicates, keep their other columns. Columns with the output names are replaced.
        """
        predictions = pack_row(
            docs,
            _predict_language(docs, self.classifier),
            _has_letter().alias("has_letter"),
        )
        has_prediction = col("has_letter") & col("guess.lang").isNotNull()
        accuracy = constant(self.accuracies, "array<double>")[_confidence_bin()]
        score = when(has_prediction, accuracy).otherwise(0.0)
        language = when(has_prediction, col("guess.lang")).otherwise(UNDETERMINED)
        return unpack_row(
            predictions, lang_pred=language, score=score, rejected=score < min_score
        )


def train_language_id(
    docs: DataFrame, max_rows: int = 4_000, max_bytes: int = 8 << 20
) -> LanguageModel:
    """Train a language identification model on the `text` and `lang` columns of `docs`.

    One text in ten is held out, and the entire holdout set is used for calibration. The classifier is fitted
    on a deduplicated sample of the rest: at most `max_rows` untruncated texts totalling at most `max_bytes`.
    Rows with a null language or without letters are skipped, and other columns are ignored.
    """
    examples = docs.select("text", "lang").filter(
        col("lang").isNotNull() & _has_letter()
    )
    is_holdout = is_calibration_fold(CALIBRATION_FOLDS)

    candidates = examples.filter(~is_holdout).select(
        *text_summary_columns(), col("lang").alias("label")
    )
    fitted = SubwordClassifier.fit(
        *collect_balanced_sample(examples, candidates, max_rows, max_bytes)
    )
    classifier = docs.sparkSession.sparkContext.broadcast(fitted)

    predictions = examples.filter(is_holdout).select(
        "lang", _predict_language(examples, classifier)
    )
    bins = predictions.groupBy(_confidence_bin()).agg(
        count_if(col("guess.lang") == col("lang")), count("*")
    )
    return LanguageModel(
        classifier,
        calibrated_accuracies({index: counts for index, *counts in bins.collect()}),
    )


def calibrated_accuracies(bin_counts: dict[int, list[int]]) -> list[float]:
    """Fit an isotonic regression of accuracy on confidence, given `correct, total` for each non-empty bin.

    Each bin is smoothed with one pseudo-observation whose accuracy equals the bin's raw confidence, so
    an empty bin defaults to that confidence.
    """
    pools = []
    for index in range(CONFIDENCE_BINS):
        correct, total = bin_counts.get(index, (0, 0))
        pool = [correct + (index + 0.5) / CONFIDENCE_BINS, total + 1, 1]
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = [previous + current for previous, current in zip(pools.pop(), pool)]
        pools.append(pool)
    return [correct / total for correct, total, n_bins in pools for _ in range(n_bins)]


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _confidence_bin() -> Column:
    return least(
        floor(col("guess.confidence") * CONFIDENCE_BINS), lit(CONFIDENCE_BINS - 1)
    ).cast("int")


def _predict_language(docs: DataFrame, classifier: Broadcast) -> Column:
    result_type = "struct<lang: string, confidence: double>"

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = classifier.value.probabilities(texts)
        languages = pa.array(classifier.value.labels).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, pa.array(probabilities.max(axis=1))], ["lang", "confidence"]
        )

    if not classifier.value.labels:
        return lit(None).cast(result_type).alias("guess")
    return make_text_udf(docs.sparkSession, predict, result_type)("text").alias("guess")
