"""Toxicity detection with a convolutional classifier and per-language rejection thresholds."""

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from vanecast.llm.convnet import ConvNet
from vanecast.llm.execution import (
    checkpoint_and_release,
    pack_row,
    make_text_udf,
    unpack_row,
)
from vanecast.llm.sampling import (
    collect_balanced_sample,
    is_calibration_fold,
    text_summary_columns,
)
from vanecast.runtime import broadcast_if_small

DEFAULT_THRESHOLD = 0.7
CALIBRATION_FOLDS = 5
THRESHOLD_STEPS = 100
# Minimum calibration documents per label for a language to get its own threshold.
MIN_CALIBRATION_ROWS = 10
# Minimum precision for a calibrated threshold, regardless of the cost in recall.
MIN_PRECISION = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size broadcast `ConvNet` with per-language threshold overrides (`lang, threshold`)."""

    net: Broadcast
    thresholds: DataFrame
    default_threshold: float = DEFAULT_THRESHOLD

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1), `threshold` and `rejected` (score >= threshold) to `docs` (`text, lang`).

        The score depends only on the text, which is never truncated. A null text is scored as an empty
        string, and a null or unknown language uses the default threshold. All rows, including duplicates,
        and all other columns are preserved; existing columns with the three output names are overwritten.
        """
        scored = pack_row(docs, "lang", _toxicity_score(docs, self.net)).join(
            broadcast_if_small(self.thresholds), "lang", "left"
        )
        threshold = coalesce("threshold", lit(self.default_threshold))
        return unpack_row(
            scored,
            score=col("score"),
            threshold=threshold,
            rejected=col("score") >= threshold,
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows of `docs` that `judge` rejects, leaving the columns unchanged."""
        return unpack_row(
            self.judge(pack_row(docs, "text", "lang")).filter(~col("rejected"))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> ToxicityModel:
    """Train on the rows of `docs` (`doc_id, text, lang`) labelled 0 or 1 in `labels` (`doc_id, toxic`).

    One text in five is held out, and all labelled held-out texts are used to calibrate the thresholds. The
    network is fitted on a sample of the rest: at most `max_rows` untruncated texts and `max_bytes` in total.

    Null ids and labels are ignored, a document with conflicting labels counts as toxic, and training texts
    are deduplicated. Unless both classes are present, every score is the base rate (0.5 with no examples).
    """
    doc_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    is_holdout = is_calibration_fold(CALIBRATION_FOLDS)

    candidates = (
        docs.filter(~is_holdout)
        .select("doc_id", *text_summary_columns())
        .join(doc_labels, "doc_id")
    )
    net = docs.sparkSession.sparkContext.broadcast(
        ConvNet.fit(*collect_balanced_sample(docs, candidates, max_rows, max_bytes))
    )

    scored = (
        docs.filter(is_holdout)
        .select("doc_id", "lang", _toxicity_score(docs, net))
        .join(doc_labels, "doc_id")
    )
    return ToxicityModel(
        net,
        checkpoint_and_release(calibrate_thresholds(scored, default_threshold)),
        default_threshold,
    )


def calibrate_thresholds(
    scored: DataFrame, default_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `lang, threshold`, maximizing F1 on `scored` (`lang, score, label`) in threshold steps of 0.01.

    Thresholds with precision below `MIN_PRECISION` are excluded, and ties go to the one closest to the
    default. Languages with too few documents or no eligible threshold are omitted.
    """
    step = floor(col("score") * THRESHOLD_STEPS).alias("step")
    bins = scored.filter(col("lang").isNotNull()).groupBy("lang", step)
    bins = bins.agg(F.sum("label").alias("toxic"), count("*").alias("all"))
    histograms = bins.groupBy("lang").agg(
        collect_list(struct("step", "toxic", "all")).alias("bins")
    )

    def count_docs(field: str, min_step: Column | int) -> Column:
        selected_bins = F.filter("bins", lambda counts: counts["step"] >= min_step)
        return aggregate(
            selected_bins, lit(0).cast("long"), lambda acc, counts: acc + counts[field]
        )

    n_toxic = count_docs("toxic", 0)
    n_clean = count_docs("all", 0) - count_docs("toxic", 0)
    true_positives = count_docs("toxic", col("tried"))
    n_rejected = count_docs("all", col("tried"))
    threshold = col("tried") / THRESHOLD_STEPS
    ranking_key = struct(
        2 * true_positives / (n_toxic + n_rejected),
        -F.abs(threshold - default_threshold),
        threshold,
    )
    return (
        histograms.filter(least(n_toxic, n_clean) >= MIN_CALIBRATION_ROWS)
        .withColumn("tried", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .filter((true_positives > 0) & (true_positives >= MIN_PRECISION * n_rejected))
        .groupBy("lang")
        .agg(max_by(threshold, ranking_key).alias("threshold"))
    )


def _toxicity_score(docs: DataFrame, net: Broadcast) -> Column:
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: net.value.scores(texts), "double"
    )
    # Marked nondeterministic only to stop Spark inlining the UDF into a later filter and scoring each text twice.
    return score_udf.asNondeterministic()("text").alias("score")
