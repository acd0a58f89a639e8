"""Pipeline that turns raw documents into training tokens: filter, deduplicate, decontaminate, tokenize.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. All stages but the last preserve the columns of `docs`, including any
extra ones. Empty input produces empty output, and texts are never truncated.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from vanecast.llm import bpe, decontamination, passages, plans, simhash
from vanecast.llm.chunks import vocabulary_path
from vanecast.llm.execution import pack_row, unpack_row
from vanecast.runtime import (
    build_session,
    configure_session,
    scratch_folder,
    repartition_for_parallelism,
)
from vanecast.sources.folders import Folder

# Marker file that Spark writes to an output directory once the write has completed.
FINISHED = "_SUCCESS"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If there are
    no labels, all documents are kept.
    """
    return plans.fit_toxicity_model(spark, docs, sf_dir).drop_toxic(
        repartition_for_parallelism(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 4), keeping the row with the smallest id per cluster.

    Null and empty texts form a single cluster, identical rows count as duplicates, and null ids sort last.
    """
    configure_session(spark)
    return simhash.drop_near_duplicates(
        repartition_for_parallelism(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update `n_chars`.

    Documents left with no words are dropped. Rows with a null id or a null or empty text pass through
    unchanged, and identical rows are not deduplicated against each other.
    """
    configure_session(spark)
    # The text is already a top-level column, so blank it in the packed struct to avoid carrying it twice.
    packed_df = pack_row(
        repartition_for_parallelism(docs), "doc_id", "text"
    ).withColumn("row", col("row").withField("text", lit("")))
    cleaned_df = passages.remove_repeated_passages(packed_df)
    is_unchanged = size("removed_spans") == 0
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unpack_row(
        cleaned_df.filter(is_unchanged | col("text").rlike(r"\S")), **column_updates
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Matching uses only the text, so null and empty texts are kept and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        repartition_for_parallelism(docs), plans.read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `token_ids`, `n_tokens` and `lossless`.

    `lossless` is true if the token ids decode back to the original text. Null text is encoded as an empty
    string, which has no tokens.
    """
    encoded_df = bpe.round_trip(
        repartition_for_parallelism(docs.select("doc_id", "text")),
        vocabulary_path(plans.RANKS_FILE),
    )
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("token_ids").cast("long")
    return encoded_df.select(
        "doc_id", "token_ids", n_tokens.alias("n_tokens"), is_lossless.alias("lossless")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output under `folder` for the next stage to read.

    `folder` defaults to a new directory in the shared scratch location. Passing the folder of an interrupted
    run resumes it and reuses completed stages as is, so a folder must only ever be used for one input.
    Nothing is overwritten: a partially written stage is rerun into a new sibling directory.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    output_root = Folder(spark, folder or scratch_folder(spark))
    for name, stage in STAGES:
        stage_folder = _resolve_stage_folder(output_root, name)
        if not stage_folder.exists():
            stage(spark, docs, sf_dir).write.parquet(stage_folder.path)
        docs = spark.read.parquet(stage_folder.path)
    return docs


def _resolve_stage_folder(output_root: Folder, name: str) -> Folder:
    """Return the stage's completed output folder, or else the first path unused by earlier attempts."""
    candidates = (
        output_root / (f"{name}-retry-{attempt}" if attempt else name)
        for attempt in count()
    )
    return next(
        candidate
        for candidate in candidates
        if not candidate.exists() or (candidate / FINISHED).exists()
    )


def main() -> None:
    """Run the pipeline from the command line. A scheduler can safely retry the same command after a failure."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' results; those finished in it are not run again",
    )
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data, args.output)
    last_stage, _ = STAGES[-1]
    print(_resolve_stage_folder(Folder(spark, args.output), last_stage).path)


if __name__ == "__main__":
    main()
