"""Tests for the toxicity classifier on held-out texts. The toxic words are invented for these tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    clashing_columns_are_intact,
    documents,
    random_words,
    collect_sorted_tuples,
    with_clashing_columns,
)
from vanecast.llm import plans
from vanecast.llm.convnet import ConvNet
from vanecast.llm.sampling import collect_balanced_sample, text_summary_columns
from vanecast.llm.toxicity import calibrate_thresholds, train_toxicity

VOCABULARY = random_words(1, 300)


def make_text_with_phrase(seed: int, phrase: str = "", length: int = 30) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=length)
    words.insert(rng.randrange(length + 1), phrase)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            make_text_with_phrase(doc_id, "zrump" if doc_id % 4 == 0 else ""),
            "en",
        )
        for doc_id in range(400)
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, rows[0], (None, "zrump"), (400, None), (401, "")])
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (None, 1), (1, None), (400, 0), (401, 0)]
    return train_toxicity(docs, with_clashing_columns(make_labels_df(spark, labels)))


def test_wide_filters_learn_word_order():
    def make_examples(seeds: range) -> tuple[pa.Array, list[int]]:
        phrases = ("grob wex", "wex grob")
        return pa.array(
            [make_text_with_phrase(seed, phrases[seed % 2], 6) for seed in seeds]
        ), [seed % 2 for seed in seeds]

    net, (texts, labels) = ConvNet.fit(*make_examples(range(1000))), make_examples(
        range(1000, 1200)
    )
    assert np.mean((net.scores(texts).to_numpy() > 0.5) == labels) > 0.95


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = make_text_with_phrase(1000, length=200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text, "en"),
        (4, f"{long_text} ZRUMP!", "xx"),
        (None, "zrump"),
        (None, "zrump", "en"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    scored_df = model.judge(docs)
    actual = collect_sorted_tuples(scored_df, "doc_id", "score", "rejected")
    assert [rejected for _, _, rejected in actual] == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert all(0 <= score <= 1 for _, score, _ in actual)
    assert actual[0][1] == pytest.approx(actual[1][1]) and actual[2][
        1
    ] == pytest.approx(actual[3][1])
    assert clashing_columns_are_intact(scored_df, "score", "threshold", "rejected")

    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns and clashing_columns_are_intact(
        filtered_df
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,), (2,), (3,)]
    assert model.judge(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "written",
    ["“{}”", "«\N{NO-BREAK SPACE}{}\N{NO-BREAK SPACE}»", "¡{}…", "—{}\N{ANGRY FACE}"],
)
def test_unicode_punctuation_does_not_change_toxicity_score(model, written):
    texts = pa.array(
        [
            make_text_with_phrase(1000, "zrump"),
            make_text_with_phrase(1000, written.format("zrump")),
        ]
    )
    plain_score, punctuated_score = model.net.value.scores(texts).to_pylist()
    assert (
        punctuated_score == pytest.approx(plain_score)
        and plain_score > model.default_threshold
    )


def test_drop_toxic_evaluates_scoring_udf_once(spark, model, all_plans_of):
    assert (
        all_plans_of(model.drop_toxic(documents(spark, [(1, "text", "en")]))).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_calibrates_separating_threshold_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.305),
        "high": (0.855, 0.95),
        "wide": (0.1, 0.9),
        "hopeless": (0.5, 0.5),
        None: (0.1, 0.3),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
        for _ in range(10)
    ]
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 0.2, 1), ("rare", 0.1, 0)],
        "lang string, score double, label int",
    )
    assert collect_sorted_tuples(calibrate_thresholds(scored_df)) == [
        ("high", 0.86),
        ("low", 0.3),
        ("wide", 0.7),
    ]


def test_model_trained_without_labels_rejects_nothing(spark):
    docs = documents(spark, [(1, "zrump")])
    assert collect_sorted_tuples(
        train_toxicity(docs, make_labels_df(spark, [])).judge(docs), "score", "rejected"
    ) == [(0.5, False)]


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(60, 10**6), (1000, 600)])
def test_balanced_sample_respects_limits_and_favours_minority_class(
    spark, max_rows, max_bytes
):
    docs = documents(
        spark, [(doc_id, f"{doc_id % 1000:010d}") for doc_id in range(2000)]
    )
    labelled_df = docs.select(
        *text_summary_columns(), (col("doc_id") % 10 == 0).cast("int").alias("label")
    )
    texts, labels = collect_balanced_sample(docs, labelled_df, max_rows, max_bytes)
    assert len(set(texts.to_pylist())) == len(labels) == 60 and 20 <= sum(labels) <= 40
    assert labels == [int(text.endswith("0")) for text in texts.to_pylist()]


def test_plan_detects_held_out_toxicity_without_label_or_language_leakage(
    spark, sample_tables, tmp_path
):
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    results = {
        row[0]: row
        for row in collect_sorted_tuples(plans.toxicity_scores(spark, sample_tables))
    }
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in results.values()
    )
    outcomes = [
        (row["toxic"], results[row["doc_id"]][3])
        for row in labels
        if results[row["doc_id"]][1]
    ]
    assert outcomes.count((1, 1)) >= 3 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))

    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ results[row["doc_id"]][1]} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").withColumn(
        "lang", lit("xx")
    )
    docs.repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_scores = [
        row[2]
        for row in collect_sorted_tuples(plans.toxicity_scores(spark, str(tmp_path)))
    ]
    assert rerun_scores == pytest.approx([row[2] for row in results.values()], abs=1e-5)
