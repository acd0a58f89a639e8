"""Tests for language identification on held-out texts, using synthetic languages."""

import zlib

import pyarrow as pa
import pytest

from tests.llm.support import (
    clashing_columns_are_intact,
    documents,
    random_words,
    read_stored_documents,
    collect_sorted_tuples,
    with_clashing_columns,
)
from vanecast.llm import plans
from vanecast.llm.language import calibrated_accuracies, train_language_id
from vanecast.llm.subwords import SubwordClassifier

ALPHABETS = {"aa": "abcdef", "bb": "uvwxyz", "cc": "абвгде"}


def make_text(alphabet: str, seed: int, n_words: int = 25) -> str:
    return " ".join(random_words(seed, n_words, alphabet))


def test_handles_edge_case_rows_and_rejects_unknown_languages(spark):
    train_rows = [
        (seed, make_text(alphabet, seed), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    invalid_rows = [(None, None, "dd"), (1, "123", "ee"), (2, "text", None)]
    model = train_language_id(
        with_clashing_columns(
            documents(spark, train_rows + train_rows[:5] + invalid_rows)
        )
    )

    long_text = f"{make_text(ALPHABETS['aa'], 98, 20_000)} {make_text(ALPHABETS['bb'], 99, 200_000)}"
    known_lang_rows = [
        (1, make_text(ALPHABETS["cc"], 97).upper()),
        (2, long_text),
        (3, "fade"),
        (3, "fade"),
    ]
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *known_lang_rows,
                (4, None),
                (5, ""),
                (6, "12 – 3…"),
                (7, "γειά σου κόσμε"),
            ],
        )
    )
    predictions_df = model.identify(docs)
    actual = collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "rejected", "score"
    )
    assert [row[1:3] for row in actual[:4]] == [
        ("cc", False),
        ("bb", False),
        ("aa", False),
        ("aa", False),
    ]
    assert [row[1:] for row in actual[4:7]] == [("und", True, 0.0)] * 3
    assert actual[7][1] in ALPHABETS and actual[7][2]
    assert clashing_columns_are_intact(predictions_df, "score", "rejected")
    assert model.identify(documents(spark, [])).isEmpty()


def test_supports_more_languages_than_dimensions():
    alphabets = {
        f"l{n:02d}": "".join(chr(0x4E00 + 6 * n + offset) for offset in range(6))
        for n in range(20)
    }
    train_texts = [
        make_text(alphabet, seed)
        for alphabet in alphabets.values()
        for seed in range(2)
    ]
    classifier = SubwordClassifier.fit(
        pa.array(train_texts), [lang for lang in alphabets for _ in range(2)]
    )
    held_out_texts = pa.array(
        [make_text(alphabet, 9) for alphabet in alphabets.values()]
    )
    assert classifier.probabilities(held_out_texts).argmax(axis=1).tolist() == list(
        range(20)
    )


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = train_language_id(documents(spark, [])).identify(
        documents(spark, [(1, "text")])
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ]


def test_calibration_corrects_overconfident_classifier():
    accuracies = calibrated_accuracies(
        {90: [600, 1000], 95: [500, 1000], 99: [990, 1000]}
    )
    assert accuracies == sorted(accuracies)
    assert [accuracies[index] for index in (10, 90, 95, 99)] == pytest.approx(
        [0.105, 0.55, 0.55, 0.99], abs=0.01
    )


def test_plan_identifies_language_of_held_out_documents(spark, sample_tables):
    lang_by_doc_id = read_stored_documents(sample_tables, "lang")
    actual = collect_sorted_tuples(plans.document_languages(spark, sample_tables))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in lang_by_doc_id
    ]
    is_correct = [
        lang == lang_by_doc_id[doc_id]
        for doc_id, held_out, lang, *_ in actual
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100
