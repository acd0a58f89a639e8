"""Tests for repeated passage removal against a brute-force comparison of all paragraphs and windows."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    clashing_columns_are_intact,
    documents,
    replace_words,
    sort_rows,
    random_text,
    reference_components,
    read_stored_documents,
    collect_sorted_tuples,
    with_clashing_columns,
    words_of,
)
from vanecast.llm import plans
from vanecast.llm.minhash import Banding, similar_set_components
from vanecast.llm.passages import remove_repeated_passages


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def expected_remaining_words(texts: dict[int, str]) -> dict[int, list[bytes]]:
    words_by_doc = {doc_id: words_of(text) for doc_id, text in sorted(texts.items())}
    removed = set()
    first_doc_by_window = {}
    paragraphs = {}
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                removed.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
        start = 0
        for line in map(words_of, texts[doc_id].split("\n")):
            if len(line) >= 50:
                paragraphs[doc_id, start, len(line)] = frozenset(
                    zip(*(line[shift:] for shift in range(5)))
                )
            start += len(line)
    edges = [
        (a, b)
        for a, b in combinations(paragraphs, 2)
        if jaccard(paragraphs[a], paragraphs[b]) >= 0.8
    ]
    for (doc_id, start, length), representative in reference_components(
        paragraphs, edges
    ).items():
        if representative[0] < doc_id:
            removed.update(
                (doc_id, position) for position in range(start, start + length)
            )
    return {
        doc_id: [
            word
            for position, word in enumerate(words)
            if (doc_id, position) not in removed
        ]
        for doc_id, words in words_by_doc.items()
    }


def test_tuned_banding_achieves_target_recall():
    banding = Banding.tuned(0.8, 0.999)
    assert banding == Banding(bands=14, rows=4) and banding.recall(0.8) >= 0.999

    def collision_rate(shift: int) -> float:
        shingles = np.random.default_rng(1).integers(
            0, 2**64, (5000, 45 + shift), np.uint64
        )
        sides = shingles[:, :45], shingles[:, shift:]
        left, right = (
            banding.keys(side.ravel(), 45 * np.arange(5001)) for side in sides
        )
        return (left == right).any(axis=1).mean()

    assert collision_rate(shift=5) >= 0.997
    assert collision_rate(shift=30) < 0.04


@pytest.mark.parametrize("block_size", [512, 7])
def test_skewed_bucket_preserves_connected_components(spark, block_size):
    rng = random.Random(1)
    sets = {
        node: frozenset(range(start, start + 45))
        for node, start in enumerate(rng.sample(range(300), 80))
    }
    rows = [(node, sorted(shingles), [1], node % 5) for node, shingles in sets.items()]
    df = spark.createDataFrame(
        rows, "node long, shingles array<long>, bands array<long>, copies long"
    )
    actual = dict(
        collect_sorted_tuples(
            similar_set_components(df, 0.8, block_size), "node", "component"
        )
    )
    edges = [
        (a, b) for a, b in combinations(sets, 2) if jaccard(sets[a], sets[b]) >= 0.8
    ]
    assert actual == reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(set(actual.values())) > 3


def test_removes_repeated_passages_and_handles_edge_cases(spark):
    paragraph = random_text(1, 60)
    passage = "é " + random_text(2, 49)
    short_text = random_text(3, 49)
    long_text = random_text(4, 200_000)
    near_duplicate = replace_words(paragraph, 20)
    transitive_duplicate = replace_words(paragraph, 20, 40)
    unchanged = [
        *[
            (1, f"head\n{paragraph}\nfoot"),
            (1, f"head\n{paragraph}\nfoot"),
            (2, f"x {passage} y {short_text}"),
        ],
        *[
            (None, paragraph),
            (3, None),
            (4, ""),
            (5, f"other {short_text}"),
            (6, f"{random_text(5, 60)}\n{random_text(5, 60)}"),
        ],
        (7, replace_words(paragraph, 10, 30, 50)),
    ]
    changed = [
        (10, f"a\n{near_duplicate}\nb", "a\nb"),
        (11, f"{transitive_duplicate}\nc", "c"),
        (12, f"ü {passage[:2]}{passage[2:].upper()} {long_text}", f"ü {long_text}"),
        (13, "before " + passage.replace(" ", "\n", 20) + "\nafter", "before \nafter"),
        (14, passage, ""),
    ]
    docs = with_clashing_columns(
        documents(spark, unchanged + [row[:2] for row in changed])
    )
    cleaned_df = remove_repeated_passages(docs)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == sort_rows(
        unchanged + [row[::2] for row in changed]
    )
    spans = dict(
        collect_sorted_tuples(
            cleaned_df.filter("doc_id IN (3, 10)"), "doc_id", "removed_spans"
        )
    )
    assert spans == {3: [], 10: [{"start": 2, "end": 3 + len(near_duplicate)}]}
    assert cleaned_df.columns == docs.columns and clashing_columns_are_intact(
        cleaned_df, "removed_spans"
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_plan_matches_brute_force_on_sample_documents(spark, small_tables):
    texts = read_stored_documents(small_tables)
    actual = collect_sorted_tuples(plans.repeated_passages(spark, small_tables))
    assert {
        doc_id: words_of(text) for doc_id, _, _, text in actual
    } == expected_remaining_words(texts)
    for doc_id, has_repeat, removed_bytes, text in actual:
        assert (has_repeat, removed_bytes) == (
            text != texts[doc_id],
            len(texts[doc_id].encode()) - len(text.encode()),
        )
    assert 0 < sum(row[1] for row in actual) < len(actual) / 3
