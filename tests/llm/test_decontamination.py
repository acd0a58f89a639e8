"""Tests for spaced-seed decontamination, checked against a brute-force search over all alignments."""

import re
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    clashing_columns_are_intact,
    documents,
    replace_words,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from vanecast.llm import plans
from vanecast.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contaminated,
    find_leaked_items,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def overlaps(doc_text: str, item_text: str) -> bool:
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text)
    )
    matches_by_offset = defaultdict(list)
    for doc_pos, token in enumerate(doc_tokens):
        for item_pos in (
            (
                index
                for index, item_token in enumerate(item_tokens)
                if item_token == token
            )
            if token in item_tokens
            else ()
        ):
            matches_by_offset[doc_pos - item_pos].append(doc_pos)
    return any(
        last - first < 13
        for positions in matches_by_offset.values()
        for first, last in zip(positions, positions[10:])
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "shuffled"])
def test_flags_passages_with_two_substitutions_but_not_three(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("vanecast.llm.decontamination.BROADCAST_ROWS", broadcast_rows)
    item = random_text(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (doc_id, f"{random_text(2, doc_id % 4)} {replace_words(item, *positions)}")
        for doc_id, positions in enumerate(substitutions)
    ]
    flagged_df = flag_contaminated(
        documents(spark, rows), make_benchmark_df(spark, [(1, item)])
    )
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert collect_sorted_tuples(flagged_df, "doc_id", "contaminated") == expected


def test_rejects_masks_that_could_miss_a_passage():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("111111",))


def test_handles_edge_case_rows_without_python_udfs(spark, all_plans_of):
    item = random_text(1, 30)
    short_item = random_text(2, 8)
    too_short_item = random_text(3, 6)
    items = [
        (1, item),
        (1, item),
        (None, short_item),
        (3, too_short_item),
        (4, None),
        (5, ""),
    ]
    benchmark_df = with_clashing_columns(make_benchmark_df(spark, items))
    clean_rows = [
        (1, None),
        (2, ""),
        (3, too_short_item),
        (4, replace_words(short_item, 7)),
        (5, "same id, other text"),
    ]
    contaminated_rows = [
        (5, item.upper().replace(" ", ",\n")),
        (None, f"so {short_item}"),
        *[(6, f"{random_text(4, 100_000)} {item}")] * 2,
    ]
    docs = with_clashing_columns(documents(spark, clean_rows + contaminated_rows))

    flagged_df = flag_contaminated(docs, benchmark_df)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", all_plans_of(flagged_df)
    )
    expected = [
        (5, True, 1, 30),
        (None, True, 1, 8),
        (6, True, 1, 30),
        (6, True, 1, 30),
    ]
    assert collect_sorted_tuples(flagged_df) == sort_rows(
        expected + [(doc_id, False, 0, 0) for doc_id, _ in clean_rows]
    )
    assert collect_sorted_tuples(
        find_leaked_items(docs, benchmark_df), "doc_id", "item_id"
    ) == [(None, None), (5, 1), (6, 1), (6, 1)]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert collect_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == clean_rows and clashing_columns_are_intact(clean_df)


def test_handles_empty_tables(spark):
    assert collect_sorted_tuples(
        flag_contaminated(documents(spark, [(1, "text")]), make_benchmark_df(spark, []))
    ) == [(1, False, 0, 0)]
    assert flag_contaminated(
        documents(spark, []), make_benchmark_df(spark, [(1, random_text(1, 20))])
    ).isEmpty()


def test_plan_matches_brute_force_on_sample_documents(spark, small_tables):
    items = set(pq.read_table(f"{small_tables}/benchmark.parquet")["text"].to_pylist())
    docs = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], sum(overlaps(row["text"], item) for item in items))
        for row in docs
    ]
    assert any(count for _, count in expected)
    assert collect_sorted_tuples(
        plans.benchmark_leaks(spark, small_tables), "doc_id", "n_items"
    ) == sorted(expected)
