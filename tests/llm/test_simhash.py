"""Tests for SimHash near-duplicate grouping against a brute-force comparison of all fingerprint pairs."""

import random

import pyarrow as pa
import pytest

from tests.llm.support import (
    clashing_columns_are_intact,
    find_close_fingerprint_pairs,
    documents,
    replace_words,
    sort_rows,
    random_text,
    simhash,
    reference_components,
    read_stored_documents,
    collect_sorted_tuples,
    with_clashing_columns,
)
from vanecast.llm import plans
from vanecast.llm.components import connected_components
from vanecast.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    link_fingerprints,
    find_near_duplicate_groups,
)

BASE_TEXT = random_text(1, 3000)
EDGE_CASE_ROWS = [
    *[
        (5, BASE_TEXT),
        (5, BASE_TEXT),
        (7, replace_words(BASE_TEXT, 100)),
        (None, BASE_TEXT),
    ],
    *[(3, None), (2, ""), (9, " \t\n")],
    *[(11, random_text(2, 30)), (11, random_text(3, 30)), (None, random_text(4, 30))],
]


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference_implementation(width):
    texts = [
        None,
        "",
        " ",
        "One",
        "a b",
        "a  B\tc\nd\x0be",
        "É é\u00a0x y z w",
        "a b c d e",
        random_text(1, 40_000),
        "x",
    ]
    actual = [
        value % 2**64 for value in fingerprints(pa.array(texts), width).to_pylist()
    ]
    assert actual == [simhash(text, width) for text in texts]
    assert fingerprints(pa.array([None, ""]), width).to_pylist() == [0, 0]


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(4, 8192), (4, 8), (1, 8192), (7, 50)]
)
def test_linked_fingerprints_match_brute_force_components(
    spark, max_distance, block_size
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    skewed_centres = [centres[0]] * 150 + centres * 4
    unsigned_hashes = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for centre in skewed_centres
    }
    hashes = [value - 2**63 for value in unsigned_hashes]
    df = spark.createDataFrame(pa.table({"fingerprint": hashes}))
    edges = collect_sorted_tuples(link_fingerprints(df, max_distance, block_size))
    expected = reference_components(
        hashes, find_close_fingerprint_pairs(hashes, max_distance)
    )
    assert reference_components(hashes, edges) == expected
    assert 40 <= len(set(expected.values())) < len(hashes)


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    shuffled = random.Random(1).sample(range(100, 200), 100)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled, shuffled[1:]),
        *((999, leaf) for leaf in range(300, 400)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (700, 700), (701, None)], "left long, right long"
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_tuples(
        connected_components(edges_df), "node", "component"
    ) == sorted(expected.items())


def test_plan_matches_brute_force_on_sample_documents(spark, small_tables):
    hash_by_doc = {
        doc_id: simhash(text)
        for doc_id, text in read_stored_documents(small_tables).items()
    }
    group_by_hash = reference_components(
        hash_by_doc.values(), find_close_fingerprint_pairs(hash_by_doc.values(), 4)
    )
    min_doc_id_by_group = {
        group_by_hash[value]: doc_id
        for doc_id, value in sorted(hash_by_doc.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_id_by_group[group_by_hash[value]])
        for doc_id, value in hash_by_doc.items()
    ]
    assert collect_sorted_tuples(
        plans.simhash_components(spark, small_tables)
    ) == sorted(expected)


def test_assigns_every_edge_case_row_to_a_group(spark):
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected_components = [5, 5, 5, 5, 2, 2, 2, 11, 11, None]
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == sort_rows(
        zip((row[0] for row in EDGE_CASE_ROWS), expected_components)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and clashing_columns_are_intact(
        deduplicated_df
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [(5, BASE_TEXT), (2, ""), *EDGE_CASE_ROWS[-3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
