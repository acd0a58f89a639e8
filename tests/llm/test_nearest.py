"""Tests for the Voronoi top-k join: parity with brute-force scoring and effectiveness of its pruning bounds."""

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from tests.llm.support import collect_sorted_tuples, with_clashing_columns
from vanecast.llm import plans, plans_sql
from vanecast.llm.nearest import TileLayout, quantize, tile_vectors, top_inner_products

SMALL_TILE_LAYOUT = TileLayout(pivots=60, query_rows=8, data_rows=100)


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


def brute_force_top_k(queries: dict, data: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data.items()
        )
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def clustered(random: np.random.Generator) -> np.ndarray:
    return random.integers(-200, 200, (10, 12))[
        random.integers(0, 10, 600)
    ] + random.integers(-4, 5, (600, 12))


VECTOR_GENERATORS = {
    "clusters": clustered,
    "uneven lengths": lambda random: random.integers(-9, 10, (600, 3))
    * random.integers(0, 40, (600, 1)),
    "ties and a mass of copies": lambda random: random.integers(0, 2, (600, 3))
    * (np.arange(600) % 3 > 0)[:, None],
    "beyond doubles": lambda random: random.integers(0, 4, (600, 2)) + 2**29,
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS.values(), ids=VECTOR_GENERATORS)
def test_top_k_matches_brute_force_with_small_tiles(spark, shape):
    data = dict(enumerate(shape(np.random.default_rng(1)).tolist()))
    queries = {vec_id: vector for vec_id, vector in data.items() if vec_id % 7 == 0}
    result_df = top_inner_products(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, data.items()),
        5,
        SMALL_TILE_LAYOUT,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(queries, data, 5)


def test_clustered_data_is_replicated_to_few_groups(spark):
    data_df = make_vectors_df(
        spark, enumerate(clustered(np.random.default_rng(2)).tolist())
    )
    tiled_queries_df, tiled_data_df = tile_vectors(
        data_df.filter("vec_id % 7 = 0"), data_df, 5, SMALL_TILE_LAYOUT
    )
    n_groups = tiled_queries_df.select("group").distinct().count()
    assert n_groups > 5
    assert (
        tiled_data_df.select("vec_id", "group").distinct().count()
        < 0.4 * n_groups * 600
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [0, -1, 5], 5: [2, 2]}
    ignored_rows = [
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
        (8, [2**40, 1]),
        (5, [2, 2]),
        (5, [1, 7]),
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, [*valid_vectors.items(), *ignored_rows])
    )
    assert collect_sorted_tuples(
        top_inner_products(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 5)


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, data_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        result_df = top_inner_products(queries_df, data_df)
        assert result_df.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "bigint"),
        ]
        assert result_df.isEmpty()


def test_quantize_rounds_down_and_nulls_non_finite_components(spark):
    components = array(
        *map(lit, [0.5, -0.001, None, float("nan"), float("-inf")])
    ).cast("array<float>")
    assert spark.range(1).select(quantize(components)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_plan_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(plans_sql.NEAREST_EMBEDDINGS).fetchall()
    assert expected and collect_sorted_tuples(
        plans.nearest_embeddings(spark, sample_tables)
    ) == sorted(expected)
