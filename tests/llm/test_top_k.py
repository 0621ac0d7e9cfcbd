import math
import random

import numpy as np
from pyspark.sql import functions as F

from loanstrata.llm import ball_tree, queries
from loanstrata.llm.top_k import SearchSettings, quantize, top_inner_products
from loanstrata.sources.tables import create_small_table
from tests.llm import plain
from tests.support import assert_tables_equal, get_data_dir, run_definition_as_arrow

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, is_query, k):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and vector is not None and None not in vector
    ]
    for query_id, vector in dict(row for row in valid_rows if is_query(row[0])).items():
        scores = [
            (sum(a * b for a, b in zip(vector, candidate)), vec_id)
            for vec_id, candidate in valid_rows
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(-(2**63), min(2**63 - 1, score)), vec_id) for score, vec_id in scores
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_nearest_embeddings_match_sql_definition(spark):
    data_dir = get_data_dir("sf0.001")
    assert_tables_equal(
        queries.nearest_embeddings(spark, data_dir),
        run_definition_as_arrow(data_dir, "nearest_embeddings"),
    )


def test_three_round_search_handles_ties_and_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [2, 2, 1] if vec_id % 3 else [rng.randint(-3, 3) for _ in range(3)])
        for vec_id in range(-20, 300)
    ]
    rows += [
        (301, None),
        (308, [1, None, 1]),
        (None, [9, 9, 9]),
        (315, []),
        (322, [5]),
        (323, [1, 1, 1, 7]),
        rows[27],
    ]
    rows += [
        (329, [2**40, 1, -(2**40)]),
        (330, [2**40, 0, 0]),
        (331, [2**20 + 1, 1, 0]),
        (332, [0, 0, 2**40]),
    ]
    vectors_df = plain.with_clashing_columns(
        create_small_table(spark, rows, SCHEMA)
    ).withColumn("score", F.lit("other"))
    settings = SearchSettings(shard_rows=30, block_queries=25, leaf_size=4)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 6, settings
    )
    assert sorted(result_df.collect()) == sorted(
        brute_force_top_k(rows, lambda vec_id: vec_id % 7 == 0, 6)
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_small_table(spark, [(1, [1, 2]), (2, [-3, -4])], SCHEMA)
    assert sorted(top_inner_products(vectors_df, vectors_df, 5).collect()) == [
        (1, 1, 2, -11),
        (2, 1, 1, -11),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df.limit(0), 5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.999, -0.001],),
        ([math.nan],),
        ([1.0, -math.inf],),
        ([None, 1.0],),
        (None,),
    ]
    result_df = create_small_table(spark, rows, "embedding array<float>").select(
        quantize(F.col("embedding"), 64)
    )
    assert [row[0] for row in result_df.collect()] == [[63, -1], None, None, None, None]


def test_shared_lower_bound_improves_ball_tree_pruning():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-99, 99, (16, 8)), 64, axis=0) + rng.integers(
        -2, 3, (1024, 8)
    ).astype(float)
    ids = np.arange(1024)
    tree = ball_tree.Ball.around(vectors, np.arange(1024), 16)

    def count_computed_scores(lower_bounds: np.ndarray) -> int:
        return ball_tree.search(
            tree,
            ids,
            vectors,
            ids[::64],
            vectors[::64],
            ball_tree.TopKHits(lower_bounds, 3),
        )

    third_best_scores = np.sort(vectors[::64] @ vectors.T)[:, -3].astype(np.int64)
    assert (
        count_computed_scores(third_best_scores)
        < count_computed_scores(np.full(16, ball_tree.LOWEST))
        < 16 * 1024 / 2
    )
