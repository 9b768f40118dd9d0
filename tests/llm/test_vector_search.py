"""Test pivot-based vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from macropanel.llm import queries
from macropanel.llm.vector_search import (
    IndexBlock,
    build_index,
    sentinel_scores,
    build_pivot_table,
    quantize,
    top_k,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import read_all_rows, with_clashing_columns


def brute_force_top_k(vectors, query_ids, k):
    def find_top_matches(query_id):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], candidate)), vec_id)
            for vec_id, candidate in vectors.items()
        ]
        return sorted(score for score in scores if score[1] != query_id)[:k]

    return [
        (query_id, rank, vec_id, -score)
        for query_id in query_ids
        for rank, (score, vec_id) in enumerate(find_top_matches(query_id), 1)
    ]


def test_query_matches_brute_force_on_sample_table(spark, data_root):
    rows = read_all_rows(data_root / "sf0.01/embeddings.parquet", "vec_id", "embedding")
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert_rows_equal(queries.nearest_embeddings(spark, data_root / "sf0.01"), expected)


@pytest.mark.parametrize("stripe_blocks", [None, 2, 4])
@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_handles_ties_duplicates_ragged_vectors_and_nulls_across_blocks(
    spark, kind, stripe_blocks
):
    rng = np.random.default_rng(0)
    points = rng.integers(-2, 3, (200, 4)) * rng.integers(1, 9, (200, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist())) | {
        200: [],
        201: [5],
        202: [1, 1, 1, 1, 99],
        203: [0, 0, 0, 0, 99],
    }
    invalid_rows = [(None, [9, 9, 9, 9]), (300, None), (301, [99, None, 0, 0])]
    df = make_df(
        spark,
        [*vectors.items(), (7, vectors[7]), *invalid_rows],
        f"vec_id long, vector array<{kind}>",
    )
    df = with_clashing_columns(df)
    actual = top_k(
        build_index(df, pivots=6, block_rows=60),
        df,
        4,
        block_rows=90,
        stripe_blocks=stripe_blocks,
    )
    assert_rows_equal(actual, brute_force_top_k(vectors, vectors, 4))


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    df = make_df(spark, [(1, [2]), (2, [-3])], "vec_id long, vector array<bigint>")
    assert_rows_equal(top_k(build_index(df), df, 5), [(1, 1, 2, -6), (2, 1, 1, -6)])
    assert_rows_equal(
        top_k(build_index(df), df, 1, exclude_own=False), [(1, 1, 1, 4), (2, 1, 2, 9)]
    )
    assert top_k(build_index(df.limit(0)), df, 5).isEmpty()
    assert top_k(build_index(df), df.limit(0), 5).isEmpty()


def test_handles_blocks_with_no_valid_rows(spark):
    vectors = {1: [2, 1], 2: [-3, 0], 3: [1, 1]}
    df = make_df(
        spark,
        [*vectors.items(), *((vec_id, None) for vec_id in range(4, 12))],
        "vec_id long, vector array<bigint>",
    )
    actual = top_k(build_index(df, block_rows=2), df, 5, block_rows=2, stripe_blocks=3)
    assert_rows_equal(actual, brute_force_top_k(vectors, vectors, 5))


def test_quantize_maps_non_finite_components_to_null(spark):
    df = make_df(
        spark, [([0.5, -0.001, math.nan, math.inf, -math.inf, None],)], "x array<float>"
    )
    assert df.select(quantize(df.x, 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_upper_bounds_hold_and_prune_most_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = (300 * rng.normal(size=(40, 32))[rng.integers(40, size=4000)]).astype(
        np.int64
    )
    vectors += rng.integers(-9, 9, vectors.shape)
    block = IndexBlock(np.arange(4000), vectors, *build_pivot_table(vectors, 40))
    assert (block.ceilings(vectors[:16]) >= vectors[:16] @ vectors.T).all()
    *_, scores, num_scored = block.search(
        vectors[:16], sentinel_scores((16, 5), np.int64)
    )
    assert (scores.reshape(16, 5) == -np.sort(-vectors[:16] @ vectors.T)[:, :5]).all()
    assert num_scored < 0.1 * 16 * 4000


def test_reusing_top_scores_across_blocks_improves_pruning():
    vectors = np.random.default_rng(2).integers(-300, 300, (16_000, 6))
    blocks = [
        IndexBlock(ids, vectors[ids], *build_pivot_table(vectors[ids], 32))
        for ids in np.split(np.arange(16_000), 32)
    ]
    query_vectors = vectors[:16]
    top_scores = sentinel_scores((16, 5), np.int64)
    num_scored_with_reuse = sum(
        block.search(query_vectors, top_scores)[-1] for block in blocks
    )
    num_scored_without_reuse = sum(
        block.search(query_vectors, sentinel_scores((16, 5), np.int64))[-1]
        for block in blocks
    )
    assert (top_scores == np.sort(query_vectors @ vectors.T)[:, -5:]).all()
    assert num_scored_with_reuse < 0.6 * num_scored_without_reuse
