"""Tests for exact top-k inner product search against brute-force scoring."""

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.search import (
    ApproximationFile,
    fixed_point,
    find_top_k_inner_products,
)
from tests.llm.corpus import run_duckdb_query, embeddings
from tests.support import INF, NAN, assert_rows


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize(
    ("spread", "offset"),
    [(2, 0), (5000, 0), (3, 1_000_000_000)],
    ids=["ties", "usual", "huge"],
)
def test_results_are_exact_across_files_and_blocks(
    spark, many_partitions, spread, offset
):
    matrix = np.random.default_rng(0).integers(-spread, spread, (1500, 8)) + offset
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = embeddings(spark, vectors.items(), "bigint")
    matches_df = find_top_k_inner_products(
        embeddings_df.filter("vec_id % 50 = 0"),
        embeddings_df,
        k=7,
        file_rows=600,
        query_rows=12,
    )
    assert_rows(matches_df, brute_force_top_k(vectors, range(0, 1500, 50), 7))


def test_quantization_bounds_prune_most_exact_reads():
    vectors = np.random.default_rng(0).normal(0, 128, (8000, 64)).astype(np.int64)
    index = ApproximationFile.from_bytes(
        ApproximationFile.of(np.arange(8000), vectors).to_bytes()
    )
    for query_id, (hits, exact_reads) in enumerate(
        index.search(np.arange(20), vectors[:20], 10)
    ):
        assert (
            list(hits[:, 2])
            == sorted(np.delete(vectors @ vectors[query_id], query_id), reverse=True)[
                :10
            ]
        )
        assert exact_reads <= 80


def test_score_thresholds_prune_reads_without_dropping_ties():
    vectors = np.random.default_rng(0).normal(0, 128, (8000, 64)).astype(np.int64)
    index = ApproximationFile.of(np.arange(1, 8000), vectors[1:])
    query = vectors[:1]
    max_score = (vectors[1:] @ query[0]).max()
    (tied_hits, _), (_, exact_reads) = index.search(
        np.zeros(2, np.int64),
        query.repeat(2, axis=0),
        10,
        np.array([max_score, 2 * max_score]),
    )
    assert (tied_hits[0, 2], exact_reads) == (max_score, 0)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [NAN, 1.0],
        [INF, 1.0],
        [1e30, 1.0],
        [1e7, 1.0],
    ]
    rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = fixed_point(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    matches_df = find_top_k_inner_products(
        vectors_df.filter("vec_id NOT IN (1, 2, 3)"), vectors_df
    )
    assert_rows(matches_df, [(0, 1, 1, 1024 * 512), (0, 2, 2, 0), (0, 3, 3, -1024)])


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    empty_df = embeddings(spark, [], "int")
    single_row_df = embeddings(spark, [(1, [1])], "int")
    assert [
        find_top_k_inner_products(*inputs).count()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    ] == [0, 0, 0]


def test_rejects_floating_point_embeddings(spark):
    with pytest.raises(TypeError, match="fixed_point"):
        find_top_k_inner_products(embeddings(spark, []), embeddings(spark, []))


def test_top_matches_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(
        queries.load_sql_definition("top_matches"), small_dir, "embeddings"
    )
    assert_rows(queries.top_matches(spark, small_dir), expected)
