"""Tests for NN-Descent near-duplicate grouping against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fleetgauge.llm import crowds, nn_descent, queries
from fleetgauge.llm.crowds import count_in_groups
from fleetgauge.llm.nn_descent import NNDescentConfig, find_near_duplicate_groups
from tests.llm.corpus import embeddings, find_connected_components
from tests.support import INF, NAN, assert_rows, table


def compute_exact_adjacency(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)


def make_clustered_vectors(*cluster_specs):
    """Generate `count` clusters of `size` vectors for each `(count, size, noise)` spec and shuffle the rows."""
    rng = np.random.default_rng(0)
    parts = [
        rng.normal(size=(n, 1, 24)) + rng.normal(0, noise, (n, size, 24))
        for n, size, noise in cluster_specs
    ]
    return rng.permutation(np.vstack([part.reshape(-1, 24) for part in parts]))


def test_groups_pairs_chains_exact_duplicates_and_dense_clusters(
    spark, many_partitions
):
    matrix = make_clustered_vectors(
        (150, 1, 0),
        (40, 2, 0.2),
        (3, 12, 0.1),
        (1, 90, 0.2),
        (1, 60, 0.01),
        (1, 200, 0),
        (5, 3, 0),
    )
    adjacency = compute_exact_adjacency(matrix)
    roots = find_connected_components(range(len(matrix)), zip(*np.nonzero(adjacency)))
    config = NNDescentConfig(neighbors=4, max_neighbors=16, leaf_size=64, min_recall=1)
    groups_df = find_near_duplicate_groups(
        embeddings(spark, enumerate(matrix.tolist())), effort=config
    )
    assert_rows(
        groups_df,
        [
            (node, int(adjacency[node].sum()), root, node == root, 1.0)
            for node, root in roots.items()
        ],
    )


def test_local_join_finds_edges_missed_by_trees(spark):
    matrix = make_clustered_vectors((4, 30, 0.05))
    # Two trees with a leaf size of four can find at most six of a vector's 29 edges.
    config = NNDescentConfig(
        neighbors=4, trees=2, leaf_size=4, meeting_size=64, min_recall=0
    )
    results = find_near_duplicate_groups(
        embeddings(spark, enumerate(matrix.tolist())), effort=config
    ).collect()
    assert (
        sum(row.n_links for row in results)
        >= 0.95 * compute_exact_adjacency(matrix).sum()
    )


@pytest.mark.parametrize(
    "effort",
    [NNDescentConfig(), NNDescentConfig(meeting_size=16)],
    ids=["one meeting", "several meetings"],
)
def test_local_join_compares_all_neighbor_pairs_in_one_pass(spark, effort):
    points_df = table(
        spark,
        enumerate(make_clustered_vectors((1, 41, 0.01)).tolist()),
        "node bigint, embedding array<double>",
    )
    star_edges = [
        row
        for n in range(1, 41)
        for row in [(0, n, 0.99, True, 40, 64), (n, 0, 0.99, True, 1, 8)]
    ]
    graph_df = table(
        spark,
        star_edges,
        "node bigint, neighbor bigint, cosine double, fresh boolean, links int, capacity int",
    )
    candidates_df = nn_descent._generate_local_join_candidates(
        graph_df, points_df, nn_descent._SearchParams(0.95, 24, effort), 1
    )
    assert (
        len({(row.node, row.neighbor) for row in candidates_df.collect() if row.cosine})
        == 40 * 39
    )


def test_recall_audit_samples_until_it_finds_rare_edges(spark):
    matrix = make_clustered_vectors((60, 1, 0), (1, 2, 0.01))
    rows = [(node, vector, 1) for node, vector in enumerate(matrix.tolist())]
    points_df = table(
        spark, rows, "node bigint, embedding array<double>, copies bigint"
    )
    edge_counts_df = nn_descent._compute_exact_edge_counts(
        points_df, nn_descent._SearchParams(0.95, 24, NNDescentConfig(audit_size=10))
    )
    assert sorted(edge_counts_df.collect()) == [
        (node, 1)
        for node in np.flatnonzero(compute_exact_adjacency(matrix).any(axis=1))
    ]


def test_raises_when_recall_audit_fails(spark):
    embeddings_df = embeddings(
        spark, enumerate(make_clustered_vectors((300, 2, 0.2)).tolist())
    )
    with pytest.raises(RuntimeError, match="Recall stayed below"):
        find_near_duplicate_groups(
            embeddings_df, effort=NNDescentConfig(trees=1, leaf_size=2, max_passes=1)
        )


def test_dense_cluster_counts_are_exact_across_tiles(spark):
    matrix = np.random.default_rng(0).normal(
        1, np.linspace(0.01, 0.4, 120)[:, None], (120, 24)
    )
    copies = np.arange(120) % 3 + 1
    rows = [
        (node, vector, int(copies[node]), 0)
        for node, vector in enumerate(matrix.tolist())
    ]
    members_df = table(
        spark, rows, "node bigint, embedding array<double>, copies bigint, root bigint"
    )
    counts_df = count_in_groups(
        members_df,
        members_df.filter("node % 2 = 0").select("node"),
        0.95,
        24,
        tile_rows=16,
    )
    expected = (compute_exact_adjacency(matrix) @ copies).tolist()
    assert dict(counts_df.groupBy("node").sum("copies").collect()) == {
        node: expected[node] for node in range(0, 120, 2)
    }


def test_merges_dense_clusters_that_share_no_leaf(spark):
    # Each cluster fills exactly one leaf of every tree, and its own members saturate all of its neighbor lists.
    centers = np.repeat([[1.0, 0.0], [0.96, 0.28]], NNDescentConfig().leaf_size, axis=0)
    matrix = centers + np.random.default_rng(0).normal(0, 1e-5, centers.shape)
    groups_df = find_near_duplicate_groups(
        embeddings(spark, enumerate(matrix.tolist()))
    )
    assert groups_df.groupBy(
        "n_links", "component_id", "audited_recall"
    ).count().collect() == [(1023, 0, 1.0, 1024)]


def test_saturated_node_edges_are_counted_at_both_endpoints_across_components(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "_PIVOT_BYTES", 32)
    nodes = np.arange(150)
    angles = np.sort(np.random.default_rng(0).uniform(0, 2.5, 150))
    matrix = np.column_stack([np.cos(angles), np.sin(angles)])
    copies = nodes % 3 + 1
    roots = nodes // 30 * 30
    is_saturated = (nodes % 2 == 1) & (nodes < 120)
    adjacency = compute_exact_adjacency(matrix)
    rows = zip(nodes.tolist(), matrix.tolist(), copies.tolist(), roots.tolist())
    members_df = table(
        spark, rows, "node bigint, embedding array<double>, copies bigint, root bigint"
    )
    counts_df = count_in_groups(
        members_df,
        members_df.filter("node % 2 = 1 AND node < 120").select("node"),
        0.95,
        2,
        2,
    )
    totals = np.zeros(150, int)
    cross_component_edges = set()
    for row in counts_df.collect():
        totals[row.node if row.other is None else row.other] += (
            row.copies or row.returned or 0
        )
        if row.outside:
            cross_component_edges.add((roots[row.node], row.other))
    assert (
        totals.tolist()
        == np.where(
            is_saturated, adjacency @ copies, adjacency @ (copies * is_saturated)
        ).tolist()
    )
    assert cross_component_edges == {
        (roots[a], b)
        for a, b in zip(*np.nonzero(adjacency))
        if is_saturated[a] and roots[a] != roots[b]
    }


def test_recall_audit_detects_missing_edges_of_saturated_nodes(spark, monkeypatch):
    def undercount_in_groups(*args):
        return count_in_groups(*args).withColumn("copies", expr("copies DIV 2"))

    monkeypatch.setattr(nn_descent, "count_in_groups", undercount_in_groups)
    embeddings_df = embeddings(
        spark, enumerate(make_clustered_vectors((1, 201, 0.01)).tolist())
    )
    with pytest.raises(RuntimeError, match="Recall stayed below"):
        find_near_duplicate_groups(embeddings_df, effort=NNDescentConfig(max_passes=1))


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [NAN, 1.0],
        [INF, 1.0],
        [0.0, -0.0],
    ]
    rows = [
        (3, [1e300, 1.0]),
        (1, [1e-300]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (4, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    groups_df = find_near_duplicate_groups(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    ).drop("audited_recall")
    expected_group = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    assert_rows(
        groups_df,
        [
            *expected_group,
            *((vec_id, 0, vec_id, True) for vec_id in [4, None, *range(10, 17)]),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert_rows(
        find_near_duplicate_groups(embeddings(spark, rows)),
        [(1, 0, 1, True, 1.0)] * len(rows),
    )


def test_embedding_groups_query_matches_brute_force(spark, small_dir):
    input_rows = queries.read_corpus_table(spark, small_dir, "embeddings").collect()
    n_links = (
        compute_exact_adjacency(np.array([row.embedding for row in input_rows]))
        .sum(axis=1)
        .tolist()
    )
    groups_df = queries.embedding_groups(spark, small_dir).select("vec_id", "n_links")
    assert_rows(groups_df, zip((row.vec_id for row in input_rows), n_links))
