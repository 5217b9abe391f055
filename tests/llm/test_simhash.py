"""Tests for SimHash fingerprints against a reference implementation, and for groups against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from fleetgauge.llm import queries, simhash
from fleetgauge.llm.clusters import find_component_roots
from tests.llm.corpus import (
    run_duckdb_query,
    documents,
    make_random_text,
    find_connected_components,
)
from tests.support import assert_rows, table


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force_groups(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_groups_edge_case_texts_and_near_duplicates(spark):
    long_text = make_random_text(random.Random(0), 110_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "ONE two",
        "É a b c d",
        "é a b c d",
        long_text,
    ]
    rows = [*enumerate([*texts, f"{long_text} more"]), (3, "One")]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = brute_force_groups(fingerprints)
    assert list(roots.values()) == [0, 0, 0, 3, 4, 4, 6, 7, 8, 8]
    expected = [
        (doc_id, signed(fingerprints[doc_id]), roots[doc_id]) for doc_id, _ in rows
    ]
    assert_rows(
        simhash.find_simhash_groups(documents(spark, [*rows, (None, "")])),
        [*expected, (None, 0, 0)],
    )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(3, 4096), (3, 60), (1, 4096), (6, 4096)]
)
def test_finds_all_edges_including_in_oversized_buckets(
    spark, monkeypatch, settings, distance, max_bucket
):
    rng = random.Random(distance)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    cluster_center = rng.getrandbits(64)
    fingerprints = [
        flip_random_bits(cluster_center, rng.randint(2, 5)) for _ in range(400)
    ]
    for _ in range(400):
        fingerprints += [
            base_fingerprint := rng.getrandbits(64),
            flip_random_bits(
                base_fingerprint, rng.choice([distance, distance, distance + 1])
            ),
        ]
    fingerprints_df = table(
        spark, enumerate(map(signed, fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    monkeypatch.setattr(
        simhash,
        "fingerprints",
        lambda *_: fingerprints_df.selectExpr("*", "0L AS text_hash"),
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        groups_df = simhash.find_simhash_groups(
            fingerprints_df, max_distance=distance, max_bucket=max_bucket
        ).drop("fingerprint")
    assert dict(groups_df.collect()) == brute_force_groups(
        dict(enumerate(fingerprints)), distance
    )


def test_edge_contraction_across_tasks_preserves_components(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    expected_roots = find_connected_components(range(300), edges)
    roots_df = find_component_roots(
        table(spark, edges, "a bigint, b bigint"), task_links=70
    )
    assert dict(roots_df.collect()) == {
        node: root for node, root in expected_roots.items() if node != root
    }


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark):
    documents_df = documents(
        spark,
        [(5, "a b c d"), (2, "A  b c d"), (9, "something else"), (None, "a b c d")],
    )
    assert_rows(
        simhash.drop_near_duplicates(documents_df),
        documents_df.filter("doc_id IS DISTINCT FROM 5"),
    )


def test_groups_connect_through_null_id_rows_but_not_shared_ids(spark, monkeypatch):
    distant_fingerprint = 0xFFFF << 32
    rows = [
        (2, 0b0, 2),
        (None, 0b111, 2),
        (5, 0b111111, 2),
        (5, distant_fingerprint, 5),
        (9, distant_fingerprint + 1, 5),
        (None, -1, None),
    ]
    fingerprints_df = table(
        spark, [row[:2] for row in rows], "doc_id bigint, fingerprint bigint"
    )
    monkeypatch.setattr(
        simhash,
        "fingerprints",
        lambda *_: fingerprints_df.selectExpr("*", "0L AS text_hash"),
    )
    assert_rows(simhash.find_simhash_groups(fingerprints_df), rows)


def test_removes_duplicates_but_keeps_distinct_text_with_same_id(spark):
    unique_rows = [(1, "a b c d"), (2, "the only text of its kind"), (3, None)]
    documents_df = documents(
        spark, [*unique_rows, (1, "a b c d"), (2, "A b c d"), (3, None), (4, "")]
    )
    assert_rows(
        simhash.drop_near_duplicates(documents_df), documents(spark, unique_rows)
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_simhash_groups(documents(spark, [])).collect() == []


def test_simhash_duplicate_groups_query_matches_brute_force(spark, small_dir):
    rows = run_duckdb_query(
        "SELECT doc_id, text FROM documents", small_dir, "documents"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_groups(fingerprints).items()
    ]
    assert_rows(queries.simhash_duplicate_groups(spark, small_dir), expected)
