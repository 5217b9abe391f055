"""Tests for duplicate span removal against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest

from fleetgauge.llm import queries, substrings
from fleetgauge.llm.arrays import TEXT_BYTES_EXPR
from fleetgauge.llm.substrings import remove_duplicate_spans
from tests.llm.corpus import run_duckdb_query, documents, make_random_text
from tests.support import assert_rows


def brute_force_window_matches(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words = text.encode().split()
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        results.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(words)
                    if position not in duplicate_positions
                ],
                len(words),
                len(duplicate_positions),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, window, **options):
    results = remove_duplicate_spans(
        documents(spark, rows), window, **options
    ).collect()
    assert (
        0 < sum(row.n_removed for row in results) < sum(row.n_words for row in results)
    )
    actual = [
        (row.doc_id, row.text.encode().split(), row.n_words, row.n_removed)
        for row in results
    ]
    assert_rows(actual, brute_force_window_matches(rows, window))


def make_overlapping_texts(count):
    """Generate `(doc_id, text)` rows with variable-length spans of one shared passage; a third are exact copies of it."""
    rng = random.Random(0)
    passage = make_random_text(rng, 60).split()
    shared_spans = (
        " ".join(passage[rng.randrange(50) :][: rng.randint(10, 20)])
        for _ in range(count)
    )
    texts = [
        f"{make_random_text(rng, rng.randrange(30))}\n{span}\t{make_random_text(rng, rng.randrange(30))}"
        for span in shared_spans
    ]
    texts[::3] = [" ".join(passage)] * len(texts[::3])
    return list(zip(rng.sample(range(-count, count), count), texts))


@pytest.mark.parametrize("window", [1, 2, 13])
def test_finds_duplicate_spans_across_partitions(spark, many_partitions, window):
    assert_matches_brute_force(spark, make_overlapping_texts(150), window)


def test_chunked_bucket_sort_finds_all_duplicates(spark, monkeypatch, settings):
    monkeypatch.setattr(substrings, "_CHUNK_BYTES", 300)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        assert_matches_brute_force(
            spark, make_overlapping_texts(150), 13, bucket_bytes=500
        )


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    original_rolling_hash = substrings._rolled
    monkeypatch.setattr(
        substrings,
        "_rolled",
        lambda values, width: original_rolling_hash(values, width) % np.uint64(5),
    )
    assert_matches_brute_force(spark, make_overlapping_texts(60), 13)


def test_handles_skew_from_frequent_minimizers(spark):
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("ab", k=20))) for doc_id in range(300)]
    texts_df = documents(spark, rows).selectExpr(
        "doc_id", "0L AS variant", TEXT_BYTES_EXPR
    )
    assert substrings._detect_skewed_buckets(texts_df, 13, 24).any()
    assert_matches_brute_force(spark, rows, 13)


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    long_text = make_random_text(random.Random(0), 200_000)
    cases = [
        (0, None, None, 0, 0),
        (1, "", "", 0, 0),
        (2, " a b\tc  a b c ", " a b\tc  a b c ", 6, 0),
        (2, " a b\tc  a b c ", " a b\tc  a b c ", 6, 0),
        (3, " é\n\na\x0bb c \r\nü\tend", " é\n\nü\tend", 6, 3),
        (4, "A b c  a b", "A b c  a b", 5, 0),
        (5, "b c a", "", 3, 3),
        (5, "b c a", "", 3, 3),
        (6, long_text, long_text, 200_000, 0),
        (7, f"{long_text} tail", "tail", 200_001, 200_000),
        (None, "a b c", "a b c", 3, 0),
    ]
    result_df = remove_duplicate_spans(
        documents(spark, [case[:2] for case in cases]), window=3
    )
    expected = [(doc_id, *result, "extra") for doc_id, _, *result in cases]
    assert_rows(
        result_df.select("doc_id", "text", "n_words", "n_removed", "others.n_words"),
        expected,
    )


@pytest.mark.parametrize("window", [1, 3])
def test_texts_with_same_id_are_deduplicated_independently(spark, window):
    cases = [
        (1, "a b c", "a b c"),
        (2, "a b c x y z", "x y z"),
        (2, "x y z a b c", "x y z "),
        (2, "x y z u v w", "x y z u v w"),
        (2, None, None),
        (3, "u v w end", "end"),
    ]
    result_df = remove_duplicate_spans(
        documents(spark, [case[:2] for case in cases]), window
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        [(doc_id, expected_text) for doc_id, _, expected_text in cases],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_empty_null_and_short_inputs_are_unchanged(spark, rows):
    assert_rows(
        remove_duplicate_spans(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_repeated_passages_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(
        queries.load_sql_definition("repeated_passages"), small_dir, "documents"
    )
    assert_rows(queries.repeated_passages(spark, small_dir), expected)
