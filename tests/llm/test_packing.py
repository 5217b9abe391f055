"""Tests that length buckets match the brute-force optimum and batches stay within the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import packing
from fleetgauge.llm.packing import find_optimal_boundaries, pack_batches
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, table


def lengths(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, n_tokens bigint")
    )


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= size)
        for size, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, num_buckets):
    sizes = sorted(histogram)
    boundaries = find_optimal_boundaries(
        np.array(sizes), np.array([histogram[size] for size in sizes]), num_buckets
    )
    candidates = combinations(sizes[:-1], min(num_buckets, len(sizes)) - 1)
    assert len(boundaries) <= num_buckets and list(boundaries) == sorted(
        set(boundaries)
    )
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*candidate, sizes[-1]])
        for candidate in candidates
    )


def test_packs_each_token_once_and_fills_batches_regardless_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(0)
    rows = [(doc_id, rng.choice([7, rng.randint(1, 90)])) for doc_id in range(900)]
    sequences = pack_batches(
        lengths(spark, rows), max_length=40, buckets=4, token_budget=100
    ).collect()
    tokens_by_doc = Counter()
    batches = defaultdict(list)
    for sequence in sequences:
        tokens_by_doc[sequence.doc_id] += sequence.n_tokens
        batches[sequence.batch_id].append(sequence)
    assert tokens_by_doc == dict(rows)
    assert sorted(batches) == list(range(len(batches)))

    partial_batch_counts = Counter()
    for batch in batches.values():
        [padded_length] = {sequence.padded_length for sequence in batch}
        assert sorted(sequence.slot for sequence in batch) == list(range(len(batch)))
        assert len(batch) * padded_length <= 100
        partial_batch_counts[padded_length] += (len(batch) + 1) * padded_length <= 100
    assert len(partial_batch_counts) == 4 and max(partial_batch_counts.values()) <= 1
    histogram = Counter(sequence.n_tokens for sequence in sequences)
    min_padded_tokens = min(
        count_padded_tokens(histogram, [*candidate, 40])
        for candidate in combinations(range(1, 40), 3)
    )
    assert sum(sequence.padded_length for sequence in sequences) == min_padded_tokens
    assert_rows(
        pack_batches(lengths(spark, rows[::-1]).repartition(5), 40, 4, 100), sequences
    )


def test_handles_long_duplicate_and_empty_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "_COPY_RUN", 2)
    rows = [(1, 25), (2, 10), (2, 10), (2, 10), (3, 0), (4, None), (None, 3)]
    packed_df = pack_batches(lengths(spark, rows), max_length=10, token_budget=10)
    expected_chunks = [
        (1, 0, 0, 10),
        (1, 0, 10, 10),
        (1, 0, 20, 5),
        (None, 0, 0, 3),
        *((2, copy, 0, 10) for copy in range(3)),
    ]
    assert_rows(
        packed_df.selectExpr(
            "doc_id", "copy", "token_start", "n_tokens", "batch_id IS NOT NULL"
        ),
        [
            *((*chunk, True) for chunk in expected_chunks),
            (3, 0, 0, 0, False),
            (4, 0, 0, 0, False),
        ],
    )


def test_empty_input_returns_no_batches(spark):
    assert pack_batches(lengths(spark, [])).collect() == []


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="token_budget"):
        pack_batches(lengths(spark, []), max_length=10, token_budget=9)
