"""Tests for source mixing: hand-computed targets and the sampling that meets them."""

import random
import re
from collections import Counter

from fleetgauge.llm import queries
from fleetgauge.llm.mixing import (
    apply_mix,
    assign_round_robin_weights,
    plan_mix,
    prose_quality,
    with_copy_counts,
    word_count,
)
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import INF, NAN, assert_rows, table


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, source string, size bigint, quality double")
    )


def weights(spark, weights_by_source):
    return table(spark, weights_by_source.items(), "source string, weight double")


def test_words_are_split_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\n", "a\x0bb\x0cc\rd", "a b c\x1f", "ab " * 200_000, "12 %"]
    metrics = (
        table(spark, zip(texts), "text string")
        .select(word_count(), prose_quality() > 0.5)
        .collect()
    )
    assert metrics == [
        (0, None),
        (0, None),
        (0, True),
        (4, True),
        (1, False),
        (200_000, True),
        (2, False),
    ]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    documents_df = make_documents_df(
        spark, [(0, source, 1, 1.0) for source in ["b", None, "é", "B", "", "b"]]
    )
    assert dict(assign_round_robin_weights(documents_df, [5, 2, 1]).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_excess_budget_and_fills_whole_epochs_first(
    spark, many_partitions
):
    doc_counts = {"tiny": 10, "small": 30, "hot": 100, None: 60}
    documents = [
        (source, 10, 1.0) for source, count in doc_counts.items() for _ in range(count)
    ]
    documents_df = make_documents_df(
        spark, [(doc_id, *document) for doc_id, document in enumerate(documents)]
    )
    plan = plan_mix(
        documents_df,
        weights(spark, {"tiny": 20, "small": 3, "hot": 4, None: 1}),
        1.5,
        2,
    )
    # Of the 3,000 budget, "tiny" is capped at 200. "small" would then get 1,050 and is capped at 600.
    # The other sources split the remaining 2,200.
    assert_rows(
        plan.select("source", "target"),
        [("tiny", 200.0), ("small", 600.0), ("hot", 1760.0), (None, 440.0)],
    )
    copy_counts = Counter(
        (row.document.source, row.copies)
        for row in with_copy_counts(documents_df, plan).collect()
    )
    assert copy_counts == {
        ("tiny", 2): 10,
        ("small", 2): 30,
        ("hot", 2): 76,
        ("hot", 1): 24,
        (None, 1): 44,
        (None, 0): 16,
    }
    mixed_df = apply_mix(documents_df, plan)
    assert (mixed_df.columns, mixed_df.count()) == (documents_df.columns, 300)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))


def test_sampling_is_quality_weighted_and_deterministic_per_seed(
    spark, many_partitions
):
    rng = random.Random(0)
    rows = [
        (doc_id, "web", rng.randint(1, 99), 3.0 if doc_id % 2 else 1.0)
        for doc_id in range(8000)
    ]

    def sample_documents(documents_df, seed):
        plan = plan_mix(
            documents_df, weights(spark, {"web": 1}), budget_share=0.1, seed=seed
        )
        return dict(apply_mix(documents_df, plan).select("doc_id", "size").collect())

    sample = sample_documents(make_documents_df(spark, rows), seed=0)
    assert abs(sum(sample.values()) - sum(row[2] for row in rows) / 10) <= 99 / 2
    # With exponential sampling keys, the exclusion probability at rate 3 is the cube of that at rate 1.
    exclusion_rates = [
        1 - sum(doc_id % 2 == parity for doc_id in sample) / 4000 for parity in (0, 1)
    ]
    assert abs(exclusion_rates[0] ** 3 - exclusion_rates[1]) < 0.03
    assert (
        sample_documents(make_documents_df(spark, rows[::-1]).repartition(5), seed=0)
        == sample
        != sample_documents(make_documents_df(spark, rows), seed=1)
    )


def test_copy_counts_handle_invalid_duplicate_and_unweighted_rows(spark):
    qualities = [None, NAN, INF, 0.0, -1.0]
    edge_case_rows = [
        (7, "twice", 5, 1.0),
        (7, "twice", 5, 1.0),
        (None, "void", None, 1.0),
        (8, "unweighted", 20, 1.0),
    ]
    documents_df = make_documents_df(
        spark,
        [
            *((doc_id, "web", 10, quality) for doc_id, quality in enumerate(qualities)),
            *edge_case_rows,
        ],
    )
    plan = plan_mix(
        documents_df,
        weights(spark, {"web": 3, "twice": 1, "void": 1, "absent": 9}),
        budget_share=0.5,
    )
    expected = [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (7, 1),
        (7, 1),
        (None, 0),
        (8, 0),
    ]
    assert_rows(
        with_copy_counts(documents_df, plan).select("document.doc_id", "copies"),
        expected,
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        apply_mix(
            empty_df, plan_mix(empty_df, assign_round_robin_weights(empty_df, [1]))
        ).collect()
        == []
    )


def test_source_mix_query_meets_targets_within_tolerance(spark, small_dir):
    mix_pdf = queries.source_mix(spark, small_dir).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max", "source_size": "max"}
    )
    assert abs(source_stats["target"].sum() - 1.5 * mix_pdf["size"].sum()) < 1e-6
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert (source_stats["target"] <= 2 * source_stats["source_size"]).all() and (
        mix_pdf["taken"] <= 2 * mix_pdf["size"]
    ).all()
