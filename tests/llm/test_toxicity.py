"""Tests for the toxicity classifier on unseen texts. Made-up words stand in for toxic terms."""

import random

import pytest
from pyspark.sql.functions import col, expr

from fleetgauge.llm import queries
from fleetgauge.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, table


def labels(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, toxic int"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    toxic_terms = {
        doc_id: rng.choice(["grobnax", "zwörkly"]) * is_toxic
        for doc_id, is_toxic in label_rows
    }
    texts = [
        (doc_id, f"{make_random_text(rng, 20)} {term} {make_random_text(rng, 20)}")
        for doc_id, term in toxic_terms.items()
    ]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (600, 0), (999, 1)]
    return fit_toxicity(
        documents(spark, [*texts, (600, None), texts[0]]),
        labels(spark, label_rows + edge_case_labels),
        500,
    )


def test_detects_toxic_term_variants_in_short_and_long_texts(spark, model):
    rng = random.Random(1)
    long_text = make_random_text(rng, 100_000)
    toxic_texts = [
        "grobnax",
        "a ZWÖRKLY\nthing",
        f"{make_random_text(rng, 30)} grobnaxes",
        f"{long_text} zwörkly",
    ]
    clean_texts = [
        None,
        "",
        "a",
        "😀",
        "grob",
        "nax",
        make_random_text(rng, 30),
        long_text,
    ]
    documents_df = documents(
        spark, [*enumerate(toxic_texts + clean_texts), (None, "grobnax"), (5, "")]
    )
    scores = dict(documents_df.select("doc_id", model.score()).collect())
    assert all(0 <= score <= 1 for score in scores.values()) and scores[4] == scores[5]
    assert_rows(
        drop_toxic(documents_df, model),
        documents_df.filter(col("doc_id") >= len(toxic_texts)),
    )


def test_ambiguous_stem_is_flagged_only_when_repeated_nearby(spark):
    rng = random.Random(2)

    def make_text(stem_count, word_count=60):
        return " ".join(
            [
                make_random_text(rng, word_count),
                *(f"quovex{make_random_text(rng, 3)}" for _ in range(stem_count)),
            ]
        )

    stem_counts = [rng.choice([0, 1, 3]) for _ in range(600)]
    labels_df = labels(
        spark, [(doc_id, int(count > 1)) for doc_id, count in enumerate(stem_counts)]
    )
    stem_model = fit_toxicity(
        documents(spark, list(enumerate(map(make_text, stem_counts)))), labels_df
    )
    clean_texts = [
        make_text(0),
        make_text(1),
        " ".join(make_text(1, 7000) for _ in range(3)),
    ]
    long_toxic_texts = [
        make_text(3, 20_000),
        f"{make_text(3)} {make_text(0, 20_000)}",
        f"{make_text(3, 10_000)} {make_text(0, 10_000)}",
    ]
    documents_df = documents(
        spark,
        list(
            enumerate(
                [*clean_texts, make_text(3), make_text(200, 5000), *long_toxic_texts]
            )
        ),
    )
    assert_rows(
        drop_toxic(documents_df, stem_model).select("doc_id"), [(0,), (1,), (2,)]
    )


def test_score_is_independent_of_other_rows_in_batch(spark, model, settings):
    documents_df = table(
        spark,
        enumerate(["grob", "nax", "zw", "", "örkly"]),
        "doc_id bigint, text string",
    ).coalesce(1)
    batched_scores = documents_df.select("doc_id", model.score()).collect()
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        assert_rows(documents_df.select("doc_id", model.score()), batched_scores)


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 7), ([(1, 1)], 0.6)]
)
def test_score_is_constant_when_a_class_is_missing(spark, marks, score):
    documents_df = documents(spark, [(1, "some text"), (2, None)])
    constant_model = fit_toxicity(documents_df, labels(spark, marks))
    assert_rows(documents_df.select(constant_model.score()), [(score,)] * 2)
    assert drop_toxic(documents(spark, []), constant_model).collect() == []


def test_toxicity_scores_query_is_accurate_on_holdout_set(spark, large_dir, tmp_path):
    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    # Flip every holdout label so that any leakage into training shows up as lower accuracy.
    flipped_label = expr(f"IF({queries.HOLDOUT_CONDITION}, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    scored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert "Exchange" not in get_physical_plan(scored_df)
    rates_df = (
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rate_by_label = dict(rates_df.collect())
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
