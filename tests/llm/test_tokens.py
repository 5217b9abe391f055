"""Tests for token counts against SentencePiece's encoding of the full text."""

import random

import pytest
import sentencepiece
from pyarrow import parquet

from fleetgauge.llm import queries
from fleetgauge.llm.tokens import count_tokens, resolve_vocabulary_path
from tests.llm.corpus import documents, get_physical_plan, make_random_text
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model_path():
    return resolve_vocabulary_path(queries.PIECE_MODEL)


def reference_token_counts(model_path, rows):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    ("table_entries", "cache_entries"), [(100_000, 100_000), (7, 5), (0, 0)]
)
def test_counts_are_exact_for_any_lookup_table_and_cache_size(
    spark, model_path, table_entries, cache_entries
):
    rng = random.Random(0)
    fragments = [
        *" " * 4,
        " " * 17,
        "▁",
        "\n",
        "\r\n",
        "\t",
        "\0",
        " ",
        "a",
        "the",
        "ﬁ",
        "😀",
        "梦",
        "<s>",
        "7",
    ]
    texts = [
        None,
        "",
        " ",
        "  ",
        "a ",
        " a",
        "x" * 14,
        "x" * 15,
        "x" * 16,
        "x\0",
        "x" * 50_000,
        make_random_text(rng, 60_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    rows = [*enumerate(texts), (3, "  "), (None, "no id")]
    counts_df = count_tokens(
        documents(spark, rows), model_path, table_entries, cache_entries
    )
    assert_rows(counts_df, reference_token_counts(model_path, rows))


def test_token_counts_query_matches_reference_without_shuffle(
    spark, small_dir, model_path
):
    rows = [
        (row["doc_id"], row["text"])
        for row in parquet.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    counts_df = queries.token_counts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows(
        counts_df,
        [(*row, row[2] > 4096) for row in reference_token_counts(model_path, rows)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, model_path, rows):
    assert_rows(
        count_tokens(documents(spark, rows), model_path),
        reference_token_counts(model_path, rows),
    )


def test_vocabulary_directory_is_required(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert (
        resolve_vocabulary_path("own.model", "/vocabularies")
        == "/vocabularies/own.model"
    )
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path("own.model")
