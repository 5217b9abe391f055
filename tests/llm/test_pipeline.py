"""End-to-end pipeline tests on a small synthetic corpus. A made-up word stands in for toxic content."""

import random
from collections import Counter

import sentencepiece
from pyarrow import parquet

import corpus_pipeline
from fleetgauge.llm import queries
from fleetgauge.llm.tokens import resolve_vocabulary_path
from tests.llm.corpus import make_random_text
from tests.support import arrow_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, quality string"


def write_corpus(corpus_dir, texts, labels):
    rows = [
        (
            doc_id,
            text,
            None,
            ["web", "books", None][doc_id % 3],
            text and len(text),
            "x",
            "x",
        )
        for doc_id, text in texts
    ]
    parquet.write_table(
        arrow_table(rows, DOCUMENT_SCHEMA), corpus_dir / "documents.parquet"
    )
    parquet.write_table(
        arrow_table(labels, "doc_id bigint, toxic int"), corpus_dir / "labels.parquet"
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        doc_id: make_random_text(rng, 80) + " grobnax" * (doc_id < 60)
        for doc_id in range(300)
    }
    unique_text = make_random_text(rng, 150)
    texts |= {300: texts[100].upper(), 301: f"{unique_text}\n{texts[101]}", 302: None}
    texts |= {303: " ".join(texts[102].split()[:20])}
    write_corpus(
        tmp_path,
        texts.items(),
        [(doc_id, int(doc_id < 60)) for doc_id in range(10, 250)],
    )
    sequences = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes
        == spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
        for stage_df in stage_dfs
    )
    non_toxic_rows, deduplicated_rows, trimmed_rows, mixed_rows = (
        stage_df.collect() for stage_df in stage_dfs
    )
    assert sorted(row.doc_id for row in non_toxic_rows) == list(range(60, 304))
    assert sorted(row.doc_id for row in deduplicated_rows) == [
        *range(60, 300),
        301,
        302,
        303,
    ]
    expected_texts = {doc_id: texts[doc_id] for doc_id in range(60, 300)} | {
        301: f"{unique_text}\n",
        302: None,
    }
    assert {row.doc_id: row.text for row in trimmed_rows} == expected_texts
    assert all(row.n_chars == (row.text and len(row.text)) for row in trimmed_rows)

    def count_words(rows):
        return sum(len((row.text or "").split()) for row in rows)

    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert set(mixed_rows) <= set(trimmed_rows) and max(copy_counts.values()) == 2
    assert abs(count_words(mixed_rows) / count_words(trimmed_rows) - 1.5) < 0.02

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_vocabulary_path(queries.PIECE_MODEL)
    )
    tokens_by_doc = Counter()
    for sequence in sequences:
        tokens_by_doc[sequence.doc_id] += sequence.n_tokens
    assert tokens_by_doc == {
        doc_id: count * len(tokenizer.encode(expected_texts[doc_id] or ""))
        for doc_id, count in copy_counts.items()
    }


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
