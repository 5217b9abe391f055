"""Queries that run each operator on a full table in a data directory, using production settings.

The directory contains the Parquet tables `documents`, `labels`, `embeddings`, `pages` and `conversations`. Queries
that can be expressed in SQL have a DuckDB definition in a file of the same name next to this module.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from fleetgauge.llm import (
    chat,
    extraction,
    mixing,
    nn_descent,
    packing,
    search,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from fleetgauge.session import apply_defaults
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
WINDOW_WORDS = 13
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
# Text columns make Arrow batches large, and each task uses several times its batch size in off-heap memory.
SESSION_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying any `SESSION_DEFAULTS` that are not already set on the session."""
    apply_defaults(spark, SESSION_DEFAULTS)
    return spark.read.parquet(table_path(data_dir, name))


def load_sql_definition(name: str) -> str:
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length bucket, batch and slot of each training sequence in the documents."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Count tokens per document and pack the documents using the production context length."""
    lengths = tokens.count_tokens(
        documents, tokens.resolve_vocabulary_path(PIECE_MODEL)
    )
    return packing.pack_batches(lengths, max_length=CONTEXT_TOKENS)


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Encode conversations as prefix trees, then decode and hash them to verify a lossless round trip."""
    vocab_path = tokens.resolve_vocabulary_path(CHAT_VOCABULARY)
    lines_expr = r"transform(turns, said -> concat(said.role, '\n', said.text, '\n'))"
    return chat.decode_prefix_trees(
        chat.build_prefix_trees(conversations, vocab_path), vocab_path
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines_expr}, ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix, with its source's size and target."""
    document_stats, plan = plan_production_mix(
        read_corpus_table(spark, data_dir, "documents")
    )
    return mixing.with_copy_counts(document_stats, plan).selectExpr(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        "document.size * copies AS taken",
        "document.source",
        "copies",
    )


def plan_production_mix(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and quality scores, and the mixing plan for the production weights."""
    metrics = mixing.word_count().alias("size"), mixing.prose_quality().alias("quality")
    stats = materialize(documents.select("doc_id", "source", *metrics))
    return stats, mixing.plan_mix(
        stats,
        mixing.assign_round_robin_weights(stats, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by fixed-point inner product for every 100th embedding, excluding self-matches."""
    vectors = search.fixed_point(read_corpus_table(spark, data_dir, "embeddings"))
    return search.find_top_k_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 20% `held_out` split are reserved for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = fit_production_toxicity_model(documents, data_dir).score()
    scored = documents.select(
        "doc_id", expr(HOLDOUT_CONDITION).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def fit_production_toxicity_model(
    documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the documents using the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(f"NOT {HOLDOUT_CONDITION}"))


def simhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words removed as duplicates of earlier documents and hash the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substrings.remove_duplicate_spans(documents, WINDOW_WORDS)
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = tokens.count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokens.resolve_vocabulary_path(PIECE_MODEL),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.95, its group, and whether it is the representative."""
    return nn_descent.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages with explicit article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    weights = extraction.fit_weights(extraction.label_by_markup(pages))
    texts = pages.select(
        "page_id", "url", extraction.extract_main_text(weights).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))
