"""Build training batches from raw documents: filter toxic text, deduplicate, mix sources and pack sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the `documents` and `labels` tables.
Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fleetgauge.llm import mixing, queries, simhash, substrings, toxicity
from fleetgauge.session import build_session
from fleetgauge.sources.scratch import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return toxicity.drop_toxic(
        docs, queries.fit_production_toxicity_model(docs, sf_dir)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates with SimHash, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans duplicated from earlier documents and update `n_chars`. Drop documents that lose every word."""
    deduped = substrings.remove_duplicate_spans(docs, queries.WINDOW_WORDS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped.select(*(column.alias(name) for name, column in columns.items()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep the original document id."""
    sizes, plan = queries.plan_production_mix(docs)
    release(sizes)
    return mixing.apply_mix(docs, plan, mixing.prose_quality())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sequence of each document copy to a position in a training batch."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet output, and return the batches.

    If `output_dir` is set, each stage's output is kept in a new subdirectory named after the stage. Otherwise,
    outputs go to scratch storage and each is released once the next is written.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        result = stage(spark, docs, sf_dir)
        if output_dir:
            result.write.parquet(f"{output_dir}/{name}")
            docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
        else:
            docs = materialize(result)
            release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="gets a folder for each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
