"""Helpers for building small corpus tables. All content is synthetic test data."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "band bucket component_id conversation copies copy count document draw end epochs file fingerprint first key"
    " label n_links n_removed n_words node opening others path position rank root row said score seed spans start"
    " stays target text_hash turns variant weight"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition `(doc_id, text)` DataFrame with extra columns to expose name collisions in operators."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def embeddings(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "double"
) -> DataFrame:
    return with_conflicting_columns(
        table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def make_random_text(rng: random.Random, num_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental duplicate phrases."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def run_duckdb_query(sql: str, data_dir: str, table_name: str) -> list[tuple]:
    """Run a DuckDB query against one table in `data_dir` and return the result rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.execute(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
