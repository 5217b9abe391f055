"""Optimization barriers that prevent Catalyst from duplicating computation.

Catalyst applies neither predicate pushdown nor column pruning to a generator's output. Passing values
through a one-row generator is therefore a cheap, lazy way to compute them once, with no cache to manage.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_column_computed_once(
    df: DataFrame, output_col: str, expression: str
) -> DataFrame:
    """Add or replace an expensive column so that downstream filters do not re-evaluate its expression."""
    return df.withColumn(output_col, expr(f"explode(array({expression}))"))


def enable_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Let multiple branches of a plan reuse an aggregate's shuffle instead of each rescanning its input.

    Spark reuses a shuffle only between identical subplans, and per-branch column pruning makes them differ.
    """
    return df.selectExpr("inline(array(struct(*)))")
