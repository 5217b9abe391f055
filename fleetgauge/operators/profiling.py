"""Profile a table's columns to detect empty or invalid features and provide a baseline for quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from fleetgauge.functions.columns import literal, sql_string_literals, named, quoted
from fleetgauge.functions.numbers import is_finite


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row and null counts, even if the table is empty.

    Numeric columns include a count of NaN and infinite values and statistics of the finite values. All other
    columns are cast to string and include an exact distinct count, the min and max, and the maximum length.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    count_exprs = {
        "total_rows": "sum(times)",
        "null_count": "sum(IF(value IS NULL, times, 0))",
    }
    finite_value_expr = f"IF({is_finite('value')}, value, NULL)"
    numeric_aggs = named(
        **count_exprs,
        non_finite_count=f"count_if(NOT {is_finite('value')})",
        min_value=f"min({finite_value_expr})",
        max_value=f"max({finite_value_expr})",
        avg_value=f"avg({finite_value_expr})",
        std_value=f"stddev_samp({finite_value_expr})",
    )
    string_aggs = named(
        **count_exprs,
        distinct_count="count(value)",
        min_text="min(value)",
        max_text="max(value)",
        max_length="max(length(value))",
    )
    numeric_stats_df = (
        _unpivot_columns(df, numeric_cols, "double")
        .groupBy("column_name")
        .agg(*numeric_aggs)
    )
    string_values_df = _unpivot_columns(
        df, [name for name in df.columns if name not in numeric_cols], "string"
    )
    value_counts_df = string_values_df.groupBy("column_name", "value").agg(
        *named(times="sum(times)")
    )
    return numeric_stats_df.unionByName(
        value_counts_df.groupBy("column_name").agg(*string_aggs),
        allowMissingColumns=True,
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot to `column_name, value, times`, adding a zero-count placeholder row so every column appears."""
    names_expr = f"explode(CAST(array({sql_string_literals(columns)}) AS array<string>)) AS column_name"
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        names_expr, f"{data_type}(NULL) AS value", "0L AS times"
    )
    if not columns:
        return placeholder_df
    stack_args = ", ".join(
        f"{literal(name)}, {data_type}({quoted(name)})" for name in columns
    )
    return placeholder_df.union(
        df.selectExpr(f"stack({len(columns)}, {stack_args})", "1L")
    )
