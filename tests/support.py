"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
from pyarrow import Table, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.operators.cleaning import clean_readings, filter_valid_readings
from fleetgauge.schema import RAW_SCHEMA, TABLE_SCHEMAS

NAN, INF = math.nan, math.inf


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(number)


def arrow_table(rows: Iterable[Sequence], schema: str) -> Table:
    spark_schema = StructType.fromDDL(schema)
    return Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def reading(
    sensor="s1", on=1, location="Plant", parameter="Noise", value=1.0, status="Good"
) -> tuple:
    """Build a raw reading row. `on` is either a day number or a date string, which is passed through unchanged."""
    return (
        sensor,
        day(on).isoformat() if isinstance(on, int) else on,
        location,
        parameter,
        value,
        status,
    )


def raw(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, RAW_SCHEMA)


def clean(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return clean_readings(raw(spark, rows))


def make_valid_readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return filter_valid_readings(clean(spark, rows))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"\n     got {got}\nexpected {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same columns, types and rows as running `sql` in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        connection.execute(f"CREATE TABLE expected AS {sql}")
        schema = connection.sql("FROM expected LIMIT 0").to_arrow_table().schema
        expected_rows = connection.execute("FROM expected").fetchall()
    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in spark_schema
    ]
    assert_rows(result_df, expected_rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_written(folder: Path) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each new Parquet file under `folder`."""
    existing_files = set(folder.rglob("*.parquet"))
    row_counts = []
    yield row_counts
    row_counts.extend(
        parquet.read_metadata(file).num_rows
        for file in set(folder.rglob("*.parquet")) - existing_files
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(sorted(value.items()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with exactly compared fields first, so floating-point error does not affect row order."""
    exact_values = [value for value in row if not isinstance(value, float | tuple)]
    return (
        repr(exact_values),
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
