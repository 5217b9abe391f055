"""Standardize and validate raw readings. None of these transformations requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from fleetgauge.functions.columns import (
    alias_expressions,
    any_of,
    sql_string_literals,
    quoted,
)
from fleetgauge.functions.dates import parse_day
from fleetgauge.functions.numbers import is_finite, outside
from fleetgauge.functions.text import normalize_parameter, normalize_status, title_case
from fleetgauge.operators.reuse import with_column_computed_once
from fleetgauge.schema import LIMITS, PARAMETERS, RAW_COLUMNS

VALID_COLUMNS = (
    "sensor_id",
    "ts_date",
    "ts_month",
    "location",
    "parameter",
    "value",
    "status",
    "is_bad",
)


def with_parsed_date(
    raw_df: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Add `ts_date`, parsed from the `date` string, or null if the date is invalid."""
    return with_column_computed_once(
        raw_df, "ts_date", parse_day("date", extra_date_formats)
    )


def standardize(raw_df: DataFrame) -> DataFrame:
    """Standardize text, date and status, keeping rows with invalid dates. Extra columns come first, unchanged."""
    return with_normalized_location(_standardize_except_location(raw_df, ()))


def clean_readings(
    raw_df: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return standardized readings with a valid date. Duplicates and nulls in other columns are kept."""
    return with_normalized_location(get_dated_readings(raw_df, extra_date_formats))


def get_dated_readings(
    raw_df: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return clean readings without normalizing `location`.

    Location normalization is the most expensive cleaning step, so daily aggregates apply it after aggregating.
    """
    return _standardize_except_location(raw_df, extra_date_formats).filter(
        "ts_date IS NOT NULL"
    )


def with_normalized_location(df: DataFrame) -> DataFrame:
    """Trim and title-case `location`, in readings or in any aggregate of them."""
    return df.withColumn("location", expr(title_case("location")))


def filter_valid_readings(clean_df: DataFrame) -> DataFrame:
    """Return clean readings with a non-empty sensor ID, a known parameter and a finite, in-range value."""
    return (
        _with_validation_error(clean_df)
        .filter("flaw IS NULL")
        .selectExpr(*VALID_COLUMNS)
    )


def nullify_invalid_values(clean_df: DataFrame) -> DataFrame:
    """Set `value` to null for invalid readings, keeping the rows so that their date and status still count."""
    return (
        _with_validation_error(clean_df)
        .withColumn("value", expr("IF(flaw IS NULL, value, NULL)"))
        .drop("flaw")
    )


def find_invalid_readings(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with the first failed check as `reason`."""
    validated_df = _with_validation_error(
        standardize(raw_df.withColumn("original", struct("*")))
    )
    return validated_df.filter("flaw IS NOT NULL").selectExpr(
        "original.*", "flaw AS reason"
    )


def is_out_of_range() -> str:
    """Return a SQL predicate that checks whether a clean reading's value is outside its parameter's limits."""
    return any_of(
        f"parameter = '{name}' AND {outside('value', limits)}"
        for name, limits in LIMITS.items()
    )


def _standardize_except_location(
    raw_df: DataFrame, extra_date_formats: Sequence[str]
) -> DataFrame:
    status_expr = normalize_status("status")
    standardized_exprs = alias_expressions(
        sensor_id="trim(sensor_id)",
        location="location",
        parameter=normalize_parameter("parameter"),
        value="value",
        status=status_expr,
        ts_date="ts_date",
        year="year(ts_date)",
        month="month(ts_date)",
        day="day(ts_date)",
        ts_month="trunc(ts_date, 'month')",
        is_bad=f"int({status_expr} = 'BAD')",
    )
    extra_columns = [
        quoted(name) for name in raw_df.columns if name.lower() not in RAW_COLUMNS
    ]
    return with_parsed_date(raw_df, extra_date_formats).selectExpr(
        *extra_columns, *standardized_exprs
    )


def _with_validation_error(readings_df: DataFrame) -> DataFrame:
    error_expr = f"""CASE WHEN ts_date IS NULL THEN 'unusable_date'
        WHEN sensor_id IS NULL OR sensor_id = '' THEN 'missing_sensor'
        WHEN parameter IS NULL OR parameter NOT IN ({sql_string_literals(PARAMETERS)}) THEN 'unknown_parameter'
        WHEN value IS NULL OR NOT {is_finite("value")} THEN 'unusable_value'
        WHEN {is_out_of_range()} THEN 'out_of_range' END AS flaw"""
    return with_column_computed_once(readings_df, "parameter", "parameter").selectExpr(
        "*", error_expr
    )
