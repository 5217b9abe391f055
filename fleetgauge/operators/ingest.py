"""Parse the text lines of uploaded files into raw readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, regexp_replace, trim

from fleetgauge.functions.columns import named
from fleetgauge.functions.csv_lines import (
    has_six_fields,
    is_valid_record,
    is_numeric_or_empty,
    parse_plain_fields,
    plain_parts,
    parse_record_fields,
)
from fleetgauge.operators.cleaning import with_parsed_date
from fleetgauge.operators.reuse import with_column_computed_once
from fleetgauge.schema import RAW_COLUMNS, RAW_HEADER

OUTCOMES = ("header", "blank", "malformed", "undated", "clean")
# Applied in order: strip the time, move the year first, then zero-pad the month and the day.
_DATE_REPAIRS = (
    (r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z", ""),
    (r"^(\d\d)\.(\d\d)\.(\d{4})\z", "$3-$2-$1"),
    (r"^(\d{4})-(\d-\d\d?)\z", "$1-0$2"),
    (r"^(\d{4}-\d\d)-(\d)\z", "$1-0$2"),
)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each well-formed `line_text` into a raw reading, dropping header, blank and malformed lines."""
    return _with_parsed_fields(lines_df).filter("well_formed").select(*RAW_COLUMNS)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Return every line with its `outcome` and, if it is well formed, its raw reading."""
    outcome_expr = f"""CASE WHEN ts_date IS NOT NULL THEN 'clean'
        WHEN well_formed THEN 'undated'
        WHEN line_text = '{",".join(RAW_HEADER)}' THEN 'header'
        WHEN trim(line_text) != '' THEN 'malformed'
        ELSE 'blank' END AS outcome"""
    return with_parsed_date(_with_parsed_fields(lines_df)).selectExpr(
        *lines_df.columns, *RAW_COLUMNS, outcome_expr
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines by outcome and report its first malformed line number."""
    count_exprs = {
        f"{outcome}_lines": f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES
    }
    first_malformed_expr = "min(line_no) FILTER (WHERE outcome = 'malformed')"
    return (
        classify_lines(lines_df)
        .groupBy("file_name")
        .agg(
            *named(
                total_lines="count(*)",
                **count_exprs,
                first_malformed_line=first_malformed_expr,
            )
        )
    )


def repair_lines(rejected_df: DataFrame) -> DataFrame:
    """Add a raw reading to rejected lines that use a supported alternative format, and drop the rest.

    Handles semicolon delimiters, decimal commas, and dates with surrounding spaces, a time component, day-first
    order or missing leading zeros. Calendar date validation is left to the cleaning step.
    """
    fields_sql = ", ".join(
        f"nullif(split_part(line_text, ';', {n}), '') AS {c}"
        for n, c in enumerate(RAW_COLUMNS, 1)
    )
    record_expr = f"""CASE WHEN outcome = 'malformed' AND regexp_count(line_text, ';') = 5 THEN struct({fields_sql})
        WHEN {has_six_fields("line_text")} THEN {parse_record_fields("line_text")} END"""
    date_col = trim("date")
    for pattern, replacement in _DATE_REPAIRS:
        date_col = regexp_replace(date_col, pattern, replacement)
    return (
        with_column_computed_once(rejected_df, "record", record_expr)
        .filter("record IS NOT NULL")
        .select(*rejected_df.columns, "record.*")
        .withColumn("date", explode(array(date_col)))
        .withColumn("value", regexp_replace("value", r"^([+-]?\d+),(\d+)\z", "$1.$2"))
        .filter(is_numeric_or_empty("value"))
        .withColumn("value", expr("try_cast(value AS DOUBLE)"))
    )


def _with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    # Fast path: most lines have no quotes and can skip the much slower CSV parser.
    record_expr = f"""CASE WHEN plain_parts IS NOT NULL THEN {parse_plain_fields("plain_parts")}
        WHEN {is_valid_record("line_text")} THEN {parse_record_fields("line_text")} END"""
    return (
        with_column_computed_once(
            with_column_computed_once(
                lines_df, "plain_parts", plain_parts("line_text")
            ),
            "record",
            record_expr,
        )
        .selectExpr(*lines_df.columns, "record IS NOT NULL AS well_formed", "record.*")
        .withColumn("value", expr("try_cast(value AS DOUBLE)"))
    )
