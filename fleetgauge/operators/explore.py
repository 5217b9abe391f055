"""Filter, search, sort and paginate a daily table of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, ceil, col, count, expr, lower
from pyspark.sql.types import NumericType, StringType

from fleetgauge.functions.columns import (
    alias_expressions,
    literal,
    sql_string_literals,
    quoted,
)
from fleetgauge.functions.numbers import format_numbers, round_for_display
from fleetgauge.operators.ordering import with_row_number
from fleetgauge.schema import REPORT_MEASURES, SERVED_COLUMNS

PAGE_SIZE = 100
# Pages that end within this many rows come from a top-k scan; deeper ones need a distributed sort.
MAX_TOP_ROWS = 100_000
# Search terms are lowercased, so an uppercase separator prevents matches across field boundaries.
_FIELD_SEPARATOR = "X"


def filter_equal(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return rows matching all equality filters. None and empty string values are ignored; 0 is not."""
    for name, value in filters.items():
        if value is not None and value != "":
            df = df.filter(col(quoted(name)) == value)
    return df


def get_facet_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column, sorted."""
    return df.select(quoted(column)).dropna().distinct().orderBy(quoted(column))


def build_search_text_expr(
    df: DataFrame, columns: Sequence[str], include_numeric: bool = True
) -> str:
    """Build a SQL expression that concatenates the columns in dashboard format, lowercased and skipping nulls."""
    schema = df.schema
    numeric_columns = [
        name for name in columns if isinstance(schema[name].dataType, NumericType)
    ]
    field_exprs = [
        f"lower(string({quoted(name)}))"
        for name in columns
        if name not in numeric_columns
    ]
    if include_numeric and numeric_columns:
        field_exprs.append(
            format_numbers([quoted(name) for name in numeric_columns], _FIELD_SEPARATOR)
        )
    return f"concat_ws({', '.join([literal(_FIELD_SEPARATOR), *field_exprs])})"


def search(
    df: DataFrame, term: str | None, columns: Sequence[str] = SERVED_COLUMNS
) -> DataFrame:
    """Return rows where any of `columns` contains the literal term, ignoring case, or all rows if no term is given."""
    if not term:
        return df
    text_expr = build_search_text_expr(df, columns, _may_match_number(term))
    return df.filter(f"contains({text_expr}, lower({literal(term)}))")


def search_many(
    df: DataFrame, terms: Sequence[str], columns: Sequence[str] = SERVED_COLUMNS
) -> DataFrame:
    """Search for several terms in one pass, returning one row per match with `term` as the first column."""
    text_expr = build_search_text_expr(df, columns, any(map(_may_match_number, terms)))
    explode_terms_expr = (
        f"explode(array_distinct(array({sql_string_literals(terms)}))) AS term"
    )
    candidates_df = df.withColumn("row_text", expr(text_expr)).selectExpr(
        explode_terms_expr, "*"
    )
    return candidates_df.filter("contains(row_text, lower(term))").drop("row_text")


def build_sort_order(
    df: DataFrame, column: str, descending: bool = False
) -> list[Column]:
    """Build a deterministic sort order: by `column` (case-insensitive, nulls last), then by sensor and date."""
    if column not in df.columns:
        raise ValueError(f"Cannot sort by unknown column {column!r}")
    sort_key = col(quoted(column))
    if isinstance(df.schema[column].dataType, StringType):
        sort_key = lower(sort_key)
    primary_order = (
        sort_key.desc_nulls_last() if descending else sort_key.asc_nulls_last()
    )
    return [primary_order, asc_nulls_last("sensor_id"), asc_nulls_last("ts_date")]


def count_pages(df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return a single row with `total_rows` and `total_pages`."""
    row_count = count("*")
    return df.agg(
        row_count.alias("total_rows"), ceil(row_count / page_size).alias("total_pages")
    )


def paged_listing(
    df: DataFrame, column: str, descending: bool = False, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add each row's `row_no` and `page_no` in the sorted table."""
    numbered_df = with_row_number(
        df, build_sort_order(df, column, descending), "row_no"
    )
    page_no = ceil(col("row_no") / page_size).alias("page_no")
    return numbered_df.select("row_no", page_no, *map(quoted, df.columns))


def get_sorted_page(
    df: DataFrame,
    column: str = "ts_date",
    descending: bool = False,
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
    max_top_rows: int = MAX_TOP_ROWS,
) -> DataFrame:
    """Return one page (1-based) of the sorted table, with row numbers and total row and page counts."""
    if page_no < 1 or page_size < 1:
        raise ValueError("page_no and page_size must be at least 1")
    sort_order = build_sort_order(df, column, descending)
    offset = (page_no - 1) * page_size
    total_rows = count_pages(df).select("total_rows").scalar()
    if offset + page_size <= max_top_rows:
        # The window runs over the requested page only.
        row_number = (
            F.row_number()
            .over(Window.partitionBy("total_rows").orderBy(*sort_order))
            .cast("bigint")
        )
        page_df = (
            df.orderBy(*sort_order)
            .offset(offset)
            .limit(page_size)
            .withColumn("total_rows", total_rows)
        )
        page_df = page_df.withColumn("row_no", row_number + offset)
    else:
        is_on_page = col("row_no").between(offset + 1, offset + page_size)
        page_df = (
            with_row_number(df, sort_order, "row_no")
            .filter(is_on_page)
            .withColumn("total_rows", total_rows)
        )
    total_pages = ceil(col("total_rows") / page_size).alias("total_pages")
    return page_df.select("row_no", "total_rows", total_pages, *map(quoted, df.columns))


def report_view(features_df: DataFrame) -> DataFrame:
    """Return the dashboard view, with a status label, the streak and twelve measures rounded to 2 decimals."""
    return features_df.selectExpr("sensor_id", *get_display_columns())


def get_display_columns() -> list[str]:
    """Return the select expressions for the `report_view` columns after `sensor_id`."""
    label_exprs = alias_expressions(
        status="IF(any_bad = 1, 'Bad', 'Good')",
        good_streak_days="coalesce(good_streak_days, 0)",
    )
    return [
        "ts_date",
        "location",
        *label_exprs,
        *alias_expressions(
            **{name: round_for_display(name) for name in REPORT_MEASURES}
        ),
    ]


def _may_match_number(term: str) -> bool:
    """Check whether the term could match a number. If not, a search can skip reading and formatting numeric columns."""
    term = term.lower()
    return set(term) <= set("-.0123456789") or term in "-infinity" or term in "nan"
