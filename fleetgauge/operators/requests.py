"""Process a table of dashboard requests as a single batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fleetgauge.functions.columns import alias_expressions, sql_string_literals, named
from fleetgauge.functions.numbers import round_for_comparison
from fleetgauge.operators.explore import (
    PAGE_SIZE,
    build_search_text_expr,
    get_display_columns,
)
from fleetgauge.operators.serving import (
    DEFAULT_ROW_LIMIT,
    MAX_ROW_LIMIT,
    validate_limit,
)
from fleetgauge.operators.skew import join_lookup
from fleetgauge.operators.trends import SENSOR_WINDOW
from fleetgauge.schema import REPORT_COLUMNS, SERVED_COLUMNS

_ROW_LIMIT = f"coalesce(row_limit, {DEFAULT_ROW_LIMIT})"
_IS_VALID = (
    f"{_ROW_LIMIT} BETWEEN 1 AND {MAX_ROW_LIMIT} AND coalesce(sensor_id, '') != ''"
)

# A sensor's requests are salted (the `lane` column), and its daily rows are replicated for each salt. For a hot
# key, both the replication factor and the requests per salt grow with the square root of the request count.
REQUESTS_PER_SALT = 32


def request_outcomes(daily_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Classify each history request as INVALID, NOT_FOUND or OK, with the row count and date range served."""
    sensor_dates_df = daily_df.groupBy("sensor_id").agg(
        *named(dates=f"slice(sort_array(collect_list(ts_date)), 1, {MAX_ROW_LIMIT})")
    )
    outcome_expr = f"CASE WHEN NOT ({_IS_VALID}) THEN 'INVALID' WHEN dates IS NULL THEN 'NOT_FOUND' ELSE 'OK' END"
    return join_lookup(requests_df, sensor_dates_df, ["sensor_id"]).select(
        "request_id",
        *named(
            outcome=outcome_expr,
            rows_served=f"bigint(IF(outcome = 'OK', least({_ROW_LIMIT}, size(dates)), 0))",
            first_date="IF(outcome = 'OK', dates[0], NULL)",
            last_date="IF(outcome = 'OK', dates[rows_served - 1], NULL)",
        ),
    )


def build_dashboard_pages(
    features_df: DataFrame,
    requests_df: DataFrame,
    page_size: int = PAGE_SIZE,
    requests_per_lane: int = REQUESTS_PER_SALT,
) -> DataFrame:
    """For each valid request, fetch its sensor's earliest daily rows, then filter, search, sort and paginate.

    The join key is salted so that a heavily requested sensor is spread across many tasks. Matching
    rows are ranked within the join's output partitions, avoiding another shuffle.
    """
    matches_df = _rank_matches(
        features_df,
        _normalize_requests(requests_df).filter("page_no >= 1"),
        page_size,
        requests_per_lane,
    )
    return matches_df.filter("on_page").selectExpr(
        "request_id", "row_no", "matching_rows", "total_pages", *REPORT_COLUMNS
    )


def build_dashboard_views(
    features_df: DataFrame, requests_df: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build the full dashboard view for each valid request for a known sensor, within the request's row limit.

    A view includes the fetched row count, location filter options, matching row and page counts, and the
    page's labelled and rounded rows. An empty page produces a single row with null page columns.
    """
    normalized_df = _normalize_requests(requests_df)
    location_aggs = named(
        places="sort_array(collect_list(struct(ts_date, location))).location"
    )
    summary_df = join_lookup(
        normalized_df,
        features_df.groupBy("sensor_id").agg(*location_aggs),
        ["sensor_id"],
        "inner",
    ).selectExpr(
        "request_id",
        "bigint(least(size(places), row_limit)) AS fetched_rows",
        "sort_array(array_compact(array_distinct(slice(places, 1, row_limit)))) AS location_choices",
    )
    # If the page is empty, keep the first matching row to preserve the row and page counts.
    matches_df = _rank_matches(features_df, normalized_df, page_size, REQUESTS_PER_SALT)
    matches_df = matches_df.filter(
        "on_page OR row_no = 1 AND page_no NOT BETWEEN 1 AND total_pages"
    )
    display_expr = (
        f"IF(on_page, struct({', '.join(get_display_columns())}), NULL) AS shown"
    )
    pages_df = matches_df.selectExpr(
        "request_id",
        "IF(on_page, row_no, NULL) row_no",
        "matching_rows",
        "total_pages",
        display_expr,
    )
    count_exprs = alias_expressions(
        matching_rows="zeroifnull(matching_rows)", total_pages="zeroifnull(total_pages)"
    )
    views_df = summary_df.join(pages_df, "request_id", "left")
    return views_df.selectExpr(
        "request_id",
        "row_no",
        "fetched_rows",
        "location_choices",
        *count_exprs,
        "shown.*",
    )


def dashboard_view(
    features_df: DataFrame,
    sensor_id: str,
    limit: int = DEFAULT_ROW_LIMIT,
    location: str | None = None,
    any_bad: int | None = None,
    search_term: str | None = None,
    sort_by: str | None = None,
    descending: bool = False,
    page_no: int = 1,
) -> DataFrame:
    """Build the dashboard view for a single request, in page order. Only the requested sensor is read."""
    request_df = features_df.sparkSession.range(1).withColumns(
        {
            "request_id": col("id"),
            "sensor_id": lit(sensor_id),
            "row_limit": lit(validate_limit(limit)),
            "location_filter": lit(location or ""),
            "status_filter": lit(any_bad).cast("string"),
            "search_term": lit(search_term or ""),
            "sort_column": lit(sort_by or ""),
            "sort_direction": lit("desc" if descending else "asc"),
            "page_no": lit(page_no),
        }
    )
    view_df = build_dashboard_views(
        features_df.filter(col("sensor_id") == sensor_id), request_df
    )
    return view_df.drop("request_id").orderBy("row_no")


def _rank_matches(
    features_df: DataFrame,
    requests_df: DataFrame,
    page_size: int,
    requests_per_lane: int,
) -> DataFrame:
    """Return each request's matching daily rows, with `row_no`, `matching_rows`, `total_pages` and `on_page`."""
    request_stats_df = requests_df.groupBy("sensor_id").agg(
        *named(
            lanes=f"ceil(least(count(*) / {requests_per_lane}, 4 * sqrt(count(*))))",
            days_wanted="max(row_limit)",
            days_searched="max(IF(search_term IS NULL, 0, row_limit))",
        )
    )
    requests_df = join_lookup(
        requests_df,
        request_stats_df.select("sensor_id", "lanes"),
        ["sensor_id"],
        "inner",
    )
    requests_df = requests_df.withColumn(
        "lane", expr("pmod(xxhash64(request_id), lanes)")
    )
    search_text_expr = f"IF(day_no <= days_searched, {build_search_text_expr(features_df, SERVED_COLUMNS)}, NULL) AS row_text"
    replicated_df = (
        features_df.join(request_stats_df, "sensor_id")
        .selectExpr("*", f"row_number() OVER ({SENSOR_WINDOW}) AS day_no")
        .filter("day_no <= days_wanted")
        .selectExpr("sensor_id", "lanes", "day_no", *REPORT_COLUMNS, search_text_expr)
        .withColumn("lane", expr("explode(sequence(0L, lanes - 1))"))
    )
    matches_df = requests_df.join(
        replicated_df.hint("merge"), ["sensor_id", "lane"]
    ).filter(
        """day_no <= row_limit
        AND (location_filter IS NULL OR location = location_filter)
        AND (status_filter IS NULL OR string(any_bad) = status_filter)
        AND (search_term IS NULL OR contains(row_text, search_term))"""
    )
    window_sql = """PARTITION BY request_id, sensor_id, lane
        ORDER BY IF(descending, sort_number, NULL) DESC NULLS LAST, IF(descending, sort_text, NULL) DESC NULLS LAST,
        sort_number NULLS LAST, sort_text NULLS LAST, ts_date"""
    ranking_exprs = alias_expressions(
        row_no=f"bigint(row_number() OVER ({window_sql}))",
        matching_rows=f"count(*) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    pagination_exprs = alias_expressions(
        total_pages=f"ceil(matching_rows / {page_size})",
        on_page=f"ceil(row_no / {page_size}) = page_no",
    )
    return (
        _with_sort_keys(matches_df)
        .selectExpr("*", *ranking_exprs)
        .selectExpr("*", *pagination_exprs)
    )


def _normalize_requests(requests_df: DataFrame) -> DataFrame:
    """Drop invalid requests, apply defaults and convert empty filters to null."""
    normalized_cols = named(
        row_limit=_ROW_LIMIT,
        location_filter="nullif(location_filter, '')",
        status_filter="nullif(status_filter, '')",
        search_term="lower(nullif(search_term, ''))",
        sort_column=f"IF(sort_column IN ({sql_string_literals(REPORT_COLUMNS)}), sort_column, 'ts_date')",
        descending="sort_direction <=> 'desc'",
        page_no="coalesce(page_no, 1)",
    )
    return requests_df.filter(_IS_VALID).select(
        "request_id", "sensor_id", *normalized_cols
    )


def _with_sort_keys(matches_df: DataFrame) -> DataFrame:
    """Add each request's sort key as either `sort_number` or `sort_text`."""
    numeric_cols = [
        name for name in REPORT_COLUMNS if name not in ("ts_date", "location")
    ]
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in numeric_cols)
    sort_key_exprs = alias_expressions(
        chosen=f"CASE sort_column WHEN 'ts_date' THEN unix_date(ts_date) {when_clauses} END",
        sort_number=round_for_comparison("chosen"),
        sort_text="IF(sort_column = 'location', lower(location), NULL)",
    )
    return matches_df.selectExpr("*", *sort_key_exprs)
