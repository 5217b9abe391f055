"""Tests for serving and exploring the feature table."""

import json
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from fleetgauge.functions.numbers import format_numbers, round_for_display
from fleetgauge.jobs.extracts import export_report
from fleetgauge.operators import explore, serving
from fleetgauge.operators.deliveries import conform
from fleetgauge.operators.requests import build_dashboard_pages
from fleetgauge.schema import FEATURE_SCHEMA, SERVED_COLUMNS, TABLE_SCHEMAS
from tests.support import INF, NAN, assert_rows, day, table

DAYS = [
    ("a", day(1), "zinc Mill", 0, 60.0),
    ("a", day(2), "Ébren", 1, -0.5),
    ("a", day(3), None, 0, None),
    ("B", day(1), "Zinc mill", 0, NAN),
    (None, day(1), "50% Yard", 1, 60.0),
]


@pytest.fixture(scope="module")
def features(spark):
    schema = "sensor_id string, ts_date date, location string, any_bad int, temperature double"
    return conform(table(spark, DAYS, schema), FEATURE_SCHEMA)


def get_row_indices(df):
    """Return each row's index in DAYS, preserving the DataFrame's row order."""
    keys = [row[:2] for row in DAYS]
    return [
        keys.index(tuple(row)) for row in df.select("sensor_id", "ts_date").collect()
    ]


def test_history_returns_earliest_days_for_exact_sensor_id(features):
    assert get_row_indices(serving.get_sensor_history(features, "a", limit=2)) == [0, 1]
    assert get_row_indices(serving.get_sensor_history(features, "A")) == []
    assert sorted(get_row_indices(serving.get_sensor_histories(features, limit=1))) == [
        0,
        3,
    ]


@pytest.mark.parametrize("limit", [0, 10_001])
def test_history_rejects_out_of_range_limit(features, limit):
    with pytest.raises(ValueError, match="between 1 and 10000"):
        serving.get_sensor_history(features, "a", limit)


def test_json_objects_have_all_served_columns(features):
    record = json.loads(
        serving.as_json(serving.get_sensor_history(features, "a")).first().json
    )
    assert tuple(record) == SERVED_COLUMNS
    assert (record["ts_date"], record["temperature"], record["noise"]) == (
        "2024-01-01",
        60.0,
        None,
    )


def test_filter_applies_zero_but_ignores_empty_string_and_none(features):
    assert get_row_indices(
        explore.filter_equal(features, {"any_bad": 0, "location": ""})
    ) == [0, 2, 3]
    assert get_row_indices(
        explore.filter_equal(features, {"any_bad": None, "location": "Zinc mill"})
    ) == [3]


@pytest.mark.parametrize(
    ("term", "found"),
    [
        ("éBR", [1]),
        ("%", [4]),
        ("60", [0, 4]),
        ("60.", []),
        ("NaN", [3]),
        ("null", []),
        ("aX2", []),
        ("", range(5)),
    ],
)
def test_search_matches_literal_text_within_single_field(features, term, found):
    columns = ["sensor_id", "ts_date", "location", "temperature"]
    assert get_row_indices(explore.search(features, term, columns)) == list(found)


def test_number_formatting_matches_decimal_rounding(spark):
    rng = random.Random(0)
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    numbers = [
        1.005,
        -1.005,
        2.6749999996,
        2.6749999994,
        -0.001,
        100.0,
        1e7,
        1e22,
        123456789.125,
        99999.995,
    ]
    numbers += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(8), 3) for _ in range(5000)
    ]
    expected = [(None, None, ""), (NAN, NAN, "nan;"), (-INF, -INF, "-infinity;")]
    for number in numbers:
        rounded = context.quantize(
            context.quantize(Decimal(repr(number)), Decimal("1e-9")), Decimal("0.01")
        )
        expected.append(
            (number, float(rounded), f"{rounded.normalize(context) + 0:f};")
        )
    df = table(spark, [row[:1] for row in expected], "x double")
    assert_rows(
        df.selectExpr("x", round_for_display("x"), format_numbers(["x"], ";")), expected
    )


@pytest.mark.parametrize("max_top_rows", [0, 100])
@pytest.mark.parametrize(
    ("column", "descending", "order"),
    [("temperature", True, [4, 1]), ("location", False, [0, 1])],
)
def test_shallow_and_deep_pagination_return_same_rows(
    features, max_top_rows, column, descending, order
):
    df = features.select("sensor_id", "ts_date", column)
    page = explore.get_sorted_page(
        df, column, descending, page_no=2, page_size=2, max_top_rows=max_top_rows
    )
    assert_rows(
        page.drop(column),
        [(row_no, 5, 3, *DAYS[index][:2]) for row_no, index in enumerate(order, 3)],
    )


def test_pagination_rejects_invalid_arguments(features):
    with pytest.raises(ValueError, match="unknown column"):
        explore.get_sorted_page(features, "colour")
    with pytest.raises(ValueError, match="at least 1"):
        explore.get_sorted_page(features, page_no=0)


def test_facet_and_page_count(features):
    assert [
        row[0] for row in explore.get_facet_values(features, "sensor_id").collect()
    ] == ["B", "a"]
    assert_rows(explore.count_pages(features, page_size=2), [(5, 3)])


def test_export_filters_sorts_and_allows_empty_result(features, tmp_path):
    assert get_row_indices(
        export_report(features, str(tmp_path), {"any_bad": 0}, sort_by="temperature")
    ) == [0, 3, 2]
    assert get_row_indices(export_report(features, str(tmp_path), term="nowhere")) == []


def test_salted_requests_for_same_sensor_return_correct_pages(spark, features):
    requests = [
        (i, None, "a", None, None, None, None, "temperature", "asc", 1 + i % 2)
        for i in range(9)
    ]
    pages = build_dashboard_pages(
        features,
        table(spark, requests, TABLE_SCHEMAS["view_requests"]),
        2,
        requests_per_lane=2,
    )
    rows_by_page = [[(1, 3, 2, day(2)), (2, 3, 2, day(1))], [(3, 3, 2, day(3))]]
    expected = [(i, *row) for i in range(9) for row in rows_by_page[i % 2]]
    assert_rows(pages.select(pages.columns[:5]), expected)
