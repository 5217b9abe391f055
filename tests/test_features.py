"""Tests for the feature table against hand-computed results."""

import statistics

import pytest

from fleetgauge.jobs import discovered
from fleetgauge.operators.cleaning import clean_readings, get_dated_readings
from fleetgauge.operators.daily import (
    compute_daily_peaks,
    daily_wide,
    discover_parameters,
)
from fleetgauge.operators.features import feature_table
from fleetgauge.operators.ingest import parse_lines
from fleetgauge.operators.profiling import profile_columns
from fleetgauge.operators.quality import build_quality_report
from fleetgauge.operators.rules import check_rules
from fleetgauge.operators.serving import list_sensors, summarize_sensors
from fleetgauge.operators.trends import with_streaks, with_trends
from fleetgauge.schema import (
    DECLARED_SCHEMA,
    FEATURE_SCHEMA,
    PROFILE_COLUMNS,
    SERVED_COLUMNS,
    TABLE_SCHEMAS,
    monthly_columns,
)
from fleetgauge.sources.scratch import materialize
from tests.awkward import make_edge_case_readings
from tests.support import INF, NAN, assert_rows, clean, day, raw, reading, table

UPLOAD_CSV = """Sensor_ID,Date,Location,Parameter,Value,Status
s1,2024-01-29,Hungary,Temperature,10.0,Good
 s1 ,2024.01.30, hungary ,TEMPERATURE,20.0,good
s1,2024/01/30,Hungary,Temperature,14.0,Good
s1,2024-01-31,Germany,Humidity,50.0,Bad
s1,2024-02-02,Hungary,Temperature,30.0,maybe
s1,2024-02-20,Hungary,Temperature,,Good
s2,2024-01-29,Spain,Humidity,120.0,Bad
s2,2024-01-29,Austria,Voltage,230.0,Good
s2,2024-02-30,Spain,Humidity,1.0,Good
s2,2024-01-30,Spain,Humidity,oops,Good
s2,2024-01-31,Spain"""


@pytest.fixture(scope="module")
def features(spark):
    lines = table(
        spark, [(line,) for line in UPLOAD_CSV.splitlines()], "line_text string"
    )
    return materialize(feature_table(clean_readings(parse_lines(lines))))


def test_feature_table_matches_schema(features):
    assert features.schema == FEATURE_SCHEMA
    assert (len(FEATURE_SCHEMA), len(DECLARED_SCHEMA), len(SERVED_COLUMNS)) == (
        92,
        85,
        82,
    )


def test_daily_peaks_trends_and_streaks(features):
    trend_cols = [
        "temperature",
        "prev_temperature",
        "delta_temperature",
        "mean_7r_temperature",
    ]
    assert_rows(
        features.select(
            "sensor_id",
            "ts_date",
            "location",
            *trend_cols,
            "any_bad",
            "bad_cum",
            "good_streak_days",
        ),
        [
            ("s1", day(29), "Hungary", 10.0, None, None, 10.0, 0, 0, 0),
            ("s1", day(30), "Hungary", 20.0, 10.0, 10.0, 15.0, 0, 0, 1),
            ("s1", day(31), "Germany", None, 20.0, None, 15.0, 1, 1, 0),
            ("s1", day(33), "Hungary", 30.0, None, None, 20.0, 0, 1, 1),
            ("s1", day(51), "Hungary", None, 30.0, None, 20.0, 0, 1, 2),
            ("s2", day(29), "Austria", None, None, None, None, 1, 1, 0),
        ],
    )


def test_monthly_statistics_count_null_values_and_leave_missing_parameters_null(
    features,
):
    monthly_df = (
        features.filter("sensor_id = 's1'")
        .select(*monthly_columns(["Temperature", "Humidity"]))
        .distinct()
    )
    january = (
        44 / 3,
        statistics.stdev([10, 20, 14]),
        10.0,
        20.0,
        0.0,
        3,
        50.0,
        None,
        50.0,
        50.0,
        1.0,
        1,
    )
    assert_rows(monthly_df, [january, (30.0, None, 30.0, 30.0, 0.0, 2, *[None] * 6)])


def test_sensor_profile(features):
    expected = [
        (6, 1, 1 / 6, day(29), day(51), 2, 2, 23),
        (2, 1, 0.5, day(29), day(29), 2, 2, 1),
    ]
    assert_rows(features.select(*PROFILE_COLUMNS).distinct(), expected)


def test_sensor_list_uses_min_location_and_summary_uses_most_frequent(features):
    assert_rows(
        list_sensors(features), [(1, "s1", "Germany", 5), (2, "s2", "Austria", 1)]
    )
    means = {"temperature": 20.0, "humidity": 50.0}
    summary = (
        "s1",
        "Hungary",
        5,
        day(29),
        day(51),
        6,
        1,
        16.67,
        23,
        1,
        20.0,
        ["Temperature", "Humidity"],
        means,
    )
    assert_rows(summarize_sensors(features, "s1"), [summary])


def test_only_range_check_fails(features):
    failed = (
        build_quality_report(features)
        .filter("status = 'FAIL' AND metric_value > 0")
        .drop("check_name", "status")
    )
    assert_rows(failed, [("total_rows_with_values", 5), ("invalid_humidity", 1)])


def test_features_are_independent_of_row_order_and_partitioning(spark):
    rows = make_edge_case_readings(600)
    assert_rows(
        feature_table(clean(spark, rows[::-1]).repartition(7)),
        feature_table(get_dated_readings(raw(spark, rows))),
    )


def test_streaks_count_rows_and_initial_streak_starts_at_zero(spark):
    bad_flags = [0, 0, 1, 0, 0, 1, 1, 0]
    rows = [
        reading(on=i**2, status="Bad" if is_bad else "Good")
        for i, is_bad in enumerate(bad_flags)
    ]
    streaks = with_streaks(compute_daily_peaks(clean(spark, rows))).orderBy("ts_date")
    assert [row.good_streak_days for row in streaks.collect()] == [
        0,
        1,
        0,
        1,
        2,
        0,
        0,
        1,
    ]


def test_nan_affects_rolling_mean_only_within_window(spark):
    rows = [
        reading(on=10 * i, value=value) for i, value in enumerate([NAN, 1.0, 3.0, 7.0])
    ]
    means = with_trends(
        compute_daily_peaks(clean(spark, rows)), ["Noise"], mean_rows=2
    ).select("ts_date", "mean_2r_noise")
    assert_rows(means, [(day(0), NAN), (day(10), NAN), (day(20), 2.0), (day(30), 5.0)])


def test_feature_table_supports_discovered_parameters(spark):
    readings = clean(
        spark,
        [
            reading(parameter=name, value=2.0)
            for name in ("Noise", "co2_level", "it's a.b", "")
        ],
    )
    parameters = discover_parameters(readings)
    assert parameters == ["Co2_level", "It's A.b", "Noise"]
    row = feature_table(readings, parameters).first().asDict()
    assert row["it's a.b"] == row["mo_avg_co2_level"] == row["mean_7r_noise"] == 2.0
    assert row["distinct_parameters"] == 4
    assert "temperature" not in row


def test_parameter_name_collisions(spark, tmp_path):
    readings = clean(spark, [reading(parameter="ts_date"), reading(parameter="dust")])
    discovered.store_daily_peaks(readings, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).columns == [
        "sensor_id",
        "ts_date",
        "Dust",
        "Ts_date_",
    ]
    for parameters in (["Location"], ["Noise", "NOISE"]):
        with pytest.raises(ValueError, match="share a column name"):
            daily_wide(readings, parameters)


@pytest.mark.parametrize(
    "store", [discovered.store_daily_peaks, discovered.store_features]
)
def test_discovered_parameters_are_stored_in_groups(spark, tmp_path, store):
    names = ["A.b C", "Location", "Mo_avg_noise", "Mo_max_é", "Noise", "É"]
    readings = clean(
        spark, [reading(parameter=name, value=float(i)) for i, name in enumerate(names)]
    )
    store(readings, str(tmp_path), group_size=2)
    assert len(discovered.read_parameter_groups(spark, str(tmp_path))) == 3
    long_df = discovered.read_by_parameter(spark, str(tmp_path), ["max_value"])
    assert_rows(
        long_df, [("s1", day(1), name, float(i)) for i, name in enumerate(names)]
    )

    store(readings.filter("parameter = 'É'"), str(tmp_path), group_size=2)
    assert_rows(
        discovered.read_by_parameter(spark, str(tmp_path), ["max_value"]),
        [("s1", day(1), "É", 5.0)],
    )


def test_profiles_all_columns_even_for_empty_input(spark):
    rows = [
        ("é😀", day(1), 1.0),
        ("", None, 3.0),
        ("", None, NAN),
        (None, day(2), -INF),
        ("B", None, None),
    ]
    daily_df = table(spark, rows, "location string, ts_date date, `a.b` double")
    null_numeric_stats = [None] * 5
    null_text_stats = [None] * 4
    expected = [
        ("a.b", 5, 1, 2, 1.0, 3.0, 2.0, 2**0.5, *null_text_stats),
        ("location", 5, 1, *null_numeric_stats, 3, "", "é😀", 2),
        ("ts_date", 5, 3, *null_numeric_stats, 2, "2024-01-01", "2024-01-02", 10),
    ]
    assert_rows(profile_columns(daily_df), expected)
    counts = profile_columns(daily_df.limit(0)).select(
        "total_rows", "null_count", "non_finite_count", "distinct_count"
    )
    assert_rows(counts, [(0, 0, 0, None), (0, 0, None, 0), (0, 0, None, 0)])


def test_check_rules_handles_large_rule_set(spark):
    rules = [(i, None, "id", "range", float(i % 5), None, True) for i in range(10_001)]
    report = check_rules(
        spark.range(9), table(spark, rules, TABLE_SCHEMAS["check_rules"])
    )
    assert dict(report.select("rule_id", "violations").collect()) == {
        i: i % 5 for i in range(10_001)
    }
