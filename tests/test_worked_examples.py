"""Small hand-computed test cases covering edge cases: ties, gaps, nulls and values exactly at a threshold."""

from datetime import date, datetime
from math import sqrt

import pytest
from pyarrow import parquet

from fleetgauge.plans import get_all_plans
from fleetgauge.schema import TABLE_SCHEMAS
from tests.support import INF, NAN, arrow_table, assert_rows, day, reading

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)
CASES = {}


def case(name, columns, expected, **tables):
    """Register a test case: plan name, SQL expressions, expected rows and input tables. Omitted tables are empty."""
    CASES[name] = columns.split(", "), expected, tables


def peaks(values_by_day, **kwargs):
    return [
        reading(on=day_no, value=float(value), **kwargs)
        for day_no, value in values_by_day.items()
    ]


def make_status_readings(is_bad_by_day, **kwargs):
    return [
        reading(on=day_no, status="Bad" if is_bad else "Good", **kwargs)
        for day_no, is_bad in is_bad_by_day.items()
    ]


def hour(offset):
    return datetime(2024, 1, 1 + offset // 24, offset % 24)


def message(message_id, row, received_hour=12, measured_hour=12):
    return (
        message_id,
        hour(received_hour),
        None if measured_hour is None else hour(measured_hour),
        *row,
    )


def staged(row_id, delivery_id, sensor="s1", on=1, noise=None, at=None):
    delivered_at = at or hour(delivery_id)
    return (
        row_id,
        delivery_id,
        delivered_at,
        sensor,
        on and day(on),
        None,
        *[None] * 4,
        noise,
        None,
        None,
    )


def request(request_id, sensor="s1", limit=None, status=None, page=None):
    return request_id, hour(0), sensor, limit, None, status, None, None, None, page


def lines(file_name, *raw_lines):
    return [(file_name, line_no, line) for line_no, line in enumerate(raw_lines, 1)]


case(
    "reporting_gaps",
    "*",
    [("s1", day(3), day(3), 1, False), ("s1", day(5), day(6), 2, True)],
    readings=[
        *make_status_readings({1: 0, 2: 1}),
        reading(on=4, value=None),
        reading("s2", 6),
        reading(None, 9),
    ],
)
case(
    "bad_episodes",
    "*",
    [
        ("s1", day(1), day(5), 2, 3, ["Noise"], day(6)),
        ("s1", day(7), day(7), 1, 1, [], None),
    ],
    readings=[
        *make_status_readings({1: 1, 5: 1, 6: 0}),
        *make_status_readings({1: 1}),
        *make_status_readings({7: 1}, parameter=None),
    ],
)
case(
    "sensor_reliability",
    "*",
    [
        ("s1", 5, 0.6, 2, 1.5, 3.0, 2),
        ("sound", 1, 1.0, 0, None, None, 1),
        ("broken", 1, 0.0, 1, 0.0, None, 0),
    ],
    readings=[
        *make_status_readings({1: 0, 2: 1, 5: 0, 9: 0, 10: 1}),
        reading("sound"),
        reading("broken", status="Bad"),
    ],
)
case(
    "location_stays",
    "stay_no, location, valid_from, last_seen, valid_to, days_of_data",
    [
        (1, "A", day(1), day(3), day(6), 2),
        (2, "B", day(6), day(6), day(7), 1),
        (3, "A", day(7), day(7), None, 1),
    ],
    readings=[
        reading(on=on, location=location)
        for on, location in {1: "A", 2: None, 3: "a", 6: "B", 7: "A"}.items()
    ],
)
case(
    "latest_values",
    "*",
    [
        ("s1", "Noise", day(2), 7.0, 1, 3, day(1), 2.0),
        ("s2", "Noise", day(5), 1.0, 0, 0, None, None),
    ],
    readings=[*peaks({1: 2}), *peaks({1: 9, 2: 3}, status="Bad")]
    + [*peaks({2: 7}, status="?"), reading("s2", 5, status="?")],
)
case(
    "calendar_fill",
    "day(ts_date), peak, carried, days_since, interpolated",
    [
        (1, 3.0, 3.0, 0, 3.0),
        (2, None, 3.0, 1, 5.0),
        (3, None, 3.0, 2, 7.0),
        (4, 9.0, 9.0, 0, 9.0),
    ],
    readings=peaks({1: 3, 4: 9, 6: NAN}),
)
case(
    "calendar_rolling_means",
    "day(ts_date), days_7, mean_7, days_30, mean_30, max_30",
    [(1, 1, 9.0, 1, 9.0, 9.0), (7, 2, 5.0, 2, 5.0, 9.0), (8, 2, 1.5, 3, 4.0, 9.0)]
    + [(30, 1, 4.0, 4, 4.0, 9.0), (31, 2, 4.5, 4, 3.0, 5.0)],
    readings=peaks({1: 9, 7: 1, 8: 2, 30: 4, 31: 5}),
)
case(
    "month_to_date_stats",
    "day(ts_date), mtd_count, mtd_avg, mtd_std, mtd_min, mtd_max, mtd_pct_bad, readings_to_date, bad_to_date",
    [
        (30, 1, 1.0, None, 1.0, 1.0, 1.0, 1, 1),
        (31, 3, 3.0, sqrt(3), 1.0, 4.0, 1 / 3, 3, 1),
    ]
    + [(1, 1, 8.0, None, 8.0, 8.0, 0.0, 4, 1)],
    readings=[*peaks({30: 1}, status="Bad"), *peaks({31: 4}), *peaks({31: 4, 32: 8})],
)
case(
    "stuck_values",
    "start_date, end_date, days_of_data, stuck_value",
    [(day(1), day(9), 3, 5.0)],
    readings=peaks({1: 5, 2: 5, 9: 5, 10: 6, 11: 6, 12: 5}) + peaks({2: 1, 11: 6}),
)
case(
    "smoothed_values",
    "day(ts_date), smoothed, surprise",
    [(1, 8.0, None), (2, 10.0, 8.0), (20, 8.0, -8.0)],
    readings=peaks({1: 8, 2: 16, 20: 2}),
)
# Twenty constant peaks precede a baseline with mean 0 and stddev 2. A CUSUM score of exactly 5 does not raise an alarm.
case(
    "level_shift_alarms",
    "ts_date, direction, score, baseline_mean, baseline_std",
    [(day(42), "down", 5.5, 0.0, 2.0)],
    readings=peaks(
        dict(enumerate([7] * 20 + [6, -6, 1, -1, 1, -1] + [0] * 14 + [-11, -2, 99], 1))
    ),
)
# A single value among n - 1 zeros has a z-score of (n - 1) / sqrt(n), which exceeds 3 for n = 11 but not for n = 10.
case(
    "monthly_outliers",
    "ts_date, value, month_avg, month_std, z_score",
    [(day(2), 11.0, 1.0, sqrt(11), 10 / sqrt(11))],
    readings=peaks({1: 0}) * 10
    + peaks({32: 0}) * 9
    + peaks({2: 11, 33: 11})
    + peaks({70: 0.1}) * 30,
)
case(
    "month_over_month",
    "ts_month, month_change, pct_bad_change, year_change",
    [
        (JANUARY, None, None, None),
        (FEBRUARY, 2.0, 1.0, None),
        (APRIL, None, None, None),
        (day(367), None, None, 9.0),
    ],
    readings=peaks({1: 1, 92: 6, 367: 10}) + peaks({32: 3}, status="Bad"),
)
case(
    "parameter_correlation",
    "parameter_a, parameter_b, shared_days, correlation",
    [
        ("Current", "Noise", 3, 0.5),
        ("Current", "Offset", 3, None),
        ("Noise", "Offset", 3, None),
    ],
    readings=peaks({1: 1, 2: 2, 3: 3, 4: 50})
    + peaks({1: 1, 2: 3, 3: 2}, parameter="Current")
    + peaks({1: 0.1, 2: 0.1, 3: 0.1}, parameter="Offset")
    + peaks({1: 1, 2: 2}, parameter="Voltage"),
)
case(
    "parameter_coverage",
    "*",
    [("s1", "Noise", JANUARY, 2, 1, 0.5), ("s1", "Noise", FEBRUARY, 1, 0, 0.0)],
    readings=[
        *peaks({1: 1, 2: INF}),
        reading(on=32, parameter="Dust"),
        reading("s2", value=None),
    ],
)
case(
    "before_fault_profile",
    "start_date, days_before, mean_before, usual_mean, excess",
    [(day(9), 2, 3.0, 5.0, -2.0)],
    readings=peaks({1: 6, 2: 2, 8: 4}) + peaks({9: 8}, status="Bad"),
)
case(
    "clipped_baselines",
    "sensor_id, readings_count, kept_count, rounds, baseline_mean, baseline_std, kept_min, kept_max",
    [("s1", 12, 10, 2, 1.0, 0.0, 1.0, 1.0), ("s2", 1, 1, 0, 1.0, None, 1.0, 1.0)],
    readings=peaks({1: 1}) * 10 + peaks({2: 5, 3: 1000}) + [reading("s2")],
)
case(
    "drift_trends",
    "sensor_id, days_of_data, slope_per_day, start_level, r_squared",
    [("s1", 3, 0.25, 1.5, 0.25), ("flat", 3, 0.0, 0.1, None)],
    readings=peaks({1: 1, 3: 3, 5: 2})
    + peaks({1: 0.1, 2: 0.1, 9: 0.1}, sensor="flat")
    + peaks({1: 1, 2: 2}, sensor="few"),
)
case(
    "location_month_rollup",
    "grain, location, ts_month, readings_count, sensors, avg_value",
    [
        ("location_month", "Plant", JANUARY, 1, 1, 1.0),
        ("location_month", None, JANUARY, 2, 1, 4.0),
    ]
    + [("location", "Plant", None, 1, 1, 1.0), ("location", None, None, 2, 1, 4.0)]
    + [("month", None, JANUARY, 3, 1, 3.0), ("all", None, None, 3, 1, 3.0)],
    readings=peaks({1: 1}) + peaks({1: 4}, location=None) * 2,
)
case(
    "worst_sensors",
    "rank_no, sensor_id",
    [(1, "worst"), (2, "Z"), (3, "b"), (4, "c"), (5, "d")],
    readings=[reading(sensor, status="Bad") for sensor in "abcdeZ"]
    + [
        reading("a", 2),
        reading("sound"),
        *make_status_readings({1: 1, 2: 1}, sensor="worst"),
    ],
)
case(
    "site_outages that still last",
    "*",
    [("Plant", day(day_no), 4, 4) for day_no in (3, 4)],
    readings=[reading(sensor, day_no) for sensor in "abcd" for day_no in (1, 2)]
    + [reading("e", 4, "Yard")],
)
case(
    "site_outages that end with blank locations",
    "*",
    [("Plant", day(2), 4, 2), ("Plant", day(3), 4, 4)],
    readings=[reading(sensor, 1) for sensor in "abcd"]
    + [reading(sensor, day_no) for sensor in "ab" for day_no in (2, 4)]
    + [reading("c", 4, ""), reading("d", 4, " \t")],
)
case(
    "site_outages until the sensors count as retired",
    "ts_date",
    [(day(day_no),) for day_no in range(2, 32)],
    readings=[*(reading(sensor) for sensor in "abc"), reading("d", 90, "Yard")],
)
case(
    "peer_deviation",
    "day(ts_date), peak, peers, peer_mean",
    [
        (1, 10.01, 2, 5e11 + 10.01),
        (1, 20.02, 2, 5e11 + 5.005),
        (1, 1e12, 2, 15.015),
        (3, 5.0, 0, None),
    ]
    + [
        (2, 10.01, 2, -1.7e38),
        (2, 20.02, 2, -1.7e38),
        (2, -3.4e38, 2, 15.015),
        (4, 2.0, 1, -2.0),
        (4, -2.0, 1, 2.0),
    ],
    readings=peaks({1: 10.01, 2: 10.01, 3: 5, 4: 2})
    + peaks({1: 20.02, 2: 20.02, 4: -2}, sensor="s2")
    + peaks({1: 1e12, 2: -3.4e38}, sensor="s3"),
)
case(
    "distribution_shift",
    "ts_month, readings_count, previous_count, ks_distance",
    [(FEBRUARY, 2, 4, 0.25)],
    readings=peaks({1: 1, 2: 2, 3: 2, 4: 3, 32: 2, 33: 3, 92: 0}),
)
# The daily location means are 2 and 13, so the residuals of s1 are -1 and -3. Day 3 has no peer sensor.
case(
    "sensor_bias",
    "sensor_id, observations, bias",
    [("s1", 2, -2.0), ("s2", 2, 2.0)],
    readings=peaks({1: 1, 2: 10, 3: 500})
    + peaks({1: 3, 2: 16}, sensor="s2")
    + [reading("s3", location="Yard")],
)
case(
    "fault_patterns",
    "*",
    [("Noise", 1, 200, 1.0), ("Offset", 1, 2, 0.01), ("Noise+Offset", 2, 2, 0.01)],
    readings=make_status_readings(dict.fromkeys(range(200), 1))
    + make_status_readings({1: 1, 2: 1, 3: 0}, parameter="Offset")
    + make_status_readings({1: 1}, parameter="Current") * 2,
)
case(
    "good_run_survival",
    "*",
    [("Plant", 2, 3, 1, 2 / 3), ("Plant", 5, 1, 1, 0.0)],
    readings=make_status_readings({1: 0, 3: 1, 4: 0, 6: 0})
    + make_status_readings({1: 0, 6: 1, 7: 0}, sensor="s2"),
)
case(
    "check_duplicate_keys",
    "*",
    [("s1", day(1), 3, 2, 1, 3), (None, None, 2, 1, 6, 7)],
    staged_days=[
        staged(1, 1),
        staged(2, 1),
        staged(3, 2),
        staged(4, 2, "S1"),
        staged(5, 2, "s1 "),
    ]
    + [staged(row_id, 3, None, None) for row_id in (6, 7)],
)
case(
    "rule_checks",
    "rule_id, violations, status, gate_passed",
    [
        (1, 1, "FAIL", False),
        (2, 0, "PASS", False),
        (3, 1, "INFO", False),
        (4, None, "ERROR", False),
    ]
    + [(5, None, "ERROR", False)],
    readings=[*peaks({1: 1, 2: 2, 3: NAN}), reading(on=4, value=None)],
    check_rules=[
        (1, "NaN is above", "noise", "range", 1.0, 2.0, True),
        (2, "the end counts", "noise", "range", 1.0, None, True),
        (3, None, "noise", "filled", None, None, None),
        (4, "wrong case", "Noise", "filled", None, None, False),
        (5, "on text", "location", "range", 0.0, 1.0, True),
    ],
)
case(
    "hidden_range_violations",
    "day(ts_date), readings_count, violations, min_value, max_value, hidden",
    [(1, 2, 1, -1.0, 100.0, True), (2, 2, 1, 0.0, NAN, False)],
    readings=peaks({1: -1, 2: NAN, 3: 0}, parameter="Humidity")
    + peaks({1: 100, 2: 0, 3: 100}, parameter="Humidity"),
)
case(
    "conflicting_days",
    "day(ts_date), readings_count, repeated_readings, locations",
    [(1, 2, 1, []), (2, 2, 0, ["Plant", "Yard"])],
    readings=peaks({1: NAN}, location=None) * 2
    + [
        *peaks({2: 1, 3: 1}),
        *peaks({2: 1}, location="Yard"),
        *peaks({3: 2}, location=" PLANT"),
    ],
)
case(
    "late_data_changes",
    "day(ts_date), change_type, changed_columns",
    [(2, "updated", ["any_bad", "offset"]), (3, "inserted", [])],
    readings=peaks({1: NAN, 2: 1}),
    reading_feed=[
        message(message_id, row)
        for message_id, row in enumerate(
            [*peaks({1: 9, 3: 1}), reading(on=2, parameter="Offset", status="Bad")]
        )
    ],
)
case(
    "sensor_id_variants",
    "*",
    [("S1", "s1", 1), ("s\t1", "s1", 1), ("tie", "Tie", 1)],
    readings=[
        reading(sensor)
        for sensor in ("s1", " s1 ", "S1", "s\t1", "tie", "Tie", "", "\t", None, "s2")
    ],
)
case(
    "logger_agreement",
    "*",
    [("s1", "Noise", 2, -1.0, 2.0)],
    readings=peaks({1: 10, 2: 10, 3: 10, 4: 10}),
    staged_days=[
        staged(1, 2, noise=11.0),
        staged(2, 1, noise=99.0),
        staged(3, 1, on=2, noise=7.0),
    ]
    + [staged(4, 1, on=3, noise=NAN), staged(5, 1, on=5, noise=1.0)],
)
case(
    "monthly_stats",
    "*",
    [
        ("s1", "Noise", JANUARY, 3, 2.0, sqrt(2), 1.0, 3.0, 1 / 3),
        ("s1", "Noise", FEBRUARY, 2, NAN, NAN, 1.0, NAN, 0.0),
    ]
    + [(None, None, JANUARY, 1, 1.0, None, 1.0, 1.0, 0.0)],
    readings=[
        *peaks({1: 1, 31: 3, 32: 1, 33: NAN}),
        reading(value=None, status="Bad"),
        reading(None, parameter=None),
    ],
)
case(
    "location_facets",
    "*",
    [("s1", ["", "Plant"]), ("s2", [])],
    readings=[reading(), reading(location="Yard"), reading(on=2, location="")]
    + [reading("s2", location=None), reading(None)],
)
case(
    "request_outcomes",
    "request_id, outcome, rows_served, day(last_date)",
    [
        (1, "OK", 1, 1),
        (2, "OK", 2, 5),
        (3, "INVALID", 0, None),
        (4, "INVALID", 0, None),
        (5, "INVALID", 0, None),
    ]
    + [(6, "NOT_FOUND", 0, None)],
    readings=make_status_readings({1: 0, 5: 0}),
    view_requests=[
        request(1, limit=1),
        request(2, limit=10_000),
        request(3, limit=10_001),
        request(4, limit=0),
    ]
    + [request(5, ""), request(6, " s1")],
)
case(
    "paged_listing",
    "row_no, page_no, sensor_id, ts_date",
    [(row_no, 1, "a", day(row_no)) for row_no in range(1, 100)]
    + [(100, 1, None, day(1)), (101, 2, "A", day(1)), (102, 2, "A", day(2))],
    readings=[
        *make_status_readings(dict.fromkeys(range(1, 100), 0), sensor="a"),
        reading(None),
    ]
    + [reading("A", 1, "Ébène"), reading("A", 2, None)],
)
case(
    "report_view",
    "status, good_streak_days, temperature, delta_temperature",
    [
        ("Good", 0, 1.01, None),
        ("Good", 1, 1.01, 0.01),
        ("Good", 2, -1.01, -2.02),
        ("Bad", 0, INF, INF),
    ],
    readings=peaks({1: 1.005, 2: 1.014, 3: -1.005}, parameter="Temperature")
    + peaks({4: INF}, parameter="Temperature", status="Bad"),
)

# Covers a duplicate delivery, another message with the same reading, a late-arriving bad reading and an invalid date.
FEED = [message(1, reading(on=2, value=4.0), 30, 30)] * 2 + [
    message(2, reading(on=2, value=4.0), 30, 36),
    message(3, reading(location="Annex", status="Bad"), 47, None),
    message(4, reading(on="soon"), 48, 48),
]
case(
    "stream_clean_feed",
    "message_id, measured_at",
    [(1, hour(30)), (2, hour(36)), (3, None)],
    reading_feed=FEED,
)
case(
    "stream_daily_wide",
    "day(ts_date), location, noise, any_bad",
    [(1, "Annex", 1.0, 1), (2, "Plant", 4.0, 0)],
    reading_feed=FEED,
)
case(
    "stream_monthly_stats",
    "*",
    [("s1", "Noise", JANUARY, 3, 3.0, sqrt(3), 1.0, 4.0, 1 / 3)],
    reading_feed=FEED,
)
case(
    "stream_sensor_health",
    "*",
    [("s1", 3, 1, 1 / 3, day(1), day(2), 2, 1, 2, 0, 1, 1)],
    reading_feed=FEED,
)
case(
    "stream_bad_rate_windows",
    "window_start, readings_count, bad_count",
    [
        (hour(12), 1, 0),
        (hour(18), 2, 0),
        (hour(24), 2, 0),
        (hour(30), 2, 0),
        (hour(36), 1, 0),
    ],
    reading_feed=FEED,
)
case(
    "stream_feed_quality",
    "*",
    [(day(2), 4, 3, 0, 1, 1, 1, 1), (day(3), 1, 1, 1, 0, 0, 0, 0)],
    reading_feed=FEED,
)
# Thirty good readings with mean 0 and stddev 1 meet the minimum sample size for a baseline; twenty-nine do not.
BASELINE = [3, -3, 2, -2, 1, -1, 0.5, -0.5, 0.5, -0.5] + [0] * 20
case(
    "stream_alerts",
    "message_id, reason, z_score",
    [(1, "deviation", -3.01), (2, "bad_status", 9.0), (4, "out_of_range", None)],
    readings=peaks(dict(enumerate(BASELINE)))
    + peaks(dict(enumerate(BASELINE[:29])), sensor="s2"),
    reading_feed=[
        message(0, reading(value=2.99)),
        message(1, reading(value=-3.01)),
        message(2, reading(value=9.0, status="Bad")),
        message(3, reading("s2", value=9.0)),
        message(4, reading(None, parameter="Humidity", value=100.5, status="Bad")),
    ],
)

CARRIAGE_RETURN_LINES = lines(
    "a",
    's1,2024-01-01,"Hall\rB",Noise,1,Good\r',
    "s2,2024-01-01,,,2,\rs3,2024-01-01,,,3,",
)
case(
    "csv_ingest",
    "sensor_id, location, status",
    [("s1", "Hall\rB", "Good\r")],
    reading_lines=CARRIAGE_RETURN_LINES,
)
case(
    "stream_csv_ingest",
    "sensor_id, value",
    [("s1", 1.0)],
    reading_lines=CARRIAGE_RETURN_LINES,
)
case(
    "ingest_audit",
    "clean_lines, malformed_lines, first_malformed_line",
    [(1, 1, 2)],
    reading_lines=CARRIAGE_RETURN_LINES,
)
case(
    "replay_rejected_lines",
    "line_no, repaired, location, value, ts_date",
    [
        (2, True, '"a, B"', -1.5, day(2)),
        (3, True, None, 2.25, day(3)),
        (4, True, None, None, day(35)),
    ]
    + [(line_no, False, None, None, None) for line_no in range(5, 10)],
    reading_lines=lines(
        "a",
        "s1,2024-01-01,Plant,Noise,1,Good",
        's1;02.01.2024;"a, b";Noise;-1,5;Good',
        's1, 2024-1-3 23:59:59 ,,Noise,"2,25",Good',
        "s;;;;;1,2024-02-4,,,,",
        "s1,2024-01-01,,Noise,2,25,Good",
        "s1;30.02.2024;;;1;",
        "s1;2024-01-01;;;1,000,5;",
        "s1,2024/1/3,,,1,",
        "Sensor_ID;Date;Location;Parameter;Value;Status",
        "",
    ),
)
case(
    "versioned_days",
    "row_id, valid_to",
    [(3, hour(1)), (4, hour(1)), (5, datetime(2024, 7, 1)), (6, None)],
    staged_days=[
        staged(1, 0, at=datetime(2023, 5, 1)),
        staged(2, 0),
        staged(3, 0),
        staged(4, 1),
        staged(5, 1),
    ]
    + [staged(6, 2, at=datetime(2024, 7, 1)), staged(7, 2, None)],
)
case(
    "dashboard_view",
    "request_id, row_no, fetched_rows, location_choices, matching_rows, total_pages, status, noise",
    [
        (1, 1, 2, ["", "Plant"], 1, 1, "Bad", 1.01),
        (2, None, 1, ["Plant"], 0, 0, None, None),
    ]
    + [
        (request_id, None, 3, ["", "Plant", "Yard"], 3, 1, None, None)
        for request_id in (3, 4)
    ],
    readings=[
        reading(),
        reading(on=2, location="", value=1.005, status="Bad"),
        reading(on=3, location="Yard"),
    ],
    view_requests=[
        request(1, limit=2, status="1"),
        request(2, limit=1, status="1"),
        request(3, page=2),
    ]
    + [request(4, page=0), request(5, "unknown"), request(6, limit=0)],
)


@pytest.mark.parametrize("name", CASES)
def test_plan_returns_expected_rows(spark, side_by_side, name):
    def check(folder, name):
        columns, expected, tables = CASES[name]
        for table_name, schema in TABLE_SCHEMAS.items():
            parquet.write_table(
                arrow_table(tables.get(table_name, []), schema),
                folder / f"{table_name}.parquet",
            )
        assert_rows(
            get_all_plans()[name.split()[0]](spark, str(folder)).selectExpr(*columns),
            expected,
        )

    side_by_side(check)
