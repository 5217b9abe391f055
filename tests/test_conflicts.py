"""Tests for detecting duplicate readings and conflicting locations, including on skewed sensor-days."""

from fleetgauge.operators.audits import conflicting_days
from tests.support import NAN, assert_rows, clean, day, reading


def test_salting_skewed_day_does_not_change_result(spark):
    values = [0.0, -0.0, NAN, NAN, None, None, *map(float, range(1, 21))]
    skewed_rows = [
        reading("busy", location=loc, value=value)
        for loc in ("Main", "Annex", None)
        for value in values
    ]
    readings = clean(
        spark,
        [
            *skewed_rows,
            reading("twice"),
            reading("twice"),
            reading("once"),
            reading(None),
        ],
    )
    expected = [
        ("busy", day(1), 78, 9, ["Annex", "Main"]),
        ("twice", day(1), 2, 1, ["Plant"]),
    ]
    for max_group_rows in (10, 100):
        assert_rows(conflicting_days(readings, max_group_rows), expected)
