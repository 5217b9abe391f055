"""Compare sketch estimates with exact counts and ranks."""

import numpy as np
import pytest

from fleetgauge.operators import sketches
from fleetgauge.plans import fleet, inputs
from tests.support import day


def test_quantiles_are_observed_values_within_rank_error(spark, awkward_dir):
    groups = {}
    for row in (
        inputs.read_valid_readings(spark, awkward_dir)
        .select("location", "parameter", "value")
        .collect()
    ):
        groups.setdefault(row[:2], []).append(row.value)
    estimates = fleet.approx_value_quantiles(spark, awkward_dir).collect()
    assert {row[:2]: row.readings_count for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for row in estimates:
        values = np.sort(groups[row[:2]])
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_large_group_quantiles_are_within_tolerance(spark):
    values = spark.range(200_000).selectExpr(
        "'' AS location", "'' AS parameter", "id * 7919 % 200000 / 2e5 AS value"
    )
    estimates = (
        sketches.estimate_value_quantiles(values).select(*sketches.QUANTILES).first()
    )
    assert estimates.asDict() == pytest.approx(sketches.QUANTILES, abs=0.001)


def test_active_sensor_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    sensor_ids = {}
    readings = (
        inputs.clean(spark, awkward_dir)
        .select("location", "ts_date", "sensor_id")
        .dropna()
    )
    for location, date, sensor in readings.collect():
        sensor_ids.setdefault(location, {}).setdefault(date, []).append(sensor)
    estimates = fleet.approx_active_sensors(spark, awkward_dir).collect()
    assert len(estimates) == sum(map(len, sensor_ids.values()))
    for location, date, *counts in estimates:
        window_sensors = {
            s
            for other_date, sensors in sensor_ids[location].items()
            if 0 <= (date - other_date).days < 30
            for s in sensors
        }
        assert counts == [
            len(sensor_ids[location][date]),
            len(set(sensor_ids[location][date])),
            len(window_sensors),
        ]


def test_daily_sketches_merge_over_date_range(spark):
    """Each day has 20,000 sensors, half of which overlap with the previous day."""
    readings = spark.range(100_000).selectExpr(
        "'Plant' AS location",
        "DATE '2024-01-01' + int(id % 5) AS ts_date",
        "string(id DIV 5 + id % 5 * 10000) AS sensor_id",
    )
    estimate = sketches.estimate_active_sensors_between(
        sketches.build_activity_sketches(readings), day(2), day(4)
    ).first()
    assert (estimate.readings_count, estimate.sensors) == (
        60_000,
        pytest.approx(40_000, rel=0.03),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sensor_expr = """CASE WHEN id % 100 = 0 THEN '' WHEN id % 3 = 1 THEN 'flood'
        WHEN id % 97 = 5 THEN 'not quite' ELSE string(id) END"""
    readings = spark.range(300_000).selectExpr(
        f"{sensor_expr} AS sensor_id", "DATE '2024-01-01' AS ts_month"
    )
    heavy_hitters = sketches.find_heavy_hitter_sensors(readings).collect()
    estimates = {row.sensor_id: row.estimated_readings for row in heavy_hitters}
    assert estimates == pytest.approx({"": 3000, "flood": 99_000}, abs=300)
    assert {row.month_readings for row in heavy_hitters} == {300_000}
