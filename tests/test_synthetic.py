"""Tests for the synthetic data generator used in load testing."""

import pytest

from fleetgauge.schema import RAW_COLUMNS
from fleetgauge.sources.synthetic import LOCATIONS, VALUE_RANGES, generate_readings
from tests.support import day


def test_readings_have_expected_columns_and_distributions(spark):
    readings = (
        generate_readings(spark, rows=40_007, sensors=50, start=day(1), end=day(3))
        .toArrow()
        .to_pandas()
    )
    assert tuple(readings.columns) == RAW_COLUMNS
    assert readings.parameter.value_counts().to_dict() == dict.fromkeys(
        VALUE_RANGES, 5000
    )
    assert (
        readings.sensor_id.nunique() == 50
        and readings.sensor_id.str.fullmatch(r"sensor_[A-Za-z]{3}\d{4}").all()
    )
    assert set(readings.date) == {"2024-01-01", "2024-01-02", "2024-01-03"}
    assert set(readings.location) == set(LOCATIONS)
    assert (readings.status == "Bad").mean() == pytest.approx(0.03, abs=0.004)
    assert (readings.value == readings.value.round(2)).all()
    for parameter, values in readings.groupby("parameter").value:
        low, high = VALUE_RANGES[parameter]
        assert values.between(low, high).all()
        assert values.mean() == pytest.approx((low + high) / 2, abs=(high - low) / 50)


def test_seeded_output_is_deterministic_regardless_of_partitioning(spark):
    small_sample, large_sample = (
        generate_readings(spark, num_rows, seed=1).collect() for num_rows in (80, 800)
    )
    assert (
        small_sample
        == large_sample[:80]
        != generate_readings(spark, 80, seed=2).collect()
    )


def test_rejects_end_date_before_start_date(spark):
    with pytest.raises(ValueError, match="not before the start"):
        generate_readings(spark, start=day(2), end=day(1))
