"""Streaming jobs must match batch SQL over the full input despite out-of-order data, micro-batching and restarts."""

import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyarrow import parquet

from fleetgauge.plans import load_sql_definition
from fleetgauge.schema import FEED_SCHEMA
from fleetgauge.streaming import monitoring, tables
from fleetgauge.streaming.runner import read_feed, read_uploads
from tests.support import arrow_table, assert_rows, reading, rows_written

MINUTES_PER_DAY = 24 * 60
JOBS = {
    "stream_clean_feed": tables.clean_feed_job,
    "stream_daily_wide": tables.daily_wide_job,
    "stream_monthly_stats": tables.monthly_stats_job,
    "stream_sensor_health": tables.sensor_health_job,
    "stream_alerts": monitoring.alerts_job,
    "stream_bad_rate_windows": monitoring.bad_rate_job,
    "stream_alarm_bursts": monitoring.alarm_bursts_job,
    "stream_silent_sensors": monitoring.silent_sensors_job,
    "stream_fault_recovery": monitoring.fault_recovery_job,
    "stream_feed_quality": monitoring.feed_quality_job,
}


def at(minutes):
    return datetime(2024, 1, 2) + timedelta(minutes=minutes)


def run_micro_batch(spark, folder, job, readings):
    """Process (minute, reading) pairs as the next micro-batch and return the output. The minute is the message ID."""
    (folder / "feed").mkdir(exist_ok=True)
    messages = [(minute, at(minute), at(minute), *row) for minute, row in readings]
    parquet.write_table(
        arrow_table(messages, FEED_SCHEMA),
        folder / "feed" / f"from_{messages[0][0]}.parquet",
    )
    return job(read_feed(spark, str(folder / "feed")), str(folder / "table")).catch_up(
        str(folder / "checkpoint")
    )


def copy_checkpoint_before_commit(checkpoint_dir, batch_id):
    """Copy the checkpoint without the batch's commit files, simulating a crash between its write and its commit."""

    def get_commit_files(folder, _):
        return [str(batch_id), f".{batch_id}.crc"] if folder.endswith("commits") else []

    return str(
        shutil.copytree(
            checkpoint_dir,
            checkpoint_dir.with_name("restored"),
            ignore=get_commit_files,
        )
    )


@pytest.mark.parametrize(
    ("name", "rows_per_message"),
    [
        ("stream_daily_wide", 1),
        ("stream_monthly_stats", 1),
        ("stream_sensor_health", 2),
        ("stream_silent_sensors", 1),
        ("stream_fault_recovery", 2),
        ("stream_alarm_bursts", 2),
    ],
)
def test_small_late_batch_writes_only_changed_keys(
    spark, side_by_side, name, rows_per_message
):
    def check(folder, name, rows_per_message):
        def make_alarm(sensor, day_no):
            return reading(f"s{sensor}", day_no, f"Site {sensor}", status="Bad")

        initial_batch = [
            (day_no * MINUTES_PER_DAY + sensor, make_alarm(sensor, day_no))
            for day_no in range(0, 20, 2)
            for sensor in range(100)
        ]
        late_batch = [
            (sensor * 2 * MINUTES_PER_DAY + 200, make_alarm(sensor, sensor * 2))
            for sensor in range(10)
        ]
        run_micro_batch(spark, folder, JOBS[name], initial_batch)
        existing_files = set(folder.glob("table/**/*.parquet"))
        with rows_written(folder / "table") as written_counts:
            run_micro_batch(spark, folder, JOBS[name], late_batch)
        assert sum(written_counts) == len(late_batch) * rows_per_message
        assert existing_files <= set(folder.glob("table/**/*.parquet"))

    side_by_side(check)


def test_late_alarm_merges_adjacent_bursts_and_preserves_earlier_bursts(
    spark, tmp_path
):
    job = monitoring.alarm_bursts_job
    bad_reading = reading(status="Bad")
    assert (
        run_micro_batch(
            spark,
            tmp_path,
            job,
            [(minute, bad_reading) for minute in (-900, -25, 0, 60)],
        ).count()
        == 3
    )
    bursts = run_micro_batch(spark, tmp_path, job, [(30, reading("s2", status="Bad"))])
    assert_rows(
        bursts, [("Plant", at(-900), at(-900), 1, 1), ("Plant", at(-25), at(60), 4, 2)]
    )


def test_any_message_advances_event_time_and_late_message_clears_silent_sensor(
    spark, tmp_path
):
    job = monitoring.silent_sensors_job
    silent_sensors = run_micro_batch(
        spark,
        tmp_path,
        job,
        [(0, reading(" s1 ")), (2 * MINUTES_PER_DAY, reading(None))],
    )
    assert_rows(silent_sensors, [("s1", at(0), None)])
    assert_rows(
        run_micro_batch(
            spark, tmp_path, job, [(MINUTES_PER_DAY, reading("s1", on="undated"))]
        ),
        [],
    )


def test_fault_is_cleared_by_earliest_good_message_within_one_day(spark, tmp_path):
    def run_recovery_batch(*messages):
        return run_micro_batch(
            spark, tmp_path, monitoring.fault_recovery_job, messages
        ).select("message_id", "recovery_id")

    bad_reading = reading(status="Bad")
    assert_rows(
        run_recovery_batch(
            (-1, bad_reading), (0, bad_reading), (MINUTES_PER_DAY, reading())
        ),
        [(-1, None), (0, MINUTES_PER_DAY)],
    )
    assert_rows(
        run_recovery_batch((5, reading(status="?")), (9, reading())), [(-1, 9), (0, 9)]
    )


def test_csv_ingest_is_exactly_once_for_any_file_age_and_quarantines_invalid_lines(
    spark, tmp_path
):
    uploads_dir = tmp_path / "uploads"
    checkpoint_dir = tmp_path / "checkpoint"
    uploads_dir.mkdir()
    job = tables.csv_ingest_job(
        read_uploads(spark, str(uploads_dir)), str(tmp_path / "table")
    )
    for name, invalid_line in {"a.csv": "s1,2024", "b.csv": "s1,soon,,,,"}.items():
        (uploads_dir / name).write_text(
            f"Sensor_ID,Date,Location,Parameter,Value,Status\n\ns1,2024-01-01,,,1,\n{invalid_line}"
        )
        if name == "b.csv":
            os.utime(uploads_dir / name, (0, 0))
        job.catch_up(str(checkpoint_dir))
    result_df = job.catch_up(copy_checkpoint_before_commit(checkpoint_dir, 1))
    assert_rows(
        tables.get_ingested_readings(result_df).select("sensor_id", "value"),
        [("s1", 1.0)] * 2,
    )
    expected_quarantined = [
        ("a.csv", "s1,2024", "malformed"),
        ("b.csv", "s1,soon,,,,", "undated"),
    ]
    assert_rows(tables.get_quarantined_lines(result_df), expected_quarantined)
