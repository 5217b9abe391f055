"""Task counts scale with input size so that the work per task stays bounded."""

import re

import pytest
from pyarrow import parquet

from fleetgauge.operators import skew
from fleetgauge.plans import get_all_plans, load_sql_definition
from fleetgauge.schema import TABLE_SCHEMAS
from tests.support import arrow_table, assert_matches_sql, get_final_plan


@pytest.fixture
def fleets(spark, tmp_path, monkeypatch):
    """Return two data directories: one sized for a single wave of tasks, and one with four times as many sensors."""
    data_dirs = [tmp_path / "small", tmp_path / "large"]
    for data_dir, num_files in zip(data_dirs, (1, 4), strict=True):
        spark.range(1000 * num_files, numPartitions=num_files).selectExpr(
            "concat('s', id DIV 20) AS sensor_id",
            "string(DATE '2024-01-20' + int(id % 20 DIV 2 * 7)) AS date",
            "IF(id % 7 = 0, 'Annex', 'Main') AS location",
            "'Noise' AS parameter",
            "double(IF(id % 20 < 8, 1, id)) AS value",
            "IF(id % 3 = 0, 'Bad', 'Good') AS status",
        ).write.parquet(str(data_dir / "readings.parquet"))
        for name in TABLE_SCHEMAS.keys() - {"readings"}:
            parquet.write_table(
                arrow_table([], TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
            )
    input_bytes = sum(file.stat().st_size for file in data_dirs[0].glob("*/*.parquet"))
    monkeypatch.setattr(
        skew,
        "_INPUT_BYTES_PER_TASK",
        input_bytes // spark.sparkContext.defaultParallelism + 1,
    )
    return list(map(str, data_dirs))


def assert_tasks_scale_with_input(spark, data_dirs, plan_name):
    small_df, large_df = (
        get_all_plans()[plan_name](spark, data_dir) for data_dir in data_dirs
    )
    assert large_df.rdd.getNumPartitions() >= 4 * small_df.rdd.getNumPartitions()
    assert_matches_sql(large_df, load_sql_definition(plan_name), data_dirs[1])
    return get_final_plan(large_df)


def test_stuck_values_scales_task_count_and_filters_out_single_day_runs(spark, fleets):
    plan = assert_tasks_scale_with_input(spark, fleets, "stuck_values")
    assert re.search(r"Filter .*peak#\d+ <=>", plan)


def test_conflicting_days_scales_task_count_and_aggregates_after_shuffle(spark, fleets):
    plan = assert_tasks_scale_with_input(spark, fleets, "conflicting_days")
    assert "Aggregate" not in plan.split("- Exchange ", 1)[1]


def test_calendar_fill_scales_task_count(spark, fleets):
    assert_tasks_scale_with_input(spark, fleets, "calendar_fill")


@pytest.mark.parametrize("name", ["calendar_fill", "stuck_values", "drift_trends"])
def test_daily_peaks_scale_task_count_and_aggregate_after_shuffle(
    spark, fleets, monkeypatch, name
):
    monkeypatch.setattr(skew, "_INPUT_BYTES_PER_TASK", skew._INPUT_BYTES_PER_TASK // 2)
    task_counts = []
    for data_dir in fleets:
        first_stage = get_final_plan(get_all_plans()[name](spark, data_dir)).rsplit(
            "- Exchange ", 1
        )[1]
        assert "Aggregate" not in first_stage
        task_counts += re.findall(
            r"sensor_id#\d+, ts_date#\d+, (\d+)\), REPARTITION_BY_NUM", first_stage
        )
    small_task_count, large_task_count = map(int, task_counts)
    assert large_task_count >= 2 * small_task_count


def test_month_to_date_stats_scales_task_count_without_shuffling_daily_rows(
    spark, fleets
):
    plan = assert_tasks_scale_with_input(spark, fleets, "month_to_date_stats")
    assert not re.search("Exchange .*ts_date", plan)
