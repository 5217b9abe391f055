"""Publishing with key constraints writes each wide row once; neither publishing nor lookups shuffle wide rows."""

import re

import pytest
from pyarrow import parquet
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from fleetgauge.jobs.load import publish_with_constraints
from fleetgauge.plans import get_all_plans, load_sql_definition
from fleetgauge.schema import TABLE_SCHEMAS
from fleetgauge.sources import scratch, targets
from fleetgauge.sources.targets import CatalogTable
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    day,
    get_final_plan,
    reading,
    table,
)

DAY_SCHEMA = "sensor_id string, ts_date date, location string"
VALID_ROWS = [(f"s{i % 20}", day(i), "Plant") for i in range(60)] + [("", day(1), None)]
INVALID_ROWS_BY_REASON = {
    "missing_sensor_id": (None, day(1), "Plant"),
    "missing_ts_date": ("s1", None, "Plant"),
    "sensor_id_too_long": ("s" * 51, day(1), None),
    "location_too_long": ("s1", day(99), "y" * 101),
}


def test_feature_rows_are_written_once_and_never_shuffled(
    spark, tmp_path, settings, monkeypatch
):
    input_rows = {
        "readings": [reading(f"s{i % 5}", i) for i in range(40)]
        + [reading(on=50, location="y" * 101)],
        "view_requests": [
            (i, None, sensor, *[None] * 7)
            for i, sensor in enumerate(["s1", "s1", "s2", None, "?"])
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        parquet.write_table(
            arrow_table(input_rows.get(name, []), schema), tmp_path / f"{name}.parquet"
        )
    write_plans, written_counts = [], []

    def spy_on(write):
        def record_and_write(writer, *args, **kwargs):
            if count := writer._df.count():
                written_counts.append(count)
                write_plans.append(get_final_plan(writer._df))
            write(writer, *args, **kwargs)

        return record_and_write

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on(getattr(DataFrameWriter, method))
        )
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 9}
    ):
        result_df = get_all_plans()["keyed_lookup"](spark, str(tmp_path))
        lookup_plan = get_final_plan(result_df)
    assert written_counts == [41, 1]
    assert "Exchange" not in write_plans[0].split("Join")[0]
    assert "Bucketed: true" in lookup_plan and not re.search(
        "Exchange|Sort", lookup_plan.split("FileScan")[0]
    )
    assert_matches_sql(result_df, load_sql_definition("keyed_lookup"), str(tmp_path))


@pytest.mark.parametrize("place", ["warehouse", "path", "elsewhere"])
def test_publish_buckets_valid_rows_and_rejects_invalid_rows(
    spark, tmp_path, monkeypatch, place
):
    if place == "elsewhere":
        monkeypatch.setattr(targets, "move_files", lambda *_: False)
    target = CatalogTable(
        f"published_{place}",
        None if place == "warehouse" else str(tmp_path / "100% of days"),
    )
    rejects_path = str(tmp_path / "rejects")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    for num_tasks in (None, 5):
        df = table(spark, [*VALID_ROWS, *INVALID_ROWS_BY_REASON.values()], DAY_SCHEMA)
        assert publish_with_constraints(
            df, target, rejects_path, num_tasks
        ) == dict.fromkeys(INVALID_ROWS_BY_REASON, 1)
        assert_rows(target.read(spark), VALID_ROWS)
    assert_rows(
        spark.read.parquet(rejects_path),
        [(*row, reason) for reason, row in INVALID_ROWS_BY_REASON.items()],
    )
    sensor_count_df = (
        target.read(spark).filter("sensor_id = 's1'").groupBy("sensor_id").count()
    )
    assert "SelectedBucketsCount: 1 out of 5" in get_final_plan(sensor_count_df)
    assert_rows(sensor_count_df, [("s1", 3)])
    assert list((tmp_path / "scratch").iterdir()) == []


def test_table_is_replaced_only_after_successful_write(spark, tmp_path):
    target = CatalogTable("republished", str(tmp_path / "table"), buckets=2)
    rejects_path = str(tmp_path / "rejects")
    publish_with_constraints(table(spark, VALID_ROWS, DAY_SCHEMA), target, rejects_path)
    failing_df = target.read(spark).withColumn(
        "location", expr("IF(sensor_id = 's1', raise_error('stop'), location)")
    )
    with pytest.raises(SparkRuntimeException, match="stop"):
        publish_with_constraints(failing_df, target, rejects_path)
    assert publish_with_constraints(target.read(spark), target, rejects_path) == {}
    assert_rows(target.read(spark), VALID_ROWS)
    for invalid_rows in (INVALID_ROWS_BY_REASON, {}):
        assert publish_with_constraints(
            table(spark, invalid_rows.values(), DAY_SCHEMA), target, rejects_path
        ) == dict.fromkeys(invalid_rows, 1)
        assert_rows(target.read(spark), [])
