"""Tests for batch job output, reporting and failure recovery."""

import logging
import shutil
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from fleetgauge.jobs import backfill, deliveries, end_to_end
from fleetgauge.jobs.end_to_end import EndToEndRun, UnfinishedStepError, read_status
from fleetgauge.jobs.load import (
    check_and_load,
    load_and_check,
    load_parquet,
    publish_with_constraints,
)
from fleetgauge.jobs.process import ProcessSummary, process_csv
from fleetgauge.jobs.refresh import FeatureStore
from fleetgauge.jobs.uploads import IngestionStore, UploadFeatureStore
from fleetgauge.jobs.versions import VersionedDailyTable
from fleetgauge.operators.daily import daily_wide
from fleetgauge.operators.features import feature_table
from fleetgauge.operators.quality import COMPLETENESS, UNIQUE_KEYS, Check, QualityError
from fleetgauge.schema import FEATURE_SCHEMA, FEED_SCHEMA, TABLE_SCHEMAS
from fleetgauge.sources.keyed import KeyedTable
from fleetgauge.sources.partitioned import PartitionedTable
from fleetgauge.sources.targets import CatalogTable, build_jdbc_table
from tests.support import (
    assert_rows,
    clean,
    day,
    get_final_plan,
    raw,
    reading,
    rows_written,
    table,
)

DAY_SCHEMA = "sensor_id string, ts_date date, location string"


class SimulatedCrash(BaseException):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise SimulatedCrash


def make_derby_table(name):
    """Return a JDBC table backed by embedded Derby, which ships with Spark and runs in its JVM."""
    return build_jdbc_table(
        "jdbc:derby:memory:tests;create=true",
        name,
        "org.apache.derby.jdbc.EmbeddedDriver",
    )


def staged(spark, *rows):
    """Build a staged_days DataFrame from (row_id, delivery_id, sensor_id, day, location, temperature) tuples.

    Delivery timestamps increase with delivery_id.
    """
    full_rows = [
        (*row[:2], datetime(2024, 6, row[1]), *row[2:], *[None] * 6) for row in rows
    ]
    return table(spark, full_rows, TABLE_SCHEMAS["staged_days"])


def crash_during_swap(monkeypatch, table_dir):
    """Make the next partition swap in `table_dir` crash right after deleting the old partitions."""
    original_save = PartitionedTable._save

    def crashing_save(self, df, path, mode, overwrite_mode):
        if (path, overwrite_mode) != (str(table_dir), "dynamic"):
            return original_save(self, df, path, mode, overwrite_mode)
        monkeypatch.undo()
        for partition in self.partitions_of(df):
            shutil.rmtree(
                table_dir / f"{self.partitioning.column}={partition}",
                ignore_errors=True,
            )
        raise SimulatedCrash

    monkeypatch.setattr(PartitionedTable, "_save", crashing_save)


def crash_before_commit(monkeypatch, table_dir):
    """Make the next update to the keyed table in `table_dir` crash after writing data but before committing."""
    original_publish = KeyedTable._publish

    def crashing_publish(self, manifest):
        if self.path != str(table_dir):
            return original_publish(self, manifest)
        monkeypatch.undo()
        raise SimulatedCrash

    monkeypatch.setattr(KeyedTable, "_publish", crashing_publish)


def test_process_csv_overwrites_output_directory_and_jdbc_table(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Sensor_ID,Date\ns1,2024-01-01,Plant,Noise,1,Bad\ns1,never,,,,\n"
    )
    output = str(tmp_path / "out")
    jdbc_table = make_derby_table("processed")
    spark.range(3).write.parquet(output)
    jdbc_table.write(spark.range(3))
    assert process_csv(
        spark, str(tmp_path / "*.csv"), output, jdbc_table
    ) == ProcessSummary(3, 2, 1)
    output_df = spark.read.parquet(output)
    assert output_df.schema == FEATURE_SCHEMA
    assert_rows(output_df.select("sensor_id", "total_readings"), [("s1", 1)])
    assert_rows(jdbc_table.read(spark), output_df)


def test_jdbc_table_requires_url_and_driver():
    assert (
        build_jdbc_table("jdbc:x", "days", None)
        is build_jdbc_table("", "days", "x.Y")
        is None
    )


@pytest.mark.parametrize(
    "target",
    [CatalogTable("loaded"), make_derby_table("loaded")],
    ids=["catalog", "jdbc"],
)
def test_overwrite_then_append(spark, tmp_path, target, caplog):
    rows = [("s", day(day_no), "Plant") for day_no in range(20)] + [(None, None, None)]
    table(spark, rows, DAY_SCHEMA).write.parquet(str(tmp_path), mode="overwrite")
    with caplog.at_level(logging.INFO, "fleetgauge"):
        counts = [
            load_parquet(spark, str(tmp_path), target, mode)
            for mode in ("append", "overwrite", "append")
        ]
    assert counts == [21] * 3
    assert caplog.text.count("Preview") == 15
    assert_rows(target.read(spark), rows * 2)
    assert target.read(spark).rdd.getNumPartitions() > 1
    with pytest.raises(ValueError, match="mode must be"):
        load_parquet(spark, str(tmp_path), target, "ignore")


def test_append_preserves_files_of_dropped_external_table(spark, tmp_path):
    target = CatalogTable("forgotten", str(tmp_path))
    target.write(spark.range(2))
    spark.sql("DROP TABLE forgotten")
    target.write(spark.range(1), "append")
    assert_rows(target.read(spark), [(0,), (0,), (1,)])


def test_load_and_check_runs_all_checks_and_keeps_table_on_failure(spark, tmp_path):
    table(spark, [("s", day(1), None)] * 2, DAY_SCHEMA).write.parquet(
        str(tmp_path), mode="overwrite"
    )
    checks = [
        Check("unknown_column", {"n": "count(torque)"}, "{n} > 0"),
        Check("breaks_on_a_row", {"n": "count(int(sensor_id))"}, "{n} > 0"),
        Check("informs", {"n": "count(location)"}),
        COMPLETENESS,
        UNIQUE_KEYS,
    ]
    with pytest.raises(
        QualityError, match=r"check_unique_keys \(FAIL\), unknown_column \(ERROR\)"
    ) as exc_info:
        load_and_check(spark, str(tmp_path), CatalogTable("checked"), checks=checks)
    statuses = dict(exc_info.value.report.select("check_name", "status").collect())
    assert [statuses[check.name] for check in checks] == [
        "ERROR",
        "ERROR",
        "INFO",
        "PASS",
        "FAIL",
    ]
    assert spark.table("checked").count() == 2


def test_check_and_load_does_not_publish_duplicate_keys(spark, tmp_path):
    table(spark, [("s", day(1), "Plant")] * 2, DAY_SCHEMA).write.parquet(
        str(tmp_path), mode="overwrite"
    )
    with pytest.raises(QualityError):
        check_and_load(
            spark, str(tmp_path), CatalogTable("unpublished"), checks=[UNIQUE_KEYS]
        )
    assert not spark.catalog.tableExists("unpublished")


def test_pipeline_resumes_from_first_unfinished_step(spark, tmp_path, monkeypatch):
    pipeline = EndToEndRun(spark, str(tmp_path), CatalogTable("whole_flow"))

    def get_statuses():
        return [step.status for step in read_status(spark, pipeline.folder).values()]

    initial_rows = [reading("first", parameter="Humidity"), reading("first")]
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(end_to_end, "process_csv", stop)
        pipeline.run(raw(spark, initial_rows))
    assert get_statuses() == ["completed", "running", "idle"]
    with pytest.raises(UnfinishedStepError, match="the process step has not finished"):
        pipeline.load()

    with monkeypatch.context() as patched:
        patched.setattr(end_to_end, "write_raw_csv", stop)
        pipeline.run(raw(spark, initial_rows[::-1]))
    assert get_statuses() == ["completed"] * 3
    assert_rows(spark.table("whole_flow").select("sensor_id"), [("first",)])

    with pytest.raises(QualityError):
        pipeline.run(raw(spark, [reading("second", location=None)]))
    assert get_statuses() == ["completed", "completed", "failed"]
    assert "check_critical_nulls" in read_status(spark, pipeline.folder)["load"].message
    assert_rows(spark.table("whole_flow").select("sensor_id"), [("second",)])

    pipeline.run(raw(spark, [reading("corrected", parameter="Humidity")]))
    assert_rows(spark.table("whole_flow").select("sensor_id"), [("corrected",)])


def test_step_raises_when_input_is_missing(spark, tmp_path):
    pipeline = EndToEndRun(spark, str(tmp_path), CatalogTable("never_loaded"))
    for step in (pipeline.load, pipeline.process):
        with pytest.raises(FileNotFoundError):
            step()
    assert not spark.catalog.tableExists("never_loaded")


@pytest.mark.parametrize("stopped_at", ["month_tallies", "features"])
def test_refresh_retry_after_crash_applies_batch_exactly_once(
    spark, tmp_path, monkeypatch, stopped_at
):
    history = [reading(f"s{i}", on=5) for i in range(40)]
    late = [
        reading("s1", on=2, value=3.0, status="Bad"),
        reading("s1", on=5),
        reading(None),
        reading("new"),
    ]
    batch = table(
        spark, [(i, None, None, *row) for i, row in enumerate(late)] * 2, FEED_SCHEMA
    )
    store = FeatureStore(spark, str(tmp_path))
    store.build(raw(spark, history))

    crash_before_commit(monkeypatch, tmp_path / stopped_at)
    with pytest.raises(SimulatedCrash):
        store.apply(batch)
    assert store.features.read().count() == 40
    store.apply(batch)
    assert_rows(store.features.read(), feature_table(clean(spark, history + late)))


def test_refresh_writes_only_affected_sensors(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.build(
        raw(
            spark,
            [reading(f"s{i}", day_no) for i in range(1000) for day_no in (1, 2, 3)],
        )
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    batch = table(
        spark, [(i, None, None, *reading(f"s{i}", 2)) for i in range(50)], FEED_SCHEMA
    )
    with rows_written(tmp_path) as all_counts, rows_written(
        tmp_path / "features"
    ) as feature_counts:
        store.apply(batch)
    # Besides the features, each message writes one row each to the batch, the IDs and both aggregate tables.
    assert (sum(feature_counts), sum(all_counts)) == (150, 150 + 4 * 50)
    assert original_files <= set(tmp_path.rglob("*.parquet"))
    assert dict(store.features.read().groupBy("total_readings").count().collect()) == {
        3: 2850,
        4: 150,
    }


def test_backfill_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    history = [reading(on=1), reading(on=40)]
    late = [reading(on=40, value=9.0), reading(on=70), reading(on="2024-01")]
    backfill.write_monthly_partitions(raw(spark, history), str(tmp_path))
    january_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "ts_month=2024-01-01").iterdir()
    }
    for _ in range(2):
        months = backfill.backfill_months(
            raw(spark, history), raw(spark, late), str(tmp_path)
        )
    assert months == [date(2024, 2, 1), date(2024, 3, 1)]
    assert january_mtimes == {file: file.stat().st_mtime_ns for file in january_mtimes}
    assert_rows(
        backfill.get_partitioned_daily_table(spark, str(tmp_path)).read(),
        daily_wide(clean(spark, history + late)),
    )


def test_backfill_preserves_both_late_batches_in_same_month(spark, tmp_path):
    history = raw(spark, [reading(on=1)])
    backfill.write_monthly_partitions(history, str(tmp_path))
    for day_no in (2, 3):
        backfill.backfill_months(
            history, raw(spark, [reading(on=day_no)]), str(tmp_path)
        )
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("ts_date"),
        [(day(1),), (day(2),), (day(3),)],
    )


def test_withdrawals_accumulate_recover_from_crash_and_write_only_affected_sensors(
    spark, tmp_path, monkeypatch
):
    files = {
        "sound": [reading(f"s{i}") for i in range(40)],
        "first": [
            reading("s1"),
            reading("s1", value=9.0, status="Bad"),
            reading("gone"),
        ],
        "second": [reading("s2", on=2), reading(None)],
    }
    lines = [
        (name, ",".join(str(field or "") for field in row))
        for name, rows in files.items()
        for row in rows
    ]
    store = UploadFeatureStore(spark, str(tmp_path))
    store.build(table(spark, lines, "file_name string, line_text string"))
    crash_before_commit(monkeypatch, tmp_path / "features")
    with pytest.raises(SimulatedCrash):
        store.withdraw(table(spark, [("first",)], "file_name string"))
    with rows_written(tmp_path / "features") as row_counts:
        for names in (["second", "unknown"], ["first"]):
            store.withdraw(table(spark, zip(names), "file_name string"))
    assert sum(row_counts) == 2 + 4
    assert_rows(store.features.read(), feature_table(clean(spark, files["sound"])))


def test_replay_ingests_repaired_line_once_and_keeps_others_quarantined(
    spark, tmp_path, monkeypatch
):
    lines = [
        ("a", 1, "s1,2024-01-01,,,1,"),
        ("a", 2, "s1;2024-01-01;;;1;"),
        ("a", 3, "beyond repair"),
    ]
    store = IngestionStore(spark, str(tmp_path))
    store.build(table(spark, lines, TABLE_SCHEMAS["reading_lines"]))
    crash_before_commit(monkeypatch, tmp_path / "quarantine")
    with pytest.raises(SimulatedCrash):
        store.replay()
    for _ in range(2):
        assert_rows(
            store.replay().select("line_no", "repaired"), [(2, True), (3, False)]
        )
    assert_rows(store.readings.read().select("line_no"), [(1,), (2,)])
    assert_rows(store.quarantine.read(), [(*lines[2], "malformed")])


def test_as_of_reads_are_consistent_before_during_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    versioned_table = VersionedDailyTable(spark, str(tmp_path))
    cutoff = datetime(2024, 6, 2)
    staged_df = staged(spark, *((i, i, "s1", day(1), None, 0.0) for i in (1, 2, 3)))
    versioned_table.append(staged_df.filter("row_id > 1"))
    with rows_written(tmp_path) as row_counts:
        versioned_table.append(
            staged_df.union(staged(spark, (4, 1, "s1", day(40), None, 0.0)))
        )
    assert sum(row_counts) == 2
    assert_rows(
        versioned_table.as_of(datetime(2024, 6, 1, 23)).select("row_id"), [(1,), (4,)]
    )

    crash_during_swap(monkeypatch, tmp_path)
    with pytest.raises(SimulatedCrash):
        versioned_table.compact(cutoff)
    assert_rows(versioned_table.as_of(cutoff).select("row_id"), [(2,), (4,)])
    versioned_table.compact(cutoff)
    assert_rows(versioned_table.as_of(cutoff).select("row_id"), [(2,), (4,)])
    assert_rows(spark.read.parquet(str(tmp_path)).select("row_id"), [(2,), (3,), (4,)])


def test_jdbc_table_enforces_key_and_length_constraints_and_pushes_down_filters(
    spark, tmp_path
):
    valid_rows = [("s1", day(1), "Plant"), ("", day(1), "y" * 100)]
    df = table(
        spark, [*valid_rows, (None, day(1), None), ("s" * 51, day(1), None)], DAY_SCHEMA
    )
    jdbc_table = make_derby_table("keyed")
    for _ in range(2):
        assert publish_with_constraints(df, jdbc_table, str(tmp_path)) == {
            "missing_sensor_id": 1,
            "sensor_id_too_long": 1,
        }
    for invalid_row in (valid_rows[0], ("s2", day(1), "y" * 101)):
        with pytest.raises(Py4JJavaError, match="duplicate key|truncation"):
            jdbc_table.write(table(spark, [invalid_row], DAY_SCHEMA), "append")
    assert_rows(jdbc_table.read(spark), valid_rows)
    filtered_df = jdbc_table.read(spark).filter("sensor_id = 's1'")
    assert (
        "*EqualTo(sensor_id,s1)" in get_final_plan(filtered_df)
        and filtered_df.count() == 1
    )


def test_upsert_recovers_from_crash_and_ignores_stale_updates(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    deliveries.write_keyed_daily_table(
        daily_wide(clean(spark, [reading(parameter="Current"), reading(on=2)])), path
    )
    newer_df = staged(
        spark, (1, 2, "s1", day(1), None, 20.0), (2, 2, None, day(1), "Yard", 0.0)
    )
    older_df = staged(
        spark, (3, 1, "s1", day(1), "Yard", 10.0), (4, 1, "s2", day(1), "Yard", 30.0)
    )

    crash_during_swap(monkeypatch, tmp_path)
    with pytest.raises(SimulatedCrash):
        deliveries.upsert_deliveries(newer_df, path)
    assert [deliveries.upsert_deliveries(df, path) for df in (newer_df, older_df)] == [
        1,
        0,
    ]
    assert_rows(
        spark.read.parquet(path).select(
            "sensor_id", "ts_date", "location", "current", "temperature", "row_id"
        ),
        [
            ("s1", day(1), None, 1.0, 20.0, 1),
            ("s1", day(2), "Plant", None, None, None),
            ("s2", day(1), "Yard", None, 30.0, 4),
        ],
    )


def test_each_row_is_published_or_quarantined_exactly_once(spark, tmp_path):
    staged_df = staged(
        spark, *((*ids, "s", day(1), "Yard", 1.0) for ids in [(1, 1), (2, 2), (3, 2)])
    )
    for _ in range(2):
        deliveries.publish_valid_deliveries(
            staged_df, CatalogTable("gated"), str(tmp_path)
        )
    assert_rows(spark.table("gated"), staged_df.filter("delivery_id = 1"))
    assert_rows(spark.read.parquet(str(tmp_path)), staged_df.filter("delivery_id = 2"))


def test_rows_violating_table_constraints_are_rejected_with_reason(spark, tmp_path):
    staged_df = staged(
        spark,
        (1, 1, "s", day(1), "y" * 101, 1.0),
        (2, 1, "s", day(1), "😀" * 100, 2.0),
        (3, 1, "s", day(1), None, 3.0),
        (4, 1, "s", None, None, 4.0),
    )
    reason_counts = deliveries.publish_conforming_rows(
        staged_df, CatalogTable("declared"), str(tmp_path)
    )
    rejected = {1: "location_too_long", 3: "duplicate_key", 4: "missing_ts_date"}
    assert reason_counts == dict.fromkeys(rejected.values(), 1)
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("row_id", "reason"), rejected.items()
    )
    assert_rows(spark.table("declared").select("temperature"), [(2.0,)])
