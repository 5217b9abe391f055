"""Tests for CLI output and exit codes."""

import json

import pytest

from fleetgauge import cli
from fleetgauge.cli import main


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Run the pipeline on synthetic readings, publish the `demo` table and return the run directory."""
    path = str(tmp_path_factory.mktemp("run"))
    assert (
        main(
            [
                "run",
                "--folder",
                path,
                "--synthetic",
                "800",
                "--sensors",
                "3",
                "--table",
                "demo",
            ]
        )
        == 0
    )
    return path


@pytest.fixture
def run(folder, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON output lines."""

    def run_command(line):
        code = main(line.split())
        return code, [
            json.loads(output_line)
            for output_line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_status_reports_completed_run(run, folder):
    _, [steps] = run(f"status --folder {folder}")
    assert [step["status"] for step in steps.values()] == ["completed"] * 3
    assert all(step["started_at"] and step["message"] for step in steps.values())


def test_sensors_summary_history_and_page_are_consistent(run):
    _, sensors = run("sensors --table demo")
    args = f"--table demo --sensor {sensors[0]['sensor_id']}"
    (_, [summary]), (_, history), (_, page) = (
        run(f"{command} {args}") for command in ("summary", "history", "page")
    )
    assert [sensor["list_no"] for sensor in sensors] == [1, 2, 3]
    assert (
        sensors[0]["total_readings"]
        == summary["days_of_data"]
        == len(history)
        == page[0]["total_rows"]
    )
    assert [row["ts_date"] for row in page] == [row["ts_date"] for row in history]


def test_facets_and_view_match_history(run):
    _, [sensor, *_] = run("facets --table demo --column sensor_id")
    args = f"--table demo --sensor {sensor['sensor_id']}"
    (_, history), (_, facets) = run(f"history {args}"), run(f"facets {args}")
    assert [facet["location"] for facet in facets] == sorted(
        {row["location"] for row in history}
    )
    _, view = run(f"view {args} --limit 3 --sort ts_date --descending")
    assert [row["ts_date"] for row in view] == [
        row["ts_date"] for row in history[2::-1]
    ]
    assert view[0]["location_choices"] == sorted(
        {row["location"] for row in history[:3]}
    )
    assert {row["status"] for row in view} <= {"Good", "Bad"}


def test_result_over_print_limit_is_rejected(run, monkeypatch):
    assert len(run("profile --table demo")[1]) == 92
    monkeypatch.setattr(cli, "MAX_PRINTED_ROWS", 2)
    assert run("facets --table demo --column sensor_id") == (1, [])


def test_process_supports_parameter_discovery_and_jdbc_options(run, spark, tmp_path):
    (tmp_path / "in.csv").write_text("s1,2024-01-01,Plant,oil_level,7,Good\r\n")
    jdbc_args = "--jdbc-url jdbc:derby:memory:tests;create=true --jdbc-driver org.apache.derby.jdbc.EmbeddedDriver"
    line = f"process --input {tmp_path}/in.csv --output {tmp_path}/out --discover-parameters --table oiled {jdbc_args}"
    options = [
        "--jdbc-connections",
        "2",
        "--jdbc-truncate",
        "--jdbc-column-types",
        "sensor_id VARCHAR(9)",
    ]
    assert main([*line.split(), *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").first().mo_avg_oil_level == 7
    assert run(f"facets --table oiled {jdbc_args} --sensor s1 --column oil_level") == (
        0,
        [{"oil_level": 7}],
    )


def test_withdraw_removes_upload_by_file_name(spark, tmp_path):
    for sensor, name in {"kept": "a.csv", "withdrawn": "b 1+1%.csv"}.items():
        (tmp_path / name).write_text(f"{sensor},2024-01-01,Plant,Noise,1,Good\n")
    line = f"withdraw --uploads {tmp_path}/*.csv --folder {tmp_path}/store --save {tmp_path}/out"
    assert main([*line.split(), name]) == 0
    assert [
        row.sensor_id for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ] == ["kept"]


def test_check_prints_full_report_and_exits_1_when_rules_fail(run, small_dir):
    code, report = run(f"check --table demo --rules {small_dir}/check_rules.parquet")
    assert (code, len(report)) == (1, 20)
    assert {row["status"] for row in report} == {"PASS", "FAIL", "INFO", "ERROR"}


def test_load_fails_only_when_quality_check_fails(run, folder, small_dir):
    valid_path = f"{folder}/features"
    invalid_path = f"{small_dir}/staged_days.parquet"
    results = [
        run(f"load --table copy --input {path}") for path in (valid_path, invalid_path)
    ]
    assert [(code, len(report)) for code, report in results] == [(0, 12), (1, 12)]


@pytest.mark.parametrize(
    "line",
    [
        "process --input {0}/missing --output {0}/out",
        "load --input {0}/features --table demo --jdbc-url jdbc:none",
        "history --table demo --sensor s --limit 0",
        "view --table demo --sensor s --limit 10001",
        "view --table demo",
        "withdraw --folder {0}/missing some.csv",
        "sensors --table unknown",
        "write-raw --output {0}/out",
    ],
)
def test_invalid_input_exits_1(run, folder, line):
    assert run(line.format(folder)) == (1, [])


@pytest.mark.parametrize(
    "line",
    [
        "backfill --input {data}/reading_feed.parquet --output {out}",
        "backfill --input {data}/readings.parquet --late {data}/reading_feed.parquet --output {out}",
        "upsert --input {data}/staged_days.parquet --output {out}",
        "gate --input {data}/staged_days.parquet --table passing --quarantine {out}",
        "conform --input {data}/staged_days.parquet --table fitting --quarantine {out}",
        "stream daily-wide --input {data}/reading_feed.parquet --output {out}-1 --checkpoint {out}-2 --save {out}",
        "publish --input {data}/staged_days.parquet --table keyed --buckets 2 --quarantine {out}",
        "replay --lines {data}/reading_lines.parquet --folder {out}-1 --save {out}",
        "versions --append {data}/staged_days.parquet --folder {out}-1 --as-of 2024-01-01 --save {out}",
    ],
)
def test_job_writes_non_empty_output(run, spark, small_dir, tmp_path, line):
    code, _ = run(line.format(data=small_dir, out=tmp_path / "out"))
    assert code == 0
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_plan_result_can_be_saved(run, spark, small_dir, tmp_path):
    assert run(f"plan check_completeness --data-dir {small_dir} --save {tmp_path}") == (
        0,
        [],
    )
    assert spark.read.parquet(str(tmp_path)).first().completeness_status == "PASS"
