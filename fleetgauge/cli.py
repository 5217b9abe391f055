"""Clean sensor readings, build daily features, then publish, check and query them."""

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import backfill, deliveries
from fleetgauge.jobs.end_to_end import (
    STEPS,
    EndToEndRun,
    UnfinishedStepError,
    read_status,
)
from fleetgauge.jobs.extracts import export_report
from fleetgauge.jobs.load import (
    check_and_load,
    load_and_check,
    publish_with_constraints,
)
from fleetgauge.jobs.process import process_csv
from fleetgauge.jobs.refresh import FeatureStore
from fleetgauge.jobs.uploads import IngestionStore, UploadFeatureStore
from fleetgauge.jobs.versions import VersionedDailyTable
from fleetgauge.operators import explore, profiling, requests, serving
from fleetgauge.operators.cleaning import clean_readings, filter_valid_readings
from fleetgauge.operators.quality import (
    QualityError,
    build_quality_report,
    require_passed,
)
from fleetgauge.operators.rules import check_rules
from fleetgauge.plans import get_all_plans
from fleetgauge.schema import REPORT_COLUMNS
from fleetgauge.session import build_session
from fleetgauge.sources.csv_files import read_lines, write_raw_csv
from fleetgauge.sources.synthetic import generate_readings
from fleetgauge.sources.tables import read_parquet
from fleetgauge.sources.targets import (
    WRITE_MODES,
    CatalogTable,
    JdbcTable,
    Target,
    build_jdbc_table,
)
from fleetgauge.streaming import monitoring, tables
from fleetgauge.streaming.runner import read_feed, read_uploads

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "FLEETGAUGE_JDBC_PASSWORD"
MAX_PRINTED_ROWS = 10_000
FEED_JOBS = {
    "clean-feed": tables.clean_feed_job,
    "daily-wide": tables.daily_wide_job,
    "monthly-stats": tables.monthly_stats_job,
    "sensor-health": tables.sensor_health_job,
    "bad-rate": monitoring.bad_rate_job,
    "feed-quality": monitoring.feed_quality_job,
    "alarm-bursts": monitoring.alarm_bursts_job,
    "silent-sensors": monitoring.silent_sensors_job,
    "fault-recovery": monitoring.fault_recovery_job,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if an input is missing or wrong, or if a check does not pass."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    try:
        if (result := options.command(build_session(), options)) is not None:
            _output_result(result, options.save, MAX_PRINTED_ROWS)
    except QualityError as failure:
        _output_result(failure.report, options.save)
        log.error("%s", failure)
        return 1
    except (
        AnalysisException,
        FileNotFoundError,
        UnfinishedStepError,
        ValueError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _write_raw(spark: SparkSession, options: Namespace) -> None:
    """Write stored or synthetic raw readings as CSV files."""
    write_raw_csv(_readings(spark, options), options.output)


def _process(spark: SparkSession, options: Namespace) -> None:
    """Turn raw CSV files into the feature table: in Parquet, and in a database if one is fully given."""
    process_csv(
        spark,
        options.input,
        options.output,
        _resolve_jdbc_table(options),
        options.discover_parameters,
    )


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load Parquet files into the published table, and check it."""
    job = check_and_load if options.check_first else load_and_check
    return job(spark, options.input, _resolve_target(options), options.mode)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a stored feature table under its declared key and text lengths, and hold back what does not fit."""
    publish_with_constraints(
        read_parquet(spark, options.input), _resolve_target(options), options.quarantine
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Export, process, load and check in one folder, going on where an earlier run stopped."""
    flow = EndToEndRun(spark, options.folder, _resolve_target(options))
    steps = {
        None: lambda: flow.run(_readings(spark, options), resume=not options.afresh),
        "export": lambda: flow.export(_readings(spark, options)),
        "process": flow.process,
        "load": flow.load,
    }
    steps[options.step]()


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show how far the run in a folder has come."""
    print(
        json.dumps(
            {
                step: asdict(status)
                for step, status in read_status(spark, options.folder).items()
            }
        )
    )


def _check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check the published table, by a table of rules or else by the standard checks."""
    table = _resolve_target(options).read(spark)
    if options.rules:
        report = check_rules(table, read_parquet(spark, options.rules))
        name_column = "rule_id"
    else:
        report = build_quality_report(table)
        name_column = "check_name"
    require_passed(report, name_column)
    return report


def _profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Describe every column of the published table."""
    return profiling.profile_columns(_resolve_target(options).read(spark)).orderBy(
        "column_name"
    )


def _sensors(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the sensors of the published table."""
    return serving.list_sensors(_resolve_target(options).read(spark)).orderBy("list_no")


def _history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a sensor's earliest days."""
    return serving.get_sensor_history(
        _resolve_target(options).read(spark), options.sensor, options.limit
    )


def _summary(spark: SparkSession, options: Namespace) -> DataFrame:
    """Summarize one sensor, or all."""
    return serving.summarize_sensors(
        _resolve_target(options).read(spark), options.sensor
    )


def _facets(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the choices for a filter: the different values of a column, for one sensor or for all."""
    days = explore.filter_equal(
        _resolve_target(options).read(spark), {"sensor_id": options.sensor}
    )
    return explore.get_facet_values(days, options.column)


def _view(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a sensor as the dashboard does: the filter choices and a labelled, rounded page of its earliest days."""
    if not options.sensor:
        raise ValueError("A view needs --sensor")
    settings = (
        options.location,
        options.any_bad,
        options.search,
        options.sort,
        options.descending,
        options.page,
    )
    return requests.dashboard_view(
        _resolve_target(options).read(spark), options.sensor, options.limit, *settings
    )


def _page(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show one page of the filtered, searched and sorted report."""
    days = explore.search(
        explore.filter_equal(
            _resolve_target(options).read(spark), _build_filters(options)
        ),
        options.search,
    )
    rows = days.select("sensor_id", *REPORT_COLUMNS)
    return explore.get_sorted_page(
        rows, options.sort or "ts_date", options.descending, options.page
    ).orderBy("row_no")


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the whole filtered and searched report as CSV files."""
    features = _resolve_target(options).read(spark)
    export_report(
        features,
        options.output,
        _build_filters(options),
        options.search,
        options.sort,
        options.descending,
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Merge a batch of feed messages into a feature store, first building it anew if readings are given."""
    store = FeatureStore(spark, options.folder)
    if options.readings:
        store.build(read_parquet(spark, options.readings))
    if options.batch:
        store.apply(read_parquet(spark, options.batch))
    return store.features.read() if options.save else None


def _withdraw(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Take faulty files out of the feature table of some uploads, first building it anew if uploads are given."""
    uploads = UploadFeatureStore(spark, options.folder)
    if options.uploads:
        uploads.build(read_lines(spark, options.uploads))
    if options.files:
        uploads.withdraw(spark.createDataFrame(zip(options.files), "file_name string"))
    return uploads.features.read() if options.save else None


def _replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repair quarantined lines and add them to the clean readings, first ingesting anew if lines are given."""
    ingested = IngestionStore(spark, options.folder)
    if options.lines:
        ingested.build(read_parquet(spark, options.lines))
    outcomes = ingested.replay()
    return outcomes if options.save else outcomes.groupBy("repaired").count()


def _versions(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Append delivered days as versions, compact old versions away, or read the table as it once stood."""
    versions = VersionedDailyTable(spark, options.folder)
    if options.append:
        versions.append(read_parquet(spark, options.append))
    if options.compact:
        versions.compact(options.compact)
    return versions.as_of(options.as_of) if options.as_of else None


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Store the daily table by month, or rebuild only the months that late readings fall in."""
    readings = read_parquet(spark, options.input)
    if options.late:
        backfill.backfill_months(
            readings, read_parquet(spark, options.late), options.output
        )
    else:
        backfill.write_monthly_partitions(readings, options.output)


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Merge delivered days into a stored daily table that is unique by sensor and day."""
    deliveries.upsert_deliveries(read_parquet(spark, options.input), options.output)


def _gate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the deliveries that pass all checks, and hold back the others."""
    staged = read_parquet(spark, options.input)
    return deliveries.publish_valid_deliveries(
        staged, _resolve_target(options), options.quarantine
    )


def _conform(spark: SparkSession, options: Namespace) -> None:
    """Publish the delivered days that fit the declared table, and hold back the others."""
    deliveries.publish_conforming_rows(
        read_parquet(spark, options.input), _resolve_target(options), options.quarantine
    )


def _stream(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Keep a stored table current from a folder of feed messages or of CSV uploads."""
    if options.job == "csv-ingest":
        job = tables.csv_ingest_job(read_uploads(spark, options.input), options.output)
    elif options.job != "alerts":
        job = FEED_JOBS[options.job](read_feed(spark, options.input), options.output)
    elif options.readings:
        history = filter_valid_readings(
            clean_readings(read_parquet(spark, options.readings))
        )
        job = monitoring.alerts_job(
            read_feed(spark, options.input), history, options.output
        )
    else:
        raise ValueError("Alerts need --readings to compare messages with")
    job.start(options.checkpoint, options.every).awaitTermination()
    return job.read() if options.save else None


def _plan(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query over a data folder."""
    return get_all_plans()[options.name](spark, options.data_dir)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetgauge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *required: str, extras: Sequence[Callable] = ()
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(command=run, save=None, table_path=None)
        for option in required:
            added.add_argument(option, required=True)
        for add_options in extras:
            add_options(added)
        return added

    query = (_table_options, _save_option)
    command(_write_raw, "--output", extras=[_readings_options])
    process = command(_process, "--input", "--output", extras=[_database_options])
    process.add_argument("--table")
    process.add_argument(
        "--discover-parameters",
        action="store_true",
        help="let the columns follow the data",
    )
    command(_publish, "--input", "--quarantine", extras=[_table_options])
    load = command(_load, "--input", extras=query)
    load.add_argument("--mode", choices=WRITE_MODES, default="overwrite")
    load.add_argument(
        "--check-first",
        action="store_true",
        help="publish nothing unless the files pass",
    )
    flow = command(_run, "--folder", extras=[_readings_options, _table_options])
    flow.add_argument("--step", choices=STEPS, help="run only this step")
    flow.add_argument(
        "--afresh",
        action="store_true",
        help="redo the steps that an earlier run finished",
    )
    command(_status, "--folder")
    command(_check, extras=query).add_argument(
        "--rules", help="a Parquet table of rules"
    )
    command(_profile, extras=query)
    command(_sensors, extras=query)
    command(_history, "--sensor", extras=query).add_argument(
        "--limit", type=int, default=serving.DEFAULT_ROW_LIMIT
    )
    command(_summary, extras=query).add_argument("--sensor")
    facets = command(_facets, extras=query)
    facets.add_argument("--sensor")
    facets.add_argument("--column", default="location")
    view = command(_view, extras=[*query, _view_options])
    view.add_argument("--limit", type=int, default=serving.DEFAULT_ROW_LIMIT)
    view.add_argument("--page", type=int, default=1)
    command(_page, extras=[*query, _view_options]).add_argument(
        "--page", type=int, default=1
    )
    command(_export, "--output", extras=[_table_options, _view_options])
    refresh = command(_refresh, "--folder", extras=[_save_option])
    refresh.add_argument("--readings", help="raw readings in Parquet")
    refresh.add_argument("--batch", help="feed messages in Parquet")
    withdraw = command(_withdraw, "--folder", extras=[_save_option])
    withdraw.add_argument("--uploads", help="a folder of raw CSV files")
    withdraw.add_argument("files", nargs="*", help="the names of the files to withdraw")
    command(_replay, "--folder", extras=[_save_option]).add_argument(
        "--lines", help="uploaded lines in Parquet"
    )
    versions = command(_versions, "--folder", extras=[_save_option])
    versions.add_argument("--append", help="staged days in Parquet")
    versions.add_argument("--compact", type=datetime.fromisoformat, metavar="CUTOFF")
    versions.add_argument("--as-of", type=datetime.fromisoformat, metavar="TIME")
    command(_backfill, "--input", "--output").add_argument(
        "--late", help="late raw readings in Parquet"
    )
    command(_upsert, "--input", "--output")
    command(_gate, "--input", "--quarantine", extras=query)
    command(_conform, "--input", "--quarantine", extras=[_table_options])
    stream = command(
        _stream, "--input", "--output", "--checkpoint", extras=[_save_option]
    )
    stream.add_argument("job", choices=["csv-ingest", "alerts", *FEED_JOBS])
    stream.add_argument(
        "--every",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    stream.add_argument(
        "--readings", help="the history for alerts: raw readings in Parquet"
    )
    command(_plan, "--data-dir", extras=[_save_option]).add_argument(
        "name", choices=get_all_plans(), metavar="name"
    )
    return parser


def _readings_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--readings", help="raw readings in Parquet")
    source.add_argument(
        "--synthetic",
        type=int,
        metavar="ROWS",
        help="make up this many readings instead",
    )
    parser.add_argument(
        "--sensors", type=int, default=100, help="the number of synthetic sensors"
    )


def _database_options(parser: ArgumentParser) -> None:
    parser.add_argument("--jdbc-url")
    parser.add_argument(
        "--jdbc-driver", help="its class name, such as org.postgresql.Driver"
    )
    parser.add_argument(
        "--jdbc-user", help=f"the password is read from {PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--jdbc-connections",
        type=int,
        default=JdbcTable.connections,
        help="how many to use at once",
    )
    parser.add_argument(
        "--jdbc-truncate",
        action="store_const",
        const="true",
        help="keep the table's definition",
    )
    parser.add_argument(
        "--jdbc-column-types", help="for a new table, such as 'location VARCHAR(200)'"
    )
    parser.add_argument(
        "--jdbc-keyed", action="store_true", help="declare the key and the text lengths"
    )


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table",
        required=True,
        help="in the database if one is given, else in the catalog",
    )
    parser.add_argument("--table-path", help="where a catalog table keeps its files")
    parser.add_argument(
        "--buckets",
        type=int,
        help="of a new catalog table; by default they follow its size",
    )
    _database_options(parser)


def _view_options(parser: ArgumentParser) -> None:
    parser.add_argument("--sensor")
    parser.add_argument("--location")
    parser.add_argument("--any-bad", type=int, choices=(0, 1))
    parser.add_argument("--search")
    parser.add_argument(
        "--sort", choices=("sensor_id", *REPORT_COLUMNS), metavar="COLUMN"
    )
    parser.add_argument("--descending", action="store_true")


def _save_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of printing it",
    )


def _readings(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.readings:
        return read_parquet(spark, options.readings)
    if options.synthetic is None:
        raise ValueError("Give either --readings or --synthetic")
    return generate_readings(spark, options.synthetic, options.sensors)


def _resolve_jdbc_table(options: Namespace) -> JdbcTable | None:
    jdbc_options = {
        "user": options.jdbc_user,
        "password": os.environ.get(PASSWORD_ENV_VAR),
        "truncate": options.jdbc_truncate,
        "createTableColumnTypes": options.jdbc_column_types,
    }
    given = {name: value for name, value in jdbc_options.items() if value}
    settings = {"connections": options.jdbc_connections, "keyed": options.jdbc_keyed}
    return build_jdbc_table(
        options.jdbc_url, options.table, options.jdbc_driver, given, **settings
    )


def _resolve_target(options: Namespace) -> Target:
    if bool(options.jdbc_url) != bool(options.jdbc_driver):
        raise ValueError("A database needs both --jdbc-url and --jdbc-driver")
    return _resolve_jdbc_table(options) or CatalogTable(
        options.table, options.table_path, options.buckets
    )


def _build_filters(options: Namespace) -> dict[str, object]:
    return {
        "sensor_id": options.sensor,
        "location": options.location,
        "any_bad": options.any_bad,
    }


def _output_result(
    result: DataFrame, path: str | None, max_printed: int | None = None
) -> None:
    """Write the rows in parallel, or print them as JSON lines. Too long a result is refused, not cut short."""
    if path:
        result.write.parquet(path, mode="overwrite")
        return
    rows = serving.as_json(
        result if max_printed is None else result.limit(max_printed + 1)
    ).collect()
    if max_printed is not None and len(rows) > max_printed:
        raise ValueError(
            f"The result has more than {max_printed} rows; write it with --save"
        )
    for row in rows:
        print(row.json)
