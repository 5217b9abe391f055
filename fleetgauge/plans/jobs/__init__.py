"""Plans that run each batch job end to end in scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetgauge.functions.columns import named
from fleetgauge.jobs import backfill, deliveries, discovered
from fleetgauge.jobs.end_to_end import EndToEndRun
from fleetgauge.jobs.load import load_and_check, load_parquet
from fleetgauge.jobs.process import process_csv
from fleetgauge.jobs.refresh import FeatureStore
from fleetgauge.jobs.uploads import IngestionStore, UploadFeatureStore
from fleetgauge.jobs.versions import VersionedDailyTable
from fleetgauge.operators.features import pack_monthly
from fleetgauge.operators.ingest import audit_files
from fleetgauge.operators.quality import QualityError
from fleetgauge.operators.skew import join_lookup
from fleetgauge.plans import inputs
from fleetgauge.schema import DAY_KEY, RAW_SCHEMA
from fleetgauge.sources.csv_files import read_csv, write_raw_csv
from fleetgauge.sources.scratch import create_scratch_dir
from fleetgauge.sources.tables import read_parquet, read_table, write_features


def raw_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to CSV losslessly and read them back."""
    path = f"{create_scratch_dir(spark, 'raw')}/csv"
    write_raw_csv(read_table(spark, data_dir, "readings"), path)
    return read_csv(spark, path, RAW_SCHEMA)


def process_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature table from the uploaded CSV files, and return it with monthly columns packed."""
    path = f"{create_scratch_dir(spark, 'process')}/features"
    process_csv(spark, inputs.write_upload_files(spark, data_dir), path)
    return pack_monthly(read_parquet(spark, path))


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored feature table and return its data quality report, even if checks fail."""
    path = f"{create_scratch_dir(spark, 'load')}/features"
    write_features(inputs.features(spark, data_dir), path)
    try:
        with inputs.scratch_table(spark, "load") as table:
            return load_and_check(spark, path, table)
    except QualityError as exc:
        return exc.report


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, process, load and validate the readings, then summarize the published table by sensor."""
    with inputs.scratch_table(spark, "end_to_end") as table:
        try:
            EndToEndRun(spark, create_scratch_dir(spark, "run"), table).run(
                read_table(spark, data_dir, "readings")
            )
            checks_passed = True
        except QualityError:
            checks_passed = False
        published_df = table.read(spark)
    summary_aggs = named(
        location="min(location)",
        days_of_data="count(*)",
        bad_days="sum(any_bad)",
        total_readings="max(total_readings)",
    )
    return (
        published_df.groupBy("sensor_id")
        .agg(*summary_aggs)
        .withColumn("checks_passed", lit(checks_passed))
    )


def append_load(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Load the daily rows delivered before the cutoff in overwrite mode, append the rest, and return the table."""
    staged_df = read_table(spark, data_dir, "staged_days")
    scratch_dir = create_scratch_dir(spark, "loads")
    before_cutoff = col("delivered_at") < lit(cutoff).cast("timestamp_ntz")
    with inputs.scratch_table(spark, "append") as table:
        for mode, batch_df in (
            ("overwrite", staged_df.filter(before_cutoff)),
            ("append", staged_df.filter(~before_cutoff)),
        ):
            batch_df.write.parquet(f"{scratch_dir}/{mode}")
            load_parquet(spark, f"{scratch_dir}/{mode}", table, mode)
        return table.read(spark)


def incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Build the feature table, merge the feed in two batches split at the cutoff, and pack the monthly columns."""
    store = FeatureStore(spark, create_scratch_dir(spark, "refresh"))
    store.build(read_table(spark, data_dir, "readings"))
    feed_df = read_table(spark, data_dir, "reading_feed")
    before_cutoff = col("received_at") < lit(cutoff).cast("timestamp_ntz")
    store.apply(feed_df.filter(before_cutoff))
    store.apply(feed_df.filter(~before_cutoff))
    return pack_monthly(store.features.read())


def month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily table partitioned by month, backfill the partitions affected by the feed, and return it."""
    readings_df = read_table(spark, data_dir, "readings")
    path = f"{create_scratch_dir(spark, 'backfill')}/days"
    backfill.write_monthly_partitions(readings_df, path)
    backfill.backfill_months(
        readings_df, read_table(spark, data_dir, "reading_feed"), path
    )
    return backfill.get_partitioned_daily_table(spark, path).read()


def upsert_staged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily table, upsert the staged rows by sensor and day, and return the result."""
    path = f"{create_scratch_dir(spark, 'upsert')}/days"
    deliveries.write_keyed_daily_table(inputs.days(spark, data_dir), path)
    deliveries.upsert_deliveries(read_table(spark, data_dir, "staged_days"), path)
    return deliveries.get_keyed_daily_table(spark, path).read().drop("delivered_at")


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged deliveries that pass all checks, quarantine the rest, and report each outcome."""
    staged_df = read_table(spark, data_dir, "staged_days")
    quarantine_path = f"{create_scratch_dir(spark, 'gate')}/held_back"
    with inputs.scratch_table(spark, "gated") as table:
        return deliveries.publish_valid_deliveries(staged_df, table, quarantine_path)


def conform_staged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged rows that conform to the target schema and return the table with monthly columns packed."""
    staged_df = read_table(spark, data_dir, "staged_days")
    rejected_path = f"{create_scratch_dir(spark, 'conform')}/rejected"
    with inputs.scratch_table(spark, "declared") as table:
        deliveries.publish_conforming_rows(staged_df, table, rejected_path)
        return pack_monthly(table.read(spark))


def process_new_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the uploads with columns discovered from the data and return the table unpivoted by parameter."""
    path = f"{create_scratch_dir(spark, 'process')}/features"
    process_csv(spark, inputs.write_upload_files(spark, data_dir), path, discover=True)
    unpivoted_df = discovered.read_by_parameter(
        spark, path, list(discovered.FEATURE_COLUMN_PREFIXES)
    )
    daily_df = read_parquet(spark, path).select(
        *DAY_KEY, "location", "any_bad", "good_streak_days", "total_readings"
    )
    return join_lookup(
        unpivoted_df.filter("max_value IS NOT NULL OR mo_count IS NOT NULL"),
        daily_df,
        DAY_KEY,
    )


def withdraw_uploads(
    spark: SparkSession, data_dir: str, max_malformed_percent: int = 2
) -> DataFrame:
    """Build the feature table, retract uploads with too many malformed lines, and pack the monthly columns."""
    lines_df = read_table(spark, data_dir, "reading_lines")
    store = UploadFeatureStore(spark, create_scratch_dir(spark, "uploads"))
    store.build(lines_df)
    store.withdraw(
        audit_files(lines_df).filter(
            f"100 * malformed_lines > {max_malformed_percent} * total_lines"
        )
    )
    return pack_monthly(store.features.read())


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads, repair quarantined lines where possible, and return the outcome for each rejected line."""
    store = IngestionStore(spark, create_scratch_dir(spark, "ingested"))
    store.build(read_table(spark, data_dir, "reading_lines"))
    return store.replay()


def versioned_days(
    spark: SparkSession,
    data_dir: str,
    second_load: str = "2024-07-01",
    keep_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Append the staged rows as versions in two loads, compact old versions, and return the retained history."""
    staged_df = read_table(spark, data_dir, "staged_days")
    table = VersionedDailyTable(spark, create_scratch_dir(spark, "days"))
    in_first_load = col("delivered_at") < lit(second_load).cast("timestamp_ntz")
    table.append(staged_df.filter(in_first_load))
    table.append(staged_df.filter(~in_first_load))
    table.compact(keep_from)
    return table.history()
