"""Processing job: build and write the feature table from raw CSV files."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import count

from fleetgauge.jobs import discovered
from fleetgauge.operators.cleaning import get_dated_readings
from fleetgauge.operators.features import feature_table
from fleetgauge.operators.ingest import parse_lines
from fleetgauge.operators.skew import estimate_partition_count
from fleetgauge.sources.csv_files import read_line_texts
from fleetgauge.sources.scratch import materialize_with_count, release
from fleetgauge.sources.tables import write_features
from fleetgauge.sources.targets import JdbcTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProcessSummary:
    """Counts of input lines, well-formed rows and rows with a valid date."""

    lines: int
    rows_read: int
    rows_dated: int


def process_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    jdbc_table: JdbcTable | None = None,
    discover: bool = False,
) -> ProcessSummary:
    """Compute features from raw CSV files and overwrite the Parquet output and, if given, the JDBC table.

    With `discover`, columns are derived from the parameters in the data instead of the standard 92. If they
    span multiple column groups, each additional group is written to its own JDBC table, `<name>_<index>`.
    The CSV is parsed once into a columnar scratch table that the aggregations read.
    """
    line_metrics = Observation()
    row_metrics = Observation()
    count_expr = count("*").alias("count")
    raw = parse_lines(
        read_line_texts(spark, input_path).observe(line_metrics, count_expr)
    ).observe(row_metrics, count_expr)
    readings, dated_count = materialize_with_count(
        get_dated_readings(raw).drop("status", "year", "month", "day")
    )
    summary = ProcessSummary(
        line_metrics.get["count"], row_metrics.get["count"], dated_count
    )
    log.info(
        "Read %d rows from %d lines; %d have a usable date",
        summary.rows_read,
        summary.lines,
        dated_count,
    )

    if discover:
        discovered.store_features(readings, output_path)
    else:
        write_features(
            feature_table(readings, tasks=estimate_partition_count(readings)),
            output_path,
        )
    release(readings)
    if jdbc_table is not None:
        for index, group in enumerate(
            discovered.read_parameter_groups(spark, output_path)
        ):
            replace(
                jdbc_table,
                name=f"{jdbc_table.name}_{index}" if index else jdbc_table.name,
            ).write(group)
        log.info("Replaced database table %s", jdbc_table.name)
    return summary
