"""Corrections to uploaded data: withdraw faulty files and repair quarantined lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetgauge.operators.cleaning import clean_readings
from fleetgauge.operators.features import feature_table
from fleetgauge.operators.ingest import classify_lines, repair_lines
from fleetgauge.operators.skew import join_lookup
from fleetgauge.schema import CLEAN_SCHEMA, FEATURE_SCHEMA, TABLE_SCHEMAS
from fleetgauge.sources.filesystem import require_path
from fleetgauge.sources.keyed import KeyedTable
from fleetgauge.sources.partitioned import PartitionedTable, by_date
from fleetgauge.sources.scratch import materialize, release

_LINE_KEY = ["file_name", "line_no"]


class UploadFeatureStore:
    """Stores the feature table built from uploads in `features`, along with each reading and its source file."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_sensor_table(name: str, schema) -> KeyedTable:
            return KeyedTable(
                spark, f"{folder}/{name}", schema, ["sensor_id"], "sensor_id"
            )

        self.features = make_sensor_table("features", FEATURE_SCHEMA)
        self._readings = make_sensor_table(
            "readings", f"file_name string, {CLEAN_SCHEMA}"
        )
        withdrawn_schema = "file_name string, done boolean"
        self._withdrawn = KeyedTable(
            spark, f"{folder}/withdrawn", withdrawn_schema, ["file_name"], "file_name"
        )

    def build(self, lines: DataFrame) -> None:
        """Rebuild the store from uploaded lines `(file_name, line_text)` and clear previous withdrawals."""
        self._readings.replace(clean_readings(classify_lines(lines)))
        self._withdrawn.clear()
        self.features.replace(feature_table(self._readings.read()))

    def withdraw(self, files: DataFrame) -> None:
        """Permanently exclude readings from the given files `(file_name)`, recomputing only the affected sensors.

        Files are recorded as pending first and marked done last, so the next call completes an interrupted withdrawal.
        """
        require_path(files.sparkSession, self.features.path, "Feature table")
        file_names = files.select("file_name").distinct()
        self._withdrawn.put(
            file_names.subtract(self._withdrawn.read().drop("done")).withColumn(
                "done", lit(False)
            )
        )
        withdrawn_files = self._withdrawn.read()
        pending_files = withdrawn_files.filter("NOT done")
        affected_readings = join_lookup(
            self._readings.read(), pending_files, ["file_name"], "semi"
        )
        affected_sensors = materialize(affected_readings.select("sensor_id").distinct())
        remaining_readings = join_lookup(
            self._readings.rows_of(affected_sensors),
            withdrawn_files,
            ["file_name"],
            "anti",
        )
        self.features.put(feature_table(remaining_readings), cleared=affected_sensors)
        self._withdrawn.put(pending_files.withColumn("done", lit(True)))
        release(affected_sensors)


class IngestionStore:
    """Stores cleaned `readings` from uploaded lines, and a `quarantine` of malformed and undated lines."""

    def __init__(self, spark: SparkSession, folder: str):
        readings_schema = (
            f"file_name string, line_no bigint, repaired boolean, {CLEAN_SCHEMA}"
        )
        quarantine_schema = f"{TABLE_SCHEMAS['reading_lines']}, outcome string"
        self.readings = PartitionedTable(
            spark, f"{folder}/readings", readings_schema, by_date("ts_month")
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", quarantine_schema, _LINE_KEY, "file_name"
        )

    def build(self, lines: DataFrame) -> None:
        """Rebuild the store from uploaded lines `(file_name, line_no, line_text)`."""
        classified = materialize(classify_lines(lines))
        self.readings.replace(
            clean_readings(classified).withColumn("repaired", lit(False))
        )
        self.quarantine.replace(
            classified.filter("outcome IN ('malformed', 'undated')")
        )
        release(classified)

    def replay(self) -> DataFrame:
        """Move repairable lines from the quarantine to the readings table. Idempotent.

        Returns every line ever rejected, with a `repaired` flag and, if repaired, its cleaned reading.
        """
        require_path(self.quarantine.spark, self.quarantine.path, "Quarantine")
        repaired = clean_readings(repair_lines(self.quarantine.read())).withColumn(
            "repaired", lit(True)
        )
        repaired = materialize(repaired)
        self.readings.append_new(repaired, _LINE_KEY)
        self.quarantine.put(
            self.quarantine.read().limit(0), cleared=repaired.select(_LINE_KEY)
        )
        release(repaired)
        unrepaired = self.quarantine.read().select(
            *_LINE_KEY, lit(False).alias("repaired")
        )
        return (
            self.readings.read()
            .filter("repaired")
            .unionByName(unrepaired, allowMissingColumns=True)
        )
