"""Seeded synthetic readings for demos and load tests, generated in parallel at any scale."""

from datetime import date
from string import ascii_letters

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    floor,
    inline,
    lit,
    lpad,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
)

# Locations, per-parameter value ranges, and the percentage of readings marked bad.
LOCATIONS = (
    "Hungary",
    "Germany",
    "France",
    "Italy",
    "Spain",
    "Poland",
    "Netherlands",
    "Belgium",
    "Austria",
    "Czech Republic",
)
VALUE_RANGES = {
    "Offset": (0, 100),
    "Noise": (0, 50),
    "Temperature": (-20, 80),
    "Pressure": (900, 1100),
    "Humidity": (0, 100),
    "Vibration": (0, 10),
    "Voltage": (0, 240),
    "Current": (0, 20),
}
BAD_PERCENT = 3

_ID_DIGITS = 10_000
_ID_COUNT = len(ascii_letters) ** 3 * _ID_DIGITS
# Coprime with _ID_COUNT, so generated sensor IDs never collide.
_ID_STRIDE = 982_451_653
_REPORTS_PER_TASK = 250_000


def generate_readings(
    spark: SparkSession,
    rows: int = 100_000,
    sensors: int = 100,
    start: date = date(2024, 1, 1),
    end: date = date(2025, 11, 14),
    seed: int = 42,
) -> DataFrame:
    """Generate raw readings in reports of all eight parameters, rounding `rows` down to a multiple of eight.

    Each report has a random sensor, date and location. Random values are derived by hashing the seed and the
    report ID, so the output is deterministic regardless of partitioning or task retries.
    """
    if rows < 0 or not 1 <= sensors <= _ID_COUNT or end < start:
        raise ValueError(
            "Need rows >= 0, at least one sensor, and an end that is not before the start"
        )

    def random_int(salt: Column, upper_bound: Column | int) -> Column:
        return pmod(xxhash64(lit(seed), "id", salt), lit(upper_bound))

    num_reports = rows // len(VALUE_RANGES)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_reports // _REPORTS_PER_TASK
    )
    report_date = date_add(
        lit(start), random_int(lit("day"), (end - start).days + 1).cast("int")
    )
    range_structs = [
        struct(
            lit(name).alias("parameter"), lit(low).alias("low"), lit(high).alias("high")
        )
        for name, (low, high) in VALUE_RANGES.items()
    ]
    scaled_value = col("low") * 100 + random_int(
        col("parameter"), (col("high") - col("low")) * 100 + 1
    )
    is_bad = random_int(concat(lit("status of "), "parameter"), 100) < BAD_PERCENT
    return (
        spark.range(num_reports, numPartitions=num_partitions)
        .select(
            "id",
            _generate_sensor_id(random_int(lit("sensor"), sensors), seed).alias(
                "sensor_id"
            ),
            report_date.cast("string").alias("date"),
            lit(list(LOCATIONS))[random_int(lit("site"), len(LOCATIONS))].alias(
                "location"
            ),
            inline(array(*range_structs)),
        )
        .withColumns(
            {
                "value": scaled_value / 100,
                "status": when(is_bad, "Bad").otherwise("Good"),
            }
        )
        .drop("id", "low", "high")
    )


def _generate_sensor_id(sensor_index: Column, seed: int) -> Column:
    """Build a sensor ID: 'sensor_' followed by three letters and four digits."""
    numeric_id = pmod(sensor_index * _ID_STRIDE + seed % _ID_COUNT, lit(_ID_COUNT))
    base = len(ascii_letters)
    letters = [
        substr(
            lit(ascii_letters),
            floor(numeric_id / (_ID_DIGITS * base**position)) % base + 1,
            lit(1),
        )
        for position in range(3)
    ]
    return concat(
        lit("sensor_"), *letters, lpad((numeric_id % _ID_DIGITS).cast("string"), 4, "0")
    )
