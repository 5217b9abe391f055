"""Sensor parameters, their valid ranges, and table schemas."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class Limits(NamedTuple):
    """An inclusive range; None means unbounded on that side."""

    low: float | None
    high: float | None


# Parameters that are pivoted into columns.
PARAMETERS = (
    "Current",
    "Humidity",
    "Noise",
    "Offset",
    "Pressure",
    "Temperature",
    "Vibration",
    "Voltage",
)
# Parameters that also get trend columns, in feature table order.
TREND_PARAMETERS = (
    "Noise",
    "Vibration",
    "Humidity",
    "Pressure",
    "Current",
    "Temperature",
    "Offset",
)
# The trend parameters, ordered for the sensor history and the sensor summary respectively.
SERVED_PARAMETERS = tuple(sorted(TREND_PARAMETERS))
SUMMARY_PARAMETERS = (
    "Temperature",
    "Humidity",
    "Pressure",
    "Vibration",
    "Noise",
    "Current",
    "Offset",
)
# Columns holding each parameter's daily maximum.
MEASURES = tuple(parameter.lower() for parameter in PARAMETERS)

# Physically plausible ranges. Parameters not listed here are unbounded.
LIMITS = {
    "Temperature": Limits(-50.0, 150.0),
    "Humidity": Limits(0.0, 100.0),
    "Pressure": Limits(0.0, 2000.0),
    "Vibration": Limits(0.0, None),
}

# Maximum string lengths, in characters, allowed by the declared table.
TEXT_LENGTHS = {"sensor_id": 50, "location": 100}

DAY_KEY = ("sensor_id", "ts_date")
CHANNEL_KEY = ("sensor_id", "parameter")

RAW_HEADER = ("Sensor_ID", "Date", "Location", "Parameter", "Value", "Status")
RAW_COLUMNS = tuple(name.lower() for name in RAW_HEADER)
RAW_SCHEMA = "sensor_id string, date string, location string, parameter string, value double, status string"
CLEAN_SCHEMA = """sensor_id string, location string, parameter string, value double, status string, ts_date date,
    year int, month int, day int, ts_month date, is_bad int"""
FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, measured_at timestamp_ntz, {RAW_SCHEMA}"
# Schemas of the input tables in a data directory.
TABLE_SCHEMAS = {
    "readings": RAW_SCHEMA,
    "reading_lines": "file_name string, line_no bigint, line_text string",
    "reading_feed": FEED_SCHEMA,
    "staged_days": """row_id bigint, delivery_id bigint, delivered_at timestamp_ntz, sensor_id string, ts_date date,
        location string, temperature double, humidity double, pressure double, vibration double, noise double,
        voltage double, any_bad int""",
    "view_requests": """request_id bigint, requested_at timestamp_ntz, sensor_id string, row_limit int,
        location_filter string, status_filter string, search_term string, sort_column string,
        sort_direction string, page_no int""",
    "check_rules": """rule_id bigint, rule_name string, column_name string, rule_kind string, low_bound double,
        high_bound double, asserted boolean""",
}

TREND_KINDS = ("prev", "delta", "mean_7r")
MONTHLY_METRICS = ("avg", "std", "min", "max", "pct_bad", "count")
PROFILE_COLUMNS = (
    "total_readings",
    "total_bad",
    "total_pct_bad",
    "first_seen_date",
    "last_seen_date",
    "distinct_locations",
    "distinct_parameters",
    "days_active",
)

# Columns in the dashboard report and its export.
REPORT_MEASURES = (
    "temperature",
    "delta_temperature",
    "pressure",
    "delta_pressure",
    "humidity",
    "mean_7r_humidity",
    "vibration",
    "mean_7r_vibration",
    "noise",
    "prev_noise",
    "current",
    "mean_7r_current",
)
REPORT_COLUMNS = (
    "ts_date",
    "location",
    "any_bad",
    "good_streak_days",
    *REPORT_MEASURES,
)

_IDENTITY_COLUMNS = ("sensor_id", "ts_date", "ts_month", "location")
_COLUMN_TYPES = {
    **dict.fromkeys(("sensor_id", "location"), StringType()),
    **dict.fromkeys(
        ("ts_date", "ts_month", "first_seen_date", "last_seen_date"), DateType()
    ),
    **dict.fromkeys(("any_bad", "good_streak_days", "days_active"), IntegerType()),
    **dict.fromkeys(("total_readings", "total_bad", "bad_cum"), LongType()),
    **dict.fromkeys(("distinct_locations", "distinct_parameters"), LongType()),
}


def measure_columns(parameters: Sequence[str]) -> list[str]:
    """Return each parameter's column name, raising `ValueError` on duplicate or reserved names."""
    names = [parameter.lower() for parameter in parameters]
    collisions = {
        n
        for n in names
        if names.count(n) > 1 or n in _COLUMN_TYPES or n in PROFILE_COLUMNS
    }
    if collisions:
        raise ValueError(f"Parameters would share a column name: {sorted(collisions)}")
    return names


def trend_columns(parameters: Sequence[str]) -> list[str]:
    return [
        f"{kind}_{measure}"
        for measure in measure_columns(parameters)
        for kind in TREND_KINDS
    ]


def monthly_columns(parameters: Sequence[str]) -> list[str]:
    return [
        f"mo_{metric}_{measure}"
        for measure in measure_columns(parameters)
        for metric in MONTHLY_METRICS
    ]


def feature_columns(
    parameters: Sequence[str] = PARAMETERS,
    trend_parameters: Sequence[str] = TREND_PARAMETERS,
) -> list[str]:
    """Return the feature table's column names in order (92 with the default parameters)."""
    return [
        *_IDENTITY_COLUMNS,
        *measure_columns(trend_parameters),
        "any_bad",
        "good_streak_days",
        *trend_columns(trend_parameters),
        *monthly_columns(parameters),
        *PROFILE_COLUMNS,
        *measure_columns(
            [parameter for parameter in parameters if parameter not in trend_parameters]
        ),
        "bad_cum",
    ]


def build_schema(columns: Sequence[str], **overrides) -> StructType:
    """Build a schema for the given feature table columns, with optional type overrides."""
    column_types = _COLUMN_TYPES | overrides
    return StructType(
        [
            StructField(
                name,
                column_types.get(
                    name, LongType() if name.startswith("mo_count_") else DoubleType()
                ),
            )
            for name in columns
        ]
    )


_SERVED_FEATURES = (
    *_IDENTITY_COLUMNS,
    *measure_columns(SERVED_PARAMETERS),
    "any_bad",
    "good_streak_days",
    *trend_columns(SERVED_PARAMETERS),
    *monthly_columns(SERVED_PARAMETERS),
)
# The 82 columns of a sensor's history.
SERVED_COLUMNS = (
    *_SERVED_FEATURES,
    *(name for name in PROFILE_COLUMNS if not name.startswith("distinct_")),
)

DAILY_SCHEMA = build_schema([*_IDENTITY_COLUMNS, *MEASURES, "any_bad"])
FEATURE_SCHEMA = build_schema(feature_columns())
# The declared table's 85-column schema. External deliveries are conformed to it.
DECLARED_SCHEMA = build_schema(
    [*_SERVED_FEATURES, *PROFILE_COLUMNS, "bad_cum"], good_streak_days=LongType()
)
