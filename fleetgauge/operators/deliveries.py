"""Conform the daily rows delivered by site loggers to a schema and upsert them by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, struct
from pyspark.sql.types import StructType

from fleetgauge.functions.columns import named, quoted
from fleetgauge.operators.skew import join_lookup
from fleetgauge.schema import DAY_KEY, MEASURES, TEXT_LENGTHS

# Columns updated by a delivery. The loggers measure neither current nor offset.
DELIVERED_COLUMNS = (
    "location",
    "temperature",
    "humidity",
    "pressure",
    "vibration",
    "noise",
    "voltage",
    "any_bad",
)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to `schema`: cast its columns, fill missing ones with null and drop extra ones."""
    existing_columns = {name.lower() for name in df.columns}
    source_exprs = {
        f.name: quoted(f.name) if f.name.lower() in existing_columns else "NULL"
        for f in schema
    }
    return df.select(
        *named(
            **{
                f.name: f"CAST({source_exprs[f.name]} AS {f.dataType.simpleString()})"
                for f in schema
            }
        )
    )


def with_constraint_violation_reason(daily_df: DataFrame) -> DataFrame:
    """Add a `reason` for rows with a null key column or a string over its length limit; null otherwise."""
    null_checks = [f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in DAY_KEY]
    length_checks = [
        f"WHEN length({name}) > {limit} THEN '{name}_too_long'"
        for name, limit in TEXT_LENGTHS.items()
    ]
    return daily_df.withColumn(
        "reason", expr(f"CASE {' '.join(null_checks + length_checks)} END")
    )


def with_rejection_reason(staged_df: DataFrame) -> DataFrame:
    """Add a rejection `reason` for constraint violations and duplicate keys; null for accepted rows.

    For each key, the valid row with the lowest `row_id` is accepted.
    """
    validated_df = with_constraint_violation_reason(staged_df)
    first_ids_df = (
        validated_df.filter("reason IS NULL")
        .groupBy(*DAY_KEY)
        .agg(F.min("row_id").alias("first_row_id"))
    )
    reason = expr("coalesce(reason, IF(row_id > first_row_id, 'duplicate_key', NULL))")
    return (
        join_lookup(validated_df, first_ids_df, DAY_KEY)
        .withColumn("reason", reason)
        .drop("first_row_id")
    )


def get_latest_deliveries(staged_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each sensor and day, breaking ties by the highest `row_id`."""
    latest_df = staged_df.groupBy(*DAY_KEY).agg(
        F.max(_version_struct()).alias("latest")
    )
    return latest_df.selectExpr(
        *DAY_KEY, "trunc(ts_date, 'month') AS ts_month", "latest.*"
    )


def apply_deliveries(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert `get_latest_deliveries` output into stored daily rows, which track the delivery that last updated them.

    An older delivery never overwrites a newer one, so merges are idempotent and order-independent.
    """
    join_key = [*DAY_KEY, "ts_month"]
    preserved_columns = [name for name in MEASURES if name not in DELIVERED_COLUMNS]
    return (
        stored.select(*join_key, *preserved_columns, _version_struct().alias("old"))
        .join(
            latest.select(*join_key, _version_struct().alias("new")), join_key, "full"
        )
        .withColumn("winner", greatest("old", "new"))
        .select(*join_key, *preserved_columns, "winner.*")
    )


def _version_struct() -> Column:
    return struct("delivered_at", "row_id", *DELIVERED_COLUMNS)
