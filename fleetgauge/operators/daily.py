"""Aggregate clean readings to one row per sensor and day.

These aggregates mitigate skew from high-volume sensors. Partial aggregation reduces the readings before any
shuffle, and each sensor ends up with at most one row per calendar day, so its window partition stays small.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fleetgauge.functions.columns import literal, named, quoted
from fleetgauge.operators.cleaning import with_normalized_location
from fleetgauge.schema import DAY_KEY, MEASURES, PARAMETERS, measure_columns

DAILY_PARTIAL_AGG_KEY = (*DAY_KEY, "location", "unusual_parameter")
DAILY_PARTIAL_AGG_SCHEMA = f"""sensor_id string, ts_date date, location string, unusual_parameter string,
    {", ".join(f"{measure} double" for measure in MEASURES)},
    any_bad int, readings bigint, bad_readings bigint, parameter_bits int"""


def peak_of(parameter: str) -> str:
    """Return the SQL aggregate expression for a parameter's maximum value."""
    return f"max(value) FILTER (WHERE parameter = {literal(parameter)})"


def peak_columns(parameters: Sequence[str] = PARAMETERS) -> list[Column]:
    """Return a max aggregate for each parameter, aliased to its measure column name."""
    return named(
        **dict(zip(measure_columns(parameters), map(peak_of, parameters), strict=True))
    )


def parameter_bit() -> str:
    """Return a SQL expression that maps each known parameter to its bit flag, and any other to 0."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {1 << bit_index}"
        for bit_index, name in enumerate(PARAMETERS)
    )
    return f"CASE parameter {when_clauses} ELSE 0 END"


def compute_daily_peaks(
    readings_df: DataFrame, parameters: Sequence[str] = PARAMETERS
) -> DataFrame:
    """Compute peaks and `any_bad` per sensor and day. Cheaper than `daily_wide` because it omits location."""
    return readings_df.groupBy(*DAY_KEY).agg(
        *peak_columns(parameters), *named(any_bad="max(is_bad)")
    )


def day_tallies(clean: DataFrame, parameters: Sequence[str] = PARAMETERS) -> DataFrame:
    """Compute the partial aggregates for daily rows and sensor profiles, about one row per sensor and day.

    Each additional location or unknown parameter adds a row. `parameter_bits` is a bitmask of the known
    parameters present. Keeping all string columns in the grouping key lets Spark use hash aggregation
    instead of sorting the readings.
    """
    return (
        clean.withColumn("parameter_bit", expr(parameter_bit()))
        .groupBy(
            *DAY_KEY,
            "location",
            *named(unusual_parameter="IF(parameter_bit = 0, parameter, NULL)"),
        )
        .agg(
            *peak_columns(parameters),
            *named(
                any_bad="max(is_bad)",
                readings="count(*)",
                bad_readings="sum(is_bad)",
                parameter_bits="bit_or(parameter_bit)",
            ),
        )
    )


def pool_day_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates by key. Equivalent to running `day_tallies` on all the underlying readings."""
    max_exprs = {name: f"max({quoted(name)})" for name in (*MEASURES, "any_bad")}
    sum_exprs = {name: f"sum({name})" for name in ("readings", "bad_readings")}
    return tallies.groupBy(*DAILY_PARTIAL_AGG_KEY).agg(
        *named(**max_exprs, **sum_exprs, parameter_bits="bit_or(parameter_bits)")
    )


def merge_daily_aggregates(
    partial_aggs_df: DataFrame, parameters: Sequence[str] = PARAMETERS
) -> DataFrame:
    """Merge partial aggregates per sensor and day, taking the maximum peaks and flag and the minimum location."""
    measures = [*measure_columns(parameters), "any_bad"]
    return (
        partial_aggs_df.groupBy(*DAY_KEY)
        .agg(
            *named(
                location="min(location)",
                **{name: f"max({quoted(name)})" for name in measures},
            )
        )
        .selectExpr(
            *DAY_KEY,
            "trunc(ts_date, 'month') AS ts_month",
            "location",
            *map(quoted, measures),
        )
    )


def daily_wide(
    readings_df: DataFrame, parameters: Sequence[str] = PARAMETERS
) -> DataFrame:
    """Pivot clean readings or `get_dated_readings` output to peaks, location and `any_bad` per sensor and day.

    If a day has several locations, the minimum is used so that the result does not depend on row order.
    """
    by_location_df = readings_df.groupBy(*DAY_KEY, "location").agg(
        *peak_columns(parameters), *named(any_bad="max(is_bad)")
    )
    return merge_daily_aggregates(with_normalized_location(by_location_df), parameters)


def iter_parameter_groups(clean: DataFrame, group_size: int) -> Iterator[list[str]]:
    """Yield the distinct non-empty parameter names, sorted, in groups of at most `group_size`.

    Always yields at least one group, which may be empty.
    """
    names_df = (
        clean.select("parameter")
        .filter("parameter != ''")
        .distinct()
        .orderBy("parameter")
    )
    groups = map(
        list, batched((row.parameter for row in names_df.toLocalIterator()), group_size)
    )
    yield next(groups, [])
    yield from groups


def discover_parameters(clean: DataFrame) -> list[str]:
    """Collect all names from `iter_parameter_groups` into one list. Intended for data with few distinct parameters."""
    return list(chain.from_iterable(iter_parameter_groups(clean, 1000)))
