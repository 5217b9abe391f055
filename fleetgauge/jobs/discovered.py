"""Wide tables with a dynamic schema that covers every parameter discovered in the data.

A Parquet file cannot be arbitrarily wide, so parameters are sorted by name and stored in groups. The first group
is written to the table root. Later groups go in `_more/<number>` under it, each with the key and its own columns.
Column metadata records the exact `parameter` name and, under `cell`, the metric that the column holds.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from fleetgauge.functions.columns import literal, quoted
from fleetgauge.operators.daily import iter_parameter_groups
from fleetgauge.operators.features import feature_table
from fleetgauge.operators.monthly import MONTHLY_AGGREGATES
from fleetgauge.operators.skew import join_lookup
from fleetgauge.schema import DAY_KEY, PARAMETERS, TREND_KINDS, feature_columns
from fleetgauge.sources.filesystem import exists

_PEAK_AGGS = {"max_value": "max(value)"}
_MONTHLY_AGGS = {
    f"mo_{metric}": aggregate for metric, aggregate in MONTHLY_AGGREGATES.items()
}
# Column name prefix for each per-parameter metric in the feature table.
FEATURE_COLUMN_PREFIXES = {
    "max_value": "",
    **{f"{kind}_value": f"{kind}_" for kind in TREND_KINDS},
    **{metric: f"{metric}_" for metric in _MONTHLY_AGGS},
}


def store_daily_peaks(readings: DataFrame, path: str, group_size: int = 500) -> None:
    """Pivot dated readings to one row per sensor and date with each parameter's maximum, and overwrite `path`."""
    for group_index, parameters in enumerate(
        iter_parameter_groups(readings, group_size)
    ):
        group_readings = (
            readings.filter(col("parameter").isin(parameters))
            if group_index
            else readings
        )
        daily_peaks = _aggregate_by_key(
            group_readings,
            DAY_KEY,
            _build_agg_columns(parameters, _PEAK_AGGS, set(DAY_KEY), str),
        )
        daily_peaks.write.parquet(_group_path(path, group_index), mode="overwrite")


def store_features(readings: DataFrame, path: str, group_size: int = 100) -> None:
    """Overwrite `path` with the feature table for dated readings, with columns only for the parameters present."""
    is_standard = col("parameter").isin(*PARAMETERS)
    [standard_parameters] = iter_parameter_groups(
        readings.filter(is_standard), len(PARAMETERS)
    )
    for group_index, parameters in enumerate(
        iter_parameter_groups(readings.filter(~is_standard), group_size)
    ):
        used_names = set(feature_columns())
        group_readings = readings.filter(col("parameter").isin(parameters))
        daily_peaks = _aggregate_by_key(
            group_readings,
            DAY_KEY,
            _build_agg_columns(parameters, _PEAK_AGGS, used_names, str.lower),
        )
        monthly_stats = _aggregate_by_key(
            group_readings,
            ["sensor_id", "ts_month"],
            _build_agg_columns(parameters, _MONTHLY_AGGS, used_names, str.lower),
        )
        features = (
            readings.select(*DAY_KEY, "ts_month").distinct()
            if group_index
            else _build_standard_features(readings, standard_parameters)
        )
        features = join_lookup(
            join_lookup(features, daily_peaks, DAY_KEY),
            monthly_stats.filter("sensor_id IS NOT NULL"),
            ["sensor_id", "ts_month"],
        )
        features.write.parquet(_group_path(path, group_index), mode="overwrite")


def read_parameter_groups(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read the stored table as one DataFrame per parameter group."""
    paths = takewhile(
        lambda group_path: exists(spark, group_path),
        (_group_path(path, group_index) for group_index in count()),
    )
    return [spark.read.parquet(group_path) for group_path in paths]


def read_by_parameter(
    spark: SparkSession, path: str, metrics: Sequence[str]
) -> DataFrame:
    """Read the table and unpivot it to one row per sensor, date and `parameter`. Metrics with no column are null."""
    metric_fields = ", ".join(
        f"{metric}: {'bigint' if metric == 'mo_count' else 'double'}"
        for metric in metrics
    )
    row_type = f"struct<parameter: string, {metric_fields}>"

    def unpivot_group(group_df: DataFrame) -> DataFrame:
        columns = defaultdict(lambda: dict.fromkeys(metrics, lit(None)))
        for field in group_df.schema:
            if field.metadata.get("cell") in metrics:
                columns[field.metadata["parameter"]][field.metadata["cell"]] = col(
                    quoted(field.name)
                )
        structs = [
            struct(lit(parameter), *metric_columns.values()).cast(row_type)
            for parameter, metric_columns in columns.items()
        ]
        return group_df.select(
            *DAY_KEY, inline(array(*structs).cast(f"array<{row_type}>"))
        )

    return reduce(
        DataFrame.union, map(unpivot_group, read_parameter_groups(spark, path))
    )


def _group_path(path: str, group_index: int) -> str:
    return f"{path}/_more/{group_index}" if group_index else path


def _build_agg_columns(
    parameters: Sequence[str],
    aggregates: Mapping[str, str],
    used_names: set[str],
    format_name: Callable[[str], str],
) -> Iterator[Column]:
    """Yield each parameter's aggregates, appending underscores on case-insensitive collisions with `used_names`."""
    for parameter in parameters:
        for metric, aggregate in aggregates.items():
            name = FEATURE_COLUMN_PREFIXES[metric] + format_name(parameter)
            while name.casefold() in used_names:
                name += "_"
            used_names.add(name.casefold())
            column = expr(
                f"{aggregate} FILTER (WHERE parameter = {literal(parameter)})"
            )
            yield column.alias(name, metadata={"parameter": parameter, "cell": metric})


def _aggregate_by_key(
    readings: DataFrame, key: Sequence[str], agg_columns: Iterator[Column]
) -> DataFrame:
    columns = list(agg_columns)
    return (
        readings.groupBy(*key).agg(*columns)
        if columns
        else readings.select(*key).distinct()
    )


def _build_standard_features(
    readings: DataFrame, parameters: Sequence[str]
) -> DataFrame:
    """Build the standard feature table, dropping the columns of standard parameters not in `parameters`."""
    features = feature_table(readings)
    metadata = {
        prefix + parameter.lower(): {"parameter": parameter, "cell": metric}
        for parameter in PARAMETERS
        for metric, prefix in FEATURE_COLUMN_PREFIXES.items()
    }
    selected_columns = [
        name
        for name in features.columns
        if name not in metadata or metadata[name]["parameter"] in parameters
    ]
    return features.select(
        *(
            col(name).alias(name, metadata=metadata.get(name))
            for name in selected_columns
        )
    )
