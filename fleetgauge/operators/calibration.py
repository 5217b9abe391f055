"""Separate sensor bias from site effects using Tukey's median polish."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from fleetgauge.functions.columns import alias_expressions, named
from fleetgauge.operators.channels import unpivot_parameters
from fleetgauge.operators.fleet import SITE_DAY_KEY, compute_site_peaks
from fleetgauge.operators.medians import compute_medians_by_rank
from fleetgauge.operators.skew import (
    MAX_GROUP_ROWS,
    find_skewed_keys,
    split_skewed_rows,
    repartition_by_key,
)
from fleetgauge.schema import CHANNEL_KEY, MEASURES
from fleetgauge.sources.scratch import cached, materialize, release

_MAX_WIDE_ROWS = MAX_GROUP_ROWS // len(MEASURES)
_SENSOR_KEY = ("sensor_id",)


def sensor_bias(
    valid: DataFrame,
    sweeps: int = 5,
    max_group_rows: int = _MAX_WIDE_ROWS,
    max_broadcast_levels: int = 500_000,
    max_broadcast_sensors: int = 1_000_000,
) -> DataFrame:
    """Estimate each channel's median offset from its site's level, using site-days with at least two sensors.

    Levels and biases are estimated alternately, `sweeps` times, with all eight parameters in one row. Observations
    keep their partitioning, and each sweep shuffles only the residuals, once. They are partitioned by sensor if the
    levels are small enough to broadcast; otherwise they are partitioned by site-day and the biases are broadcast.
    If neither can be broadcast, one copy is cached per partitioning and residuals are shuffled in both directions.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    rows = materialize(compute_site_peaks(valid))
    skewed_sites, skewed_sensors = (
        find_skewed_keys(rows, key, max_group_rows)
        for key in (SITE_DAY_KEY, _SENSOR_KEY)
    )
    if rows.select(*SITE_DAY_KEY).distinct().count() <= max_broadcast_levels:
        result = _median_polish_by_sensor(rows, sweeps, skewed_sites, skewed_sensors)
    else:
        broadcast_biases = (
            rows.select(*_SENSOR_KEY).distinct().count() <= max_broadcast_sensors
        )
        result = _median_polish_by_site(
            rows, sweeps, skewed_sites, skewed_sensors, broadcast_biases
        )
    release(rows, skewed_sites, skewed_sensors)
    return result


def _median_polish_by_sensor(
    rows: DataFrame,
    sweeps: int,
    skewed_sites: DataFrame | None,
    skewed_sensors: DataFrame | None,
) -> DataFrame:
    """Materialize and broadcast each sweep's site levels, computing the biases within the sensor partitions."""
    with cached(repartition_by_key(rows, *_SENSOR_KEY)) as by_sensor:
        debiased, levels = by_sensor, None
        for _ in range(sweeps):
            prev_levels, levels = levels, materialize(
                _compute_group_medians(debiased, SITE_DAY_KEY, 2, skewed_sites)
            )
            release(prev_levels)
            biases = _compute_group_medians(
                _subtract_medians(by_sensor, broadcast(levels), SITE_DAY_KEY),
                _SENSOR_KEY,
                1,
                skewed_sensors,
            )
            debiased = _subtract_medians(by_sensor, biases, _SENSOR_KEY)
        result = materialize(_unpivot_biases(biases))
    release(levels)
    return result


def _median_polish_by_site(
    rows: DataFrame,
    sweeps: int,
    skewed_sites: DataFrame | None,
    skewed_sensors: DataFrame | None,
    broadcast_biases: bool,
) -> DataFrame:
    """Materialize each sweep's biases, computing the site levels within the site-day partitions."""
    by_site = repartition_by_key(rows, *SITE_DAY_KEY).sortWithinPartitions(
        *SITE_DAY_KEY
    )
    with cached(by_site), cached(
        by_site if broadcast_biases else repartition_by_key(rows, *_SENSOR_KEY)
    ) as bias_join_input:
        # Populate the cache first: Spark only knows the partitioning of cached data once it is materialized.
        by_site.count()
        debiased, biases = by_site, None
        for _ in range(sweeps):
            residuals = _subtract_medians(
                by_site,
                _compute_group_medians(debiased, SITE_DAY_KEY, 2, skewed_sites),
                SITE_DAY_KEY,
            )
            prev_biases, biases = biases, materialize(
                _compute_group_medians(
                    repartition_by_key(residuals, *_SENSOR_KEY),
                    _SENSOR_KEY,
                    1,
                    skewed_sensors,
                )
            )
            release(prev_biases)
            debiased = _subtract_medians(
                bias_join_input,
                broadcast(biases) if broadcast_biases else biases,
                _SENSOR_KEY,
            )
            debiased = (
                debiased
                if broadcast_biases
                else repartition_by_key(debiased, *SITE_DAY_KEY)
            )
    result = materialize(_unpivot_biases(biases))
    release(biases)
    return result


def _unpivot_biases(biases: DataFrame) -> DataFrame:
    channels = unpivot_parameters(
        biases, _SENSOR_KEY, observations="size_{m}", bias="median_{m}"
    )
    return channels.filter("observations > 0").select(
        *CHANNEL_KEY, "observations", "bias"
    )


def _subtract_medians(
    observations: DataFrame, medians: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the residuals after subtracting each observation's group median."""
    residuals = alias_expressions(**{m: f"{m} - median_{m}" for m in MEASURES})
    return observations.join(medians, list(key)).selectExpr(
        *SITE_DAY_KEY, *_SENSOR_KEY, *residuals
    )


def _compute_group_medians(
    rows: DataFrame, key: Sequence[str], min_size: int, skewed_keys: DataFrame | None
) -> DataFrame:
    """Return each measure's count (`size_`) and `median_` per key. The median is null below `min_size` values."""
    non_skewed, skewed = split_skewed_rows(rows, skewed_keys)
    median_template = "IF(size({m}) >= {least}, ({m}[(size({m}) - 1) DIV 2] + {m}[size({m}) DIV 2]) / 2, NULL)"
    medians = (
        non_skewed.groupBy(*key)
        .agg(*named(**{m: f"sort_array(collect_list({m}))" for m in MEASURES}))
        .selectExpr(
            *key,
            *alias_expressions(**{f"size_{m}": f"bigint(size({m}))" for m in MEASURES}),
            *alias_expressions(
                **{
                    f"median_{m}": median_template.format(m=m, least=min_size)
                    for m in MEASURES
                }
            ),
        )
    )
    if skewed is None:
        return medians
    values = unpivot_parameters(skewed, key, value="{m}").filter("value IS NOT NULL")
    skewed_medians = compute_medians_by_rank(values, [*key, "parameter"]).filter(
        col("size") >= min_size
    )
    pivot_exprs = {
        f"{stat}_{m}": f"max({stat}) FILTER (WHERE parameter = '{m.title()}')"
        for stat in ("size", "median")
        for m in MEASURES
    }
    return medians.unionByName(skewed_medians.groupBy(*key).agg(*named(**pivot_exprs)))
