"""Daily peak estimates: next-day temperature forecasting and missing humidity imputation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from fleetgauge.functions.columns import alias_expressions, named
from fleetgauge.functions.numbers import clamp
from fleetgauge.models.linear import fit_linear
from fleetgauge.operators.daily import merge_daily_aggregates, peak_columns
from fleetgauge.operators.fleet import SITE_DAY_KEY
from fleetgauge.operators.skew import join_lookup
from fleetgauge.operators.trends import SENSOR_WINDOW
from fleetgauge.schema import DAY_KEY
from fleetgauge.sources.scratch import materialize

_WEATHER_PARAMETERS = ("Humidity", "Temperature", "Pressure")


def forecast_temperature(valid_df: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each daily peak temperature on or after `cutoff` from the sensor's earlier peaks.

    The model learns mean reversion and seasonality from data before the cutoff. Deviations from the baseline
    are clamped so that outliers do not dominate the fit or the forecasts.
    """
    peaks = (
        valid_df.filter("parameter = 'Temperature'")
        .groupBy(*DAY_KEY)
        .agg(*named(actual="max(value)"))
    )
    rolling_means = {
        f"mean_{n_rows}": f"avg(actual) OVER ({SENSOR_WINDOW} ROWS BETWEEN {n_rows} PRECEDING AND 1 PRECEDING)"
        for n_rows in (3, 7, 21)
    }
    lag_exprs = alias_expressions(
        previous=f"lag(actual) OVER ({SENSOR_WINDOW})",
        second=f"coalesce(lag(actual, 2) OVER ({SENSOR_WINDOW}), lag(actual) OVER ({SENSOR_WINDOW}))",
        previous_date=f"lag(ts_date) OVER ({SENSOR_WINDOW})",
        **rolling_means,
    )
    # The baseline (`anchor`) is the median of the last two peaks and the weekly mean.
    baseline_expr = "greatest(least(previous, second), least(greatest(previous, second), mean_7)) AS anchor"
    features = {
        f"pull_of_{name}": clamp(f"{name} - anchor", -8, 8)
        for name in ("previous", *rolling_means)
    }
    for trig_func in ("sin", "cos"):
        features[f"season_{trig_func}"] = _seasonal_term(trig_func, "ts_date")
        features[f"season_change_{trig_func}"] = (
            f"{_seasonal_term(trig_func, 'ts_date')} - {_seasonal_term(trig_func, 'previous_date')}"
        )
    features_df = (
        peaks.selectExpr("*", *lag_exprs)
        .filter("previous IS NOT NULL")
        .selectExpr("*", baseline_expr)
    )
    features_df = materialize(
        features_df.selectExpr(
            *DAY_KEY, "actual", "previous", "anchor", *alias_expressions(**features)
        )
    )

    model = fit_linear(
        features_df.filter(f"ts_date < DATE '{cutoff}'"),
        list(features),
        clamp("actual - anchor", -12, 12),
    )
    forecast = f"anchor + {model.prediction()} AS forecast"
    return features_df.filter(f"ts_date >= DATE '{cutoff}'").selectExpr(
        *DAY_KEY, "actual", "previous", forecast
    )


def impute_humidity(valid_df: DataFrame, holdout_condition: str = "false") -> DataFrame:
    """Impute peak humidity for each sensor-day where it is missing or held out.

    `holdout_condition` is a SQL predicate on `ts_date`; humidity from matching days is never used in an estimate.
    The baseline is the sensor's mean humidity over the surrounding weeks, falling back to the location's and then
    the fleet's. A linear model adjusts it using the nearest observed days and the same day's weather.
    """
    is_holdout_reading = f"parameter = 'Humidity' AND ({holdout_condition})"
    by_location = valid_df.groupBy(
        *DAY_KEY, *named(location=f"IF({is_holdout_reading}, NULL, location)")
    )
    daily_df = merge_daily_aggregates(
        by_location.agg(*peak_columns(_WEATHER_PARAMETERS), lit(0).alias("any_bad")),
        _WEATHER_PARAMETERS,
    )
    daily_df = daily_df.withColumns(
        {
            "actual": col("humidity"),
            "humidity": expr(f"IF({holdout_condition}, NULL, humidity)"),
        }
    )
    daily_df = materialize(_with_context_features(daily_df))

    sensor_features = ("before", "after", "warmth", "warmth_next_door", "pressure_rise")
    site_means = named(
        **{f"site_{name}": f"avg({name})" for name in ("level", *sensor_features)}
    )
    site_daily_df = (
        daily_df.filter("location IS NOT NULL").groupBy(*SITE_DAY_KEY).agg(*site_means)
    )
    features = [*sensor_features, *(f"site_{name}" for name in sensor_features)]
    fleet_mean = daily_df.agg(avg("humidity")).scalar()
    features_df = (
        join_lookup(daily_df, site_daily_df, SITE_DAY_KEY)
        .withColumn("anchor", coalesce("level", "site_level", fleet_mean, lit(50.0)))
        .fillna(0.0, features)
    )
    model = fit_linear(
        features_df.filter("humidity IS NOT NULL"),
        features,
        clamp("humidity - anchor", -25, 25),
    )
    estimate = clamp(f"anchor + {model.prediction()}", 0, 100)
    return features_df.filter("humidity IS NULL").selectExpr(
        *DAY_KEY, "actual", f"{estimate} AS estimate"
    )


def _with_context_features(daily_df: DataFrame) -> DataFrame:
    """Derive features from each sensor's surrounding days, excluding the day's own humidity to avoid leakage."""
    baseline_window = (
        f"OVER ({SENSOR_WINDOW} RANGE BETWEEN 12 PRECEDING AND 12 FOLLOWING)"
    )
    adjacent_window = (
        f"OVER ({SENSOR_WINDOW} RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    )

    def leave_one_out_mean(column: str, window: str) -> str:
        own_count = f"int({column} IS NOT NULL)"
        return f"try_divide(sum({column}) {window} - zeroifnull({column}), count({column}) {window} - {own_count})"

    def decayed_deviation(offset_func: str) -> str:
        """Build SQL for the nearest observed humidity's deviation from the baseline, decayed by the gap in days."""
        nearest_value, nearest_date = (
            f"{offset_func}({column}) IGNORE NULLS OVER ({SENSOR_WINDOW})"
            for column in ("humidity", "nvl2(humidity, ts_date, NULL)")
        )
        return f"({nearest_value} - {mean_humidity}) * pow(0.75D, abs(datediff({nearest_date}, ts_date)) - 1)"

    mean_humidity = leave_one_out_mean("humidity", baseline_window)
    mean_temperature = leave_one_out_mean("temperature", baseline_window)
    deviations = {
        "before": decayed_deviation("lag"),
        "after": decayed_deviation("lead"),
        "warmth": f"temperature - {mean_temperature}",
        "warmth_next_door": f"{leave_one_out_mean('temperature', adjacent_window)} - {mean_temperature}",
        "pressure_rise": f"pressure - {leave_one_out_mean('pressure', baseline_window)}",
    }
    base_cols = [*DAY_KEY, "location", "actual", "humidity"]
    # Null out large deviations, which indicate sensor spikes rather than weather.
    filtered_deviations = {
        name: f"IF(abs({name}) < 20, {name}, NULL)" for name in deviations
    }
    return daily_df.selectExpr(
        *base_cols, *alias_expressions(level=mean_humidity, **deviations)
    ).selectExpr(*base_cols, "level", *alias_expressions(**filtered_deviations))


def _seasonal_term(trig_func: str, date_col: str) -> str:
    return f"{trig_func}(2 * pi() * dayofyear({date_col}) / 365.25D)"
