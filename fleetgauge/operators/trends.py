"""Window features over each sensor's daily rows. Windows are based on rows, not calendar days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions.columns import alias_expressions, quoted
from fleetgauge.schema import TREND_PARAMETERS, measure_columns

SENSOR_WINDOW = "PARTITION BY sensor_id ORDER BY ts_date"


def with_trends(
    days: DataFrame, parameters: Sequence[str] = TREND_PARAMETERS, mean_rows: int = 7
) -> DataFrame:
    """Add each measure's previous value, delta and rolling mean over the last `mean_rows` rows."""
    if mean_rows < 1:
        raise ValueError("mean_rows must be at least 1")
    trend_exprs = {}
    for name in measure_columns(parameters):
        value = quoted(name)
        previous = f"lag({value}) OVER ({SENSOR_WINDOW})"
        trend_exprs[f"prev_{name}"] = previous
        trend_exprs[f"delta_{name}"] = f"{value} - {previous}"
        trend_exprs[f"mean_{mean_rows}r_{name}"] = (
            f"avg({value}) OVER ({SENSOR_WINDOW} ROWS {mean_rows - 1} PRECEDING)"
        )
    return days.selectExpr("*", *alias_expressions(**trend_exprs))


def with_streaks(days: DataFrame) -> DataFrame:
    """Add `bad_cum` (cumulative count of bad days) and `good_streak_days` (rows since the last bad day).

    Until the first bad day, the streak counts from the sensor's first row: flags 0 0 1 0 0 give 0 1 0 1 2.
    """
    cumulative_window = f"OVER ({SENSOR_WINDOW} ROWS UNBOUNDED PRECEDING)"
    streak_exprs = alias_expressions(
        bad_cum=f"sum(coalesce(any_bad, 0)) {cumulative_window}",
        good_streak_days=f"day_no - max(IF(any_bad = 1, day_no, 1)) {cumulative_window}",
    )
    numbered_df = days.selectExpr("*", f"row_number() OVER ({SENSOR_WINDOW}) AS day_no")
    return numbered_df.selectExpr("*", *streak_exprs).drop("day_no")
