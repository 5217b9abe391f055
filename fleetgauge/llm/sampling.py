"""Repeatable random draws, and running totals in their order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from fleetgauge.operators.skew import join_lookup

_BANDS_PER_SECTION = 64


def uniform(seed: int | str, *key: str) -> Column:
    """A draw strictly between 0 and 1 that depends on the key alone, so a repeated task draws the same."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key), 12) + 0.5) / float(2**52)


def sample_by_key(rows: DataFrame, key: str, max_keys: int) -> DataFrame:
    """The rows of the `max_keys` keys that draw lowest, or of all keys if there are fewer. Runs a job.

    Only keys are sorted, and only those that stand a real chance, so the work stays small at any size.
    """
    keys = rows.select(key).distinct()
    draw = uniform("sample", key)
    likely = (max_keys + 6 * max_keys**0.5 + 6) / max(keys.count(), 1)
    return rows.join(
        broadcast(keys.filter(draw <= likely).orderBy(draw, key).limit(max_keys)),
        key,
        "semi",
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, group: str, order: Sequence[str], amount: Column
) -> DataFrame:
    """Add `total_before`, the sum of `amount` over the earlier rows of the group, without a task per group.

    The rows bring a `band` number that cuts a group's order into consecutive stretches. Bands are summed apart,
    then sections of consecutive bands, and only the sections' totals meet. About as many bands as rows in a band
    keep every step small.
    """

    def sum_before(
        value: Column | str, within: Sequence[str], *ordered_by: str
    ) -> Column:
        earlier = (
            Window.partitionBy(group, *within)
            .orderBy(*ordered_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(earlier), lit(0))

    section = floor(col("band") / _BANDS_PER_SECTION).alias("section")
    bands = rows.groupBy(group, section, "band").agg(F.sum(amount).alias("total"))
    sections = bands.groupBy(group, "section").agg(F.sum("total").alias("total"))
    section_starts = sections.select(
        group, "section", sum_before("total", [], "section").alias("start")
    )
    band_start = (col("start") + sum_before("total", ["section"], "band")).alias(
        "start"
    )
    band_starts = join_lookup(
        bands, section_starts, [group, "section"], "inner"
    ).select(group, "band", band_start)
    total_before = (col("start") + sum_before(amount, ["band"], *order)).alias(
        "total_before"
    )
    return join_lookup(rows, band_starts, [group, "band"], "inner").select(
        *rows.columns, total_before
    )
