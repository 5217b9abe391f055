"""SQL expressions for dates, intervals and time buckets."""

from collections.abc import Sequence
from datetime import timedelta

from fleetgauge.functions.columns import literal


def parse_day(text: str, extra_formats: Sequence[str] = ()) -> str:
    """Parse a yyyy-MM-dd, yyyy.MM.dd or yyyy/MM/dd date. Return null for unrecognized or invalid dates.

    Casting is much faster than format-based parsing in Spark, but it also accepts short fields, padding and a
    time component. Checking the length, both separators and the final digit rules these out. Only values that
    remain unparsed fall back to `extra_formats`, such as 'dd.MM.yyyy'.
    """
    first_sep, second_sep, last_char = (
        f"string(substr(binary({text}), {position}, 1))" for position in (5, 8, 10)
    )
    matches_format = f"""octet_length({text}) = 10 AND {first_sep} IN ('-', '.', '/') AND {second_sep} = {first_sep}
        AND contains('0123456789', {last_char}) AND NOT startswith({text}, '0000')"""
    normalized = f"replace(replace({text}, '.', '-'), '/', '-')"
    fast_path = f"IF({matches_format}, coalesce(try_cast({text} AS DATE), try_cast({normalized} AS DATE)), NULL)"
    fallbacks = [
        f"try_to_date({text}, {literal(pattern)})" for pattern in extra_formats
    ]
    return f"coalesce({', '.join([fast_path, *fallbacks])})"


def interval_literal(duration: timedelta) -> str:
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def time_bucket(timestamp: str, bucket_size: timedelta) -> str:
    """Return the bucket index of a TIMESTAMP_NTZ value, independent of the session time zone."""
    return f"({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {interval_literal(bucket_size)}"
