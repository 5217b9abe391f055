"""Synthetic edge-case rows with many nulls, ties, duplicates, boundary values and deliberately malformed text."""

import csv
import io
import random
from datetime import datetime, timedelta

from fleetgauge.schema import PARAMETERS, RAW_HEADER, REPORT_COLUMNS
from tests.support import INF, NAN, day

SENSORS = ["busy"] * 5 + [
    "a",
    " a ",
    "A",
    "b\t",
    "",
    "  ",
    None,
    "é😀",
    "x" * 50,
    "x" * 51,
]
LOCATIONS = ["Velmora Works"] * 6 + [
    " ébren-EAST é ",
    'hall "b", 50%',
    "",
    None,
    "\tyard",
    "y" * 100,
    "y" * 101,
]
PARAMETER_NAMES = [
    *PARAMETERS,
    *PARAMETERS,
    " noise ",
    "TEMPERATURE",
    "",
    None,
    "Tem.",
    "flow rate",
    "sensor_id",
    "it's `${x}`",
]
VALUES = [
    1.0,
    1.0,
    1.005,
    -0.5,
    0.0,
    37.25,
    60.0,
    100.0,
    100.01,
    -50.0,
    -50.01,
    150.0,
    2000.0,
    -999.0,
    None,
]
INVALID_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01/05",
    "2024-01-05 06:00",
    "0000-01-01",
]
MALFORMED_LINES = [
    None,
    "",
    "   ",
    "\t",
    "a,b",
    "a;b;c;d;1;e",
    "a,2024-01-01,b,c,1,d,e",
    "a,2024-01-01,b,c,one,d",
]


def make_edge_case_readings(count: int, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        date = (
            day(rng.choice([*range(25, 64), 100, 397]))
            .isoformat()
            .replace("-", rng.choice("--./"))
        )
        date = rng.choice(INVALID_DATES) if rng.random() < 0.05 else date
        value = (
            rng.choice(VALUES) if rng.random() < 0.4 else round(rng.uniform(0, 90), 2)
        )
        value = rng.choice([NAN, INF, -INF]) if rng.random() < 0.02 else value
        status = rng.choice(["Good"] * 8 + [" gOOd ", "Bad", "bad ", "maybe", "", None])
        rows.append(
            (
                rng.choice(SENSORS),
                date,
                rng.choice(LOCATIONS),
                rng.choice(PARAMETER_NAMES),
                value,
                status,
            )
        )
    return [*rows, *rows[:: count // 20], (None,) * 6]


def make_edge_case_messages(count: int) -> list[tuple]:
    """Generate messages on a half-hour grid spanning a DST transition, so gaps often equal a threshold exactly."""
    rng = random.Random(2)
    half_hour = timedelta(minutes=30)
    messages = []
    for message_id, row in enumerate(make_edge_case_readings(count, seed=3)):
        received_at = datetime(2024, 3, 1) + timedelta(hours=12) * rng.randrange(90)
        measured_at = (
            datetime(2024, 3, 9)
            + half_hour * rng.randrange(200)
            + timedelta(0, 0, rng.random() < 0.2)
        )
        messages.append(
            (
                message_id,
                received_at,
                None if rng.random() < 0.05 else measured_at,
                *row,
            )
        )
    messages += rng.sample(messages, count // 5)
    rng.shuffle(messages)
    return messages


def make_edge_case_lines(count: int) -> list[tuple]:
    lines = [",".join(RAW_HEADER)] * 4 + MALFORMED_LINES
    for index, row in enumerate(make_edge_case_readings(count, seed=4)):
        value = {"nan": "NaN", "inf": "Inf", "-inf": "-Infinity"}.get(
            str(row[4]), row[4]
        )
        buffer = io.StringIO()
        quoting = csv.QUOTE_MINIMAL if index % 3 else csv.QUOTE_ALL
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [*row[:4], value, row[5]]
        )
        lines.append(buffer.getvalue())
    return [
        (f"awkward_{index % 3}.csv", index // 3 + 1, line)
        for index, line in enumerate(lines)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows by table name. IDs are either negative or far below those in any real table."""
    rng = random.Random(5)
    base_time = datetime(2024, 1, 1)
    staged_rows = [
        (
            -row_id,
            -rng.randrange(1, 200),
            base_time + timedelta(microseconds=rng.randrange(-1, 2)),
            rng.choice(SENSORS),
            rng.choice([None, *map(day, range(28, 36)), day(900)]),
            rng.choice(LOCATIONS),
            *(rng.choice([*VALUES, NAN, INF, *[None] * 12]) for _ in range(6)),
            rng.choice([0, 1, None]),
        )
        for row_id in range(1, 300)
    ]
    requests = [
        (
            -request_id,
            base_time,
            rng.choice([*SENSORS, "unknown"]),
            rng.choice([None, None, 1000, 1, 7, 0, -1, 10_000, 10_001]),
            rng.choice([None, None, "", "Velmora Works", "velmora works"]),
            rng.choice([None, None, "", "0", "1", "01"]),
            rng.choice(
                [
                    None,
                    None,
                    "",
                    "ÉBREN",
                    "%",
                    "nan",
                    "-INF",
                    "1.01",
                    "-0.5",
                    "60.0",
                    " ",
                    "x",
                    "X2024",
                ]
            ),
            rng.choice([None, "Location", *REPORT_COLUMNS]),
            rng.choice([None, "asc", "desc", "DESC"]),
            rng.choice([None, None, 1, 1, 0, 2, 2**31 - 1]),
        )
        for request_id in range(1, 600)
    ]
    rules = [
        (-1, "it's \\ ${odd}", "temperature", "range", -INF, NAN, True),
        (-2, "", "mo_std_noise", "range", None, 1e300, True),
        (-3, "dates", "ts_date", "range", None, None, False),
        (-4, "no kind", "noise", None, None, None, None),
        (-5, "last day", "last_seen_date", "filled", 1.0, 0.0, True),
    ]
    return {
        "readings": make_edge_case_readings(2500),
        "reading_lines": make_edge_case_lines(400),
        "reading_feed": make_edge_case_messages(900),
        "staged_days": staged_rows,
        "view_requests": requests,
        "check_rules": rules,
    }
