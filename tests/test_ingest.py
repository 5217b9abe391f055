"""Tests for CSV parsing, file I/O and data cleaning. All malformed input is synthetic."""

import random
import re
from contextlib import suppress
from datetime import date

import pytest

from fleetgauge.functions.columns import literal
from fleetgauge.functions.csv_lines import (
    is_valid_record,
    parse_plain_fields,
    plain_parts,
    parse_record_fields,
)
from fleetgauge.functions.dates import parse_day
from fleetgauge.operators.cleaning import clean_readings, find_invalid_readings
from fleetgauge.operators.ingest import audit_files, parse_lines
from fleetgauge.schema import RAW_SCHEMA
from fleetgauge.sources.csv_files import read_csv, read_lines, write_raw_csv
from tests.support import (
    INF,
    NAN,
    assert_rows,
    clean,
    raw,
    reading,
    table,
    make_valid_readings,
)

HEADER = "Sensor_ID,Date,Location,Parameter,Value,Status"


def lines(spark, texts):
    return table(spark, [(text,) for text in texts], "line_text string")


def make_random_texts(alphabet, count):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(count)]


def test_parsing_unquotes_fields_and_preserves_whitespace_and_case(spark):
    long_field = 'x"' * 50_000
    expected = {
        ' a ,when,"b, ""c""",\\d\\,1,Good ': (
            " a ",
            "when",
            'b, "c"',
            "\\d\\",
            1.0,
            "Good ",
        ),
        '"","","","","",""': (None,) * 6,
        ",,,,,": (None,) * 6,
        '#a,,Old "B" Kiln,"""",,': ("#a", None, 'Old "B" Kiln', '"', None, None),
        ',,"{}",,,'.format(long_field.replace('"', '""')): (
            None,
            None,
            long_field,
            None,
            None,
            None,
        ),
    }
    assert_rows(parse_lines(lines(spark, expected)), expected.values())


def test_splitting_plain_lines_matches_csv_parser(spark):
    texts = make_random_texts("a é😀#\\\t'\0\r\n\uffff\ufeff\",", 2000)
    split_df = lines(
        spark, [f"{text},,{text}, ,1.5,{text}" for text in texts]
    ).selectExpr("line_text", f"{plain_parts('line_text')} AS parts")
    match_expr = f"{is_valid_record('line_text')} AND {parse_plain_fields('parts')} <=> {parse_record_fields('line_text')}"
    plain_texts = [text for text in texts if not set(text) & set('\0\r\n\uffff",')]
    assert_rows(
        split_df.filter("parts IS NOT NULL").selectExpr(match_expr),
        [(True,)] * len(plain_texts),
    )


def test_parsing_drops_lines_with_non_numeric_values(spark):
    valid_values = {
        "+1.5": 1.5,
        " 2 ": 2,
        ".5": 0.5,
        "3.": 3,
        "-1E+2": -100,
        '" 4"': 4,
        "NaN": NAN,
        "-Inf": -INF,
    }
    invalid_values = ["--", "1 2", "1e", ".", " ", "nan", "0x10", "1,5", "Value", "١"]
    parsed = parse_lines(
        lines(
            spark, [f"a,b,c,d,{value},e" for value in [*valid_values, *invalid_values]]
        )
    )
    assert_rows(
        parsed.select("value"), [(float(value),) for value in valid_values.values()]
    )


def test_column_pruning_does_not_affect_dropped_lines(spark):
    texts = [
        HEADER,
        "a,b,c,d,1,e",
        "a,b,c,d,x,e",
        "a,b,c,d,1",
        "a,b,c,d,1,e,",
        'a,b,"c,d,1,e',
        "",
        None,
    ]
    parsed = parse_lines(lines(spark, texts))
    assert (
        parsed.count()
        == len(parsed.select("sensor_id").collect())
        == len(parsed.collect())
        == 1
    )


def test_audit_counts_each_line_in_exactly_one_category(spark):
    texts = [
        HEADER,
        "  ",
        None,
        "a,2024-01-01,,,,",
        "\t",
        HEADER,
        "a,soon,,,,",
        HEADER.lower(),
    ]
    numbered_lines = [("f", line_no, text) for line_no, text in enumerate(texts, 1)]
    audit = audit_files(
        table(
            spark, numbered_lines, "file_name string, line_no bigint, line_text string"
        )
    )
    assert_rows(audit, [("f", 8, 2, 2, 2, 1, 1, 5)])


def test_raw_csv_round_trip_is_lossless_except_for_empty_strings(spark, tmp_path):
    texts = make_random_texts([*"a ,\"'\\\t\n\r#é😀\0\ufeff\u2028", "\r\n"], 3000)
    values = [None, NAN, INF, -INF, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    rows = [
        (*texts[i : i + 4], values[i % len(values)], texts[i + 4])
        for i in range(0, len(texts), 5)
    ]
    rows += [(None,) * 6, (None,) * 6, reading(location="long " * 100_000)]
    write_raw_csv(raw(spark, rows).repartition(3), str(tmp_path))
    actual = [
        tuple(row) for row in read_csv(spark, str(tmp_path), RAW_SCHEMA).collect()
    ]
    expected = [tuple(None if field == "" else field for field in row) for row in rows]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_rows_without_line_breaks_round_trip_through_ingestion(spark, tmp_path):
    texts = [text or None for text in make_random_texts("a ,\"'\\\t#é😀\0", 1500)]
    rows = [
        (*texts[i : i + 4], [1e-7, INF, NAN][i % 3], texts[i + 4])
        for i in range(0, len(texts), 5)
    ]
    write_raw_csv(raw(spark, [*rows, reading(sensor="cut\nin two")]), str(tmp_path))
    assert_rows(parse_lines(read_lines(spark, str(tmp_path))), rows)


def test_write_raw_csv_overwrites_directory_and_adds_header_to_each_file(
    spark, tmp_path
):
    (tmp_path / "earlier.csv").write_text("old,2024-01-01,,,,\n")
    write_raw_csv(
        raw(spark, [reading(on=day_no) for day_no in range(30)]).repartition(3),
        str(tmp_path),
    )
    assert [file.read_text().splitlines()[0] for file in tmp_path.glob("*.csv")] == [
        HEADER
    ] * 3


def test_missing_csv_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Raw CSV input not found at .*nowhere"):
        read_lines(spark, str(tmp_path / "nowhere"))


def test_cleaning_accepts_only_three_default_date_formats(spark):
    valid_dates = ["2024-02-29", "2024.02.29", "2024/02/29"]
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02.29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T",
        "2024",
        None,
    ]
    cleaned = clean(spark, [reading(on=text) for text in valid_dates + invalid_dates])
    expected = (date(2024, 2, 29), 2024, 2, 29, date(2024, 2, 1))
    assert_rows(
        cleaned.select("ts_date", "year", "month", "day", "ts_month"), [expected] * 3
    )


def test_date_parsing_matches_strict_regex_parser(spark):
    def parse_strict_date(text):
        match = re.fullmatch(r"(\d{4})([-./])(\d\d)\2(\d\d)", text, re.ASCII)
        with suppress(ValueError):
            return match and date(*map(int, match.group(1, 3, 4)))

    rng, texts = random.Random(0), set()
    while len(texts) < 30_000:
        characters = list(rng.choice(["2024-02-29", "0001.10.31", "9999/12/01"]))
        for i in rng.sample(range(10), rng.randrange(5)):
            characters[i] = rng.choice([*"0123-./ \tT+é٣", "", "00"])
        texts.add("".join(characters))
    parsed = table(spark, [(text,) for text in texts], "text string").selectExpr(
        "text", parse_day("text")
    )
    assert dict(zip(*parsed.toArrow().to_pydict().values(), strict=True)) == {
        text: parse_strict_date(text) for text in texts
    }


def test_cleaning_accepts_additional_date_formats(spark):
    cleaned = clean_readings(
        raw(spark, [reading(on=text) for text in ("29.02.2024", "30.02.2024")]),
        ["dd.MM.yyyy"],
    )
    assert_rows(cleaned.select("ts_date"), [(date(2024, 2, 29),)])


def test_text_and_status_are_standardized(spark):
    rows = [
        reading(
            " Ab\t ", location=" north-EAST é", parameter="oil_LEVEL ", status=" bad"
        ),
        reading(None, location=None, parameter="  ", status=None),
        reading("", location="", parameter=None, status="gOOd"),
        reading("c", status="\tBad"),
    ]
    expected = [
        ("Ab\t", "North-east É", "Oil_level", "BAD", 1),
        (None, None, "", "UNKNOWN", 0),
        ("", "", None, "GOOD", 0),
        ("c", "Plant", "Noise", "UNKNOWN", 0),
    ]
    assert_rows(
        clean(spark, rows).select(
            "sensor_id", "location", "parameter", "status", "is_bad"
        ),
        expected,
    )


def test_each_reading_is_valid_or_quarantined_with_first_failure_reason(spark):
    invalid = {
        reading(None, on="never"): "unusable_date",
        reading(" ", parameter="Dust"): "missing_sensor",
        reading(parameter=None, value=None): "unknown_parameter",
        reading(parameter="vibration", value=INF): "unusable_value",
        reading(parameter=" HUMIDITY", value=100.01): "out_of_range",
    }
    valid = [
        reading(parameter="Humidity", value=100.0, status="Bad"),
        reading(location=None, value=-999.0),
    ]
    assert_rows(
        find_invalid_readings(raw(spark, [*invalid, *valid])),
        [(*row, reason) for row, reason in invalid.items()],
    )
    assert make_valid_readings(spark, [*invalid, *valid]).count() == len(valid)


def test_sql_literal_round_trips_special_characters(spark):
    texts = ["${env:HOME}", "\\u0041", *make_random_texts("a'\"\\${}%_\n😀", 60)]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
