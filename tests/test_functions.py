"""Test the column functions for strings, timestamps, TLE lines and object types."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from nearpass.functions.elements import (
    has_valid_checksum,
    decodes,
    element_columns,
    object_number,
)
from nearpass.functions.object_types import type_from_file, type_from_name
from nearpass.functions.text import parse_integer, parse_number, trimmed
from nearpass.functions.times import HOUR, floor_time, parse_instant, utc_date
from tests.tables import at, make_element_lines, make_df, records


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return {
        row["value"]: row["result"]
        for row in records(df.withColumn("result", column_fn(col("value"))))
    }


def evaluate_on_element_lines(spark, column, tles):
    return [
        row["result"]
        for row in records(
            make_df(spark, "line1 string, line2 string", tles).select(
                column.alias("result")
            )
        )
    ]


def overwrite_at_column(line: str, column: int, text: str) -> str:
    return line[: column - 1] + text + line[column - 1 + len(text) :]


def test_trimmed_strips_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {"\t  a b　\r": "a b", " ": "", "à": "à", "​a": "​a", None: None}
    assert evaluate(spark, trimmed, cases) == cases


def test_numeric_parsers_return_null_for_invalid_input(spark):
    integer_cases = {
        "12": 12,
        "-3": -3,
        "1.0": None,
        "1e3": None,
        "": None,
        "99999999999999999999": None,
    }
    float_cases = {
        "1.5": 1.5,
        ".5e1": 5.0,
        "7.": 7.0,
        "n/a": None,
        "NaN": None,
        "1d": None,
        "0x1p3": None,
    }
    assert evaluate(spark, parse_integer, integer_cases) == integer_cases
    assert evaluate(spark, parse_number, float_cases) == float_cases


def test_parses_supported_timestamp_formats(spark):
    cases = {
        "2026-01-01T00:00:00": at(0),
        "2026-01-01 00:00:00.25": at(0.25),
        "2026-01-01T00:00:00.000001Z": at(1e-6),
        "2026-01-01T00:00:00+00:00": at(0),
        "2026-01-01T05:30:00+05:30": at(0),
        "2025-12-31 20:00:01.5-04:00": at(1.5),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    }
    assert evaluate(spark, parse_instant, cases) == cases


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        None,
        "",
        "2026",
        "2026-01-01",
        "2026-01-01T00:00",
        "2026-1-1T0:0:0",
        "2026-02-30T00:00:00",
        "now",
    ]
    inputs += [
        "2026-01-01T24:00:00",
        "2026-01-01T00:00:60",
        "2026-01-01T00:00:00.1234567",
        " 2026-01-01T00:00:00",
    ]
    inputs += [
        "2026-01-01T00:00:00\n",
        "2026-01-01T00:00:00+0100",
        "2026-01-01T00:00:00+01:60",
        "2026-01-01T00:00:00 UTC",
    ]
    inputs += [
        "2026-01-01T00:00:00.",
        "2026-01-01T00:00:00.Z",
        "2026-01-01T00:00:00Z+00:00",
        "2026-01-01T00:00:00.12345 ",
    ]
    assert evaluate(spark, parse_instant, inputs) == dict.fromkeys(inputs)


def test_date_and_hour_truncation_uses_utc_and_floors_before_1970(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    assert evaluate(spark, utc_date, [pre_epoch, at(86399)], "timestamp") == {
        pre_epoch: date(1969, 12, 31),
        at(86399): date(2026, 1, 1),
    }
    hours = evaluate(
        spark, lambda value: floor_time(value, HOUR), [pre_epoch, at(3600)], "timestamp"
    )
    assert hours == {
        pre_epoch: pre_epoch.replace(minute=0, second=0),
        at(3600): at(3600),
    }


def test_decodes_orbital_elements(spark):
    lines = make_element_lines(
        7,
        "26032.50000001",
        98.7654,
        10.5,
        0.0012345,
        200.25,
        359.9999,
        14.12345678,
        "-12345-3",
    )
    (actual,) = records(
        make_df(spark, "line1 string, line2 string", [lines]).withColumns(
            element_columns()
        )
    )
    assert actual["epoch"] == datetime(2026, 2, 1, 12, 0, 0, 864, UTC)
    assert list(actual.values())[3:] == [
        -0.12345e-3,
        98.7654,
        10.5,
        200.25,
        359.9999,
        0.0012345,
        14.12345678,
    ]


def test_epoch_year_pivots_at_57_and_day_zero_falls_in_previous_year(spark):
    tles = [
        make_element_lines(1, epoch)
        for epoch in ("57001.00000000", "56001.00000000", "26  0.50000000")
    ]
    expected = [
        datetime(1957, 1, 1, tzinfo=UTC),
        datetime(2056, 1, 1, tzinfo=UTC),
        at(-43200),
    ]
    assert (
        evaluate_on_element_lines(spark, element_columns()["epoch"], tles) == expected
    )


def test_decodes_decimal_alpha5_and_base36_object_numbers(spark):
    cases = {
        "00042": 42,
        "   42": 42,
        "A0000": 100000,
        "J0001": 180001,
        "Z9999": 339999,
        "a0000": 16796160,
        "zzzzz": 36**5 - 1,
    }
    tles = [make_element_lines(satnum) for satnum in cases]
    assert evaluate_on_element_lines(
        spark, when(decodes(), object_number()), tles
    ) == list(cases.values())


# Each corruption is synthetic and given as (line index, 1-based column, replacement text).
@pytest.mark.parametrize(
    ("damages", "still_decodes"),
    [
        (
            [
                (0, 69, "x"),
                (1, 3, "?????"),
                (0, 34, "garbage"),
                (0, 21, "366.99999999"),
                (0, 10, "Øë"),
            ],
            True,
        ),
        (
            [
                (0, 3, "I0001"),
                (0, 3, "42   "),
                (0, 19, " 6"),
                (0, 21, "367.00000000"),
                (0, 54, " 1234-3 "),
            ],
            False,
        ),
        (
            [
                (1, 9, "-51.6000"),
                (1, 9, "     516"),
                (1, 27, " 001234"),
                (1, 53, " 0.00000000"),
                (1, 44, "  1.0e01"),
            ],
            False,
        ),
    ],
)
def test_only_corrupt_required_fields_prevent_decoding(spark, damages, still_decodes):
    valid_lines = make_element_lines(1)
    tles = [
        [
            overwrite_at_column(line, column, text) if n == line_index else line
            for n, line in enumerate(valid_lines)
        ]
        for line_index, column, text in damages
    ]
    assert evaluate_on_element_lines(spark, decodes(), tles) == [still_decodes] * len(
        tles
    )


def test_truncated_required_fields_prevent_decoding(spark):
    line1, line2 = make_element_lines(1)
    tles = [
        (line1[:61], line2[:63]),
        (line1[:60], line2),
        (line1, line2[:62]),
        (None, line2),
    ]
    assert evaluate_on_element_lines(spark, decodes(), tles) == [
        True,
        False,
        False,
        False,
    ]


def test_checksum_validation(spark):
    line = make_element_lines(12345, drag="-12345-3")[0]
    bad_checksum_line = line[:68] + str((int(line[68]) + 1) % 10)
    tles = [(text, "") for text in (line, line + " more", bad_checksum_line, line[:68])]
    assert evaluate_on_element_lines(spark, has_valid_checksum("line1"), tles) == [
        True,
        True,
        False,
        False,
    ]


def test_object_type_uses_first_matching_name_rule(spark):
    cases = {
        "X R/B DEB": "DEBRIS",
        "COMSAT r/b": "ROCKET_BODY",
        "Rocket 1": "ROCKET_BODY",
        "MISSION 1": "SATELLITE",
    }
    cases |= {
        "hubble": "SATELLITE",
        "NOAA 1": "SATELLITE",
        "PROBE 1": "UNKNOWN",
        None: "UNKNOWN",
    }
    assert evaluate(spark, type_from_name, cases) == cases


def test_object_type_falls_back_to_filename_only_when_no_name_rule_matches(spark):
    cases = {
        "active_1.tle": "SATELLITE",
        "active_debris.tle": "SATELLITE",
        "x_debris.tle": "DEBRIS",
        "misc.tle": "UNKNOWN",
    }
    assert (
        evaluate(
            spark,
            lambda file: type_from_name(lit("PROBE"), type_from_file(file)),
            cases,
        )
        == cases
    )
    assert set(
        evaluate(
            spark,
            lambda file: type_from_name(lit("A R/B"), type_from_file(file)),
            cases,
        ).values()
    ) == {"ROCKET_BODY"}
