from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from dockroutes.functions import keys, times
from dockroutes.functions.geo import great_circle_km
from dockroutes.functions.text import csv_fields, csv_value
from dockroutes.periods import Period
from dockroutes.schemas import DOUBLE, TEXT, TIME, build_schema
from tests.support import time_at, create_df

DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def evaluate_column_function(spark, function, data_type, cases):
    """Apply a column function to each tuple of arguments."""
    column_names = [f"a{position}" for position in range(len(cases[0]))]
    df = create_df(spark, build_schema(**dict.fromkeys(column_names, data_type)), cases)
    return [
        value for [value] in df.select(function(*map(F.col, column_names))).collect()
    ]


def assert_function_results(spark, function, data_type, expected):
    cases = [case if isinstance(case, tuple) else (case,) for case in expected]
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, data_type, cases)))
        == expected
    )


def test_parse_slashed_time_requires_valid_timestamp_in_exact_format(spark):
    expected = {
        "9/1/2016 0:06:11": datetime(2016, 9, 1, 0, 6, 11),
        "02/29/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "3/10/2024 02:30:00": DST_GAP_TIME,
        "2/29/2023 10:00:00": None,
        "13/1/2024 10:00:00": None,
        "1/1/2024 24:00:00": None,
        "1/1/2024 10:00:60": None,
        "1/1/2024 10:0:00": None,
        "1/1/24 10:00:00": None,
        "1/1/2024 10:00:00\n": None,
        "2024-01-01 10:00:00": None,
        None: None,
    }
    assert_function_results(spark, times.parse_slashed_time, TEXT, expected)


def test_parse_packed_time_requires_valid_fourteen_digit_timestamp(spark):
    expected = {
        "20240310023000": DST_GAP_TIME,
        "2016091000000": None,
        "202401010000000": None,
        "20240230000000": None,
        "20240101000060": None,
        "+0240101000000": None,
        "２0240101000000": None,
    }
    assert_function_results(spark, times.parse_packed_time, TEXT, expected)


def test_seconds_between_rounds_down_and_ignores_dst(spark):
    expected = {
        (time_at(), time_at(seconds=1.9)): 1,
        (time_at(), time_at(seconds=-0.5)): -1,
        (time_at(), time_at(seconds=-1)): -1,
        (datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4)): 3 * 3600,
        (datetime(2023, 11, 5, 0), datetime(2023, 11, 5, 3)): 3 * 3600,
        (time_at(), None): None,
    }
    assert_function_results(spark, times.seconds_between, TIME, expected)


def test_hour_start_preserves_hour_in_dst_gap(spark):
    assert_function_results(
        spark, times.hour_start, TIME, {DST_GAP_TIME: datetime(2024, 3, 10, 2)}
    )


def test_time_key_zero_pads_fields_and_truncates_fractional_seconds(spark):
    expected = {
        datetime(2016, 9, 9, 8): 20160909080000,
        datetime(2016, 11, 1): 20161101000000,
        datetime(2016, 1, 11, 0, 0, 59, 999999): 20160111000059,
        DST_GAP_TIME: 20240310023000,
        None: None,
    }
    assert_function_results(spark, keys.time_key, TIME, expected)


def test_route_keys_do_not_collide(spark):
    expected = {
        ("1", "23"): "1>23",
        ("12", "3"): "12>3",
        ("", " "): "> ",
        ("9>B", "1"): None,
        ("1", None): None,
    }
    assert_function_results(spark, keys.route_key, TEXT, expected)


def parse_csv_reference(line):
    """Parse a CSV record one character at a time and return its values, or None if malformed."""
    values, state = [""], "fresh"
    for character in line:
        if character == '"':
            if state == "bare":
                return None
            values[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character == "," and state != "quoted":
            values, state = [*values, ""], "fresh"
        elif state == "closed":
            return None
        else:
            values[-1] += character
            state = "bare" if state == "fresh" else state
    return None if state == "quoted" else values


def test_csv_parsing_matches_reference_for_all_short_lines(spark):
    def parse_first_three_fields(line):
        fields = csv_fields(line, 3)
        return F.when(
            fields.isNotNull(), F.array(*(csv_value(fields, n) for n in range(3)))
        )

    expected = {}
    for length in range(8):
        for line in map("".join, product('",a\n', repeat=length)):
            values = parse_csv_reference(line)
            expected[line] = values and [
                value or None for value in [*values, "", ""][:3]
            ]
    assert_function_results(spark, parse_first_three_fields, TEXT, expected)


def test_great_circle_distance(spark):
    cases = [
        (0, 0, 0, 1),
        (46.5, -33.2, 46.5, -33.2),
        (10, 20, -10, -160),
        (1, 1, None, 1),
    ]
    one_degree_km, same_point_km, antipodal_km, null_input_km = (
        evaluate_column_function(spark, great_circle_km, DOUBLE, cases)
    )
    assert (one_degree_km, antipodal_km) == pytest.approx(
        (111.195, 20015.087), abs=1e-3
    )
    assert (same_point_km, null_input_km) == (0, None)


def test_period_rejects_timezone_aware_bounds():
    with pytest.raises(ValueError, match="time zone"):
        Period(datetime(2024, 1, 1, tzinfo=UTC), time_at())
