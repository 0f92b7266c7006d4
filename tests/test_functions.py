"""Tests for column expressions against hand-computed values."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import array
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampNTZType

from kerbline.functions import clock, geometry, text, values


def evaluate(spark, schema: str, rows, expression) -> list:
    df = spark.createDataFrame(list(rows), schema)
    return [row[0] for row in df.select(expression).collect()]


def test_distance_and_bearing(spark):
    schema = ", ".join(
        f"{name} double" for name in (*geometry.PICKUP, *geometry.DROPOFF)
    )
    km_per_degree = 2 * math.pi * 6371 / 360
    cases = {
        (0.0, 0.0, 1.0, 0.0): (km_per_degree, 0),
        (0.0, 0.0, 0.0, 1.0): (km_per_degree, 90),
        (0.0, 0.0, 0.0, -1.0): (km_per_degree, -90),
        (1.0, 0.0, 0.0, 0.0): (km_per_degree, 180),
        (0.0, 179.5, 0.0, -179.5): (km_per_degree, 90),
        (40.75, -73.98, 40.75, -73.98): (0, 0),
        (40.75, None, 40.75, -73.98): (None, None),
    }
    expression = array(geometry.haversine_km(), geometry.bearing_degrees())
    for actual, expected in zip(
        evaluate(spark, schema, cases, expression), cases.values()
    ):
        assert actual == pytest.approx(expected)

    antipodes = [(latitude / 7, 0.0, -latitude / 7, 180.0) for latitude in range(600)]
    actual = evaluate(spark, schema, antipodes, geometry.haversine_km())
    assert actual == pytest.approx([180 * km_per_degree] * 600)


def test_coordinate_bin_rounds_scaled_double_half_to_even(spark):
    rows = zip([40.745, 40.005, -73.975, 0.125, None])
    actual = evaluate(spark, "x double", rows, geometry.coordinate_bin("x"))
    assert actual == [40.74, 40.01, -73.97, 0.12, None]


def test_calendar_fields(spark):
    times = [
        datetime(2016, 1, 1, 0, 30),
        datetime(2016, 1, 3, 23, 59, 59),
        datetime(2016, 1, 4),
    ]
    columns = clock.calendar_columns()
    fields = array(
        *(columns[f"pickup_{n}"] for n in ("weekday", "hour_weekofyear", "week_hour"))
    )
    actual = evaluate(spark, "pickup_datetime timestamp_ntz", zip(times), fields)
    assert actual == [[4, 53, 96], [6, 53, 167], [0, 1, 0]]


def test_nearest_hour_rounds_half_to_even_ignoring_dst_gap(spark):
    times = [datetime(2016, 3, 13, hour, 30) for hour in range(4)]
    nearest = clock.epoch_hour_to_timestamp(clock.nearest_epoch_hour("t"))
    actual = evaluate(spark, "t timestamp_ntz", zip(times), nearest)
    assert [time.hour for time in actual] == [0, 2, 2, 4]


def test_time_bins_round_towards_negative_infinity(spark):
    times = [datetime(1969, 12, 31, 23, 59, 59), datetime(1970, 1, 1, 2, 59, 59)]
    times.append(datetime(1970, 1, 1, 3))
    elapsed = array(*clock.elapsed_time_columns(origin=0).values())
    actual = evaluate(spark, "pickup_datetime timestamp_ntz", zip(times), elapsed)
    assert actual == [[-1, -1], [10799, 0], [10800, 1]]


def test_flag_is_set_only_for_uppercase_y(spark):
    rows = zip(["Y", "N", "y", "Y ", "", None])
    assert (
        evaluate(spark, "store_and_fwd_flag string", rows, values.flag_as_int())
        == [1] + [0] * 5
    )


def test_log_duration_is_null_for_negative_durations(spark):
    actual = evaluate(
        spark, "trip_duration bigint", zip([0, 9, -1, -2]), values.log_duration()
    )
    assert actual == pytest.approx([0, math.log(10), None, None])


def test_polynomial_terms_are_ordered_by_degree(spark):
    terms = values.polynomial_terms(["a", "b", "c"])
    [actual] = evaluate(
        spark, "a int, b int, c int", [(2, 3, 5)], array(*terms.values())
    )
    assert actual == [2, 3, 5, 4, 6, 10, 9, 15, 25]
    assert list(terms)[3:6] == ["a_x_a", "a_x_b", "a_x_c"]


def test_split_fields_ignores_quoted_delimiters(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        ' a ,"""",': [" a ", '"', ""],
        '1,"' + 'x,""' * 50_000 + '"': ["1", 'x,"' * 50_000],
    }
    actual = evaluate(spark, "line string", zip(cases), text.split_fields("line"))
    assert actual == list(cases.values())


# The `unfit` strings are deliberately invalid and must parse to null.
@pytest.mark.parametrize(
    ("data_type", "fit", "unfit"),
    [
        (
            IntegerType(),
            {"-7": -7, "007": 7},
            ["2147483648", "1.0", "+1", " 1", "1\n", "٣"],
        ),
        (LongType(), {"-9223372036854775808": -(2**63)}, ["9223372036854775808", "1L"]),
        (
            DoubleType(),
            {"-73.5": -73.5, "4": 4.0, "1e-5": 1e-5},
            ["1e999", "inf", "1,5", "0x1p3"],
        ),
        (
            TimestampNTZType(),
            {"2016-03-13 02:30:00": datetime(2016, 3, 13, 2, 30)},
            [
                "2015-02-29 00:00:00",
                "2016-1-1 00:00:00",
                "2016-01-01 00:00:60",
                "2016-01-01",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, data_type, fit, unfit):
    actual = evaluate(
        spark, "s string", zip([*fit, *unfit]), text.parse_as("s", data_type)
    )
    assert actual == [*fit.values(), *[None] * len(unfit)]
