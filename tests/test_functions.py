"""Boundary and edge-case tests for column expressions."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import array, col, day, struct

from airloom.functions import air_index, calendar, geo, numbers, times
from airloom.functions.errors import error_metrics
from tests.made_up import make_df


def evaluate(spark, column_fn, inputs, data_type):
    """Apply a column function to each input and return the results as a list."""
    df = make_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return df.select(column_fn(col("x"))).toArrow()[0].to_pylist()


def test_aqi_and_category_at_breakpoints(spark):
    expected = {
        -10.8: (-5.0, "Good"),
        0.0: (0.0, "Good"),
        108.0: (50.0, "Good"),
        108.01: (51.0, "Moderate"),
        140.0: (100.0, "Moderate"),
        170.0: (150.0, "Unhealthy for Sensitive Groups"),
        210.0: (200.0, "Unhealthy"),
        305.0: (250.5, "Very Unhealthy"),
        400.0: (300.0, "Very Unhealthy"),
        401.0: (300.0, "Hazardous"),
        None: (None, None),
    }
    actual = evaluate(
        spark, lambda x: struct(*air_index.index_columns(x)), expected, "double"
    )
    assert [(row["aqi"], row["category"]) for row in actual] == list(expected.values())


def test_health_risk_lower_bounds_are_inclusive(spark):
    bands = evaluate(
        spark, air_index.health_risk, [59.99, 60.0, 100.0, 180.0, None], "double"
    )
    assert bands == [
        "Low (Good)",
        "Moderate",
        "High (Unhealthy)",
        "Hazardous",
        "Hazardous",
    ]
    assert evaluate(
        spark, lambda x: air_index.health_risk(x, None), [None], "double"
    ) == [None]


def test_parses_only_finite_decimal_numbers(spark):
    valid = {" 1.5\t": 1.5, "-2e3": -2000.0, ".5": 0.5, "+7.": 7.0}
    invalid = ["", "NaN", "Infinity", "1e999", "1,5", "12f", "0x1p3", None]
    parsed = evaluate(spark, numbers.parse_finite, [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    inputs = [-11, -10, -1, 0, 9, 2**62 + 1]
    actual = evaluate(spark, lambda x: numbers.floor_div(x, 10), inputs, "bigint")
    assert actual == [number // 10 for number in inputs]


def test_rounds_half_away_from_zero(spark):
    inputs = [0.5, 2.5, -2.5, 0.49999999999999994, -0.4, 1e300]
    actual = evaluate(spark, numbers.round_to_whole, inputs, "double")
    assert list(map(str, actual)) == ["1.0", "3.0", "-3.0", "0.0", "0.0", "1e+300"]


def test_magnitude_buckets_are_monotonic(spark):
    sorted_inputs = [-1e308, -2.0, -1e-300, 0.0, 5e-324, 0.5, 1.0, 1.01, 1e308]
    buckets = evaluate(
        spark, lambda x: numbers.magnitude_bucket(x, 256), sorted_inputs, "double"
    )
    assert buckets == sorted(set(buckets))


def test_timestamp_parsing_ignores_session_time_zone(strained):
    inputs = [
        "2024-07-01T00:30:00.25+02:00",
        "2024-07-01T00:30Z",
        "2024-07-01 00:30:00",
    ]
    local_time = dt.datetime(2024, 7, 1, 0, 30)
    instant = local_time.replace(tzinfo=dt.UTC)
    fraction = dt.timedelta(seconds=0.25)

    def parse_with(parser):
        return evaluate(strained, parser, inputs, "string")

    utc_offset = dt.timedelta(hours=2)
    assert parse_with(times.parse_wall_clock) == [
        local_time + fraction,
        local_time,
        local_time,
    ]
    assert parse_with(times.parse_instant) == [
        instant + fraction - utc_offset,
        instant,
        None,
    ]
    assert parse_with(lambda x: day(times.utc_date(times.parse_instant(x)))) == [
        30,
        1,
        None,
    ]


@pytest.mark.parametrize("parse", [times.parse_instant, times.parse_wall_clock])
def test_invalid_timestamps_parse_to_null(spark, parse):
    inputs = [
        "",
        "2025",
        "now",
        "12:00:00",
        "2025-02-30T00:00:00Z",
        "2025-01-01T25:00:00Z",
        None,
    ]
    assert set(evaluate(spark, parse, inputs, "string")) == {None}


def test_calendar_fields_use_local_time(strained):
    def extract_fields(local_time):
        fields = calendar.calendar_fields(local_time)
        return array(
            *(fields[name] for name in ("day_of_week", "week_of_year", "is_rush_hour"))
        )

    # The second timestamp does not exist in the session time zone: it falls in the spring DST gap.
    local_times = [dt.datetime(2024, 12, 30, 7), dt.datetime(2025, 9, 28, 3), None]
    actual = evaluate(strained, extract_fields, local_times, "timestamp_ntz")
    assert actual == [[2, 1, 1], [1, 39, 0], [None, None, None]]


def test_maps_each_month_to_season(spark):
    def extract_season(local_time):
        return calendar.calendar_fields(local_time)["season"]

    local_times = [dt.datetime(2025, month, 1) for month in range(1, 13)]
    assert evaluate(spark, extract_season, local_times, "timestamp_ntz") == [
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        1,
    ]


def test_distance_across_date_line_and_pole(spark):
    pairs = [
        [(0, 179.5), (0, -179.5)],
        [(89.5, 0), (89.5, 180)],
        [(12, 3)] * 2,
        [(0, 0), (0, 180)],
    ]
    data_type = "array<struct<latitude: double, longitude: double>>"
    actual = evaluate(spark, lambda x: geo.distance_km(x[0], x[1]), pairs, data_type)
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    assert actual == pytest.approx(
        [km_per_degree, km_per_degree, 0, 180 * km_per_degree]
    )


def test_error_metrics_match_hand_computed_values(spark):
    rows = [
        ("varied", 0.0, 1.0),
        ("varied", 4.0, 1.0),
        ("flat", 0.0, 2.0),
        ("flat", 0.0, 2.0),
    ]
    grouped = make_df(
        spark, rows, "kind string, actual double, predicted double"
    ).groupBy("kind")
    flat_metrics, varied_metrics = sorted(
        grouped.agg(*error_metrics(col("actual"), col("predicted"))).collect()
    )
    assert flat_metrics[1:] == (2.0, 2.0, None, None)
    assert varied_metrics[1:] == pytest.approx((2.0, math.sqrt(5), 1 - 5 / 4, 75.0))
