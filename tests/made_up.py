"""Synthetic test data for a small sensor network, covering a wide range of edge cases.

The data is skewed: one high-frequency sensor produces a third of the measurements, and one
reading has hundreds of duplicates.
"""

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.functions.air_index import MASS_UNIT
from airloom.sources.schemas import INPUT_TABLE_SCHEMAS

START = dt.datetime(2025, 10, 22, tzinfo=dt.UTC)
HOURS = 15 * 24
FAST_SENSOR, LARGE_ID = 31, 2**40

# Sensor ID -> (parameter, unit, sampling interval in minutes, number of readings).
_SENSORS = {
    11: ("o3", MASS_UNIT, 60, HOURS),
    12: ("temperature", "c", 150, 140),
    13: ("relativehumidity", "%", 300, 70),
    21: ("o3", MASS_UNIT, 60, 190),
    FAST_SENSOR: ("o3", MASS_UNIT, 7.001, 900),
    32: ("no2", MASS_UNIT, 60, 60),
    41: ("o3", "ppm", 15, 50),
    77: ("pm25", MASS_UNIT, 1440, 5),
    LARGE_ID: ("o3", MASS_UNIT, 60, 300),
}


def at(hours: float) -> dt.datetime:
    """Return the timestamp that is `hours` hours after `START`."""
    return START + dt.timedelta(hours=hours)


def arrow_table(rows: list[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list[dict | tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    schema = INPUT_TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def response_body(results) -> str:
    """Return the JSON body of an API response page containing `results`."""
    return json.dumps({"meta": {"found": 1}, "results": results}, indent=1)


def api_measurement(hours: float, value, **overrides) -> dict:
    """Build an ozone measurement record in the source API's format."""
    local_time = at(hours).astimezone(dt.timezone(dt.timedelta(hours=2)))
    start = {
        "utc": at(hours).isoformat().replace("+00:00", "Z"),
        "local": local_time.isoformat(),
    }
    parameter = {"name": "o3", "units": MASS_UNIT}
    return {
        "value": value,
        "parameter": parameter,
        "period": {"datetimeFrom": start},
    } | overrides


def edge_case_tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    return {
        "stations": _stations(),
        "sensors": _sensors(),
        "measurements": _measurements(),
        "station_pages": _pages(_station_responses()),
        "sensor_pages": _pages(_sensor_responses()),
        "measurement_pages": _pages(_measurement_responses()),
        "condition_requests": _condition_requests(),
        "comparison_requests": _comparison_requests(),
    }


def _stations() -> list[dict]:
    def make_sensor(sensor_id, name="sensor"):
        return {
            "id": sensor_id,
            "name": name,
            "parameter": {"id": 1, "display_name": "O₃"},
        }

    def make_station(station_id, name, coordinates, sensors, city="Port", country="IT"):
        return {
            "id": station_id,
            "name": name,
            "locality": city,
            "timezone": "Europe/Rome",
            "country": country and {"code": country},
            "coordinates": coordinates
            and {"latitude": coordinates[0], "longitude": coordinates[1]},
            "sensors": sensors,
        }

    return [
        make_station(
            1,
            "Harbour",
            (45.0, 9.0),
            [make_sensor(11), make_sensor(12), make_sensor(13)],
        ),
        make_station(
            2,
            "Harbour",
            (45.008, 9.0),
            [make_sensor(21), make_sensor(21, "again"), make_sensor(11)],
        ),
        make_station(
            3,
            'L\'Alta "centro"',
            (45.016, 9.0),
            [make_sensor(FAST_SENSOR), make_sensor(32)],
            "Hill",
        ),
        make_station(
            4,
            None,
            None,
            [None, make_sensor(None), make_sensor(0), make_sensor(41)],
            None,
            None,
        ),
        make_station(5, "Nowhere", (0.0, 0.0), None),
        make_station(6, "東", (-16.8, 179.999), [], country="FJ"),
        make_station(7, " West ", (-16.8, -179.999), [make_sensor(71)], country="FJ"),
        make_station(8, "Twin", (45.0, 9.0), []),
        make_station(9, "Lost", (math.nan, 200.0), [make_sensor(32)]),
        make_station(LARGE_ID, "Far " * 500, (45.3, 9.1), [make_sensor(LARGE_ID)]),
    ]


def _sensors() -> list[dict]:
    sensors_with_metadata = [
        {
            "id": sensor_id,
            "coverage": {
                "percent_coverage": 90.0 + sensor_id % 20,
                "observed_count": 5,
            },
            "datetime_first": {"utc": "2024-02-29T00:00:00Z"},
            "datetime_last": {"utc": "not a time"},
        }
        for sensor_id in (11, 11, 12, 21, FAST_SENSOR, 41, 55, LARGE_ID)
    ]
    return [*sensors_with_metadata, {"id": 32}]


def _measurements() -> list[dict]:
    rng = random.Random(1)
    rows = [row for sensor_id in _SENSORS for row in _readings(sensor_id, rng)]
    invalid_overrides = [{"value": value} for value in (None, math.nan, math.inf)] + [
        {"datetime_utc": None}
    ]
    metadata_overrides = [
        {"parameter": None},
        {"unit": None},
        {"datetime_local": None},
        {"parameter": "so2"},
    ]
    value_overrides = [
        {"value": value} for value in (0.0, -999.0, 9999.0, 108.0, 140.0, 0.005)
    ] + [{}]
    for override in (invalid_overrides + metadata_overrides + value_overrides) * 4:
        rows.append(
            rng.choice(rows)
            | override
            | {"fetched_at": at(HOURS + rng.choice([-18, 6]))}
        )
    rows += [rows[200] | {"value": rng.choice([50.0, 50.0, 150.0])} for _ in range(500)]
    pre_epoch_time = dt.datetime(1969, 12, 31, 23, 59, 59, 500, dt.UTC)
    rows.append(rows[0] | {"sensor_id": 88, "datetime_utc": pre_epoch_time})

    records = [row | {"record_id": i * 50_000} for i, row in enumerate(rows)]
    records += rng.sample(records, 30)
    rng.shuffle(records)
    return records


def _readings(sensor_id: int, rng: random.Random) -> list[dict]:
    """Generate a noisy daily cycle with an outage, a flatline and a long pollution episode."""
    parameter, unit, interval_minutes, n_readings = _SENSORS[sensor_id]
    readings = []
    for index in range(n_readings):
        hours = HOURS - (n_readings - index) * interval_minutes / 60
        value = round(95 + 50 * math.sin(hours * math.tau / 24) + rng.gauss(0, 12), 2)
        value = 42.1 if 20 <= index < 48 else value + 150 * (300 <= index < 380)
        row = {
            "sensor_id": sensor_id,
            "location_id": rng.choice([None, sensor_id // 10, sensor_id // 10, 5]),
            "parameter": parameter,
            "value": value,
            "unit": unit,
            "datetime_utc": at(hours),
            "datetime_local": at(hours + 5.75).replace(tzinfo=None),
            "fetched_at": at(
                min(hours // 24 + rng.choice([1, 1, 1, 9]), HOURS / 24) * 24 + 6
            ),
        }
        if not 55 <= index < 90 and rng.random() > 0.02:
            readings.append(row)
    return readings


def _pages(responses: list[tuple[int, str]]) -> list[tuple]:
    # Append synthetic malformed and empty response bodies.
    invalid_bodies = [
        None,
        "",
        "<html>502</html>",
        '{"results": [{"id": 1',
        "[]",
        "{}",
        response_body(None),
    ]
    responses = [
        *responses,
        *((responses[0][0], body) for body in [*invalid_bodies, response_body([])]),
    ]
    return [
        (page_id, requested_id, at(HOURS + 30 + page_id), body)
        for page_id, (requested_id, body) in enumerate(responses, start=1)
    ]


def _station_responses() -> list[tuple[int, str]]:
    relocated_station = {
        "sensors": [{"id": 11}, {"id": 14}, {"id": None}],
        "coordinates": {"longitude": 9.5, "latitude": 45},
        "licenses": {"id": 3},
        "datetimeFirst": {"utc": "2020-01-01T00:00:00+00:00"},
        "isMobile": True,
        "id": 1,
        "name": "Harbour\né",
    }
    new_station = {
        "id": 10,
        "name": "New",
        "sensors": [{"id": 101}],
        "bounds": [1, 2.5],
        "extra": [1],
    }
    alternating_updates = [{"id": 8, "name": f"Twin {i // 7 % 2}"} for i in range(250)]
    return [
        (1, response_body([relocated_station | {"name": "Pier"}, relocated_station])),
        (10, response_body(new_station)),
        (10, response_body([7, new_station, {"id": None, "name": "Nameless"}])),
        *((8, response_body(record)) for record in alternating_updates),
    ]


def _sensor_responses() -> list[tuple[int, str]]:
    metadata = {
        "parameter": {"name": "o3", "units": MASS_UNIT, "displayName": "O₃"},
        "coverage": {"expectedCount": 10, "percentCoverage": 101},
        "latest": {"datetime": {"local": "2025-11-06T00:30:00+05:45"}, "value": 1.5},
        "datetimeLast": {"utc": "2025-02-30T00:00:00Z"},
    }
    records = [{"id": sensor_id} | metadata for sensor_id in (11, 14, 55, 101, 0)] + [
        {"id": 11}
    ]
    return [(record["id"], response_body(record)) for record in records]


def _measurement_responses() -> list[tuple[int, str]]:
    edge_case_values = [" 12.5 ", "1e2", "NaN", "junk", None, True, -3]
    edge_case_records = [
        *(
            api_measurement(HOURS - 9 + offset, value)
            for offset, value in enumerate(edge_case_values)
        ),
        api_measurement(HOURS + 1, 1.0, parameter="o3", locationId=None, location_id=4),
        api_measurement(HOURS + 2, 2.0, location_id=4),
        api_measurement(HOURS + 2, 3.0, locationId=LARGE_ID),
        api_measurement(0, 4.0, period=None),
        api_measurement(0, 5.0, period={"datetimeFrom": {"utc": ""}}),
        api_measurement(
            0, 6.0, period={"datetimeFrom": {"utc": "2025-13-01T00:00:00Z"}}
        ),
    ]
    multi_week_records = [
        api_measurement(hours, 70.25) for hours in range(-240, HOURS + 72, 12)
    ]
    return [
        (11, response_body(multi_week_records)),
        (11, response_body(edge_case_records)),
        (11, response_body(api_measurement(HOURS - 12, 181.0))),
        (101, response_body(multi_week_records[-9:])),
        (999, response_body(multi_week_records[-9:])),
    ]


def _request_times() -> list[dt.datetime]:
    return [
        at(hours) for hours in (-5, 0, 100, 257.3, 263, 300.01, HOURS - 1, HOURS + 40)
    ]


def _condition_requests() -> list[tuple]:
    station_names = ["Harbour", "harbour", 'L\'Alta "centro"', "Twin", "", None]
    request_params = [
        (name, station_id)
        for name in station_names
        for station_id in (None, 0, 2, 3, 404)
    ]
    requests = [
        (timestamp, *params)
        for timestamp in _request_times()
        for params in request_params
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _comparison_requests() -> list[tuple]:
    station_names = [
        "Harbour",
        'L\'Alta "centro"',
        "Lost",
        "Far " * 500,
        "Twin",
        None,
        "Harbour",
    ]
    request_params = [
        (station_names, hours) for hours in (None, -1, 0, 1, 2, 17, 33, 168, 2**31 - 1)
    ]
    request_params += [(None, 24), ([], 24), (["Lost"], 24)]
    requests = [
        (timestamp, *params)
        for timestamp in _request_times()
        for params in request_params
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]
