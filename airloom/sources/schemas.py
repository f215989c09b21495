"""Schemas for the input tables and for the records in landed pages.

Station and sensor records use the camelCase form of these field names.
"""

_ID_NAME_STRUCT = "struct<id: bigint, name: string>"
_PARAMETER_STRUCT = (
    "struct<id: bigint, name: string, units: string, display_name: string>"
)
_COORDINATES_STRUCT = "struct<latitude: double, longitude: double>"
_DATETIME_STRUCT = "struct<utc: string, local: string>"

_STATION_FIELDS = f"""
    id bigint,
    name string,
    locality string,
    timezone string,
    country struct<id: bigint, code: string, name: string>,
    owner {_ID_NAME_STRUCT},
    provider {_ID_NAME_STRUCT},
    is_mobile boolean,
    is_monitor boolean,
    instruments array<{_ID_NAME_STRUCT}>,
    sensors array<struct<id: bigint, name: string, parameter: {_PARAMETER_STRUCT}>>,
    coordinates {_COORDINATES_STRUCT},
    licenses array<struct<
        id: bigint, name: string, attribution: struct<name: string, url: string>,
        date_from: string, date_to: string>>,
    bounds array<double>,
    distance double
"""

STATION_RECORD_SCHEMA = f"{_STATION_FIELDS}, datetime_first {_DATETIME_STRUCT}, datetime_last {_DATETIME_STRUCT}"

SENSOR_RECORD_SCHEMA = f"""
    id bigint,
    name string,
    parameter {_PARAMETER_STRUCT},
    datetime_first {_DATETIME_STRUCT},
    datetime_last {_DATETIME_STRUCT},
    coverage struct<
        expected_count: int, expected_interval: string,
        observed_count: int, observed_interval: string,
        percent_complete: double, percent_coverage: double,
        datetime_from: {_DATETIME_STRUCT}, datetime_to: {_DATETIME_STRUCT}>,
    latest struct<datetime: {_DATETIME_STRUCT}, value: double, coordinates: {_COORDINATES_STRUCT}>,
    summary struct<min: double, max: double, avg: double>
"""

# Field names match the source JSON keys. `value` may also arrive as a numeric string.
MEASUREMENT_RECORD_SCHEMA = f"""
    value double,
    parameter struct<name: string, units: string>,
    period struct<datetimeFrom: {_DATETIME_STRUCT}>,
    locationId bigint,
    location_id bigint
"""

INPUT_TABLE_SCHEMAS = {
    "stations": (
        f"{_STATION_FIELDS}, datetime_first_utc timestamp_ltz, datetime_last_utc timestamp_ltz"
    ),
    "sensors": SENSOR_RECORD_SCHEMA,
    "measurements": """
        record_id bigint, sensor_id bigint, location_id bigint,
        parameter string, value double, unit string,
        datetime_utc timestamp_ltz, datetime_local timestamp_ntz, fetched_at timestamp_ltz
    """,
    "station_pages": "page_id bigint, location_id bigint, fetched_at timestamp_ltz, body string",
    "sensor_pages": "page_id bigint, sensor_id bigint, fetched_at timestamp_ltz, body string",
    "measurement_pages": (
        "page_id bigint, sensor_id bigint, fetched_at timestamp_ltz, body string, page_no int"
    ),
    "condition_requests": (
        "request_id bigint, requested_at timestamp_ltz, location_name string, location_id bigint"
    ),
    "comparison_requests": (
        "request_id bigint, requested_at timestamp_ltz, locations array<string>, period_hours int"
    ),
}
