"""Network views in DuckDB SQL, as common table expressions shared by the other queries.

All queries expect the input tables to be registered as views of the same name, and the session time
zone to be UTC.
"""

IS_OZONE = "parameter = 'o3' AND unit = 'µg/m³'"

READINGS = """
deliveries AS (
    SELECT * FROM measurements WHERE datetime_utc IS NOT NULL AND isfinite(value)
),
readings AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY sensor_id, datetime_utc ORDER BY record_id DESC) = 1
)"""

LISTING = """
listing AS (
    SELECT DISTINCT entry.id AS sensor_id, id AS location_id, name AS location_name,
        locality AS city, country.code AS country_code, coordinates.latitude AS latitude,
        coordinates.longitude AS longitude, timezone
    FROM (SELECT *, unnest(sensors) AS entry FROM stations)
    WHERE entry.id IS NOT NULL
)"""

STATION_READINGS = f"""{READINGS}, {LISTING},
all_readings AS (
    SELECT r.* EXCLUDE (location_id), l.* EXCLUDE (sensor_id)
    FROM readings r LEFT JOIN listing l ON r.sensor_id = l.sensor_id
),
station_readings AS (SELECT * FROM all_readings WHERE location_id IS NOT NULL)"""
