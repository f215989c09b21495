"""DuckDB SQL equivalents of the `metadata` plans."""

from airloom.plans.network_sql import LISTING, READINGS
from airloom.plans.scans_sql import STATION_RECORDS

SENSOR_FETCH_LIST = f"""
WITH {LISTING}
SELECT sensor_id, count(*) AS station_count, sensor_id IN (SELECT id FROM sensors) AS is_stored
FROM listing WHERE sensor_id <> 0 GROUP BY sensor_id
"""

SENSOR_METADATA = """
SELECT e.id AS location_id, entry_pos, e.name AS location_name, locality, timezone,
    country.code AS country_code, coordinates.latitude AS latitude,
    coordinates.longitude AS longitude, entry.id AS sensor_id, entry.name AS sensor_name,
    entry.parameter.id AS parameter_id, entry.parameter.name AS parameter_name,
    entry.parameter.units AS parameter_units,
    entry.parameter.display_name AS parameter_display_name,
    s.coverage.percent_coverage AS percent_coverage, s.coverage.observed_count AS observed_count,
    s.coverage.expected_count AS expected_count,
    TRY_CAST(s.datetime_first.utc AS TIMESTAMPTZ) AS datetime_first,
    TRY_CAST(s.datetime_last.utc AS TIMESTAMPTZ) AS datetime_last
FROM (
    SELECT *, unnest(sensors) AS entry, generate_subscripts(sensors, 1)::INT AS entry_pos
    FROM stations
) e LEFT JOIN (SELECT DISTINCT * FROM sensors) s ON entry.id = s.id
"""

STATION_CHANGES = f"""
WITH {STATION_RECORDS},
versions AS (
    SELECT page_id, record_pos, id, name, fetched_at, locality, latitude, longitude,
        list_distinct(sensor_ids) AS listed
    FROM station_records WHERE id IS NOT NULL
    UNION ALL
    SELECT NULL, NULL, id, name, NULL, locality, coordinates.latitude, coordinates.longitude,
        coalesce(list_distinct([entry.id FOR entry IN sensors]), [])
    FROM stations
),
compared AS (
    SELECT *, row_number() OVER w = 1 AS is_new,
        name IS DISTINCT FROM lag(name) OVER w AS other_name,
        locality IS DISTINCT FROM lag(locality) OVER w
            OR latitude IS DISTINCT FROM lag(latitude) OVER w
            OR longitude IS DISTINCT FROM lag(longitude) OVER w AS other_place,
        coalesce(lag(listed) OVER w, []) AS listed_before
    FROM versions WINDOW w AS (PARTITION BY id ORDER BY page_id NULLS FIRST, record_pos)
)
SELECT page_id, record_pos, id, name, fetched_at, is_new, other_name AND NOT is_new AS renamed,
    other_place AND NOT is_new AS moved,
    (len(listed) - len(list_intersect(listed, listed_before)))::INT AS sensors_added,
    (len(listed_before) - len(list_intersect(listed, listed_before)))::INT AS sensors_removed
FROM compared
WHERE page_id IS NOT NULL AND (is_new OR renamed OR moved OR sensors_added + sensors_removed > 0)
"""

METADATA_CONFLICTS = f"""
WITH {READINGS}, {LISTING},
owners AS (SELECT sensor_id, list(location_id) AS owners FROM listing GROUP BY sensor_id),
judged AS (
    SELECT sensor_id, datetime_utc, coalesce(len(owners), 0) AS station_count, unnest([
        CASE WHEN owners IS NULL THEN 'unlisted' END,
        CASE WHEN len(owners) > 1 THEN 'shared' END,
        CASE WHEN sensor_id NOT IN (SELECT id FROM sensors) THEN 'no_sensor_row' END,
        CASE WHEN NOT list_contains(owners, location_id) THEN 'other_station' END]) AS problem
    FROM readings LEFT JOIN owners USING (sensor_id)
)
SELECT sensor_id, problem, station_count, count(*) AS reading_count,
    min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc
FROM judged WHERE problem IS NOT NULL GROUP BY ALL
"""
