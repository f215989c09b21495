"""DuckDB SQL equivalents of the `ingest` queries."""

from airloom.plans.network_sql import LISTING, READINGS
from airloom.plans.scans_sql import MEASUREMENT_RECORDS, SENSOR_RECORDS, STATION_RECORDS

RAW_COLUMNS = (
    "sensor_id, location_id, parameter, value, unit, datetime_utc, datetime_local"
)

# The latest valid record per key among the rows matching `{condition}`.
LAST_MEASUREMENTS = f"""
    SELECT {RAW_COLUMNS} FROM measurement_records
    WHERE value IS NOT NULL AND datetime_utc IS NOT NULL AND {{condition}}
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, datetime_utc ORDER BY page_id DESC, record_pos DESC) = 1
"""

IN_LAST_WEEK = """
    (SELECT max(fetched_at)::DATE FROM measurement_pages) - datetime_utc::DATE BETWEEN 0 AND 7
"""

NEW_STATIONS = f"""{STATION_RECORDS},
new_stations AS (
    SELECT * FROM station_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, record_pos DESC) = 1
)"""

MERGED_STATIONS = f"""
WITH {NEW_STATIONS}
SELECT id, name, locality, timezone, country_code, provider_name, is_mobile, is_monitor, latitude,
    longitude, len(sensor_ids)::INT AS sensor_count, len(instrument_ids)::INT AS instrument_count,
    len(license_ids)::INT AS license_count, datetime_first_utc, datetime_last_utc,
    CASE WHEN id IN (SELECT id FROM stations) THEN 'updated' ELSE 'inserted' END AS action
FROM new_stations
UNION ALL
SELECT id, name, locality, timezone, country.code, provider.name, is_mobile, is_monitor,
    coordinates.latitude, coordinates.longitude, coalesce(len(sensors), 0)::INT,
    coalesce(len(instruments), 0)::INT, coalesce(len(licenses), 0)::INT, datetime_first_utc,
    datetime_last_utc, 'kept'
FROM stations ANTI JOIN new_stations USING (id)
"""

MERGED_SENSORS = f"""
WITH {SENSOR_RECORDS}, {LISTING},
new_sensors AS (
    SELECT * FROM sensor_records
    WHERE id IS NOT NULL AND sensor_id <> 0 AND sensor_id IN (SELECT sensor_id FROM listing)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, record_pos DESC) = 1
)
SELECT id, name, parameter_name, parameter_units, expected_count, observed_count, percent_coverage,
    latest_value, last_utc_text,
    CASE WHEN id IN (SELECT id FROM sensors) THEN 'updated' ELSE 'inserted' END AS action
FROM new_sensors
UNION ALL
SELECT DISTINCT id, name, parameter.name, parameter.units, coverage.expected_count,
    coverage.observed_count, coverage.percent_coverage, latest.value, datetime_last.utc, 'kept'
FROM sensors ANTI JOIN new_sensors USING (id)
"""

_IS_STORED_SENSOR = "sensor_id IN (SELECT id FROM sensors)"
_IN_BACKFILL = "datetime_utc::DATE BETWEEN DATE '2025-10-15' AND DATE '2025-11-05'"

MERGED_MEASUREMENTS = f"""
WITH {MEASUREMENT_RECORDS}, {READINGS},
loaded AS ({LAST_MEASUREMENTS.format(condition=f"{_IS_STORED_SENSOR} AND {IN_LAST_WEEK}")})
SELECT loaded.*, CASE WHEN record_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM loaded LEFT JOIN readings USING (sensor_id, datetime_utc)
UNION ALL
SELECT {RAW_COLUMNS}, 'kept' FROM readings ANTI JOIN loaded USING (sensor_id, datetime_utc)
"""

BACKFILLED_MEASUREMENTS = f"""
WITH {MEASUREMENT_RECORDS}
{LAST_MEASUREMENTS.format(condition=f"{_IS_STORED_SENSOR} AND {_IN_BACKFILL}")}
"""

REJECTED_MEASUREMENTS = f"""
WITH {MEASUREMENT_RECORDS}
SELECT * FROM (
    SELECT page_id, 0 AS record_pos, sensor_id, CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN answer IS NULL THEN 'bad_json'
        WHEN coalesce(json_type(answer, '$.results'), '') NOT IN ('ARRAY', 'OBJECT')
            THEN 'no_results' END AS reason
    FROM measurement_answers
    UNION ALL
    SELECT page_id, record_pos, sensor_id, CASE
        WHEN value_text IS NULL THEN 'no_value'
        WHEN value IS NULL THEN 'bad_value'
        WHEN coalesce(utc_text, '') = '' THEN 'no_time'
        WHEN datetime_utc IS NULL THEN 'bad_time' END
    FROM measurement_records
) WHERE reason IS NOT NULL
"""

MERGED_LOADS = f"""
WITH sides AS (
    SELECT DISTINCT *,
        fetched_at::DATE = (SELECT max(fetched_at)::DATE FROM measurements) AS is_source
    FROM measurements
)
SELECT record_id, {RAW_COLUMNS}, CASE
    WHEN NOT is_source THEN 'kept'
    WHEN datetime_utc IS NOT NULL AND bool_or(NOT is_source) OVER same_key THEN 'updated'
    ELSE 'inserted' END AS action
FROM sides
WINDOW same_key AS (PARTITION BY sensor_id, datetime_utc)
QUALIFY datetime_utc IS NULL
    OR row_number() OVER (same_key ORDER BY is_source DESC, record_id DESC) = 1
"""
