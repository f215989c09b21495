"""The daily summary after a refresh, in DuckDB SQL."""

from airloom.plans.ingest_sql import (
    IN_LAST_WEEK,
    LAST_MEASUREMENTS,
    NEW_STATIONS,
    RAW_COLUMNS,
)
from airloom.plans.network_sql import LISTING, READINGS
from airloom.plans.scans_sql import MEASUREMENT_RECORDS, SENSOR_RECORDS
from airloom.plans.summary_sql import SUMMARY_COLUMNS

_IS_LOADED = f"sensor_id IN (SELECT id FROM merged_sensors) AND {IN_LAST_WEEK}"

# The final CTE, `refreshed`, joins each refreshed reading to every station that lists its sensor.
REFRESHED_READINGS = f"""
{NEW_STATIONS}, {SENSOR_RECORDS}, {MEASUREMENT_RECORDS}, {READINGS}, {LISTING},
merged_listing AS (
    SELECT * FROM listing WHERE location_id NOT IN (SELECT id FROM new_stations)
    UNION
    SELECT unnest(sensor_ids), id, name, locality, country_code, latitude, longitude, timezone
    FROM new_stations
),
merged_sensors AS (
    SELECT id FROM sensors
    UNION
    SELECT id FROM sensor_records
    WHERE sensor_id <> 0 AND sensor_id IN (SELECT sensor_id FROM merged_listing)
),
loaded AS ({LAST_MEASUREMENTS.format(condition=_IS_LOADED)}),
merged AS (
    SELECT * FROM loaded
    UNION ALL
    SELECT {RAW_COLUMNS} FROM readings ANTI JOIN loaded USING (sensor_id, datetime_utc)
),
refreshed AS (
    FROM (SELECT * EXCLUDE (location_id) FROM merged) LEFT JOIN merged_listing USING (sensor_id)
)"""

REFRESHED_SUMMARY = f"""
WITH {REFRESHED_READINGS} SELECT {SUMMARY_COLUMNS} FROM refreshed GROUP BY ALL
"""
