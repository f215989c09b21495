"""DuckDB reference query for the enriched table."""

from airloom.plans.metadata_sql import SENSOR_METADATA
from airloom.plans.network_sql import READINGS

ENRICHED = f"""{READINGS},
details AS (
    SELECT *, locality AS city FROM ({SENSOR_METADATA})
    QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id ORDER BY entry_pos) = 1
),
enriched AS (
    SELECT datetime_utc, datetime_local, value, unit, parameter, d.location_id, location_name,
        city, country_code, latitude, longitude, timezone, r.sensor_id, sensor_name,
        parameter_display_name, percent_coverage
    FROM readings r LEFT JOIN details d ON r.sensor_id = d.sensor_id
)"""

ENRICHED_MEASUREMENTS = f"WITH {ENRICHED} SELECT * FROM enriched"
