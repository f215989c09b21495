"""DuckDB batch SQL equivalents of the final tables produced by `summaries`."""

from airloom.plans.network_sql import STATION_READINGS

LATEST_DELIVERIES = f"""
WITH {STATION_READINGS}
SELECT location_name, l.location_id, city, country_code, parameter, value, unit, datetime_local,
    latitude, longitude, sensor_id, datetime_utc
FROM deliveries JOIN listing l USING (sensor_id)
QUALIFY row_number() OVER (PARTITION BY l.location_id, parameter
    ORDER BY datetime_utc DESC, sensor_id, record_id DESC) = 1
"""

SLIDING_STATISTICS = f"""
WITH {STATION_READINGS},
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, datetime_utc) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM station_readings
)
SELECT location_id, parameter, unit, window_start, count(*) AS reading_count,
    avg(value) AS avg_pollution, max(value) AS peak_pollution, min(value) AS min_pollution
FROM windowed GROUP BY ALL
"""
