"""DuckDB SQL equivalents of the `hourly` queries."""

from airloom.plans.conditions_sql import CATEGORY
from airloom.plans.network_sql import IS_OZONE, READINGS, STATION_READINGS

HOURLY_OZONE = f"""{STATION_READINGS},
hourly_ozone AS (
    SELECT location_id, date_trunc('hour', datetime_utc) AS hour, avg(value) AS mean
    FROM station_readings WHERE {IS_OZONE} GROUP BY ALL
)"""

POLLUTANT_MATRIX = f"""
WITH {STATION_READINGS}
SELECT location_id, date_trunc('hour', datetime_utc) AS hour_utc,
    avg(value) FILTER (parameter = 'o3') AS o3,
    avg(value) FILTER (parameter = 'no2') AS no2,
    avg(value) FILTER (parameter = 'pm25') AS pm25,
    avg(value) FILTER (parameter = 'pm10') AS pm10,
    avg(value) FILTER (parameter = 'so2') AS so2,
    avg(value) FILTER (parameter = 'co') AS co,
    avg(value) FILTER (parameter = 'temperature') AS temperature,
    avg(value) FILTER (parameter = 'relativehumidity') AS relativehumidity,
    count(*) AS reading_count
FROM station_readings
WHERE (parameter IN ('o3', 'no2', 'pm25', 'pm10', 'so2', 'co') AND unit = 'µg/m³')
    OR (parameter = 'temperature' AND unit = 'c')
    OR (parameter = 'relativehumidity' AND unit = '%')
GROUP BY ALL
"""

OZONE_8H_DAILY_MAX = f"""
WITH {HOURLY_OZONE},
windows AS (
    SELECT location_id, hour::DATE AS utc_date, avg(mean) OVER w AS window_mean FROM hourly_ozone
    WINDOW w AS (PARTITION BY location_id ORDER BY hour RANGE INTERVAL 7 HOURS PRECEDING)
    QUALIFY count(*) OVER w >= 6
)
SELECT location_id, utc_date, count(*) AS window_count, max(window_mean) AS max_8h_mean,
    {CATEGORY.format("round(max(window_mean), 6)")} AS category
FROM windows GROUP BY 1, 2
"""

HOURLY_GRID = f"""
WITH {READINGS},
observed AS (
    SELECT sensor_id, date_trunc('hour', datetime_utc) AS hour_utc, count(*) AS readings,
        avg(value) AS mean, epoch(date_trunc('hour', datetime_utc)) AS second
    FROM readings GROUP BY ALL
),
grid AS (
    SELECT sensor_id,
        unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM observed GROUP BY sensor_id
)
SELECT g.sensor_id, g.hour_utc,
    CASE WHEN a.second = b.second THEN a.readings ELSE 0 END AS reading_count,
    CASE WHEN a.second = b.second THEN a.mean WHEN b.second - a.second <= 4 * 3600
        THEN a.mean + (b.mean - a.mean) * (epoch(g.hour_utc) - a.second) / (b.second - a.second)
    END AS value,
    CASE WHEN a.second = b.second THEN 'observed' WHEN b.second - a.second <= 4 * 3600
        THEN 'interpolated' ELSE 'missing' END AS fill
FROM grid g
ASOF JOIN observed a ON g.sensor_id = a.sensor_id AND g.hour_utc >= a.hour_utc
ASOF JOIN observed b ON g.sensor_id = b.sensor_id AND g.hour_utc <= b.hour_utc
"""
