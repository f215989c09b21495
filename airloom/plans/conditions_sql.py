"""DuckDB reference queries for `conditions`."""

from airloom.plans.network_sql import IS_OZONE, READINGS, STATION_READINGS

# SQL template that maps the expression `{0}` to its AQI category.
CATEGORY = """CASE
    WHEN {0} <= 108 THEN 'Good' WHEN {0} <= 140 THEN 'Moderate'
    WHEN {0} <= 170 THEN 'Unhealthy for Sensitive Groups' WHEN {0} <= 210 THEN 'Unhealthy'
    WHEN {0} <= 400 THEN 'Very Unhealthy' WHEN {0} > 400 THEN 'Hazardous' END"""

INDEX_COLUMNS = f"""
    CASE WHEN value <= 108 THEN 50 / 108 * value
        WHEN value <= 140 THEN 51 + 49 / 32 * (value - 108)
        WHEN value <= 170 THEN 101 + 49 / 30 * (value - 140)
        WHEN value <= 210 THEN 151 + 49 / 40 * (value - 170)
        WHEN value <= 400 THEN 201 + 99 / 190 * (value - 210)
        WHEN value > 400 THEN 300 END AS aqi_raw,
    round_even(aqi_raw * 10, 0) / 10 AS aqi,
    {CATEGORY.format("value")} AS category,
    CASE WHEN value <= 108 THEN 'Air quality is satisfactory. No health concerns.'
        WHEN value <= 140 THEN 'Acceptable for most. '
            || 'Unusually sensitive people should consider limiting prolonged outdoor exertion.'
        WHEN value <= 170 THEN 'Sensitive groups may experience health effects.'
        WHEN value <= 210 THEN 'Everyone may begin to experience health effects.'
        WHEN value > 210 THEN 'Health alert: everyone may experience serious health effects.'
    END AS health_implications
"""

OZONE_AQI = f"""
WITH {READINGS}
SELECT sensor_id, datetime_utc, value, {INDEX_COLUMNS} FROM readings WHERE {IS_OZONE}
"""

CURRENT_CONDITIONS = f"""
WITH {STATION_READINGS},
selected AS (
    SELECT request_id, requested_at, location_id FROM condition_requests WHERE location_id <> 0
    UNION ALL
    SELECT request_id, requested_at, id
    FROM condition_requests JOIN stations ON location_name = name
    WHERE coalesce(location_id, 0) = 0 AND location_name <> ''
),
moments AS (
    SELECT request_id, s.location_id, datetime_utc FROM selected s
    ASOF JOIN station_readings r ON s.location_id = r.location_id AND requested_at >= datetime_utc
),
answers AS (
    SELECT * FROM moments JOIN station_readings USING (location_id, datetime_utc)
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY datetime_utc DESC, sensor_id, location_id) = 1
)
SELECT q.request_id, CASE
        WHEN coalesce(q.location_id, 0) = 0 AND coalesce(q.location_name, '') = ''
            THEN 'bad_request'
        WHEN value IS NULL THEN 'no_data' ELSE 'ok' END AS status,
    a.location_id, a.location_name, city, country_code, datetime_local, parameter AS pollutant,
    value AS concentration, unit, {INDEX_COLUMNS}, latitude, longitude
FROM condition_requests q LEFT JOIN answers a ON q.request_id = a.request_id
"""
