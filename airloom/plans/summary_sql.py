"""DuckDB SQL equivalents of the queries in `summary`."""

from airloom.plans.network_sql import STATION_READINGS

_SUM_MILLIONTHS = "sum((value::DECIMAL(24, 6) * 1000000)::HUGEINT)"

SUMMARY_COLUMNS = f"""
    location_id, location_name, city, country_code, parameter, unit,
    datetime_local::DATE AS measurement_date,
    (sign({_SUM_MILLIONTHS}) * ((abs({_SUM_MILLIONTHS}) + 5000 * count(*)) // (10000 * count(*))))::DOUBLE
        / 100 AS avg_value,
    max(value) AS max_value, min(value) AS min_value, count(*) AS record_count, latitude, longitude,
    CASE WHEN max(value) < 60 THEN 'Low (Good)' WHEN max(value) < 100 THEN 'Moderate'
        WHEN max(value) < 180 THEN 'High (Unhealthy)' ELSE 'Hazardous' END AS health_risk
"""

DAILY_SUMMARY = (
    f"WITH {STATION_READINGS} SELECT {SUMMARY_COLUMNS} FROM all_readings GROUP BY ALL"
)

WIDENED_SUMMARY = f"SELECT *, NULL::DOUBLE AS value_range FROM ({DAILY_SUMMARY})"

LATEST_READINGS = f"""
WITH {STATION_READINGS}
SELECT location_name, location_id, city, country_code, parameter, value, unit, datetime_local,
    latitude, longitude, sensor_id, datetime_utc
FROM station_readings
QUALIFY row_number() OVER (
    PARTITION BY location_id, parameter ORDER BY datetime_utc DESC, sensor_id) = 1
"""
