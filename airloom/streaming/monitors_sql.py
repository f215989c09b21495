"""DuckDB batch SQL equivalents of the final tables produced by `monitors`."""

from airloom.plans.network_sql import IS_OZONE, READINGS

OZONE_ALERTS = f"""
WITH {READINGS},
followed AS (
    SELECT sensor_id, datetime_utc, value,
        last_value(CASE WHEN value > 140 THEN true WHEN value <= 108 THEN false END IGNORE NULLS)
            OVER (PARTITION BY sensor_id ORDER BY datetime_utc) AS is_open,
        min(datetime_utc) FILTER (value <= 108)
            OVER (PARTITION BY sensor_id ORDER BY datetime_utc DESC) AS closed_at
    FROM readings WHERE {IS_OZONE}
)
SELECT sensor_id, min(datetime_utc) AS opened_at, closed_at, count(*) AS reading_count,
    max(value) AS peak_value
FROM followed WHERE is_open GROUP BY sensor_id, closed_at
"""

REPORTING_SESSIONS = f"""
WITH {READINGS},
paused AS (
    SELECT sensor_id, datetime_utc, datetime_utc - INTERVAL 3 HOURS
        > lag(datetime_utc) OVER (PARTITION BY sensor_id ORDER BY datetime_utc) AS after_pause
    FROM readings
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sensor_id ORDER BY datetime_utc)
        AS session
    FROM paused
)
SELECT sensor_id, min(datetime_utc) AS session_start, max(datetime_utc) AS session_end,
    count(*) AS report_count
FROM numbered GROUP BY sensor_id, session
"""
