"""DuckDB reference queries for `dashboards`."""

from airloom.plans.network_sql import IS_OZONE, STATION_READINGS

DAILY_PEAKS = f"""{STATION_READINGS},
dated AS (
    SELECT *, datetime_local::DATE AS measurement_date
    FROM station_readings WHERE datetime_local IS NOT NULL
),
peaks AS (
    SELECT location_id, parameter, unit, measurement_date, max(value) AS peak
    FROM dated GROUP BY ALL
)"""

RISK_DAYS_BY_MONTH = f"""
WITH {DAILY_PEAKS}
SELECT location_id, parameter, unit, date_trunc('month', measurement_date)::DATE AS month_start,
    count(*) FILTER (peak < 60) AS low_days,
    count(*) FILTER (peak >= 60 AND peak < 100) AS moderate_days,
    count(*) FILTER (peak >= 100 AND peak < 180) AS high_days,
    count(*) FILTER (peak >= 180) AS hazardous_days,
    first(measurement_date ORDER BY peak DESC, measurement_date) AS worst_date,
    max(peak) AS worst_value
FROM peaks GROUP BY ALL
"""

POLLUTION_EPISODES = f"""
WITH {DAILY_PEAKS},
unhealthy AS (
    SELECT *, measurement_date
        - (row_number() OVER (PARTITION BY location_id ORDER BY measurement_date))::INT AS episode
    FROM peaks WHERE {IS_OZONE} AND peak >= 100
)
SELECT location_id, min(measurement_date) AS start_date, max(measurement_date) AS end_date,
    count(*) AS day_count, max(peak) AS peak_value, count(*) FILTER (peak >= 180) AS hazardous_days
FROM unhealthy GROUP BY location_id, episode
"""

_REGION_FIGURES = """
    parameter, unit, measurement_date, count(DISTINCT location_id) AS station_count,
    count(*) AS record_count, avg(value) AS avg_value, max(value) AS max_value
"""

REGIONAL_ROLLUP = f"""
WITH {DAILY_PEAKS}
SELECT 'city' AS level, country_code, city, {_REGION_FIGURES} FROM dated GROUP BY ALL
UNION ALL SELECT 'country', country_code, NULL, {_REGION_FIGURES} FROM dated GROUP BY ALL
UNION ALL SELECT 'network', NULL, NULL, {_REGION_FIGURES} FROM dated GROUP BY ALL
"""

WEEKLY_TREND = f"""
WITH {DAILY_PEAKS},
weeks AS (
    SELECT location_id, parameter, unit, date_trunc('week', measurement_date)::DATE AS week_start,
        count(*) AS record_count, avg(value) AS avg_value
    FROM dated GROUP BY ALL
),
compared AS (
    SELECT w.*, max(e.avg_value) FILTER (w.week_start - e.week_start = 7) AS previous_avg,
        sum(e.avg_value * e.record_count) / sum(e.record_count) AS four_week_avg
    FROM weeks w JOIN weeks e ON w.location_id = e.location_id
        AND w.parameter IS NOT DISTINCT FROM e.parameter AND w.unit IS NOT DISTINCT FROM e.unit
        AND w.week_start - e.week_start BETWEEN 0 AND 21
    GROUP BY ALL
)
SELECT * EXCLUDE (four_week_avg),
    CASE WHEN previous_avg > 1e-9 THEN avg_value / previous_avg END AS ratio_to_previous,
    four_week_avg
FROM compared
"""

DIURNAL_PROFILE = f"""
WITH {DAILY_PEAKS}
SELECT location_id, parameter, unit, (isodow(datetime_local) > 5)::INT AS is_weekend,
    hour(datetime_local)::INT AS hour, count(*) AS record_count, avg(value) AS avg_value,
    quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.9) AS p90_value
FROM dated GROUP BY ALL
"""
