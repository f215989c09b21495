"""DuckDB reference queries for `comparison`."""

from airloom.plans.conditions_sql import CATEGORY
from airloom.plans.network_sql import STATION_READINGS

COMPARED_STATIONS = f"""
WITH {STATION_READINGS},
asked AS (
    SELECT DISTINCT request_id, unnest(locations) AS name, epoch_us(requested_at) AS last_us,
        epoch_us(requested_at) - coalesce(period_hours, 24) * 3600000000 AS first_us
    FROM comparison_requests
),
pooled AS (
    SELECT request_id, location_name, avg(value) AS avg_pollution, max(value) AS peak_pollution,
        min(value) AS min_pollution,
        CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS variability
    FROM asked JOIN station_readings
        ON name = location_name AND epoch_us(datetime_utc) BETWEEN first_us AND last_us
    GROUP BY ALL
)
SELECT *, {CATEGORY.format("round(avg_pollution, 6)")} AS aqi_category,
    row_number() OVER (
        PARTITION BY request_id ORDER BY round(avg_pollution, 6) DESC, location_name)::INT AS rank
FROM pooled
"""

COMPARISON_EXTREMES = f"""
SELECT request_id, coalesce(period_hours, 24) AS period_hours,
    count(rank)::INT AS locations_compared, arg_min(location_name, rank) AS most_polluted,
    arg_max(location_name, rank) AS cleanest
FROM comparison_requests LEFT JOIN ({COMPARED_STATIONS}) USING (request_id)
GROUP BY 1, 2
"""

STATION_RANKING = f"""
WITH {STATION_READINGS},
recent AS (
    SELECT location_id, parameter, unit, country_code, count(*) AS reading_count,
        avg(value) AS avg_pollution, max(value) AS peak_pollution
    FROM station_readings
    WHERE datetime_utc >= (SELECT max(datetime_utc) FROM readings) - INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY parameter, unit
        ORDER BY round(avg_pollution, 6) DESC, location_id) AS network_rank,
    row_number() OVER (PARTITION BY parameter, unit, country_code
        ORDER BY round(avg_pollution, 6) DESC, location_id) AS country_rank
FROM recent
"""
