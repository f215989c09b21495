"""DuckDB SQL equivalents of the queries in `serving`."""

from airloom.plans.conditions_sql import CATEGORY, INDEX_COLUMNS
from airloom.plans.refresh_sql import REFRESHED_READINGS

LATEST_CONDITIONS = f"""
WITH {REFRESHED_READINGS},
latest AS (
    SELECT * FROM refreshed WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY datetime_utc DESC, sensor_id) = 1
),
selected AS (
    SELECT request_id, l.* FROM condition_requests q
    JOIN latest l ON q.location_id = l.location_id WHERE q.location_id <> 0
    UNION ALL
    SELECT request_id, l.* FROM condition_requests q
    JOIN latest l ON q.location_name = l.location_name
    WHERE coalesce(q.location_id, 0) = 0 AND q.location_name <> ''
),
answers AS (
    SELECT * FROM selected QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY datetime_utc DESC, sensor_id, location_id) = 1
)
SELECT q.request_id, CASE
        WHEN coalesce(q.location_id, 0) = 0 AND coalesce(q.location_name, '') = ''
            THEN 'bad_request'
        WHEN value IS NULL THEN 'no_data' ELSE 'ok' END AS status,
    a.location_id, a.location_name, city, country_code, datetime_utc, datetime_local,
    parameter AS pollutant, value AS concentration, unit, {INDEX_COLUMNS}, latitude, longitude
FROM condition_requests q LEFT JOIN answers a ON q.request_id = a.request_id
"""

RANKINGS_WITH_VERDICTS = f"""
WITH {REFRESHED_READINGS},
asked AS (
    SELECT DISTINCT request_id, unnest(locations) AS location_name,
        (SELECT epoch_us(max(fetched_at)) FROM measurement_pages)
            - coalesce(period_hours, 24) * 3600000000 AS first_us
    FROM comparison_requests
),
pooled AS (
    SELECT request_id, location_name, avg(value) AS avg_pollution, max(value) AS peak_pollution,
        min(value) AS min_pollution,
        CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS variability
    FROM asked JOIN refreshed USING (location_name) WHERE epoch_us(datetime_utc) >= first_us
    GROUP BY ALL
),
ranked AS (
    SELECT *, {CATEGORY.format("round(avg_pollution, 6)")} AS aqi_category,
        row_number() OVER (PARTITION BY request_id
            ORDER BY round(avg_pollution, 6) DESC, location_name)::INT AS rank
    FROM pooled
)
SELECT request_id, CASE WHEN rank IS NULL THEN 'no_data' ELSE 'ok' END AS status,
    coalesce(period_hours, 24) AS period_hours, count(rank) OVER own::INT AS locations_compared,
    ranked.* EXCLUDE (request_id), arg_min(location_name, rank) OVER own AS most_polluted,
    arg_max(location_name, rank) OVER own AS cleanest
FROM comparison_requests LEFT JOIN ranked USING (request_id)
WINDOW own AS (PARTITION BY request_id)
"""
