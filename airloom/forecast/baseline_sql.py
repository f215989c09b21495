"""DuckDB SQL equivalents of the queries in `baseline`."""

from airloom.plans.conditions_sql import CATEGORY
from airloom.plans.dashboards_sql import DAILY_PEAKS
from airloom.plans.network_sql import IS_OZONE, STATION_READINGS

_PREDICTIONS_CTE = f"""{STATION_READINGS},
cases AS (
    SELECT location_id, parameter, unit, max(value) OVER (w ROWS 23 PRECEDING) AS predicted,
        max(value) OVER (w ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS actual,
        actual - predicted AS residual
    FROM station_readings
    WINDOW w AS (PARTITION BY location_id, parameter, unit ORDER BY datetime_utc, sensor_id)
    QUALIFY actual IS NOT NULL
)"""

REGRESSION_METRICS = f"""
WITH {_PREDICTIONS_CTE}
SELECT location_id, parameter, unit, count(*) AS case_count, avg(abs(residual)) AS mae,
    sqrt(avg(residual * residual)) AS rmse,
    CASE WHEN count(DISTINCT actual) > 1
        THEN 1 - avg(residual * residual) / var_pop(actual) END AS r2,
    100 * avg(abs(residual / actual)) FILTER (actual <> 0) AS mape
FROM cases GROUP BY ALL
"""

RESIDUAL_HISTOGRAM = f"""
WITH {_PREDICTIONS_CTE},
pools AS (
    SELECT parameter, unit, list(residual) AS residuals, avg(residual) AS mean_residual,
        CASE WHEN min(residual) = max(residual) THEN 0.5 ELSE 0 END AS padding,
        min(residual) - padding AS low, max(residual) + padding AS high
    FROM cases GROUP BY 1, 2
),
binned AS (
    SELECT *, [least(floor((r - low) / (high - low) * 50), 49) FOR r IN residuals] AS bins
    FROM pools
),
counted AS (
    SELECT parameter, unit, low, high, mean_residual, unnest(range(50))::INT AS bin,
        unnest([len(list_filter(bins, lambda b: b = n)) FOR n IN range(50)]) AS case_count
    FROM binned
)
SELECT parameter, unit, bin, low + bin * (high - low) / 50 AS bin_low,
    low + (bin + 1) * (high - low) / 50 AS bin_high, case_count, mean_residual
FROM counted
"""

ERROR_BY_RANGE = f"""
WITH {_PREDICTIONS_CTE},
bounded AS (
    SELECT *, min(actual) OVER pool AS low, max(actual) OVER pool AS high
    FROM cases WINDOW pool AS (PARTITION BY parameter, unit) QUALIFY actual < high
),
binned AS (
    SELECT *, least(1 + floor((actual - low) / (high - low) * 9), 9)::INT AS bin FROM bounded
)
SELECT parameter, unit, bin, low + (bin - 0.5) * (high - low) / 9 AS bin_center,
    count(*) AS case_count, avg(abs(residual)) AS mae
FROM binned GROUP BY ALL
"""

WARNING_SKILL = f"""
WITH {_PREDICTIONS_CTE},
pairs AS (
    SELECT {CATEGORY.format("actual")} AS actual_category,
        {CATEGORY.format("predicted")} AS predicted_category, count(*) AS case_count
    FROM cases WHERE {IS_OZONE} GROUP BY ALL
)
SELECT *, case_count / sum(case_count) OVER (PARTITION BY actual_category) AS share_of_actual
FROM pairs
"""

SMOOTHED_DAILY_FORECAST = f"""
WITH RECURSIVE {DAILY_PEAKS},
series AS (
    SELECT location_id, parameter, unit, count(*) AS day_count, max(measurement_date) AS last_date,
        list(peak ORDER BY measurement_date) AS maxima
    FROM peaks GROUP BY 1, 2, 3 HAVING count(*) >= 3
),
smoothed AS (
    SELECT *, unnest(range(1, 10)) / 10 AS alpha, 1 AS seen, maxima[1] AS level,
        0::DOUBLE AS squares
    FROM series
    UNION ALL
    SELECT * REPLACE (seen + 1 AS seen, level + alpha * (maxima[seen + 1] - level) AS level,
        squares + pow(maxima[seen + 1] - level, 2) AS squares)
    FROM smoothed WHERE seen < day_count
),
finished AS (
    SELECT location_id, parameter, unit, day_count, last_date, alpha,
        sqrt(squares / (day_count - 1)) AS rmse, level AS forecast_max
    FROM smoothed WHERE seen = day_count
    QUALIFY rmse <= min(rmse) OVER (PARTITION BY location_id, parameter, unit) + 1e-9
)
SELECT * FROM finished
QUALIFY row_number() OVER (PARTITION BY location_id, parameter, unit ORDER BY alpha) = 1
"""
