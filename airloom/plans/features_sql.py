"""DuckDB SQL equivalents of the `features` queries, using one plain window per series."""

from airloom.plans.enrich_sql import ENRICHED
from airloom.plans.network_sql import READINGS, STATION_READINGS

_DATE_PARTS = """
    year(datetime_local)::INT AS year, month(datetime_local)::INT AS month,
    day(datetime_local)::INT AS day, hour(datetime_local)::INT AS hour,
    (dayofweek(datetime_local) + 1)::INT AS day_of_week, week(datetime_local)::INT AS week_of_year
"""
_FLAGS = """
    (isodow(datetime_local) > 5)::INT AS is_weekend,
    (hour(datetime_local) IN (7, 8, 9, 17, 18, 19))::INT AS is_rush_hour,
    [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(datetime_local)] AS season
"""
_CYCLES = """
    sin(2 * pi() * hour(datetime_local) / 24) AS hour_sin,
    cos(2 * pi() * hour(datetime_local) / 24) AS hour_cos,
    sin(2 * pi() * month(datetime_local) / 12) AS month_sin,
    cos(2 * pi() * month(datetime_local) / 12) AS month_cos,
    sin(2 * pi() * (dayofweek(datetime_local) + 1) / 7) AS day_of_week_sin,
    cos(2 * pi() * (dayofweek(datetime_local) + 1) / 7) AS day_of_week_cos
"""
_LAGS = """
    lag(value, 1) OVER w AS lag_1h, lag(value, 2) OVER w AS lag_2h,
    lag(value, 3) OVER w AS lag_3h, lag(value, 6) OVER w AS lag_6h,
    lag(value, 12) OVER w AS lag_12h, lag(value, 24) OVER w AS lag_24h,
    lag(value, 24) OVER w AS lag_1d_same_hour, lag(value, 168) OVER w AS lag_7d_same_hour
"""
_ROLLING = """
    avg(value) OVER (w ROWS 2 PRECEDING) AS rolling_mean_3h,
    avg(value) OVER (w ROWS 5 PRECEDING) AS rolling_mean_6h,
    avg(value) OVER (w ROWS 11 PRECEDING) AS rolling_mean_12h,
    avg(value) OVER (w ROWS 23 PRECEDING) AS rolling_mean_24h,
    max(value) OVER (w ROWS 2 PRECEDING) AS rolling_max_3h,
    max(value) OVER (w ROWS 11 PRECEDING) AS rolling_max_12h,
    max(value) OVER (w ROWS 23 PRECEDING) AS rolling_max_24h,
    min(value) OVER (w ROWS 2 PRECEDING) AS rolling_min_3h,
    min(value) OVER (w ROWS 11 PRECEDING) AS rolling_min_12h,
    stddev_samp(value) OVER (w ROWS 11 PRECEDING) AS rolling_std_12h,
    stddev_samp(value) OVER (w ROWS 23 PRECEDING) AS rolling_std_24h
"""
_RATES = """
    (value - lag_1h) / nullif(lag_1h, 0) AS rate_change_1h,
    (value - lag_3h) / nullif(lag_3h, 0) AS rate_change_3h,
    (value - lag_24h) / nullif(lag_24h, 0) AS rate_change_24h
"""
_FORWARD_FRAME = "(w ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING)"
_TARGET = f"max(value) OVER {_FORWARD_FRAME} AS target_max_next_24h"
_BASE_COLUMNS = "location_id, sensor_id, datetime_utc, parameter, unit, value"
_SERIES_WINDOW = """
    WINDOW w AS (PARTITION BY location_id, parameter, unit ORDER BY datetime_utc, sensor_id)
"""

MODEL_INPUTS = """
    value, hour_sin, hour_cos, month_sin, month_cos, day_of_week_sin, day_of_week_cos,
    is_weekend, is_rush_hour, season, COLUMNS('^(lag|rolling|rate_change)_')
"""

CALENDAR_FEATURES = f"""
WITH {READINGS}
SELECT sensor_id, datetime_utc, datetime_local, {_DATE_PARTS}, {_FLAGS}, {_CYCLES} FROM readings
"""

LAG_FEATURES = f"""
WITH {STATION_READINGS} SELECT {_BASE_COLUMNS}, {_LAGS}, {_RATES} FROM station_readings {_SERIES_WINDOW}
"""

ROLLING_FEATURES = f"""
WITH {STATION_READINGS} SELECT {_BASE_COLUMNS}, {_ROLLING} FROM station_readings {_SERIES_WINDOW}
"""

FORWARD_MAX_TARGET = f"""
WITH {STATION_READINGS}
SELECT {_BASE_COLUMNS}, {_TARGET}, (count(*) OVER {_FORWARD_FRAME})::INT AS horizon_rows
FROM station_readings {_SERIES_WINDOW}
"""

STATION_WIDE_FEATURES = f"""
WITH {STATION_READINGS}
SELECT {_BASE_COLUMNS}, {_LAGS}, {_ROLLING}, {_RATES}, {_TARGET} FROM station_readings
WINDOW w AS (PARTITION BY location_id ORDER BY datetime_utc, sensor_id)
"""

FEATURE_TABLE = f"""
WITH {ENRICHED}
SELECT *, {_DATE_PARTS}, {_FLAGS}, {_LAGS}, {_ROLLING}, {_RATES}, {_CYCLES}, {_TARGET}
FROM enriched WHERE location_id IS NOT NULL {_SERIES_WINDOW}
"""

LATEST_FEATURE_VECTORS = f"""
WITH {STATION_READINGS},
latest AS (
    SELECT location_id, parameter, unit, sensor_id, datetime_utc, value,
        {_CYCLES}, {_FLAGS}, {_LAGS}, {_ROLLING}, {_RATES}
    FROM station_readings {_SERIES_WINDOW} QUALIFY lead(value) OVER w IS NULL
)
SELECT *, season + lag_7d_same_hour + rate_change_1h + rate_change_3h + rate_change_24h IS NOT NULL
    AS is_complete
FROM latest
"""

CLOCK_WINDOW_FEATURES = f"""
WITH {READINGS}
SELECT sensor_id, datetime_utc, value,
    max(value) OVER (w RANGE BETWEEN 3600000000 PRECEDING AND 3600000000 PRECEDING)
        AS value_1h_ago,
    max(value) OVER (w RANGE BETWEEN 86400000000 PRECEDING AND 86400000000 PRECEDING)
        AS value_24h_ago,
    count(*) OVER (w RANGE 86399999999 PRECEDING) AS count_24h,
    avg(value) OVER (w RANGE 86399999999 PRECEDING) AS mean_24h,
    max(value) OVER (w RANGE 86399999999 PRECEDING) AS max_24h,
    max(value) OVER (w RANGE BETWEEN 1 FOLLOWING AND 86400000000 FOLLOWING) AS max_next_24h
FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY epoch_us(datetime_utc))
"""
