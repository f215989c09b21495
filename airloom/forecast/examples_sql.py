"""DuckDB SQL equivalents of the queries in `examples`."""

from airloom.plans import features
from airloom.plans.features_sql import FEATURE_TABLE, MODEL_INPUTS
from airloom.plans.network_sql import IS_OZONE

EXAMPLES_CTE = f"""
complete AS (
    SELECT * FROM ({FEATURE_TABLE})
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS('^(latitude|longitude|percent_coverage)$'))
),
divided AS (
    SELECT *, row_number() OVER (series ORDER BY datetime_utc, sensor_id) AS row_position,
        count(*) OVER series AS series_rows, CASE
        WHEN row_position <= 70 * series_rows // 100 THEN 'train'
        WHEN row_position <= 70 * series_rows // 100 + 15 * series_rows // 100 THEN 'validation'
        ELSE 'test' END AS split
    FROM complete WINDOW series AS (PARTITION BY location_id, parameter, unit)
),
examples AS (
    SELECT location_id, sensor_id, datetime_utc, split, {MODEL_INPUTS}, target_max_next_24h
    FROM divided WHERE {IS_OZONE}
)"""

OZONE_EXAMPLES = f"WITH {EXAMPLES_CTE} SELECT * FROM examples"

TRAINING_ROWS = f"""
WITH {EXAMPLES_CTE}
SELECT location_id, sensor_id, datetime_utc, parameter, unit, {MODEL_INPUTS}, target_max_next_24h
FROM complete
"""

TEMPORAL_SPLIT = f"""
WITH {EXAMPLES_CTE}
SELECT location_id, sensor_id, datetime_utc, parameter, unit, row_position, series_rows, split
FROM divided
"""

FEATURE_SAMPLE = f"""
WITH {EXAMPLES_CTE}
SELECT location_id, sensor_id, datetime_utc, datetime_local, value, hour, day_of_week, lag_1h,
    lag_24h, rolling_mean_24h, target_max_next_24h
FROM complete ORDER BY datetime_utc, location_id, sensor_id LIMIT 10
"""

FEATURE_TARGET_CORRELATION = f"""
WITH {EXAMPLES_CTE},
amounts AS (
    SELECT split, target_max_next_24h AS target,
        unnest({list(features.MODEL_INPUTS)}) AS feature,
        unnest([{", ".join(features.MODEL_INPUTS)}]) AS amount
    FROM examples
)
SELECT feature, avg(amount) FILTER (split = 'train') AS train_mean,
    stddev_samp(amount) FILTER (split = 'train') AS train_std,
    avg(amount) FILTER (split = 'test') AS test_mean,
    CASE WHEN train_std >= 1e-9 AND stddev_samp(target) FILTER (split = 'train') >= 1e-9
        THEN corr(amount, target) FILTER (split = 'train') END AS correlation
FROM (SELECT unnest({list(features.MODEL_INPUTS)}) AS feature) LEFT JOIN amounts USING (feature)
GROUP BY feature
"""
