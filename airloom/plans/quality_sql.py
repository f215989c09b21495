"""DuckDB SQL equivalents of the `quality` plans."""

from airloom.plans.network_sql import READINGS, STATION_READINGS

SERIES_PROFILE = f"""
WITH {STATION_READINGS}
SELECT location_id, parameter, unit, count(*) AS record_count,
    count(DISTINCT sensor_id) AS sensor_count, min(datetime_utc) AS first_utc,
    max(datetime_utc) AS last_utc, min(datetime_local) AS first_local,
    max(datetime_local) AS last_local, count(*) FILTER (value = 0) AS zero_count,
    count(*) FILTER (value < 0) AS negative_count
FROM all_readings GROUP BY ALL
"""

COVERAGE_AUDIT = f"""
WITH {READINGS},
hours AS (SELECT DISTINCT sensor_id, date_trunc('hour', datetime_utc) AS hour FROM readings),
claims AS (
    SELECT DISTINCT id AS sensor_id, coverage.percent_coverage AS claimed_percent FROM sensors
)
SELECT sensor_id, claimed_percent, count(hour) AS observed_hours,
    coalesce(date_diff('hour', min(hour), max(hour)) + 1, 0) AS expected_hours,
    100 * observed_hours / nullif(expected_hours, 0) AS observed_percent
FROM claims LEFT JOIN hours USING (sensor_id) GROUP BY 1, 2
"""

MEASUREMENT_REVISIONS = f"""
WITH {READINGS},
history AS (
    SELECT *, lag(value) OVER (PARTITION BY sensor_id, datetime_utc ORDER BY record_id) AS earlier
    FROM (SELECT DISTINCT * FROM deliveries)
)
SELECT sensor_id, datetime_utc, count(*) AS delivery_count,
    count(*) FILTER (value <> earlier) AS change_count, arg_min(value, record_id) AS first_value,
    arg_max(value, record_id) AS final_value, arg_min(fetched_at, record_id) AS first_fetched_at,
    arg_max(fetched_at, record_id) AS final_fetched_at
FROM history GROUP BY 1, 2 HAVING change_count > 0
"""

ARRIVAL_DELAYS = f"""
WITH {READINGS},
arrivals AS (
    SELECT datetime_utc, min(fetched_at)::DATE AS load_date,
        (epoch_us(min(fetched_at)) - epoch_us(datetime_utc)) / 3600000000 AS hours
    FROM deliveries GROUP BY sensor_id, datetime_utc
)
SELECT load_date, count(*) AS reading_count,
    count(*) FILTER (load_date - datetime_utc::DATE > 7) AS beyond_lookback,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
    list(hours ORDER BY hours)[(99 * count(*) + 99) // 100] AS p99_hours,
    max(hours) AS max_hours
FROM arrivals GROUP BY load_date
"""

SENSOR_GAPS = f"""
WITH {READINGS},
steps AS (
    SELECT sensor_id,
        lag(datetime_utc) OVER (PARTITION BY sensor_id ORDER BY datetime_utc) AS gap_start,
        datetime_utc AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM readings QUALIFY gap_start IS NOT NULL
),
usual AS (
    SELECT sensor_id, gap_seconds AS usual_step_seconds FROM steps GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY count(*) DESC, gap_seconds) = 1
)
SELECT * FROM steps JOIN usual USING (sensor_id)
WHERE gap_seconds > usual_step_seconds AND gap_seconds > 3600
"""

STUCK_RUNS = f"""
WITH {READINGS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY datetime_utc)
        - row_number() OVER (PARTITION BY sensor_id, value ORDER BY datetime_utc) AS run
    FROM readings
)
SELECT sensor_id, min(datetime_utc) AS run_start, max(datetime_utc) AS run_end, value,
    count(*) AS reading_count
FROM numbered GROUP BY sensor_id, value, run HAVING count(*) >= 12
"""

READING_SPIKES = f"""
WITH {READINGS},
scored AS (
    SELECT sensor_id, datetime_utc, value, avg(value) OVER prior AS prior_mean,
        stddev_samp(value) OVER prior AS prior_std, (value - prior_mean) / prior_std AS z_score
    FROM readings
    WINDOW prior AS (
        PARTITION BY sensor_id ORDER BY datetime_utc ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER prior = 24 AND min(value) OVER prior < max(value) OVER prior
)
SELECT * FROM scored WHERE round(abs(z_score), 6) > 5
"""
