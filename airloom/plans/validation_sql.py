"""DuckDB SQL equivalent of the query in `validation`."""

from airloom.plans.network_sql import READINGS
from airloom.plans.quality_sql import READING_SPIKES, STUCK_RUNS

VALIDATED_READINGS = f"""
WITH {READINGS}, runs AS ({STUCK_RUNS}), spikes AS ({READING_SPIKES})
SELECT r.sensor_id, r.datetime_utc, parameter, r.value AS raw_value, r.unit AS raw_unit,
    CASE WHEN parameter = 'o3' AND r.unit = 'ppm' THEN 2000 * r.value ELSE r.value END AS value,
    CASE WHEN parameter = 'o3' AND r.unit = 'ppm' OR r.unit = 'ug/m3' THEN 'µg/m³' ELSE r.unit END
        AS unit,
    CASE WHEN parameter IS NULL OR r.unit IS NULL THEN 'unlabelled'
        WHEN r.value IN (-999, 9999) THEN 'error_code'
        WHEN r.value < 0 AND parameter <> 'temperature' THEN 'negative'
        WHEN run_start IS NOT NULL THEN 'stuck'
        WHEN z_score IS NOT NULL THEN 'spike' ELSE 'ok' END AS status
FROM readings r
LEFT JOIN runs ON r.sensor_id = runs.sensor_id AND r.datetime_utc BETWEEN run_start AND run_end
LEFT JOIN spikes ON r.sensor_id = spikes.sensor_id AND r.datetime_utc = spikes.datetime_utc
"""
