"""DuckDB SQL equivalent of the `incremental` query, as a full recomputation."""

from airloom.plans.network_sql import STATION_READINGS
from airloom.plans.summary_sql import SUMMARY_COLUMNS

SUMMARY_WITH_NEW_READINGS = f"""
WITH {STATION_READINGS},
marked AS (
    SELECT *, fetched_at::DATE = (SELECT max(fetched_at)::DATE FROM measurements) AS is_new
    FROM all_readings
)
SELECT {SUMMARY_COLUMNS}, count(*) FILTER (is_new) AS new_readings FROM marked GROUP BY ALL
"""
