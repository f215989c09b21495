"""DuckDB SQL query for the min-max scaled ozone examples."""

from airloom.forecast.examples_sql import EXAMPLES_CTE
from airloom.plans.features import MODEL_INPUTS

_LOW = "min({0}) FILTER (split = 'train') OVER ()"
_RANGE = f"(max({{0}}) FILTER (split = 'train') OVER () - {_LOW})"
_SCALED = (
    f"({{0}} - {_LOW}) / CASE WHEN {_RANGE} < 1e-12 THEN 1 ELSE {_RANGE} END AS {{0}}"
)

SCALED_EXAMPLES = f"""
WITH {EXAMPLES_CTE}
SELECT location_id, sensor_id, datetime_utc, split,
    {", ".join(_SCALED.format(feature) for feature in MODEL_INPUTS)}, target_max_next_24h
FROM examples WHERE EXISTS (SELECT 1 FROM examples WHERE split = 'train')
"""
