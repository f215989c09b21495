"""DuckDB batch queries equivalent to the final tables produced by `loads`."""

from airloom.plans.enrich_sql import ENRICHED
from airloom.plans.ingest_sql import LAST_MEASUREMENTS
from airloom.plans.scans_sql import MEASUREMENT_RECORDS

STREAMED_MEASUREMENTS = (
    f"WITH {MEASUREMENT_RECORDS} {LAST_MEASUREMENTS.format(condition='true')}"
)

ENRICHED_LOG = f"""
WITH {ENRICHED}
SELECT DISTINCT record_id, m.sensor_id, datetime_utc, datetime_local, parameter, unit, value,
    d.location_id, location_name, city, country_code, percent_coverage
FROM deliveries m LEFT JOIN details d ON m.sensor_id = d.sensor_id
"""
