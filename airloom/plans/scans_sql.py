"""DuckDB SQL equivalents of the queries in `scans`."""

# Unnest the results in `{kind}_pages` into one row per JSON object, aliased as `r`.
_RECORDS = """
{kind}_answers AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS answer
    FROM {kind}_pages
),
{kind}_objects AS (
    SELECT * EXCLUDE (body, answer), list_filter(
        CASE json_type(answer, '$.results')
            WHEN 'ARRAY' THEN json_extract(answer, '$.results[*]')
            WHEN 'OBJECT' THEN [json_extract(answer, '$.results')]
        END, lambda item: json_type(item) = 'OBJECT') AS objects
    FROM {kind}_answers
),
{kind}_json AS (
    SELECT * EXCLUDE (objects), generate_subscripts(objects, 1)::INT AS record_pos,
        unnest(objects) AS r
    FROM {kind}_objects
)"""

STATION_RECORDS = _RECORDS.format(kind="station") + """,
station_records AS (
    SELECT page_id, record_pos, fetched_at, TRY_CAST(r->>'id' AS BIGINT) AS id, r->>'name' AS name,
        r->>'locality' AS locality, r->>'timezone' AS timezone,
        r->>'$.country.code' AS country_code, r->>'$.owner.name' AS owner_name,
        r->>'$.provider.name' AS provider_name,
        TRY_CAST(r->>'isMobile' AS BOOLEAN) AS is_mobile,
        TRY_CAST(r->>'isMonitor' AS BOOLEAN) AS is_monitor,
        TRY_CAST(r->>'$.coordinates.latitude' AS DOUBLE) AS latitude,
        TRY_CAST(r->>'$.coordinates.longitude' AS DOUBLE) AS longitude,
        TRY_CAST(r->>'distance' AS DOUBLE) AS distance,
        [TRY_CAST(e->>'id' AS BIGINT) FOR e IN json_extract(r, '$.sensors[*]')] AS sensor_ids,
        [TRY_CAST(e->>'id' AS BIGINT) FOR e IN json_extract(r, '$.instruments[*]')]
            AS instrument_ids,
        [TRY_CAST(e->>'id' AS BIGINT) FOR e IN CASE json_type(r, '$.licenses')
            WHEN 'OBJECT' THEN [json_extract(r, '$.licenses')]
            ELSE json_extract(r, '$.licenses[*]') END] AS license_ids,
        len(json_extract(r, '$.bounds[*]'))::INT AS bounds_count,
        TRY_CAST(r->>'$.datetimeFirst.utc' AS TIMESTAMPTZ) AS datetime_first_utc,
        TRY_CAST(r->>'$.datetimeLast.utc' AS TIMESTAMPTZ) AS datetime_last_utc
    FROM station_json
)"""

SENSOR_RECORDS = _RECORDS.format(kind="sensor") + r""",
sensor_records AS (
    SELECT page_id, record_pos, sensor_id, TRY_CAST(r->>'id' AS BIGINT) AS id, r->>'name' AS name,
        r->>'$.parameter.name' AS parameter_name, r->>'$.parameter.units' AS parameter_units,
        r->>'$.parameter.displayName' AS parameter_display_name,
        TRY_CAST(r->>'$.coverage.expectedCount' AS INT) AS expected_count,
        TRY_CAST(r->>'$.coverage.observedCount' AS INT) AS observed_count,
        TRY_CAST(r->>'$.coverage.percentComplete' AS DOUBLE) AS percent_complete,
        TRY_CAST(r->>'$.coverage.percentCoverage' AS DOUBLE) AS percent_coverage,
        TRY_CAST(r->>'$.datetimeFirst.utc' AS TIMESTAMPTZ) AS datetime_first,
        TRY_CAST(r->>'$.datetimeLast.utc' AS TIMESTAMPTZ) AS datetime_last,
        TRY_CAST(regexp_replace(r->>'$.latest.datetime.local', '(Z|[+-]\d\d:\d\d)$', '')
            AS TIMESTAMP) AS latest_local,
        TRY_CAST(r->>'$.latest.value' AS DOUBLE) AS latest_value,
        TRY_CAST(r->>'$.summary.min' AS DOUBLE) AS summary_min,
        TRY_CAST(r->>'$.summary.max' AS DOUBLE) AS summary_max,
        TRY_CAST(r->>'$.summary.avg' AS DOUBLE) AS summary_avg,
        r->>'$.datetimeLast.utc' AS last_utc_text
    FROM sensor_json
)"""

MEASUREMENT_RECORDS = _RECORDS.format(kind="measurement") + r""",
measurement_texts AS (
    SELECT *, r->>'value' AS value_text, r->>'$.period.datetimeFrom.utc' AS utc_text
    FROM measurement_json
),
measurement_records AS (
    SELECT page_id, record_pos, sensor_id,
        TRY_CAST(CASE WHEN json_exists(r, '$.locationId') THEN r->>'locationId'
            ELSE r->>'location_id' END AS BIGINT) AS location_id,
        r->>'$.parameter.name' AS parameter,
        CASE WHEN isfinite(TRY_CAST(value_text AS DOUBLE)) THEN value_text::DOUBLE END AS value,
        r->>'$.parameter.units' AS unit,
        TRY_CAST(utc_text AS TIMESTAMPTZ) AS datetime_utc,
        TRY_CAST(regexp_replace(r->>'$.period.datetimeFrom.local', '(Z|[+-]\d\d:\d\d)$', '')
            AS TIMESTAMP) AS datetime_local,
        value_text, utc_text
    FROM measurement_texts
)"""

FLAT_STATION_RECORDS = f"""
WITH {STATION_RECORDS}
SELECT * EXCLUDE (fetched_at) REPLACE (
    coalesce(array_to_string(sensor_ids, ','), '') AS sensor_ids,
    coalesce(array_to_string(instrument_ids, ','), '') AS instrument_ids,
    coalesce(array_to_string(license_ids, ','), '') AS license_ids)
FROM station_records
"""

FLAT_SENSOR_RECORDS = f"""
WITH {SENSOR_RECORDS} SELECT * EXCLUDE (sensor_id, last_utc_text) FROM sensor_records
"""

FLAT_MEASUREMENT_RECORDS = f"""
WITH {MEASUREMENT_RECORDS} SELECT * EXCLUDE (value_text, utc_text) FROM measurement_records
"""

LOAD_REPORT = f"""
WITH {MEASUREMENT_RECORDS},
per_page AS (
    SELECT page_id, count(*) AS records,
        count(*) FILTER (value IS NOT NULL AND datetime_utc IS NOT NULL) AS valid
    FROM measurement_records GROUP BY page_id
)
SELECT fetched_at::DATE AS load_date, sensor_id, count(*) AS page_count,
    count(*) FILTER (answer IS NULL) AS failed_pages,
    coalesce(sum(records), 0)::BIGINT AS record_count,
    coalesce(sum(valid), 0)::BIGINT AS valid_count,
    valid_count > 0 AS succeeded, failed_pages > 0 AS failed
FROM measurement_answers LEFT JOIN per_page USING (page_id)
GROUP BY 1, 2
"""

ARCHIVED_PAGES = """
SELECT kind, page_id, requested_id, fetched_at::DATE AS load_date, fetched_at,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM (
    SELECT 'station' AS kind, page_id, location_id AS requested_id, fetched_at, body
    FROM station_pages
    UNION ALL SELECT 'sensor', page_id, sensor_id, fetched_at, body FROM sensor_pages
    UNION ALL SELECT 'measurement', page_id, sensor_id, fetched_at, body FROM measurement_pages
)
"""
