"""Compare every query that can be expressed in SQL against its reference SQL run in DuckDB."""

import pytest

from airloom.forecast import (
    baseline,
    baseline_sql,
    examples,
    examples_sql,
    scaling,
    scaling_sql,
)
from airloom.plans import (
    comparison,
    comparison_sql,
    conditions,
    conditions_sql,
    dashboards,
    dashboards_sql,
    enrich,
    enrich_sql,
    features,
    features_sql,
    hourly,
    hourly_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    metadata,
    metadata_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    scans,
    scans_sql,
    serving,
    serving_sql,
    sites,
    sites_sql,
    summary,
    summary_sql,
    validation,
    validation_sql,
)
from airloom.streaming import (
    loads,
    loads_sql,
    monitors,
    monitors_sql,
    summaries,
    summaries_sql,
)
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = {
    ingest.ingest_stations: ingest_sql.MERGED_STATIONS,
    ingest.ingest_sensors: ingest_sql.MERGED_SENSORS,
    ingest.ingest_measurements: ingest_sql.MERGED_MEASUREMENTS,
    enrich.enriched_measurements: enrich_sql.ENRICHED_MEASUREMENTS,
    summary.daily_summary: summary_sql.DAILY_SUMMARY,
    refresh.full_refresh: refresh_sql.REFRESHED_SUMMARY,
    conditions.current_conditions: conditions_sql.CURRENT_CONDITIONS,
    comparison.compare_stations: comparison_sql.COMPARED_STATIONS,
    scans.archive_landed_pages: scans_sql.ARCHIVED_PAGES,
    scans.scan_station_pages: scans_sql.FLAT_STATION_RECORDS,
    scans.scan_sensor_pages: scans_sql.FLAT_SENSOR_RECORDS,
    scans.scan_measurement_pages: scans_sql.FLAT_MEASUREMENT_RECORDS,
    ingest.rejected_measurements: ingest_sql.REJECTED_MEASUREMENTS,
    scans.load_report: scans_sql.LOAD_REPORT,
    metadata.sensor_fetch_list: metadata_sql.SENSOR_FETCH_LIST,
    ingest.backfill_measurements: ingest_sql.BACKFILLED_MEASUREMENTS,
    ingest.merge_measurement_loads: ingest_sql.MERGED_LOADS,
    incremental.incremental_daily_summary: incremental_sql.SUMMARY_WITH_NEW_READINGS,
    summary.summary_schema_widening: summary_sql.WIDENED_SUMMARY,
    metadata.sensor_metadata: metadata_sql.SENSOR_METADATA,
    metadata.station_changes: metadata_sql.STATION_CHANGES,
    metadata.metadata_conflicts: metadata_sql.METADATA_CONFLICTS,
    quality.coverage_audit: quality_sql.COVERAGE_AUDIT,
    quality.series_profile: quality_sql.SERIES_PROFILE,
    quality.measurement_revisions: quality_sql.MEASUREMENT_REVISIONS,
    quality.arrival_delays: quality_sql.ARRIVAL_DELAYS,
    quality.sensor_gaps: quality_sql.SENSOR_GAPS,
    quality.stuck_sensors: quality_sql.STUCK_RUNS,
    quality.reading_spikes: quality_sql.READING_SPIKES,
    summary.latest_readings: summary_sql.LATEST_READINGS,
    conditions.ozone_aqi: conditions_sql.OZONE_AQI,
    comparison.comparison_extremes: comparison_sql.COMPARISON_EXTREMES,
    comparison.station_ranking: comparison_sql.STATION_RANKING,
    dashboards.risk_days_by_month: dashboards_sql.RISK_DAYS_BY_MONTH,
    dashboards.pollution_episodes: dashboards_sql.POLLUTION_EPISODES,
    dashboards.regional_rollup: dashboards_sql.REGIONAL_ROLLUP,
    dashboards.diurnal_profile: dashboards_sql.DIURNAL_PROFILE,
    dashboards.weekly_trend: dashboards_sql.WEEKLY_TREND,
    hourly.hourly_pollutant_matrix: hourly_sql.POLLUTANT_MATRIX,
    hourly.ozone_8h_daily_max: hourly_sql.OZONE_8H_DAILY_MAX,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.lag_features: features_sql.LAG_FEATURES,
    features.rolling_features: features_sql.ROLLING_FEATURES,
    features.forward_max_target: features_sql.FORWARD_MAX_TARGET,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.station_wide_features: features_sql.STATION_WIDE_FEATURES,
    features.clock_window_features: features_sql.CLOCK_WINDOW_FEATURES,
    hourly.hourly_grid: hourly_sql.HOURLY_GRID,
    features.latest_feature_vectors: features_sql.LATEST_FEATURE_VECTORS,
    examples.training_rows: examples_sql.TRAINING_ROWS,
    examples.temporal_split: examples_sql.TEMPORAL_SPLIT,
    scaling.minmax_scaled: scaling_sql.SCALED_EXAMPLES,
    examples.feature_sample: examples_sql.FEATURE_SAMPLE,
    examples.feature_target_correlation: examples_sql.FEATURE_TARGET_CORRELATION,
    baseline.regression_metrics: baseline_sql.REGRESSION_METRICS,
    baseline.residual_histogram: baseline_sql.RESIDUAL_HISTOGRAM,
    baseline.error_by_range: baseline_sql.ERROR_BY_RANGE,
    baseline.warning_skill: baseline_sql.WARNING_SKILL,
    loads.stream_ingest_measurements: loads_sql.STREAMED_MEASUREMENTS,
    loads.stream_enriched_measurements: loads_sql.ENRICHED_LOG,
    summaries.stream_daily_summary: summary_sql.DAILY_SUMMARY,
    summaries.stream_latest_readings: summaries_sql.LATEST_DELIVERIES,
    summaries.stream_sliding_statistics: summaries_sql.SLIDING_STATISTICS,
    monitors.stream_ozone_alerts: monitors_sql.OZONE_ALERTS,
    monitors.stream_reporting_sessions: monitors_sql.REPORTING_SESSIONS,
    sites.nearest_stations: sites_sql.NEAREST_STATIONS,
    sites.neighbour_agreement: sites_sql.NEIGHBOUR_AGREEMENT,
    sites.colocated_sites: sites_sql.COLOCATED_SITES,
    baseline.smoothed_daily_forecast: baseline_sql.SMOOTHED_DAILY_FORECAST,
    serving.serve_latest_conditions: serving_sql.LATEST_CONDITIONS,
    serving.serve_comparisons: serving_sql.RANKINGS_WITH_VERDICTS,
    validation.validated_readings: validation_sql.VALIDATED_READINGS,
}


def _case(query, data_set):
    result_mark = pytest.mark.result_of(query, data_set)
    case_id = f"{query.__name__}-{data_set}"
    return pytest.param(STATEMENTS[query], data_set, marks=result_mark, id=case_id)


@pytest.mark.parametrize(
    ("statement", "data_set"),
    [
        _case(query, data_set)
        for data_set in ("tiny", "awkward", "empty")
        for query in STATEMENTS
    ],
)
def test_query_matches_reference_sql(result, statement, data_set, data_sets):
    assert_same_rows(result, run_sql(statement, data_sets[data_set].folder))
