"""Registry of the report tables that can be built from a warehouse, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from airloom.forecast import baseline
from airloom.plans import (
    comparison,
    dashboards,
    estimates,
    features,
    hourly,
    metadata,
    patterns,
    quality,
    sites,
    summary,
)
from airloom.plans.dashboards import station_days
from airloom.plans.network import Network
from airloom.sources.scratch import scratch_scope
from airloom.sources.warehouse import SUMMARY, Warehouse

REPORTS: dict[str, Callable[[Network], DataFrame]] = {
    "latest_readings": summary.find_latest,
    "station_ranking": comparison.rank_network,
    "risk_days_by_month": lambda net: dashboards.count_risk_days(station_days(net)),
    "pollution_episodes": lambda net: dashboards.find_episodes(station_days(net)),
    "weekly_trend": lambda net: dashboards.trend_by_week(station_days(net)),
    "regional_rollup": lambda net: dashboards.roll_up_regions(
        dashboards.regional_days(net)
    ),
    "diurnal_profile": dashboards.typical_days,
    "diurnal_pattern_clusters": lambda net: patterns.cluster_profiles(
        patterns.ozone_profiles(net)
    ),
    "hourly_pollutant_matrix": hourly.pollutant_matrix,
    "ozone_8h_daily_max": lambda net: hourly.compute_daily_max_8h_ozone(
        hourly.hourly_ozone(net)
    ),
    "hourly_grid": lambda net: hourly.resample_hourly(net.readings()),
    "approx_value_percentiles": estimates.monthly_percentiles,
    "smoothed_daily_forecast": lambda net: baseline.smooth_daily_maxima(
        station_days(net)
    ),
    "feature_table": features.build_feature_table,
    "sensor_fetch_list": metadata.fetch_list,
    "sensor_metadata": metadata.entries_with_coverage,
    "metadata_conflicts": metadata.find_conflicts,
    "series_profile": quality.profile_series,
    "coverage_audit": quality.audit_coverage,
    "sensor_gaps": quality.find_gaps,
    "stuck_sensors": quality.find_stuck_runs,
    "reading_spikes": quality.find_spikes,
    "nearest_stations": lambda net: sites.find_neighbours(net.stations),
    "neighbour_agreement": sites.compare_with_neighbours,
    "colocated_sites": lambda net: sites.group_into_sites(net.stations),
}


def store_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build one of the `REPORTS` from the raw tables, store it under its name and return it."""
    with scratch_scope(warehouse.spark):
        report = REPORTS[name](Network.from_warehouse(warehouse))
        return warehouse.overwrite(warehouse.table(SUMMARY, name), report)
