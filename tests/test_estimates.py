"""Validate approximate aggregates and non-unique clustering results against exact values."""

import numpy as np
import pytest

from airloom.plans import estimates, patterns
from airloom.plans.network_sql import IS_OZONE, READINGS, STATION_READINGS
from tests.comparing import run_sql
from tests.made_up import make_df

MONTHLY_VALUES = f"""
WITH {STATION_READINGS}
SELECT country_code, parameter, unit, date_trunc('month', datetime_utc)::DATE,
    list(value ORDER BY value)
FROM station_readings GROUP BY ALL
"""
ACTIVITY = f"""
WITH {READINGS}
SELECT grain, date_trunc(grain, datetime_utc)::DATE,
    count(*), count(DISTINCT sensor_id), count(DISTINCT (sensor_id, datetime_utc))
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM deliveries) GROUP BY ALL
"""
HOURLY_MEANS = f"""
WITH {STATION_READINGS},
hours AS (
    SELECT location_id, hour(datetime_local) AS hour, avg(value) AS mean FROM station_readings
    WHERE {IS_OZONE} AND value > 0 AND datetime_local IS NOT NULL GROUP BY ALL
)
SELECT location_id, list(mean ORDER BY hour) FROM hours GROUP BY ALL HAVING count(*) = 24
"""


def parametrize_data_sets(query, *data_sets):
    cases = [
        pytest.param(name, marks=pytest.mark.result_of(query, name))
        for name in data_sets
    ]
    return pytest.mark.parametrize("data_set", cases)


def index_by_key(table, num_key_columns):
    rows = list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@parametrize_data_sets(estimates.approx_value_percentiles, "small", "awkward", "empty")
def test_approx_percentiles_are_within_rank_tolerance(result, data_set, data_sets):
    exact = index_by_key(run_sql(MONTHLY_VALUES, data_sets[data_set].folder), 4)
    approx = index_by_key(result, 4)
    assert approx.keys() == exact.keys()
    for group, (count, *percentiles) in approx.items():
        (values,), rank_tolerance = exact[group], 0.005 * count + 1
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            ranks = np.flatnonzero(np.equal(values, estimate)) + 1
            assert np.abs(ranks - quantile * count).min() <= rank_tolerance


@parametrize_data_sets(estimates.approx_active_sensors, "small", "awkward", "empty")
def test_distinct_counts_are_within_five_percent(result, data_set, data_sets):
    exact = index_by_key(run_sql(ACTIVITY, data_sets[data_set].folder), 2)
    approx = index_by_key(result, 2)
    assert approx.keys() == exact.keys()
    for period, (row_count, *distinct_counts) in exact.items():
        assert approx[period][0] == row_count
        assert list(approx[period][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


@parametrize_data_sets(patterns.diurnal_pattern_clusters, "small", "awkward")
def test_stations_are_assigned_to_nearest_centroid(result, data_set, data_sets):
    hourly_means = index_by_key(run_sql(HOURLY_MEANS, data_sets[data_set].folder), 1)
    actual = result.to_pandas()
    profiles = np.array(
        [hourly_means.pop((location_id,))[0] for location_id in actual.location_id]
    )
    profiles /= profiles.mean(axis=1, keepdims=True)
    centroids = [
        profiles[actual.cluster_id == label].mean(axis=0)
        for label in set(actual.cluster_id)
    ]
    min_sq_distances = np.min(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
    )
    assert not hourly_means
    assert len(centroids) == 4
    assert actual.cluster_id.equals(
        actual.groupby("cluster_id").location_id.transform("min")
    )
    assert np.allclose(actual.squared_distance, min_sq_distances)
    assert np.allclose(actual.peak_ratio, profiles.max(axis=1))


@pytest.mark.parametrize("stations", [0, 6])
def test_cluster_count_is_capped_by_distinct_profiles(spark, stations):
    rows = [
        (location_id, [1.0 + location_id % 2] * 24) for location_id in range(stations)
    ]
    profiles_df = make_df(spark, rows, "location_id bigint, profile array<double>")
    clusters_df = patterns.cluster_profiles(profiles_df).select(
        "location_id", "cluster_id"
    )
    assert sorted(clusters_df.collect()) == [
        (location_id, location_id % 2) for location_id in range(stations)
    ]
