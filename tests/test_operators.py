"""Check the operators that split hot keys against naive or brute-force implementations."""

import math
import random
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lead,
    least,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from airloom.functions.geo import EARTH_RADIUS_KM
from airloom.functions.times import HOUR, MINUTE, SECOND
from airloom.operators import matrices, runs
from airloom.operators.as_of import as_of_join
from airloom.operators.chains import single_linkage_clusters
from airloom.operators.components import connected_components
from airloom.operators.frames import row_hash
from airloom.operators.lookback import lookback_statistics
from airloom.operators.moving import STATISTICS, add_moving_statistics
from airloom.operators.neighbours import nearest_neighbours
from airloom.operators.quantiles import order_statistics
from airloom.operators.row_windows import SLICE, apply_row_window, with_position
from airloom.operators.slicing import HOT_ROWS_SETTING, WIDTH, Slicing
from tests.comparing import assert_same_rows
from tests.made_up import make_df

HOT, ORDINARY = 1, 2
LOCATION_SCHEMA = "id bigint, place struct<latitude: double, longitude: double>"


@pytest.fixture(scope="module")
def points():
    """Return bursty (key, microseconds, value) tuples spanning the Unix epoch, with many repeats."""
    rng, records = random.Random(3), []
    for key, count in ((HOT, 700), (ORDINARY, 60), (3, 1)):
        ts, value = -20 * HOUR, 0.0
        for _ in range(count):
            ts += rng.choices([1, SECOND, MINUTE, 9 * HOUR], [20, 20, 60, 1])[0]
            if rng.random() < 0.2:
                value = rng.choice([100.0, 108.0, 120.0, 150.5, -3.0])
            records.append((key, ts, value))
    return records


@pytest.fixture(scope="module")
def rows(spark, points):
    df = make_df(spark, points, "key bigint, at bigint, value double")
    return df.withColumn("datetime_utc", timestamp_micros("at"))


@pytest.fixture(params=[SECOND, 15 * MINUTE], ids=["narrow cells", "wide cells"])
def slicing(request, spark):
    widths = make_df(spark, [(HOT, request.param)], f"key bigint, {WIDTH} bigint")
    return Slicing("key", col("at"), widths, slice_rows=25)


def test_only_hot_keys_are_split_and_slices_are_balanced(strained):
    key = when(col("id") % 3 == 0, 7).otherwise(100 + col("id") % 50)
    skewed = strained.range(6000).select(
        key.alias("key"), (col("id") * SECOND).alias("at")
    )
    key_slicing = Slicing.measure(skewed, "key", col("at"))
    sliced = apply_row_window(skewed, ["key"], ["at"], key_slicing, lambda df, _: df)
    sizes = [row["count"] for row in sliced.groupBy("key", SLICE).count().collect()]
    assert key_slicing.widths.select("key").collect() == [(7,)]
    assert sum(sizes) == 6000
    assert max(sizes) <= 2 * key_slicing.slice_rows


def test_plan_size_does_not_grow_with_hot_key_count(spark):
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, 1)
    session.conf.set("spark.sql.shuffle.partitions", 3000)

    def plan_size(n_keys):
        df = session.range(3 * n_keys).select((col("id") % n_keys).alias("key"), "id")
        key_slicing = Slicing.measure(df, "key", col("id"))
        assert key_slicing.widths.count() == n_keys
        return len(
            key_slicing.with_cell(df, "cell")
            ._jdf.queryExecution()
            .optimizedPlan()
            .toJSON()
        )

    assert plan_size(21_000) < 1.1 * plan_size(2)


def test_row_hash_ignores_floating_point_error(spark):
    sums = make_df(
        spark, [(1, 0.1 + 0.2), (1, 0.3), (2, 0.3)], "key bigint, total double"
    )
    sum_hash, literal_hash, other_key_hash = sums.select(row_hash(sums)).collect()
    assert sum_hash == literal_hash != other_key_hash


def test_sliced_windows_match_unsliced_windows(rows, slicing):
    def transform(df, window):
        rolling_sum = F.sum("at").over(window.rowsBetween(-40, 7))
        return df.withColumns(
            {"nearby": rolling_sum, "next": lead("value").over(window)}
        )

    key_window = Window.partitionBy("key").orderBy("at")
    position = row_number().over(key_window)
    size = F.count("*").over(Window.partitionBy("key"))
    expected = transform(rows, key_window).withColumns(
        {"place": position.cast("bigint"), "size": size}
    )
    sliced = apply_row_window(
        rows, ["key"], ["at"], slicing, transform, preceding=40, following=7
    )
    assert_same_rows(
        with_position(sliced, ["key"], ["at"], "place", "size").drop(SLICE), expected
    )


def test_blockwise_moving_statistics_match_sliding_windows(rows):
    window = Window.partitionBy("key").orderBy("at")
    specs = {
        f"{name}_{length}": (name, length)
        for name in STATISTICS
        for length in (2, 12, 30)
    }
    expected_columns = {
        column: STATISTICS[name]("value").over(window.rowsBetween(1 - length, 0))
        for column, (name, length) in specs.items()
    }
    shifted = rows.withColumn("value", col("value") / 7 + 1e4)
    actual = add_moving_statistics(shifted, window, specs)
    assert_same_rows(
        actual.select(*rows.columns, *specs), shifted.withColumns(expected_columns)
    )
    with pytest.raises(ValueError, match="whole blocks"):
        add_moving_statistics(rows, window, {"mean_7": ("mean", 7)})


def test_as_of_join_finds_latest_state(spark, rows, points, slicing):
    queries = [
        (key, ts + offset) for key, ts, _ in points[::9] for offset in (-1, 0, 5 * HOUR)
    ]
    queries_df = make_df(spark, [*queries, (404, 0)], "key bigint, at bigint")
    history = rows.withColumn("state", struct("at", "value"))
    actual = as_of_join(queries_df, history, ["key"], ["state"], slicing).collect()
    assert len(actual) == len(queries) + 1
    for row in actual:
        candidates = [
            (ts, value) for key, ts, value in points if key == row.key and ts <= row.at
        ]
        assert row.state == max(candidates, default=None)


def test_lookback_statistics_match_brute_force(spark, rows, points, slicing):
    ends = [
        (key, ts + offset * HOUR) for key, ts, _ in points[::31] for offset in (0, 1)
    ]
    periods = [(*end, hours) for end in ends for hours in (0, 1, 4, 16, 17, 64)]
    periods_df = make_df(spark, periods, "key bigint, until bigint, hours bigint")
    actual = {
        row[:3]: row[3:]
        for row in lookback_statistics(rows, periods_df, slicing, 64).collect()
    }
    for key, until, hours in periods:
        values = [
            v for k, ts, v in points if k == key and until - hours * HOUR <= ts <= until
        ]
        stddev = np.std(values, ddof=1) if len(values) > 1 else 0
        expected = (
            pytest.approx((np.mean(values), min(values), max(values), stddev))
            if values
            else None
        )
        assert actual.get((key, until, hours)) == expected


@pytest.mark.parametrize("min_length", [1, 6])
def test_runs_are_merged_across_cells(rows, points, slicing, min_length):
    actual = runs.find_equal_value_runs(
        slicing.with_cell(rows, "cell"), "key", min_length
    )
    actual = actual.select("key", unix_micros("start"), unix_micros("end"), "length")
    all_runs = [list(run) for _, run in groupby(points, lambda point: point[::2])]
    expected = [
        (*run[0][:2], run[-1][1], len(run))
        for run in all_runs
        if len(run) >= min_length
    ]
    assert sorted(actual.collect()) == expected


def test_episodes_are_merged_across_cells(rows, points, slicing):
    expected = []
    for key, ts, value in points:
        is_open = bool(expected) and expected[-1][0] == key and expected[-1][2] is None
        if is_open and value <= 108:
            expected[-1][2] = ts
        elif is_open:
            expected[-1][3] += 1
        elif value > 140:
            expected.append([key, ts, None, 1])
    partials = runs.summarize_partial_episodes(
        slicing.with_cell(rows, "cell"), ["key", "cell"], 140, 108
    )
    timestamps = unix_micros("opened_at"), unix_micros("closed_at")
    actual = runs.merge_partial_episodes(partials, "key").select(
        "key", *timestamps, "length"
    )
    assert sorted(map(list, actual.collect())) == expected


def test_order_statistics_are_exact_in_skewed_buckets(strained):
    rng = random.Random(4)
    ranks = (1, 37, 500, 1200, 1300, 2000)
    clusters = [(0, 0), (0, 1), (5, 1e-9), (1e9, 0)]
    values = sorted(rng.gauss(*rng.choice(clusters)) for _ in range(2000))
    df = make_df(
        strained, [(None, x) for x in values] + [("one", 2.0)], "key string, x double"
    )
    positions = {f"at_{n}": lambda size, n=n: least(size, lit(n)) for n in ranks}
    actual = {
        row[0]: row[1:]
        for row in order_statistics(df, ["key"], "x", positions).collect()
    }
    assert actual == {
        None: tuple(values[n - 1] for n in ranks),
        "one": (2.0,) * len(ranks),
    }


def test_partition_sums_and_histograms_match_numpy(strained):
    df = strained.range(-50, 950, numPartitions=3).select(
        "id", lit(None).cast("double")
    )
    weights = np.arange(5000) / 5000

    def summarize(batch):
        return batch[:, 0].sum() * weights

    total = matrices.sum_over_batches(df, summarize, weights.shape)
    id_hist, null_hist = matrices.histograms(df)
    assert total == pytest.approx(sum(range(-50, 950)) * weights)
    assert (id_hist.low[0], id_hist.high[-1], id_hist.counts.sum()) == (-50, 949, 1000)
    assert id_hist.near_quantiles([0.01, 0.5]) == pytest.approx([-41, 449], rel=0.03)
    assert null_hist.near_quantiles([0.5]) == [0]


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(100, 200)]
    labels = connected_components(make_df(spark, edges, "a bigint, b bigint")).collect()
    assert _groups(labels) == [list(range(61)), list(range(100, 200))]


@pytest.fixture(scope="module")
def places():
    """Return locations of varying density, including antimeridian, polar and coincident points."""
    rng, coords = random.Random(5), [(48.0, 2.0)] * 40
    clusters = [
        (48, 2, 1e-5),
        (48, 2, 0.05),
        (-17, 180, 0.04),
        (89.96, 0, 0.03),
        (10, 10, 2),
    ]
    for latitude, longitude, spread in clusters:
        for _ in range(50):
            lat_offset, lon_offset = (rng.uniform(-spread, spread) for _ in range(2))
            lon_offset /= math.cos(math.radians(latitude))
            coords.append(
                (latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180)
            )
    rng.shuffle(coords)
    return list(enumerate(coords))


def test_nearest_neighbours_match_brute_force(strained, places):
    expected = []
    for id_a, loc_a in places:
        candidates = sorted(
            (_distance_km(loc_a, loc_b), id_b) for id_b, loc_b in places if id_b != id_a
        )
        expected += [
            (id_a, rank, n)
            for rank, (km, n) in enumerate(candidates[:3], 1)
            if km <= 50
        ]
    actual = nearest_neighbours(make_df(strained, places, LOCATION_SCHEMA), 3, 50.0)
    assert sorted(actual.drop("distance_km").collect()) == expected


def test_single_linkage_clusters_match_brute_force(spark, places):
    labels = {location_id: location_id for location_id, _ in places}
    for (id_a, loc_a), (id_b, loc_b) in combinations(places, 2):
        if labels[id_a] != labels[id_b] and _distance_km(loc_a, loc_b) <= 1:
            labels = {
                n: labels[id_a] if label == labels[id_b] else label
                for n, label in labels.items()
            }
    actual = single_linkage_clusters(
        make_df(spark, places, LOCATION_SCHEMA), 1.0
    ).collect()
    assert _groups(actual) == _groups(labels.items())


def _groups(assignments):
    by_label = groupby(
        sorted(assignments, key=lambda pair: pair[::-1]), lambda pair: pair[1]
    )
    return sorted([member for member, _ in group] for _, group in by_label)


def _distance_km(loc_a, loc_b):
    def to_cartesian(location):
        lat, lon = map(math.radians, location)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return round(
        2
        * EARTH_RADIUS_KM
        * math.asin(math.dist(to_cartesian(loc_a), to_cartesian(loc_b)) / 2),
        6,
    )
