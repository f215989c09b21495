"""Check that streaming results are independent of batching, arrival order and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from airloom.forecast import scoring
from airloom.plans import summary_sql
from airloom.plans.incremental import RunningDailySummary
from airloom.plans.network import Network
from airloom.sources.inputs import stream_input
from airloom.sources.scratch import scratch_path
from airloom.streaming import (
    loads,
    loads_sql,
    monitors,
    monitors_sql,
    summaries,
    summaries_sql,
)
from airloom.streaming.forecasts import OUTPUT_COLUMNS, IncrementalForecasts
from airloom.streaming.runner import process_available
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import at, make_df
from tests.stopping import FailingWarehouse


def run_in_batches(warehouse, data_dir, sink, source):
    """Stream a table in random micro-batches, failing once in the last batch and restarting."""
    source_table = pq.read_table(f"{data_dir}/{source}.parquet")
    input_dir = Path(scratch_path(warehouse.spark), f"{source}.parquet")
    input_dir.mkdir(parents=True)
    stream = stream_input(
        warehouse.spark, str(input_dir.parent), source, files_per_batch=1
    )
    shuffled_indices = np.random.default_rng(0).permutation(len(source_table))
    *initial_batches, last_batch = np.split(
        shuffled_indices,
        [len(source_table) // 2, len(source_table) - max(4, len(source_table) // 100)],
    )
    for batch_id, indices in enumerate(initial_batches):
        pq.write_table(source_table.take(indices), input_dir / f"{batch_id}.parquet")
    process_available(stream, sink)

    pq.write_table(
        source_table.take([*last_batch, *initial_batches[0][:8]]),
        input_dir / "last.parquet",
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        process_available(stream, MidBatchFailure(warehouse, sink))
    warehouse.changes_left = np.inf
    files = set(process_available(stream, sink).inputFiles())
    rerun_df = process_available(stream, sink)
    assert set(rerun_df.inputFiles()) == files
    return rerun_df


class MidBatchFailure:
    """Sink wrapper that fails after an update's first write, before Spark commits the batch."""

    def __init__(self, warehouse, sink):
        self.table = sink.table
        self._update = sink.update
        self._warehouse = warehouse

    def update(self, batch_df):
        self._warehouse.changes_left = 1
        self._update(batch_df)
        raise RuntimeError("Stopped")


def _case(name, make_sink, statement, source="measurements"):
    def build_final_table(spark, data_dir):
        warehouse = FailingWarehouse.scratch(spark)
        sink = make_sink(warehouse, Network.from_folder(spark, data_dir))
        return run_in_batches(warehouse, data_dir, sink, source)

    return pytest.param(
        statement, marks=pytest.mark.result_of(build_final_table, "awkward"), id=name
    )


def _warehouse_only_factory(make_sink):
    return lambda warehouse, _: make_sink(warehouse)


def streamed_and_batch_forecasts(spark, data_dir):
    warehouse = FailingWarehouse.scratch(spark)
    network = Network.from_folder(spark, data_dir)
    sink = IncrementalForecasts(warehouse, network)
    streamed_df = run_in_batches(warehouse, data_dir, sink, "measurements")
    model_store = scoring.ensure_production_model(warehouse, network)
    batch_df = scoring.add_production_forecast(
        scoring.get_latest_ozone_inputs(network), model_store
    )
    return streamed_df.withColumn("is_streamed", lit(True)).union(
        batch_df.select(*OUTPUT_COLUMNS, lit(False))
    )


@pytest.mark.parametrize(
    "statement",
    [
        _case(
            "pages",
            _warehouse_only_factory(loads.IncrementalMeasurements),
            loads_sql.STREAMED_MEASUREMENTS,
            "measurement_pages",
        ),
        _case("log", loads.EnrichedLog, loads_sql.ENRICHED_LOG),
        _case(
            "latest",
            summaries.IncrementalLatestReadings,
            summaries_sql.LATEST_DELIVERIES,
        ),
        _case("days", RunningDailySummary, summary_sql.DAILY_SUMMARY),
        _case(
            "windows",
            summaries.IncrementalSlidingStatistics,
            summaries_sql.SLIDING_STATISTICS,
        ),
        _case(
            "alerts",
            _warehouse_only_factory(monitors.IncrementalOzoneAlerts),
            monitors_sql.OZONE_ALERTS,
        ),
        _case(
            "sessions",
            _warehouse_only_factory(monitors.IncrementalSessions),
            monitors_sql.REPORTING_SESSIONS,
        ),
    ],
)
def test_streamed_table_matches_batch_result(result, statement, data_sets):
    expected = run_sql(statement, data_sets["awkward"].folder)
    assert_same_rows(result.select(expected.column_names), expected)


@pytest.mark.result_of(streamed_and_batch_forecasts, "awkward")
def test_streamed_forecasts_match_batch_forecasts(result):
    is_streamed = result["is_streamed"].to_numpy()
    forecasts = result.select(OUTPUT_COLUMNS)
    assert is_streamed.sum() >= 3
    assert_same_rows(forecasts.filter(is_streamed), forecasts.filter(~is_streamed))


def test_correction_can_lower_daily_max_and_remove_empty_day(
    spark, warehouse, awkward_network
):
    def make_batch(record_id, value, local_hours):
        local_time = at(local_hours).replace(tzinfo=None)
        return make_df(
            spark,
            [(record_id, 21, None, "o3", value, "u", at(0), local_time)],
            "measurements",
        )

    sink = RunningDailySummary(warehouse, awkward_network)
    for batch_df in (
        make_batch(2, 200.0, 24 * 40),
        make_batch(3, 50.0, 0),
        make_batch(1, 500.0, 0),
    ):
        sink.update(batch_df)
    summary_df = sink.table.read().select(
        "measurement_date", "max_value", "health_risk"
    )
    assert summary_df.collect() == [(at(0).date(), 50.0, "Low (Good)")]
