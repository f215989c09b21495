"""Command-line interface with one subcommand per scheduled or ad hoc job.

Jobs write their results to the warehouse. Station-level queries print their results as JSON lines.
"""

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from airloom.forecast import cycle, scoring, training
from airloom.forecast.examples import Examples
from airloom.forecast.store import ModelStore
from airloom.plans import comparison, conditions, refresh, serving, validation
from airloom.plans.incremental import RunningDailySummary
from airloom.plans.network import Network
from airloom.reports import REPORTS, store_report
from airloom.session import build_session
from airloom.sources.inputs import read_input, stream_input
from airloom.sources.landing import REQUESTED_ID_COLUMNS, read_page_files
from airloom.sources.scratch import scratch_scope
from airloom.sources.warehouse import Warehouse
from airloom.streaming import forecasts, loads, monitors, runner, summaries

# Factories for the tables that `follow` updates incrementally from the measurement stream.
STREAMING_TABLES: dict[str, Callable[[Warehouse, Network], runner.IncrementalTable]] = {
    "enriched_log": loads.EnrichedLog,
    "daily_summary": RunningDailySummary,
    "latest_readings": summaries.IncrementalLatestReadings,
    "sliding_statistics": summaries.IncrementalSlidingStatistics,
    "ozone_alerts": lambda warehouse, _: monitors.IncrementalOzoneAlerts(warehouse),
    "reporting_sessions": lambda warehouse, _: monitors.IncrementalSessions(warehouse),
    "forecasts": forecasts.IncrementalForecasts,
}
PAGES = "pages"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_scope(spark):
        args.run(Warehouse(spark, args.warehouse), args)


def _import_raw_tables(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Initialize the raw tables from existing stations, sensors and measurements."""
    refresh.import_network(warehouse, Network.from_folder(warehouse.spark, args.folder))


def _land_pages(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write downloaded pages to the landing folder."""

    def load_pages(kind: str) -> DataFrame:
        if args.json_files:
            return read_page_files(warehouse.spark, f"{args.folder}/{kind}", kind)
        return read_input(warehouse.spark, args.folder, f"{kind}_pages")

    warehouse.landing.add(**{kind: load_pages(kind) for kind in args.kinds})


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the newly landed pages, then rebuild the enriched table and the summaries."""
    if args.since or args.date_from or args.date_to:
        page_dfs = (
            warehouse.landing.pages(kind, args.since) for kind in REQUESTED_ID_COLUMNS
        )
        refresh.refresh(warehouse, *page_dfs, args.date_from, args.date_to)
    else:
        refresh.refresh_from_landing(warehouse)


def _daily(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Refresh from one date's landed pages, retrain, and log every station's forecast."""
    page_dfs = (
        warehouse.landing.pages(kind, args.date) for kind in REQUESTED_ID_COLUMNS
    )
    cycle.run_daily_pipeline(warehouse, args.date, *page_dfs)


def _validate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Store valid readings with normalized units and quarantine invalid ones."""
    validation.store_validated(warehouse, Network.from_warehouse(warehouse))


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild report tables."""
    for name in args.names:
        store_report(warehouse, name)


def _show_conditions(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print a station's latest reading with its air quality index and health advice."""
    if args.at:
        network = Network.from_warehouse(warehouse)
        _print_rows(conditions.conditions_at(network, args.station, args.id, args.at))
    else:
        _print_rows(serving.get_current_conditions(warehouse, args.station, args.id))


def _compare(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print statistics for the given stations, sorted from most to least polluted."""
    _print_rows(
        serving.compare_stations_over_period(
            warehouse, args.stations, args.hours, args.at
        )
    )


def _train(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Train an ozone forecast model and promote it to production."""
    examples = Examples.of_enriched(_select_readings(warehouse, args))
    if not training.train(
        examples, ModelStore(warehouse), training.FITTERS[args.model]
    ):
        raise SystemExit("no station has enough ozone readings to train on")


def _manage_models(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the saved model versions, optionally promoting one to production first."""
    store = ModelStore(warehouse)
    versions = {version.number: version for version in store.versions()}
    if args.promote is not None:
        if args.promote not in versions:
            raise SystemExit(f"there is no model version {args.promote}")
        store.promote(versions[args.promote])
    for version in versions.values():
        print(json.dumps({"stage": store.stage(version), **asdict(version)}))


def _forecast(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Store every station's ozone forecast and raise alerts, or print one station's forecast."""
    store = ModelStore(warehouse)
    if not store.production():
        training.train(
            Examples.of_enriched(warehouse.enriched_measurements.read()), store
        )
    if args.station:
        _print_rows(
            scoring.forecast_from_enriched(_select_readings(warehouse, args), store)
        )
    else:
        scoring.store_forecasts(warehouse, dt.datetime.now(dt.UTC))


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Incrementally update a table from files arriving in a folder."""
    if args.table == PAGES:
        source = "measurement_pages"
        table = loads.IncrementalMeasurements(warehouse)
    else:
        network = Network.from_warehouse(warehouse)
        source = "measurements"
        table = STREAMING_TABLES[args.table](warehouse, network)
    stream = stream_input(warehouse.spark, args.folder, source, args.files_per_batch)
    runner.start_stream(stream, table, args.every).awaitTermination()


def _select_readings(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    enriched_df = warehouse.enriched_measurements.read()
    station_filter = col("location_name") == args.station
    return enriched_df.filter(station_filter) if args.station else enriched_df


def _print_rows(df: DataFrame) -> None:
    for (line,) in df.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).collect():
        print(line)


def _parse_timestamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airloom", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI of the stored tables"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    date_kwargs = {"type": dt.date.fromisoformat, "metavar": "DATE"}
    as_of_kwargs = {
        "type": _parse_timestamp,
        "help": "ISO 8601 time, UTC without an offset; by default now",
    }

    add_argument = add_command("import", _import_raw_tables)
    add_argument(
        "folder",
        help="holds stations.parquet, sensors.parquet and measurements.parquet",
    )

    add_argument = add_command("land", _land_pages)
    add_argument("folder", help="holds <kind>_pages.parquet")
    add_argument(
        "--kinds",
        nargs="+",
        choices=REQUESTED_ID_COLUMNS,
        default=list(REQUESTED_ID_COLUMNS),
    )
    add_argument(
        "--json-files",
        action="store_true",
        help="read <kind>/<requested id>/<page id>.json",
    )

    add_argument = add_command("refresh", _refresh)
    add_argument(
        "--since",
        **date_kwargs,
        help="load all pages that were fetched on or after this date",
    )
    add_argument(
        "--date-from",
        **date_kwargs,
        help="first UTC date to load; without dates, the last week",
    )
    add_argument("--date-to", **date_kwargs, help="last UTC date to load")

    add_argument = add_command("daily", _daily)
    add_argument(
        "date", **date_kwargs, help="the UTC date on which the pages were fetched"
    )

    add_command("validate", _validate)

    add_argument = add_command("report", _report)
    add_argument(
        "names", nargs="+", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )

    add_argument = add_command("conditions", _show_conditions)
    add_argument("station", nargs="?", help="the station's name")
    add_argument("--id", type=int, help="the station's id, which goes before its name")
    add_argument("--at", **as_of_kwargs)

    add_argument = add_command("compare", _compare)
    add_argument("stations", nargs="+", metavar="station")
    add_argument("--hours", type=int, default=comparison.DEFAULT_PERIOD_HOURS)
    add_argument("--at", **as_of_kwargs)

    add_argument = add_command("train", _train)
    add_argument("--model", choices=training.FITTERS, default="additive")
    add_argument("--station", help="learn from the station of this name only")

    add_argument = add_command("models", _manage_models)
    add_argument("--promote", type=int, metavar="VERSION")

    add_argument = add_command("forecast", _forecast)
    add_argument("--station", help="print the forecast for the station of this name")

    add_argument = add_command("follow", _run_stream)
    add_argument("table", choices=[PAGES, *STREAMING_TABLES])
    add_argument(
        "folder",
        help="holds the folder measurement_pages.parquet or measurements.parquet",
    )
    add_argument("--every", help='keep running and look this often, as in "5 minutes"')
    add_argument("--files-per-batch", type=int)
    return parser
