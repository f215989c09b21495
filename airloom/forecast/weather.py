"""Ozone forecast with each station's own temperature and humidity as additional features."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, struct, when

from airloom.forecast.examples import TEST, Examples
from airloom.forecast.model import PREDICTED, Model
from airloom.forecast.training import (
    make_training_experiment,
    add_predictions,
    run_experiment,
)
from airloom.functions.air_index import matches_pollutant
from airloom.functions.times import HOUR
from airloom.operators.as_of import as_of_join
from airloom.operators.slicing import look_up
from airloom.plans.features import ROW_KEY, TARGET
from airloom.plans.network import Network, reading_time
from airloom.sources.scratch import materialize

# Maps each weather feature to the parameter and unit of its source readings.
WEATHER = {"temperature": ("temperature", "c"), "humidity": ("relativehumidity", "%")}
MAX_WEATHER_AGE = 3 * HOUR


def examples_with_weather(network: Network) -> Examples:
    """As-of join ozone examples to their station's weather. Missing or stale values are null."""
    examples = Examples.of_ozone(network)
    observation = struct(
        reading_time().alias("at"),
        bitwise_not("sensor_id").alias("_sensor_order"),
        "value",
    )
    predicates = {
        name: matches_pollutant(*parameter_and_unit)
        for name, parameter_and_unit in WEATHER.items()
    }
    is_weather = reduce(or_, predicates.values())
    weather_df = (
        _filter_sensors_by_pollutant(network, is_weather)
        .station_readings()
        .filter(is_weather)
        .withColumns(
            {
                name: when(predicate, observation)
                for name, predicate in predicates.items()
            }
        )
    )

    def null_if_stale(name: str) -> Column:
        age = reading_time() - col(name)["at"]
        return when(age <= MAX_WEATHER_AGE, col(name)["value"])

    examples_df = examples.rows.select(*ROW_KEY, "split", TARGET, *examples.features)
    joined_df = as_of_join(
        examples_df,
        weather_df,
        ["location_id"],
        list(WEATHER),
        network.station_slicing(),
    )
    joined_df = joined_df.withColumns({name: null_if_stale(name) for name in WEATHER})
    return Examples(materialize(joined_df), (*examples.features, *WEATHER))


def _filter_sensors_by_pollutant(network: Network, predicate: Column) -> Network:
    """Keep all measurements of the sensors that have at least one row matching `predicate`.

    A correction can change the pollutant, so only whole sensors can be dropped before the merge.
    """
    sensor_ids_df = materialize(
        network.measurements.filter(predicate).select("sensor_id").distinct()
    )
    measurements_df = look_up(network.measurements, sensor_ids_df, "sensor_id", "semi")
    return Network.of(stations=network.stations, measurements=measurements_df)


def weather_aware_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ozone model with weather features and return them with the test predictions."""

    def build_report(model: Model | None, examples: Examples) -> DataFrame:
        scored_df = add_predictions(model, examples.split(TEST))
        return scored_df.select(*ROW_KEY, *WEATHER, "actual", PREDICTED)

    return run_experiment(
        spark, data_dir, make_training_experiment(build_report), examples_with_weather
    )
