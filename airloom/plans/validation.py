"""The validated layer: valid readings with normalized units, and a quarantine for invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from airloom.functions.air_index import MASS_UNIT
from airloom.functions.times import utc_date
from airloom.plans import quality
from airloom.plans.network import READING_KEY, Network
from airloom.plans.series import apply_sensor_window
from airloom.sources.scratch import materialize, scratch_scope
from airloom.sources.warehouse import ENRICHED, Warehouse

OK = "ok"

# Sentinel values that instruments report when they fail.
ERROR_CODES = (-999.0, 9999.0)

ASCII_MASS_UNIT = "ug/m3"
OZONE_MASS_PER_PPM = 2000

_STUCK_WINDOW_OFFSET = quality.MIN_STUCK_READINGS - 1


def validate(network: Network) -> DataFrame:
    """Return every reading with its raw and normalized value and unit, and a validation `status`.

    The status is the first of 'unlabelled', 'error_code', 'negative', 'stuck' and 'spike' that
    applies, otherwise 'ok'. Stuck runs and spikes are detected on the raw values of all readings.
    """
    parameter = col("parameter")
    value = col("value")
    unit = col("unit")
    is_ozone_in_ppm = (parameter == "o3") & (unit == "ppm")
    needs_mass_unit = is_ozone_in_ppm | (unit == ASCII_MASS_UNIT)
    checked = apply_sensor_window(
        network,
        _add_window_checks,
        quality.SPIKE_LOOKBACK_READINGS,
        following=_STUCK_WINDOW_OFFSET,
    )
    return checked.select(
        *READING_KEY,
        parameter,
        value.alias("raw_value"),
        unit.alias("raw_unit"),
        when(is_ozone_in_ppm, value * OZONE_MASS_PER_PPM)
        .otherwise(value)
        .alias("value"),
        when(needs_mass_unit, MASS_UNIT).otherwise(unit).alias("unit"),
        _status().alias("status"),
    )


def store_validated(warehouse: Warehouse, network: Network) -> DataFrame:
    """Overwrite the clean and quarantined readings tables and return their union."""

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.table(ENRICHED, name, utc_date("datetime_utc"), ["sensor_id"])
        return warehouse.overwrite(table, df)

    with scratch_scope(warehouse.spark):
        validated = materialize(validate(network))
        clean = overwrite_table("clean_readings", validated.filter(col("status") == OK))
        quarantined = overwrite_table(
            "quarantined_readings", validated.filter(col("status") != OK)
        )
    return clean.unionByName(quarantined)


def _add_window_checks(readings: DataFrame, window: WindowSpec) -> DataFrame:
    """Add z-scores and flag readings in runs of at least `MIN_STUCK_READINGS` equal values."""
    lookback = window.rowsBetween(-_STUCK_WINDOW_OFFSET, 0)
    lookahead = window.rowsBetween(0, _STUCK_WINDOW_OFFSET)
    has_full_window = lag("value", _STUCK_WINDOW_OFFSET).over(window).isNotNull()
    ends_run = has_full_window & (
        F.min("value").over(lookback) == F.max("value").over(lookback)
    )
    scored = quality.with_z_score(readings, window).withColumn("_ends_run", ends_run)
    return scored.withColumn("_is_stuck", F.max("_ends_run").over(lookahead))


def _status() -> Column:
    parameter = col("parameter")
    value = col("value")
    return (
        when(parameter.isNull() | col("unit").isNull(), "unlabelled")
        .when(value.isin(*ERROR_CODES), "error_code")
        .when((value < 0) & (parameter != "temperature"), "negative")
        .when(col("_is_stuck"), "stuck")
        .when(quality.is_spike(), "spike")
        .otherwise(OK)
    )


def validated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid readings with normalized units, quarantine the rest, and return all rows."""
    return store_validated(
        Warehouse.scratch(spark), Network.from_folder(spark, data_dir)
    )
