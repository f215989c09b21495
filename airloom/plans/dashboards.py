"""Dashboard tables by local day, week and month.

Window functions here run over daily station aggregates, so the number of days bounds their size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping,
    min_by,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from airloom.functions.air_index import (
    HAZARDOUS_RISK_THRESHOLD,
    HIGH_RISK_THRESHOLD,
    MODERATE_RISK_THRESHOLD,
    is_ozone,
)
from airloom.functions.calendar import calendar_fields
from airloom.operators.quantiles import summarize_with_quantiles
from airloom.plans.network import POLLUTANT, SERIES, Network
from airloom.plans.summary import (
    merge_aggregates,
    local_date,
    mean_from_aggregates,
    aggregate_by_station,
)

# A weekly mean at or below this is too close to zero to divide by.
_MIN_DIVISOR = 1e-9


def station_days(network: Network, *detail_cols: str) -> DataFrame:
    """Aggregate readings by listed station, pollutant and local day."""
    readings = network.readings().filter(col("datetime_local").isNotNull())
    return aggregate_by_station(
        readings, network.listing(*detail_cols), [*POLLUTANT, local_date()]
    )


def regional_days(network: Network) -> DataFrame:
    """Return `station_days` with each station's country and city."""
    return station_days(network, "country_code", "city")


def count_risk_days(daily_stats: DataFrame) -> DataFrame:
    """Count days per risk band by series and month, and find the worst day (earliest on ties)."""
    peak = col("max_value")
    return daily_stats.groupBy(
        *SERIES, trunc("measurement_date", "month").alias("month_start")
    ).agg(
        count_if(peak < MODERATE_RISK_THRESHOLD).alias("low_days"),
        count_if(
            (peak >= MODERATE_RISK_THRESHOLD) & (peak < HIGH_RISK_THRESHOLD)
        ).alias("moderate_days"),
        count_if(
            (peak >= HIGH_RISK_THRESHOLD) & (peak < HAZARDOUS_RISK_THRESHOLD)
        ).alias("high_days"),
        count_if(peak >= HAZARDOUS_RISK_THRESHOLD).alias("hazardous_days"),
        min_by("measurement_date", struct(-peak, "measurement_date")).alias(
            "worst_date"
        ),
        F.max(peak).alias("worst_value"),
    )


def find_episodes(daily_stats: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive days with peak ozone in an unhealthy band."""
    date_window = Window.partitionBy("location_id").orderBy("measurement_date")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    episode_id = unix_date("measurement_date") - row_number().over(date_window)
    return (
        daily_stats.filter(is_ozone() & (col("max_value") >= HIGH_RISK_THRESHOLD))
        .withColumn("_episode", episode_id)
        .groupBy("location_id", "_episode")
        .agg(
            F.min("measurement_date").alias("start_date"),
            F.max("measurement_date").alias("end_date"),
            count("*").alias("day_count"),
            F.max("max_value").alias("peak_value"),
            count_if(col("max_value") >= HAZARDOUS_RISK_THRESHOLD).alias(
                "hazardous_days"
            ),
        )
        .drop("_episode")
    )


def roll_up_regions(daily_stats: DataFrame) -> DataFrame:
    """Roll up daily pollutant aggregates to city, country and network level.

    Expects the output of `regional_days`. The `level` column distinguishes subtotals from rows with
    a null city or country.
    """
    base_keys = [*POLLUTANT, "measurement_date"]
    grouping_sets = [
        [*base_keys, "country_code", "city"],
        [*base_keys, "country_code"],
        base_keys,
    ]
    level = (
        when(grouping("country_code") == 1, "network")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        daily_stats.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"), count("*").alias("station_count"), *merge_aggregates()
        )
        .select(
            "level",
            "country_code",
            "city",
            *base_keys,
            "station_count",
            "record_count",
            mean_from_aggregates().alias("avg_value"),
            "max_value",
        )
    )


def trend_by_week(daily_stats: DataFrame) -> DataFrame:
    """Compute each series' calendar-week mean, week-over-week ratio and four-week rolling mean."""
    weekly_groups = daily_stats.groupBy(
        *SERIES, trunc("measurement_date", "week").alias("week_start")
    )
    window = Window.partitionBy(*SERIES).orderBy(unix_date("week_start"))
    prev_week_window = window.rangeBetween(-7, -7)
    four_week_window = window.rangeBetween(-21, 0)
    mean = mean_from_aggregates()
    prev_mean = F.max(mean_from_aggregates()).over(prev_week_window)
    four_week_mean = F.sum("value_sum").over(four_week_window) / F.sum(
        "record_count"
    ).over(four_week_window)
    return weekly_groups.agg(*merge_aggregates()).select(
        *SERIES,
        "week_start",
        "record_count",
        mean.alias("avg_value"),
        prev_mean.alias("previous_avg"),
        when(prev_mean > _MIN_DIVISOR, mean / prev_mean).alias("ratio_to_previous"),
        four_week_mean.alias("four_week_avg"),
    )


def typical_days(network: Network) -> DataFrame:
    """Compute each series' mean, median and p90 by local hour, for weekdays and weekends."""
    calendar_cols = calendar_fields(col("datetime_local"))
    readings = network.station_readings().filter(col("datetime_local").isNotNull())
    return summarize_with_quantiles(
        readings.withColumns(
            {name: calendar_cols[name] for name in ("is_weekend", "hour")}
        ),
        [*SERIES, "is_weekend", "hour"],
        "value",
        [count("*").alias("record_count"), avg("value").alias("avg_value")],
        {"median_value": 0.5, "p90_value": 0.9},
        network.station_slicing(),
    )


def risk_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each health-risk band per station, pollutant and month."""
    return count_risk_days(station_days(Network.from_folder(spark, data_dir)))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's runs of consecutive days with unhealthy ozone."""
    return find_episodes(station_days(Network.from_folder(spark, data_dir)))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pollutant aggregates for every city, every country and the whole network."""
    return roll_up_regions(regional_days(Network.from_folder(spark, data_dir)))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's weekly mean with the previous week and the four-week rolling mean."""
    return trend_by_week(station_days(Network.from_folder(spark, data_dir)))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's pollution profile by local hour, for weekdays and weekends."""
    return typical_days(Network.from_folder(spark, data_dir))
