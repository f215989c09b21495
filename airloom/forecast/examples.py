"""Build model datasets from complete feature rows, with a chronological split."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    isnan,
    lit,
    posexplode,
    stddev_samp,
    when,
    xxhash64,
)

from airloom.functions.air_index import is_ozone
from airloom.functions.numbers import correlation, floor_div
from airloom.operators.row_windows import slice_columns, with_position
from airloom.plans.enrich import SENSOR_DETAILS, sensor_details
from airloom.plans.features import (
    LAG_ROWS,
    MODEL_INPUTS,
    RATES,
    ROW_KEY,
    TARGET,
    add_calendar,
    derivable_features,
    enriched_with_features,
    with_features,
)
from airloom.plans.network import (
    POLLUTANT,
    READING_COLUMNS,
    SERIES,
    SERIES_ORDER,
    STATION_DETAILS,
    Network,
)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_PERCENT, VALIDATION_PERCENT = 70, 15
TRAINING_COLUMNS = (*ROW_KEY, *POLLUTANT, *MODEL_INPUTS, TARGET)
SAMPLE_ROWS = 10


class Examples:
    """A dataset with `features`, target and `split` columns. `rows` should be cheap to read."""

    def __init__(self, df: DataFrame, features: tuple[str, ...] = MODEL_INPUTS):
        self.rows = df
        self.features = features

    @classmethod
    def of_ozone(cls, network: Network) -> "Examples":
        """Build the ozone examples for all stations."""
        return cls(
            split_by_time(get_complete_rows(network, is_ozone()), TRAINING_COLUMNS)
        )

    @classmethod
    def of_enriched(cls, enriched_df: DataFrame) -> "Examples":
        """Build the ozone examples from the enriched table."""
        ozone_df = enriched_df.filter(is_ozone()).select(
            *READING_COLUMNS, _has_complete_metadata(enriched_df)
        )
        return cls(
            split_by_time(
                _drop_incomplete_rows(enriched_with_features(ozone_df)),
                TRAINING_COLUMNS,
            )
        )

    @cached_property
    def counts(self) -> dict[str, int]:
        """The number of examples in each split."""
        split_counts = dict(self.rows.groupBy("split").count().collect())
        return {
            split: split_counts.get(split, 0) for split in (TRAIN, VALIDATION, TEST)
        }

    def split(self, *splits: str) -> DataFrame:
        """Return the examples in the given splits."""
        return self.rows.filter(col("split").isin(*splits))

    def shuffled(
        self, *splits: str, seed: int, partitions: int | None = None
    ) -> DataFrame:
        """Repartition and sort the given splits by a seeded hash, stable across task retries."""
        shuffle_key = xxhash64(*ROW_KEY, lit(seed))
        repartition_args = (partitions, shuffle_key) if partitions else (shuffle_key,)
        return (
            self.split(*splits)
            .repartition(*repartition_args)
            .sortWithinPartitions(shuffle_key)
        )


def get_complete_rows(
    network: Network, pollutant_filter: Column | None = None
) -> DataFrame:
    """Return the rows of the feature table that have no null or NaN in any column.

    Rows are dropped after the features are built, so they still count in neighbouring windows.
    Station and sensor metadata is reduced to one completeness flag instead of being joined in full.
    """
    metadata_df = sensor_details(network)
    flags_df = metadata_df.select(
        "sensor_id", "location_id", _has_complete_metadata(metadata_df)
    )
    return _drop_incomplete_rows(
        with_features(network, listing=flags_df, pollutants=pollutant_filter)
    )


def _has_complete_metadata(metadata_df: DataFrame) -> Column:
    missing_flags = [
        col(name).isNull() | isnan(name) if dtype == "double" else col(name).isNull()
        for name, dtype in metadata_df.select(*STATION_DETAILS, *SENSOR_DETAILS).dtypes
    ]
    return (~greatest(*missing_flags)).alias("_is_described")


def _drop_incomplete_rows(features_df: DataFrame) -> DataFrame:
    # If these columns are populated, so are all the other features.
    required_cols = [
        *POLLUTANT,
        "datetime_local",
        max(LAG_ROWS, key=LAG_ROWS.get),
        *RATES,
        TARGET,
    ]
    return add_calendar(
        features_df.filter("_is_described").dropna(subset=required_cols)
    )


def split_by_time(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` from `get_complete_rows` output, adding series position, size and `split`.

    Each series is split chronologically into 70% train, 15% validation and the remainder test.
    """

    def split_size(percent: int) -> Column:
        return floor_div(col("series_rows") * percent, 100)

    position = col("row_position")
    split = (
        when(position <= split_size(TRAIN_PERCENT), TRAIN)
        .when(
            position <= split_size(TRAIN_PERCENT) + split_size(VALIDATION_PERCENT),
            VALIDATION,
        )
        .otherwise(TEST)
    )
    derived_cols = derivable_features(columns)
    base_df = df.select(*columns, *slice_columns(df)).drop(*derived_cols)
    numbered_df = with_position(base_df, SERIES, SERIES_ORDER).withColumns(derived_cols)
    return numbered_df.select(*columns, position, "series_rows", split.alias("split"))


def screen_features(examples: Examples) -> DataFrame:
    """Compute each feature's train mean, stddev and target correlation, and its test mean."""
    feature_value = col("amount")
    train_value = when(col("split") == TRAIN, feature_value)
    train_target = when(col("split") == TRAIN, col(TARGET))
    stats_df = (
        examples.split(TRAIN, TEST)
        .select(
            "split",
            TARGET,
            posexplode(array(*examples.features)).alias("index", "amount"),
        )
        .groupBy("index")
        .agg(
            avg(train_value).alias("train_mean"),
            stddev_samp(train_value).alias("train_std"),
            avg(when(col("split") == TEST, feature_value)).alias("test_mean"),
            correlation(train_value, train_target).alias("correlation"),
        )
    )
    names_df = examples.rows.sparkSession.tvf.posexplode(lit(list(examples.features)))
    return (
        names_df.toDF("index", "feature").join(stats_df, "index", "left").drop("index")
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows of the feature table, with the 32 model inputs and the target."""
    return get_complete_rows(Network.from_folder(spark, data_dir)).select(
        *TRAINING_COLUMNS
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete row's position in its series and its train/validation/test split."""
    complete_df = get_complete_rows(Network.from_folder(spark, data_dir))
    return split_by_time(complete_df, [*ROW_KEY, *POLLUTANT])


def feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest complete feature rows as a preview before training."""
    preview_cols = (
        "datetime_local",
        "value",
        "hour",
        "day_of_week",
        "lag_1h",
        "lag_24h",
    )
    complete_df = get_complete_rows(Network.from_folder(spark, data_dir))
    return (
        complete_df.select(*ROW_KEY, *preview_cols, "rolling_mean_24h", TARGET)
        .orderBy("datetime_utc", "location_id", "sensor_id")
        .limit(SAMPLE_ROWS)
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the ozone model's features by target correlation and train-to-test drift."""
    return screen_features(Examples.of_ozone(Network.from_folder(spark, data_dir)))
