"""Aggregations for error charts, over any DataFrame with `actual` and `predicted` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from airloom.functions.air_index import index_category
from airloom.operators.frames import null_safe_join
from airloom.sources.scratch import materialize

HISTOGRAM_BINS = 50
LEVEL_BINS = 9


def compute_residual_histogram(
    predictions_df: DataFrame, group_cols: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count residuals per group in equal-width bins numbered from 0, including empty bins."""
    residual = col("residual")
    count = col("count")
    low, high = col("low"), col("high")
    residuals_df = predictions_df.withColumn(
        "residual", col("actual") - col("predicted")
    )
    residual_counts_df = materialize(
        residuals_df.groupBy(*group_cols, residual).count()
    )
    padding = when(F.min(residual) == F.max(residual), 0.5).otherwise(0.0)
    group_stats_df = residual_counts_df.groupBy(*group_cols).agg(
        (F.min(residual) - padding).alias("low"),
        (F.max(residual) + padding).alias("high"),
        (F.sum(residual * count) / F.sum(count)).alias("mean_residual"),
    )
    group_stats_df = materialize(group_stats_df)
    bin_counts_df = (
        null_safe_join(residual_counts_df, group_stats_df, group_cols)
        .groupBy(*group_cols, _bin_index(residual, num_bins).alias("bin"))
        .agg(F.sum(count).alias("case_count"))
    )
    all_bins_df = group_stats_df.withColumn(
        "bin", explode(sequence(lit(0), lit(num_bins - 1)))
    )
    return null_safe_join(
        all_bins_df, bin_counts_df, [*group_cols, "bin"], "left"
    ).select(
        *group_cols,
        "bin",
        (low + col("bin") * (high - low) / num_bins).alias("bin_low"),
        (low + (col("bin") + 1) * (high - low) / num_bins).alias("bin_high"),
        zeroifnull("case_count").alias("case_count"),
        "mean_residual",
    )


def compute_error_by_range(
    predictions_df: DataFrame, group_cols: Sequence[str], num_bins: int = LEVEL_BINS
) -> DataFrame:
    """Compute the MAE per group in equal-width bins of the actual value, numbered from 1.

    Upper bounds are exclusive, so rows at the group's maximum are dropped.
    """
    actual = col("actual")
    low = col("low")
    high = col("high")
    error_sums_df = predictions_df.groupBy(*group_cols, actual).agg(
        F.count("*").alias("count"),
        F.sum(F.abs(actual - col("predicted"))).alias("error"),
    )
    error_sums_df = materialize(error_sums_df)
    bounds_df = error_sums_df.groupBy(*group_cols).agg(
        F.min(actual).alias("low"), F.max(actual).alias("high")
    )
    return (
        null_safe_join(error_sums_df, materialize(bounds_df), group_cols)
        .filter(actual < high)
        .withColumn("bin", _bin_index(actual, num_bins) + 1)
        .withColumn("bin_center", low + (col("bin") - 0.5) * (high - low) / num_bins)
        .groupBy(*group_cols, "bin", "bin_center")
        .agg(
            F.sum("count").alias("case_count"),
            (F.sum("error") / F.sum("count")).alias("mae"),
        )
    )


def compute_confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix of actual and predicted health categories."""
    pair_counts_df = predictions_df.groupBy(
        index_category(col("actual")).alias("actual_category"),
        index_category(col("predicted")).alias("predicted_category"),
    ).agg(F.count("*").alias("case_count"))
    actual_category_total = F.sum("case_count").over(
        Window.partitionBy("actual_category")
    )
    return pair_counts_df.withColumn(
        "share_of_actual", col("case_count") / actual_category_total
    )


def _bin_index(value: Column, num_bins: int) -> Column:
    fraction = (value - col("low")) / (col("high") - col("low"))
    return least(floor(fraction * num_bins), lit(num_bins - 1)).cast("int")
