"""Moving statistics over row-based windows, computed from block aggregates.

Spark recomputes a sliding frame for every row, outside whole-stage codegen. Here each row
aggregates its trailing block of six rows, and longer windows merge several such blocks. This needs
only `lag` and arithmetic, and is several times faster.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, row_number, stddev_samp

# Supported statistics and their equivalent Spark aggregate functions.
STATISTICS = {"mean": avg, "max": F.max, "min": F.min, "std": stddev_samp}

_BLOCK_ROWS = 6

# Summary fields for an empty block. `scatter` is the sum of squared deviations from the mean.
_EMPTY_SUMMARY = {"count": 0, "mean": 0.0, "scatter": 0.0, "min": None, "max": None}


def add_moving_statistics(
    df: DataFrame, window: WindowSpec, specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add a column per entry in `specs`, which maps its name to (`STATISTICS` key, window length).

    Statistics are computed on `value`, which must not be null, over the current and preceding rows.
    Windows are truncated at the start of a series. Lengths must be 2 to 6 rows or a multiple of 6.
    """
    single_block_cols, multi_block_cols, max_blocks = {}, {}, 1
    for name, (statistic, length) in specs.items():
        num_blocks, remainder = divmod(length, _BLOCK_ROWS)
        if 1 < length <= _BLOCK_ROWS:
            single_block_cols[name] = _statistic(statistic, _summarize_values(length))
        elif num_blocks > 1 and not remainder:
            multi_block_cols[name] = _statistic(
                statistic, _summarize_blocks(num_blocks)
            )
            max_blocks = max(max_blocks, num_blocks)
        else:
            raise ValueError(
                f"{name} covers {length} rows, which is not a number of whole blocks"
            )

    value_cols = {
        f"_value_{lag}": F.lag("value", lag).over(window)
        for lag in range(1, _BLOCK_ROWS)
    }
    value_cols |= {"_value_0": col("value"), "_row": row_number().over(window)}
    block_cols = {
        f"_{field}_0": expr(sql)
        for field, sql in _summarize_values(_BLOCK_ROWS).items()
    }
    lagged_block_cols = {
        f"_{field}_{lag}": F.lag(f"_{field}_0", lag * _BLOCK_ROWS, default).over(window)
        for field, default in _EMPTY_SUMMARY.items()
        for lag in range(1, max_blocks)
    }
    with_blocks = (
        df.withColumns(value_cols)
        .withColumns(single_block_cols | block_cols)
        .withColumns(lagged_block_cols)
    )
    return with_blocks.withColumns(multi_block_cols).drop(
        *value_cols, *block_cols, *lagged_block_cols
    )


def _summarize_values(length: int) -> dict[str, str]:
    count = f"least(_row, {length})"
    mean = f"{_sum_sql('coalesce(_value_#, 0)', length)} / {count}"
    sum_sq_dev = _sum_sql(f"coalesce(pow(_value_# - {mean}, 2), 0)", length)
    low, high = (
        f"least({_each('_value_#', length)})",
        f"greatest({_each('_value_#', length)})",
    )
    return {
        "count": count,
        "mean": mean,
        "scatter": sum_sq_dev,
        "min": low,
        "max": high,
    }


def _summarize_blocks(num_blocks: int) -> dict[str, str]:
    count = _sum_sql("_count_#", num_blocks)
    mean = f"{_sum_sql('_count_# * _mean_#', num_blocks)} / {count}"
    # The SQL lambda makes Spark compile the wide feature projection into many short methods. The
    # JVM runs these twice as fast as the single long method that a plain sum would generate.
    within_blocks = f"aggregate(array({_each('_scatter_#', num_blocks)}), 0D, (total, one) -> total + one)"
    sum_sq_dev = f"({within_blocks} + {_sum_sql(f'_count_# * pow(_mean_# - {mean}, 2)', num_blocks)})"
    low, high = (
        f"least({_each('_min_#', num_blocks)})",
        f"greatest({_each('_max_#', num_blocks)})",
    )
    return {
        "count": count,
        "mean": mean,
        "scatter": sum_sq_dev,
        "min": low,
        "max": high,
    }


def _statistic(name: str, summary: Mapping[str, str]) -> Column:
    # Constant values get a standard deviation of exactly 0, despite rounding error in the mean.
    std = "CASE WHEN {min} < {max} THEN sqrt({scatter} / ({count} - 1)) WHEN {count} > 1 THEN 0 END"
    return expr(std.format_map(summary) if name == "std" else summary[name])


def _each(template: str, count: int, separator: str = ", ") -> str:
    """Join `count` copies of a SQL template, replacing `#` with each copy's 0-based index."""
    return separator.join(template.replace("#", str(index)) for index in range(count))


def _sum_sql(template: str, count: int) -> str:
    return f"({_each(template, count, ' + ')})"
