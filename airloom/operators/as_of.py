"""As-of join: attach the latest known state of each row's key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit

from airloom.operators.frames import frame_before_current_row
from airloom.operators.slicing import Slicing


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    state_columns: Sequence[str],
    slicing: Slicing,
) -> DataFrame:
    """Join each row to the maximum of every state column in `history` at or before the row's time.

    Both sides must have the slicing axis and the join `keys`, which include the slicing key. A
    state is a struct of its time followed by any tie-breakers, so the maximum is the latest.
    No row pairs are generated: both sides are unioned and sorted within each cell, and a running
    maximum forward-fills the states.
    """
    left_df = slicing.with_cell(df, "_cell").withColumns(
        {"_at": slicing.axis, "_asks": lit(True)}
    )
    right_df = slicing.with_cell(history, "_cell").withColumn("_at", slicing.axis)
    combined_df = left_df.unionByName(
        right_df.select(*keys, "_cell", "_at", *state_columns), allowMissingColumns=True
    )
    if slicing.has_hot_keys():
        initial_states = _initial_cell_states(
            left_df, right_df.dropna(subset="_cell"), keys, state_columns
        )
        combined_df = combined_df.unionByName(initial_states, allowMissingColumns=True)

    running_window = (
        Window.partitionBy(*keys, "_cell")
        .orderBy(asc_nulls_first("_at"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        combined_df.withColumns(
            {state: F.max(state).over(running_window) for state in state_columns}
        )
        .filter("_asks")
        .select(*df.columns, *state_columns)
    )


def _initial_cell_states(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    state_columns: Sequence[str],
) -> DataFrame:
    """Return the states in effect at the start of each cell of a hot key."""
    cells = (
        left_df.filter(col("_cell").isNotNull())
        .select(*keys, "_cell")
        .unionByName(
            right_df.select(*keys, "_cell", *state_columns), allowMissingColumns=True
        )
        .groupBy(*keys, "_cell")
        .agg(*(F.max(state).alias(state) for state in state_columns))
    )
    preceding_window = frame_before_current_row(
        Window.partitionBy(*keys).orderBy("_cell")
    )
    return cells.withColumns(
        {state: F.max(state).over(preceding_window) for state in state_columns}
    )
