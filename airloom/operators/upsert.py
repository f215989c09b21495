"""Upsert source rows into a target DataFrame."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from airloom.operators.frames import row_hash

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Add a constant `action` column."""
    return df.withColumn(ACTION, lit(action))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `source` into `target` and label each row with its merge `action`.

    A source row overwrites every column of the matching target row, even with nulls, or is inserted
    if there is no match. Keys must be unique on each side. Keys containing a null never match.
    """
    return DataFrame.unionByName(*upsert_parts(target, source, keys))


def upsert_parts(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the result of `upsert` as (unchanged target rows, upserted source rows).

    The target is only filtered by the source keys, so it is not shuffled if they can be broadcast.
    Keys containing a null are salted to avoid skew when a shuffle is needed.
    """
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    salt = when(has_null_key, row_hash(target)).otherwise(0)
    existing, incoming = (df.withColumn("_salt", salt) for df in (target, source))
    join_keys = [*keys, "_salt"]
    unchanged = with_action(
        existing.join(incoming.select(*join_keys), join_keys, "anti"), KEPT
    )
    matched = with_action(
        existing.join(incoming.select(*join_keys), join_keys, "semi").select(
            *join_keys
        ),
        UPDATED,
    )
    upserted = incoming.join(matched, join_keys, "left").fillna({ACTION: INSERTED})
    return unchanged.select(*target.columns, ACTION), upserted.select(
        *target.columns, ACTION
    )


def upsert_with_shuffle(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    repartition_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Compute `upsert` with a single shuffle of both sides, for a source too large to broadcast.

    `repartition_fn` performs the shuffle, given the DataFrame, its row count and the keys. Any
    columns it adds are preserved and must be determined by the keys.
    """
    is_new, salt = col("_is_new"), col("_salt")
    combined = target.withColumn("_is_new", lit(False)).union(
        source.select(*target.columns, lit(True))
    )
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    salted = combined.withColumn("_salt", when(has_null_key, row_hash(target)))
    repartitioned = repartition_fn(salted, combined.count(), *keys, "_salt")
    added_cols = repartitioned.drop(*salted.columns).columns
    key_window = Window.partitionBy(*added_cols, *keys, salt)
    is_matched = (
        salt.isNull() & F.max(is_new).over(key_window) & ~F.min(is_new).over(key_window)
    )
    action = when(~is_matched, when(is_new, INSERTED).otherwise(KEPT)).when(
        is_new, UPDATED
    )
    return repartitioned.select(
        *target.columns, action.alias(ACTION), *added_cols
    ).dropna(subset=ACTION)
