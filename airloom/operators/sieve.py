"""Selective filtering by key without shuffling the entire DataFrame.

When the key set is too large to broadcast, a semi join shuffles and sorts every row. A bounded-size
Bloom filter drops most rows before the shuffle, and the join then removes the false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Each key sets three bits in one 64-bit word. Exceeding capacity only adds false positives.
_KEYS_PER_WORD = 2
_MOST_WORDS = 2**19


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` on all columns of `keys_df`, which should be materialized."""
    keys = keys_df.columns
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = pmod(
        "_hash", lit(min(keys_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS))
    )
    mask = reduce(Column.bitwiseOR, map(_hash_bit_mask, (46, 52, 58)))
    keys_by_word = keys_df.withColumn("_hash", key_hash).groupBy(
        word_index.alias("_word")
    )
    bloom_filter = broadcast(keys_by_word.agg(bit_or(mask).alias("_bits")))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    candidates = (
        df.withColumn("_hash", key_hash)
        .join(bloom_filter, might_contain, "semi")
        .drop("_hash")
    )
    return candidates.join(keys_df, keys, "semi")


def _hash_bit_mask(offset: int) -> Column:
    """Return a single-bit mask, using the six hash bits at `offset` as the bit index."""
    bit_index = shiftright("_hash", offset).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
