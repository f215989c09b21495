"""Mix sources to target weights by systematic sampling (Madow 1949), using DataFrame operations.

Within a source, documents occupy consecutive intervals sized by their expected number of copies.
All intervals are shifted by one random offset, and a document is sampled once per integer in its
interval. Documents are ordered by size class, so the sampled word count is also close to the target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    substr,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from airloom.llm.staging import stage_to_parquet
from airloom.llm.words import word_count
from airloom.operators.frames import frame_before_current_row, frame_through_current_row

WeightFunction = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so the result does not depend on how rows are partitioned into blocks.
_DECIMAL_TYPE = "decimal(20, 12)"

_ROWS_PER_BLOCK = 500_000
_MIN_BLOCK_BITS = 5


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_order = asc_nulls_last("source")
        partitioned = stage_to_parquet(
            sources.repartitionByRange(sort_order).withColumn(
                "range", spark_partition_id()
            )
        )
        preceding_count = F.sum("count").over(
            frame_before_current_row(Window.orderBy("range"))
        )
        partition_offsets = (
            partitioned.groupBy("range")
            .count()
            .select("range", zeroifnull(preceding_count).alias("first"))
        )
        rank = col("first") + row_number().over(
            Window.partitionBy("range").orderBy(sort_order)
        )
        weight = lit([float(w) for w in weights])[
            ((rank - 1) % len(weights)).cast("int")
        ]
        return partitioned.join(partition_offsets, "range").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Look up weights by source name; each unlisted or null source gets `default_weight`."""
    weight_map = create_map(*(lit(part) for entry in weights.items() for part in entry))
    weight = coalesce(try_element_at(weight_map, "source"), lit(default_weight)).cast(
        "double"
    )
    return lambda sources: sources.withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many times to sample each row, based on its `doc_id`, `text` and `source`.

    Sizes are word counts. A budget of `fraction` of all words is allocated to sources in proportion
    to the `weight` column that `weight_fn` adds to the sources DataFrame. Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed to the other sources.

    Returns, for each row: its `carried` columns as a `document` struct, `size`, `source_size`,
    `target` and `copies`. Null is treated as a source of its own, null text has size 0, and sources
    with no words are not sampled. Duplicate rows are sampled individually. The result is
    deterministic for the same rows and seed.
    """
    size = col("size")
    block_bits = max((docs.count() // _ROWS_PER_BLOCK).bit_length(), _MIN_BLOCK_BITS)
    rows = docs.select(
        struct(*carried).alias("document"),
        # Encode the source as a non-null key so joins and windows can share a shuffle.
        coalesce(concat(lit("="), "source"), lit("")).alias("key"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        # Wrap in a generator so the size is computed once, however often it is referenced.
        explode(array(word_count(col("text")))).alias("size"),
    ).withColumns(
        {
            "size_class": floor(8 * log2(size + 1)),
            "block": shiftright("draw", 64 - block_bits),
        }
    )

    block_keys = ["key", "size_class", "block"]
    blocks = stage_to_parquet(
        rows.groupBy(*block_keys).agg(count("*").alias("n"), F.sum(size).alias("size"))
    )
    source = when(col("key") != "", substr("key", lit(2)))
    source_sizes = (
        blocks.groupBy("key")
        .agg(F.sum(size).alias("source_size"))
        .withColumn("source", source)
    )
    sources = _with_target_sizes(
        stage_to_parquet(weight_fn(source_sizes)), fraction, max_copies
    )

    expected_copies = zeroifnull(try_divide("target", "source_size")).cast(
        _DECIMAL_TYPE
    )
    offset = (pmod(xxhash64(lit(seed), "key"), lit(10**12)) / 10**12).cast(
        _DECIMAL_TYPE
    )
    source_window = frame_before_current_row(
        Window.partitionBy("key").orderBy("size_class", "block")
    )
    preceding_copies = F.sum(col("n").cast("decimal(15, 0)") * expected_copies).over(
        source_window
    )
    block_offsets = blocks.join(sources, "key").select(
        *block_keys,
        "source_size",
        "target",
        expected_copies.alias("expected"),
        (offset + zeroifnull(preceding_copies).cast("decimal(30, 12)")).alias(
            "block_start"
        ),
    )

    block_window = frame_through_current_row(
        Window.partitionBy(*block_keys).orderBy("draw")
    )
    intervals = rows.join(block_offsets, block_keys).withColumn(
        "end", col("block_start") + F.sum("expected").over(block_window)
    )
    copies = floor("end") - floor(col("end") - col("expected"))
    return intervals.select(
        "document", size, "source_size", "target", copies.cast("int").alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample rows to the copy counts from `plan_mix`, preserving all columns."""
    plan = plan_mix(docs, weight_fn, fraction, max_copies, seed)
    return plan.select(inline(array_repeat("document", col("copies"))))


def _with_target_sizes(
    sources: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no more sources are capped."""
    max_size = (max_copies * col("source_size")).cast("double")

    def sum_or_zero(value: Column | str) -> Column:
        return zeroifnull(F.sum(value))

    level = 0.0
    while True:
        is_capped = level * col("weight") >= max_size
        total_size, capped_size, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(when(is_capped, col("source_size"))),
            sum_or_zero(when(~is_capped, col("weight").cast("decimal(28, 15)"))),
        ).first()
        next_level = (
            (fraction * total_size - max_copies * capped_size) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_level <= level:
            return sources.withColumn("target", least(level * col("weight"), max_size))
        level = next_level
