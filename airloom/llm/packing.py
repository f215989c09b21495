"""Pack tokenised documents into training sequences using minimum-slack bin packing.

Each document is split into window-sized pieces plus a remainder. Spark counts the pieces by length,
and the planner needs only that histogram, whose size is bounded by the window length. Each piece
is then assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    substr,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airloom.llm.arrays import split_text_batches
from airloom.llm.bin_slack import plan_windows
from airloom.llm.staging import stage_to_parquet
from airloom.llm.token_ids import Vocabulary
from airloom.llm.words import utf8_texts
from airloom.operators.frames import frame_before_current_row, create_small_df

# Rank equal-length pieces in blocks to avoid skew: a third of all pieces may have the same length.
_PIECES_PER_BLOCK = 256

# Larger batches contain a higher proportion of repeated words.
_BATCH_BYTES = 32 << 20

_PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "doc_tokens", "start", "length"], pa.int64()),
        "ids": pa.binary(),
    }
)
_SLOTS_SCHEMA = "length long, first_rank long, n_slots long, position long, side_by_side long, stride long"


def pack_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 4096,
    max_slack: int = 16,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and assign every token a position in a sequence.

    Returns, for each piece: `doc_id`, `doc_tokens`, its `start` in the document, its `length`, its
    `ids` as bytes in the vocabulary's dtype, and its `sequence_id` and `offset`, both zero-based
    and contiguous. If even the best packing would leave more than `max_slack` tokens of a window
    unused, those pieces are concatenated instead and split at window boundaries.

    Null or empty text encodes to just `end_id`. Every row is packed, including duplicates and rows
    with a null id. The result is deterministic for the same rows.
    """
    pieces = stage_to_parquet(_tokenize_and_split(docs, vocabulary, end_id, window))
    length_counts = stage_to_parquet(pieces.groupBy("length").count())
    histogram = dict(length_counts.collect())
    block = pmod(xxhash64("doc_id", "start"), ceil(col("count") / _PIECES_PER_BLOCK))
    pieces = (
        pieces.join(broadcast(length_counts), "length")
        .withColumn("block", block)
        .drop("count")
    )
    block_counts = stage_to_parquet(pieces.groupBy("length", "block").count())
    slots = create_small_df(
        docs.sparkSession, _plan_slots(histogram, window, max_slack), _SLOTS_SCHEMA
    )

    preceding_count = F.sum("count").over(
        frame_before_current_row(Window.partitionBy("length").orderBy("block"))
    )
    block_window = Window.partitionBy("length", "block").orderBy(
        "doc_id", "start", "ids"
    )
    ranked = pieces.join(
        block_counts.withColumn("earlier", zeroifnull(preceding_count)),
        ["length", "block"],
    )
    ranked = ranked.withColumn(
        "rank", col("earlier") + row_number().over(block_window) - 1
    )

    # Safe to broadcast: like the histogram, the plan is bounded by window size, not piece count.
    with_slots = ranked.join(broadcast(slots), "length").withColumn(
        "slot", expr("rank - first_rank")
    )
    positioned = with_slots.where("slot >= 0 AND slot < n_slots").withColumn(
        "position",
        expr(
            "position + slot DIV side_by_side * stride + slot % side_by_side * length"
        ),
    )
    return _split_at_window_boundaries(
        positioned, window, np.dtype(vocabulary.id_type).itemsize
    )


def build_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by `sequence_id` into `n_tokens`, `doc_ids`, `lengths` and joined `ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.repartition("sequence_id").groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    ).select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        array_join(col("parts.ids").cast("array<string>"), "")
        .cast("binary")
        .alias("ids"),
    )


def _tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, window: int
) -> DataFrame:
    end_bytes = np.array(end_id, vocabulary.id_type).tobytes()
    width = len(end_bytes)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for batch in split_text_batches(batches, _BATCH_BYTES):
            rows = []
            encoded = encode(batch["text"]).to_pylist()
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                ids = text_ids + end_bytes
                n_tokens = len(ids) // width
                for start in range(0, n_tokens, window):
                    piece = ids[start * width : (start + window) * width]
                    rows.append((doc_id, n_tokens, start, len(piece) // width, piece))
            yield pa.record_batch(list(zip(*rows, strict=True)), _PIECES_SCHEMA)

    return utf8_texts(docs).mapInArrow(
        tokenize_batches, from_arrow_schema(_PIECES_SCHEMA)
    )


def _plan_slots(
    histogram: Mapping[int, int], window: int, max_slack: int
) -> list[tuple[int, ...]]:
    """Map rank ranges for each piece length to token positions in the concatenated sequences.

    Starting at `position`, a run of `side_by_side` consecutive pieces repeats every `stride` tokens.
    """
    slots, assigned, position = [], Counter(), 0
    for pattern in plan_windows(histogram, window):
        if window - pattern.size <= max_slack:
            slot_start = position
            for length, count in sorted(pattern.pieces.items(), reverse=True):
                slots.append(
                    (
                        length,
                        assigned[length],
                        count * pattern.repeats,
                        slot_start,
                        count,
                        window,
                    )
                )
                assigned[length] += count * pattern.repeats
                slot_start += length * count
            position += window * pattern.repeats
    for length, count in sorted((Counter(histogram) - assigned).items(), reverse=True):
        slots.append((length, assigned[length], count, position, 1, length))
        position += length * count
    return slots


def _split_at_window_boundaries(
    pieces: DataFrame, window: int, width: int
) -> DataFrame:
    length = col("length")
    skip = col("skip")
    take = col("take")
    head_length = least(length, window - col("position") % window)
    slices = array(
        struct(lit(0), head_length), struct(head_length, length - head_length)
    )
    parts = pieces.select("*", inline(slices).alias("skip", "take")).where(take > 0)
    return parts.select(
        "doc_id",
        "doc_tokens",
        (col("start") + skip).alias("start"),
        take.alias("length"),
        substr("ids", skip * width + 1, take * width).alias("ids"),
        expr(f"(position + skip) DIV {window}").alias("sequence_id"),
        ((col("position") + skip) % window).alias("offset"),
    )
