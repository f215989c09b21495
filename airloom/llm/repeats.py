"""Find and remove duplicate substrings across documents using partitioned suffix arrays.

Suffixes with the same first `min_length` bytes have the same anchor (see `segments`), so the
corpus's suffix array can be partitioned by anchor into independent arrays. Only segments whose
anchor occurs in at least two documents are shuffled, and duplicate texts and segments are processed
once, with their multiplicity. Tasks then build enhanced suffix arrays and scan their interval trees
for maximal repeats.

Texts are compared as UTF-8 bytes, null text is treated as empty, and matches never cross document
boundaries. Rows with a null id are excluded from matching, and duplicate rows count as one document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from airloom.llm import arrays
from airloom.llm.segments import split_into_segments
from airloom.llm.shared_hashes import shared_features, truncate_hashes
from airloom.llm.staging import stage_to_parquet
from airloom.llm.suffix_arrays import NO_BYTE, maximal_repeats
from airloom.llm.words import utf8_texts
from airloom.operators.frames import frame_before_current_row, frame_through_current_row

# Skew threshold: anchors with more distinct segments than this are split into individual windows.
SEGMENTS_PER_ANCHOR = 5_000

# Approximate number of segments per suffix array. An anchor is never split across arrays.
_SEGMENTS_PER_ARRAY = 4_000

_SEGMENT_KEY = ["anchor", "key"]
_REPEATS_TYPE = "array<struct<repeat_id long, offset long, length long, first_id long>>"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs in a document with a smaller id.

    Returns, for each row: `doc_id`, `n_bytes`, the removed `spans` as merged [`start`, `end`)
    intervals, and the remaining bytes as `kept`. A span may end inside a multi-byte character.
    Matching uses the original input, not the text left after removal.
    """
    texts = utf8_texts(docs)
    duplicates = _find_duplicate_texts(texts, min_length)
    spans = _covered_spans(
        *_scan_segments(texts, duplicates, min_length, segments_per_anchor)
    )
    full_text_spans = duplicates.select(
        "doc_id", lit(0).alias("start"), col("size").alias("end")
    )
    runs = _assign_run_ids(spans.unionByName(full_text_spans), "doc_id").groupBy(
        "doc_id", "run"
    )
    merged = runs.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    spans_by_doc = stage_to_parquet(
        merged.groupBy("doc_id").agg(sort_array(collect_list("span")).alias("spans"))
    )

    annotated = texts.join(spans_by_doc, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    n_bytes = F.length("text").cast("long")
    cleaned_text = arrow_udf(_remove_spans, "binary")(
        "text", "spans.start", "spans.end"
    )
    return annotated.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", cleaned_text.alias("kept")
    )


def repeat_groups(
    docs: DataFrame,
    min_length: int = 50,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Find all occurrences of substrings of at least `min_length` bytes shared across documents.

    Returns, for each occurrence: `group_id`, `n_occurrences`, `length`, `doc_id` and `start`.
    Repeats spanning multiple segments are merged. If additional documents share a span in the middle
    of a passage, the passage is reported as overlapping groups: before, within and after that span.
    """
    texts = utf8_texts(docs)
    no_exclusions = texts.select("doc_id").limit(0)
    occurrences, segment_repeats = _scan_segments(
        texts, no_exclusions, min_length, segments_per_anchor
    )
    fragments = occurrences.join(
        stage_to_parquet(segment_repeats), _SEGMENT_KEY
    ).select("doc_id", "start", inline("repeats"))
    fragments = stage_to_parquet(
        fragments.withColumn("start", col("start") + col("offset")).drop("offset")
    )

    # Fragments of one repeat share the same documents and offsets relative to the first occurrence.
    first_doc_fragments = fragments.filter(col("doc_id") == col("first_id"))
    first_starts = first_doc_fragments.groupBy("repeat_id").agg(
        F.min("start").alias("first_start")
    )
    pattern_hash = bit_xor(xxhash64("doc_id", col("start") - col("first_start")))
    patterns = (
        fragments.join(first_starts, "repeat_id")
        .groupBy(
            "repeat_id",
            "first_start",
            (col("first_start") + col("length")).alias("end"),
        )
        .agg(pattern_hash.alias("pattern"), count("*").alias("n_occurrences"))
        .withColumnRenamed("first_start", "start")
    )
    runs = _assign_run_ids(patterns, "pattern").groupBy(
        "pattern", "run", "n_occurrences"
    )
    groups = runs.agg(
        min_by("repeat_id", "start").alias("group_id"),
        (F.max("end") - F.min("start")).alias("length"),
    )
    starts = fragments.select(col("repeat_id").alias("group_id"), "doc_id", "start")
    return groups.select("group_id", "n_occurrences", "length").join(starts, "group_id")


def _find_duplicate_texts(texts: DataFrame, min_length: int) -> DataFrame:
    """Return `doc_id` and `size` for exact duplicates of earlier texts of `min_length`+ bytes."""
    digests = texts.select(
        "doc_id",
        F.length("text").alias("size"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    digests = stage_to_parquet(digests.filter(col("size") >= min_length))
    first_ids = stage_to_parquet(
        _aggregate_first_documents(digests, "digest").filter("is_shared")
    )
    duplicates = digests.join(first_ids, "digest").filter(
        col("doc_id") > col("first_id")
    )
    return stage_to_parquet(duplicates.select("doc_id", "size"))


def _scan_segments(
    texts: DataFrame,
    excluded_docs: DataFrame,
    min_length: int,
    segments_per_anchor: int,
) -> tuple[DataFrame, DataFrame]:
    """Return segment occurrences (`doc_id`, `start`) and results (`first_id`, `size`, `repeats`)."""

    def extract_anchors(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments = split_into_segments(*arrays.from_binary(batch), min_length)
        return segments.anchors, segments.owners

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_shared_segments(batch, min_length)
            for batch in arrays.split_text_batches(batches)
        )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _SEGMENTS_PER_ARRAY
        chunks = (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        )
        return (
            _find_cross_document_repeats(batch, min_length)
            for batch in arrays.rebatch_by_key(chunks, "anchor")
        )

    shared_anchors = shared_features(
        texts, extract_anchors, bytes_per_feature=1 + min_length / 4
    )
    shared_anchors = stage_to_parquet(
        shared_anchors.filter(size("shared") > 0).join(excluded_docs, "doc_id", "anti")
    )
    candidates = (
        texts.join(shared_anchors, "doc_id").dropDuplicates(["doc_id"]).drop("size")
    )
    occurrences = stage_to_parquet(
        candidates.mapInArrow(
            extract_segments, "anchor long, segment binary, doc_id long, start int"
        )
    )
    distinct_segments = _deduplicate_segments(occurrences)

    anchor_counts = distinct_segments.groupBy("anchor").count()
    skewed_anchors = stage_to_parquet(
        anchor_counts.filter(col("count") > segments_per_anchor).select("anchor")
    )
    if not skewed_anchors.isEmpty():
        windows = _windows_as_segments(
            occurrences.join(skewed_anchors, "anchor", "semi"), min_length
        )
        occurrences = occurrences.join(skewed_anchors, "anchor", "anti").unionByName(
            windows
        )
        distinct_segments = distinct_segments.join(
            skewed_anchors, "anchor", "anti"
        ).unionByName(_deduplicate_segments(windows))

    by_anchor = distinct_segments.repartition("anchor").sortWithinPartitions("anchor")
    segment_repeats = by_anchor.withColumn("key", xxhash64("segment")).mapInArrow(
        find_repeats,
        f"anchor long, key long, first_id long, size long, repeats {_REPEATS_TYPE}",
    )
    keyed_occurrences = occurrences.select(
        "anchor", xxhash64("segment").alias("key"), "doc_id", "start"
    )
    return keyed_occurrences, segment_repeats


def _covered_spans(occurrences: DataFrame, segment_repeats: DataFrame) -> DataFrame:
    """Return the span of each segment occurrence covered by repeats from a smaller `doc_id`.

    Outside the segment's first document, this is the whole segment. In the first document it is
    still a single span, because a segment is too short to hold two disjoint repeats.
    """
    earlier_repeats = F.filter(
        "repeats", lambda repeat: repeat["first_id"] < col("first_id")
    )
    ends = zip_with(
        "earlier.offset", "earlier.length", lambda offset, length: offset + length
    )
    span_bounds = segment_repeats.withColumn("earlier", earlier_repeats).withColumns(
        {"low": array_min("earlier.offset"), "high": array_max(ends)}
    )
    is_duplicate = col("doc_id") > col("first_id")
    start = col("start")
    spans = occurrences.join(
        stage_to_parquet(span_bounds.drop("repeats", "earlier")), _SEGMENT_KEY
    ).select(
        "doc_id",
        (start + when(is_duplicate, 0).otherwise(col("low"))).alias("start"),
        (start + when(is_duplicate, col("size")).otherwise(col("high"))).alias("end"),
    )
    return spans.dropna()


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    return stage_to_parquet(
        _aggregate_first_documents(occurrences, "anchor", "segment")
    )


def _aggregate_first_documents(df: DataFrame, *keys: str) -> DataFrame:
    first_id = F.min("doc_id")
    aggregations = first_id.alias("first_id"), (first_id < F.max("doc_id")).alias(
        "is_shared"
    )
    return df.groupBy(*keys).agg(*aggregations)


def _windows_as_segments(occurrences: DataFrame, min_length: int) -> DataFrame:
    """Explode segments into sliding windows, with anchors that cannot collide with regular ones."""
    offsets = explode(sequence(lit(0), F.length("segment") - min_length))
    window = substr("segment", col("offset") + 1, lit(min_length))
    return occurrences.withColumn("offset", offsets).select(
        xxhash64(window).bitwiseOR(-(2**63)).alias("anchor"),
        window.alias("segment"),
        "doc_id",
        (col("start") + col("offset")).alias("start"),
    )


def _assign_run_ids(spans: DataFrame, key: str) -> DataFrame:
    """Assign the same `run` id to overlapping or adjacent spans within each key."""
    window_spec = Window.partitionBy(key).orderBy("start")
    has_gap = col("start") > F.max("end").over(frame_before_current_row(window_spec))
    flagged = spans.withColumn("is_apart", has_gap)
    return flagged.withColumn(
        "run", count_if("is_apart").over(frame_through_current_row(window_spec))
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the spans from each text. Spark built-ins would copy the full text once per span."""
    cleaned = []
    for text, span_starts, span_ends in zip(
        texts, starts.to_pylist(), ends.to_pylist(), strict=True
    ):
        data = text.as_py()
        cleaned.append(
            b"".join(
                data[start:end]
                for start, end in zip(
                    [0, *span_ends], [*span_starts, None], strict=True
                )
            )
        )
    return pa.array(cleaned, pa.binary())


def _extract_shared_segments(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    data, bounds = arrays.from_binary(batch["text"])
    segments = split_into_segments(data, bounds, min_length)
    is_shared = pc.is_in(truncate_hashes(segments.anchors), batch["shared"].flatten())
    doc_indices, starts, lengths, anchors = (
        field[np.asarray(is_shared)] for field in segments
    )
    width = lengths.max(initial=1)
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )
    segment_bytes = windows[starts][np.arange(width) < lengths[:, None]]
    return pa.record_batch(
        {
            "anchor": truncate_hashes(anchors),
            "segment": arrays.to_binary(
                segment_bytes, arrays.sizes_to_offsets(lengths)
            ),
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": (starts - bounds[doc_indices]).astype(np.int32),
        }
    )


def _find_cross_document_repeats(
    segments: pa.RecordBatch, min_length: int
) -> pa.RecordBatch:
    """Find repeats shared by multiple documents in a batch of distinct segments grouped by anchor."""
    data, bounds = arrays.from_binary(segments["segment"])
    sizes = np.diff(bounds)
    is_shared = np.asarray(segments["is_shared"])
    anchor_counts = np.diff(arrays.run_offsets(segments["anchor"].to_numpy()))
    # If an anchor has a single segment, only the whole segment can be a maximal repeat. Duplicates
    # of a segment add only that repeat, so one extra suffix at offset 0 represents all of them.
    n_suffixes = np.where(
        np.repeat(anchor_counts, anchor_counts) > 1, sizes - min_length + 1, 1
    )
    suffix_segments = np.concatenate(
        [arrays.segment_ids(n_suffixes), np.flatnonzero(is_shared)]
    )
    offsets = np.pad(
        arrays.segment_positions(n_suffixes), (0, np.count_nonzero(is_shared))
    )
    starts = bounds[suffix_segments] + offsets
    preceding_bytes = np.where(offsets > 0, data[starts - 1].astype(np.int16), NO_BYTE)
    matches = maximal_repeats(
        data, starts, sizes[suffix_segments] - offsets, preceding_bytes, min_length
    )

    match_segments = suffix_segments[matches.suffixes]
    group_starts = matches.bounds[:-1]
    doc_ids = segments["first_id"].to_numpy()[match_segments]
    first_ids = np.minimum.reduceat(doc_ids, group_starts)
    group_ids = arrays.segment_ids(np.diff(matches.bounds))
    is_cross_document = np.logical_or.reduceat(
        is_shared[match_segments] | (doc_ids > first_ids[group_ids]), group_starts
    )
    repeat_ids = arrays.hash_slices(
        data, starts[matches.suffixes[group_starts]], matches.lengths
    )

    selected = np.flatnonzero(
        is_cross_document[group_ids] & (matches.suffixes < n_suffixes.sum())
    )
    selected = selected[np.argsort(match_segments[selected], kind="stable")]
    group_ids = group_ids[selected]
    match_segments = match_segments[selected]
    occurrences = {
        "repeat_id": repeat_ids.view(np.int64)[group_ids],
        "offset": offsets[matches.suffixes[selected]],
        "length": matches.lengths[group_ids],
        "first_id": first_ids[group_ids],
    }
    list_offsets = arrays.run_offsets(match_segments)
    row_indices = match_segments[list_offsets[:-1]]
    repeats = arrays.to_lists(
        pa.record_batch(occurrences).to_struct_array(), list_offsets
    )
    keys = segments.select([*_SEGMENT_KEY, "first_id"]).take(row_indices)
    return keys.append_column("size", pa.array(sizes[row_indices])).append_column(
        "repeats", repeats
    )
