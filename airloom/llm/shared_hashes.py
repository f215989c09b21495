"""Find which of each document's hashed features also occur in other documents."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from airloom.llm.arrays import (
    BATCH_ROWS,
    sizes_to_offsets,
    from_binary,
    run_offsets,
    split_text_batches,
    to_binary,
    to_lists,
)
from airloom.llm.tallies import (
    HASH_BUCKET_SCHEMA,
    HashPartitioner,
    bucket_count,
    distinct,
)
from airloom.llm.words import total_bytes

# Returns the feature hashes of a batch of texts and the source text index of each hash.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# An entry is a hash whose low bits are replaced by the index of its text in the batch.
_TEXT_BITS = (BATCH_ROWS - 1).bit_length()

_ENTRY_COUNT_DTYPE = np.dtype([("entry", "<u8"), ("documents", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("size", "<i8")])
_LIST_SCHEMA = "doc_id long, size long, shared array<long>"
_COUNT_RESPONSE_SCHEMA = "batch long, counted binary, documents binary"


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the high 52 bits of each hash, which identify the feature."""
    return (hashes >> _TEXT_BITS).astype(np.int64)


def shared_features(
    texts: DataFrame, extract_features: FeatureExtractor, bytes_per_feature: float
) -> DataFrame:
    """Return the feature set `size` and `shared` features for each `doc_id` and binary `text`.

    Shared features are sorted by ascending document frequency, then by truncated hash (see
    `truncate_hashes`). Rows with a null id are dropped.

    Each batch requests one count per distinct feature, and the counts are shuffled back to that
    batch. This avoids skew: a very common feature does not pull its documents into one task.
    """
    partitioner = HashPartitioner(bucket_count(total_bytes(texts) / bytes_per_feature))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(split_text_batches(batches)):
            yield from _build_count_requests(
                batch, batch_index, extract_features, partitioner
            ).to_batches()

    def build_responses(requests: pa.Table) -> pa.Table:
        return _count_shared_entries(requests, partitioner)

    # Sort so that a retried task produces the same batches.
    sorted_texts = (
        texts.select("doc_id", "text")
        .dropna(subset="doc_id")
        .sortWithinPartitions("doc_id")
    )
    requests = sorted_texts.mapInArrow(
        build_requests, f"{HASH_BUCKET_SCHEMA}, {_COUNT_RESPONSE_SCHEMA}"
    )
    responses = partitioner.by_bucket(requests).applyInArrow(
        build_responses, _COUNT_RESPONSE_SCHEMA
    )
    return responses.groupBy("batch").applyInArrow(
        _build_shared_feature_lists, _LIST_SCHEMA
    )


def _build_count_requests(
    batch: pa.RecordBatch,
    batch_index: int,
    extract_features: FeatureExtractor,
    partitioner: HashPartitioner,
) -> pa.Table:
    """Bucket each feature's first entry, and pack the other batch data into a pass-through row."""
    hashes, text_indices = extract_features(batch["text"])
    entries = np.sort(
        hashes >> _TEXT_BITS << _TEXT_BITS | text_indices.astype(np.uint64)
    )
    entries = entries[run_offsets(entries)[:-1]]
    offsets = run_offsets(truncate_hashes(entries))
    requests = partitioner.deal(entries[offsets[:-1]], np.diff(offsets)[:, None])

    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].to_numpy()
    documents["size"] = np.bincount(
        _extract_text_indices(entries), minlength=len(batch)
    )
    remaining_entries = np.zeros(len(entries) - len(offsets) + 1, _ENTRY_COUNT_DTYPE)
    remaining_entries["entry"] = np.delete(entries, offsets[:-1])
    batch_id = TaskContext.get().partitionId() << 32 | batch_index
    passthrough_row = {
        "bucket": np.int32(
            [xxhash.xxh3_64_intdigest(batch_id.to_bytes(8)) % partitioner.n_buckets]
        ),
        "counted": [remaining_entries.tobytes()],
        "documents": [documents.tobytes()],
    }
    table = pa.concat_tables(
        [pa.table(requests), pa.table(passthrough_row)], promote_options="default"
    )
    return table.add_column(
        requests.num_columns, "batch", pa.repeat(batch_id, len(table))
    )


def _count_shared_entries(requests: pa.Table, partitioner: HashPartitioner) -> pa.Table:
    """For each row of a bucket, return the entries of shared features with their document counts."""
    entries, counts, row_indices = partitioner.gather(requests)
    inverse = distinct(truncate_hashes(entries))[1]
    doc_counts = np.bincount(inverse, counts[:, 0])[inverse]
    shared_indices = np.flatnonzero(doc_counts > 1)
    shared_indices = shared_indices[
        np.argsort(row_indices[shared_indices], kind="stable")
    ]
    entry_counts = np.empty(len(shared_indices), _ENTRY_COUNT_DTYPE)
    entry_counts["entry"], entry_counts["documents"] = entries[
        shared_indices
    ], doc_counts[shared_indices].clip(max=2**32 - 1)
    offsets = sizes_to_offsets(
        np.bincount(row_indices[shared_indices], minlength=len(requests))
    )
    responses = pc.coalesce(requests["counted"], to_binary(entry_counts, offsets))
    return requests.select(["batch", "documents"]).add_column(1, "counted", responses)


def _build_shared_feature_lists(responses: pa.Table) -> pa.Table:
    documents = from_binary(responses["documents"], _DOCUMENT_DTYPE)[0]
    entry_counts = from_binary(responses["counted"], _ENTRY_COUNT_DTYPE)[0]
    hashes, inverse = distinct(truncate_hashes(entry_counts["entry"]))
    frequency_order = np.argsort(
        np.bincount(inverse, entry_counts["documents"]), kind="stable"
    )
    text_indices = _extract_text_indices(entry_counts["entry"])
    ranks = (
        np.sort(text_indices << 32 | np.argsort(frequency_order)[inverse]) & 0xFFFFFFFF
    )
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(documents)))
    shared = to_lists(hashes[frequency_order[ranks]], offsets)
    return pa.table(
        {"doc_id": documents["doc_id"], "size": documents["size"], "shared": shared}
    )


def _extract_text_indices(entries: np.ndarray) -> np.ndarray:
    return (entries & (1 << _TEXT_BITS) - 1).astype(np.int64)
