"""Find near-duplicate embeddings by Hamming-space retrieval and exact cosine verification.

Large groups avoid all-pairs comparison. Identical vectors are indexed once, with a count. Vectors
within half the threshold angle of a dense region's centre form a clique, whose links are guaranteed
and only need counting. Buckets still too large for one task are split into blocks and compared
pairwise.

The hash tables store only codes. Full vectors are joined back only for entries with a candidate.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    signum,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from airloom.llm import arrays
from airloom.llm.binary_codes import Codebook, fit_codebook, unit
from airloom.llm.components import (
    find_local_components,
    find_connected_components,
    with_component,
)
from airloom.llm.staging import stage_to_parquet
from airloom.operators.frames import frame_before_current_row, create_empty_df

_NO_CLIQUE = -1

# Minimum number of sampled vectors near a centre for it to form a clique.
_MIN_CLIQUE_SIZE = 8

_ENCODED_SCHEMA = (
    "id long, tag long, copies long, clique long, code binary, keys array<long>"
)
_LINKS_SCHEMA = "id long, n_links long, neighbour long"


class _Index(NamedTuple):
    codebook: Codebook
    centres: np.ndarray
    min_cosine: float


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.97,
    sample_size: int = 4000,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster vectors by linking pairs with `embedding` cosine similarity of at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` (links to other vectors) and `component_id`
    (the smallest id in the connected component). Pairs below the threshold are never linked. Pairs
    at the threshold are found with probability `recall`, and closer pairs with higher probability.
    The codebook is fitted on a hash-based sample of up to `sample_size` vectors, but all vectors
    are indexed.

    Vectors that are null or zero, contain a null or non-finite element, or have no id get no links.
    Vectors of different dimensions are not linked, and duplicate rows count as one vector. Distinct
    vectors that share an id have their links combined.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError("the cosine must lie in (0, 1] and the recall in (0, 1)")
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    digest_fields = (
        xxhash64(lit(field), embedding).alias(field) for field in ("high", "low")
    )
    hashed = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        embedding,
        when(is_valid, struct(*digest_fields)).alias("digest"),
    )
    unique_vectors = stage_to_parquet(
        hashed.dropna(subset="digest")
        .dropDuplicates(["vec_id", "digest"])
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("id"),
            count("*").alias("copies"),
            first(embedding).alias("embedding"),
        )
    )

    index = _fit_index(unique_vectors, min_cosine, recall, sample_size)
    empty_links = create_empty_df(hashed.sparkSession, _LINKS_SCHEMA)
    links = (
        stage_to_parquet(_find_links(unique_vectors, index, block_rows))
        if index
        else empty_links
    )
    components = find_connected_components(
        links.select("id", "neighbour").toDF("a", "b")
    )
    with_link_counts = unique_vectors.join(
        links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
    )
    clustered = with_component(with_link_counts, "id", components, "component_id")
    n_links = zeroifnull("n_links") + col("copies") - 1
    valid_rows = hashed.join(clustered, "digest").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    return valid_rows.union(
        hashed.filter(col("digest").isNull()).select("vec_id", lit(0), "vec_id")
    )


def _fit_index(
    unique_vectors: DataFrame, min_cosine: float, recall: float, sample_size: int
) -> _Index | None:
    sample_table = (
        unique_vectors.orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    if not len(sample_table):
        return None
    _, sample = max(
        _group_by_dimension(sample_table["embedding"].combine_chunks()),
        key=lambda group: len(group[0]),
    )
    is_near = np.array(
        [sample @ vector > _clique_cosine(min_cosine) for vector in sample]
    )
    keep_mask = np.ones(len(sample), bool)
    centres = []
    for row in np.argsort(-is_near.sum(axis=1), kind="stable"):
        if (
            keep_mask[row]
            and np.count_nonzero(is_near[row] & keep_mask) >= _MIN_CLIQUE_SIZE
        ):
            centres.append(row)
            keep_mask &= ~is_near[row]
    # Represent each clique by its centre so that dense regions do not skew the bit balance.
    keep_mask[centres] = True
    codebook = fit_codebook(
        sample[keep_mask], unique_vectors.count(), min_cosine, recall
    )
    return _Index(codebook, sample[centres], min_cosine)


def _clique_cosine(min_cosine: float) -> float:
    """Return the cosine of slightly less than half the threshold angle."""
    return math.sqrt((1 + min_cosine) / 2) + 1e-9


def _group_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, unit(
            embeddings.take(rows).flatten().to_numpy().reshape(len(rows), dim)
        )


def _find_links(unique_vectors: DataFrame, index: _Index, block_rows: int) -> DataFrame:
    """Return partial `n_links` counts per `id`, with `neighbour` edges spanning the components."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _group_by_dimension(batch["embedding"]):
                yield _encode_batch(batch.take(rows), vectors, index)

    def retrieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "tile"):
            has_candidate = np.zeros(len(batch), bool)
            for _, a, b in _find_candidates(batch, index.codebook):
                has_candidate[a] = has_candidate[b] = True
            yield batch.filter(has_candidate)

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "tile"):
            for rows, vectors in _group_by_dimension(batch["embedding"]):
                yield _rerank_candidates(batch.take(rows), vectors, index)

    # The tag disambiguates distinct vectors that share an id.
    tagged = unique_vectors.select(
        "id", col("digest.low").alias("tag"), "copies", "embedding"
    )
    encoded = stage_to_parquet(tagged.mapInArrow(encode, _ENCODED_SCHEMA))
    entries = _assign_tiles(encoded, block_rows)
    candidates = stage_to_parquet(
        _partition_by_tile(entries).mapInArrow(retrieve, entries.schema)
    )
    with_vectors = candidates.join(tagged, ["id", "tag"])

    members = encoded.filter(col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("id").alias("first")
    )
    clique_links = members.join(cliques, "clique").select(
        "id", col("total") - col("copies"), "first"
    )
    return (
        _partition_by_tile(with_vectors)
        .mapInArrow(rerank, _LINKS_SCHEMA)
        .union(clique_links)
    )


def _partition_by_tile(entries: DataFrame) -> DataFrame:
    return entries.repartition("tile").sortWithinPartitions("tile")


def _encode_batch(
    batch: pa.RecordBatch, vectors: np.ndarray, index: _Index
) -> pa.RecordBatch:
    clique_ids = np.full(len(vectors), _NO_CLIQUE)
    if len(index.centres) and vectors.shape[1] == index.centres.shape[1]:
        is_near = vectors @ index.centres.T > _clique_cosine(index.min_cosine)
        clique_ids = np.where(is_near.any(axis=1), is_near.argmax(axis=1), _NO_CLIQUE)
    codes = index.codebook.encode(vectors)
    keys = index.codebook.substrings(codes).astype(np.int64)
    row_offsets = np.arange(len(vectors) + 1)
    return (
        batch.drop_columns("embedding")
        .append_column("clique", pa.array(clique_ids))
        .append_column(
            "code", arrays.to_binary(codes.ravel(), row_offsets * codes.shape[1])
        )
        .append_column(
            "keys", arrays.to_lists(keys.ravel(), row_offsets * keys.shape[1])
        )
    )


def _assign_tiles(encoded: DataFrame, block_rows: int) -> DataFrame:
    """Assign vectors to tiles in every table: one per bucket, or per block pair in large buckets.

    In a large bucket, each clique gets its own blocks, which are not paired with each other.
    `side` is 0 when a block is compared with itself, and otherwise distinguishes the two blocks.
    """
    entries = encoded.select("*", posexplode("keys").alias("table", "key")).drop("keys")
    entries = entries.withColumn(
        "bucket", shiftleft(col("table").cast("long"), 32) + col("key")
    )
    bucket_window = Window.partitionBy("bucket")
    n_blocks = ceil(col("count") / block_rows)
    layout = (
        entries.groupBy("bucket", "clique")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(bucket_window),
                "n_blocks": n_blocks,
                "first": zeroifnull(
                    F.sum(n_blocks).over(
                        frame_before_current_row(bucket_window.orderBy("clique"))
                    )
                ),
                "all_blocks": F.sum(n_blocks).over(bucket_window),
            }
        )
    )
    large_buckets = stage_to_parquet(layout.filter(col("size") > block_rows))
    with_layout = entries.join(large_buckets, ["bucket", "clique"], "left")

    first_block = col("first")
    block = col("block")
    partner = col("partner")
    assigned_block = zeroifnull(first_block + pmod(xxhash64("id"), col("n_blocks")))
    n_skipped = when(col("clique") == _NO_CLIQUE, 0).otherwise(col("n_blocks"))
    n_partners = coalesce(col("all_blocks") - n_skipped, lit(1))
    partner_blocks = transform(
        sequence(lit(0), n_partners - 1),
        lambda n: n + when(n >= first_block, n_skipped).otherwise(0),
    )
    paired = with_layout.filter(n_partners > 0).select(
        "*", assigned_block.alias("block"), explode(partner_blocks).alias("partner")
    )
    tile = xxhash64("bucket", least(block, partner), greatest(block, partner))
    side = signum(block - partner).cast("byte")
    return paired.select(
        tile.alias("tile"), side.alias("side"), "table", "id", "tag", "clique", "code"
    )


def _find_candidates(
    entries: pa.RecordBatch, codebook: Codebook
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice and pair indices for each tile with pairs within the Hamming radius.

    A pair is emitted only for the first table it collides in. Pairs within a clique are skipped.
    """
    columns = ("tile", "side", "table", "clique")
    tiles, sides, tables, cliques = (entries[name].to_numpy() for name in columns)
    codes = arrays.from_binary(entries["code"], np.uint64)[0].reshape(len(entries), -1)
    keys = codebook.substrings(codes)
    for start, end in pairwise(arrays.run_offsets(tiles)):
        rows = np.arange(start, end)
        left = rows[sides[rows] <= 0]
        right = rows[sides[rows] >= 0]
        distances = np.zeros((len(left), len(right)), np.int32)
        for word in codes.T:
            distances += np.bitwise_count(word[left, None] ^ word[right])
        near_left, near_right = np.nonzero(distances <= codebook.radius)
        a, b = left[near_left], right[near_right]
        needs_check = (cliques[a] != cliques[b]) | (cliques[a] == _NO_CLIQUE)
        pairs = np.flatnonzero(needs_check & ((a < b) | (sides[a] != 0)))
        for prior_keys in keys.T[: tables[start]]:
            if not len(pairs):
                break
            pairs = pairs[prior_keys[a[pairs]] != prior_keys[b[pairs]]]
        if len(pairs):
            yield slice(start, end), a[pairs], b[pairs]


def _rerank_candidates(
    entries: pa.RecordBatch, vectors: np.ndarray, index: _Index
) -> pa.RecordBatch:
    """Verify candidate pairs by exact cosine similarity and aggregate the links per entry."""
    ids = entries["id"].to_numpy()
    copies = entries["copies"].to_numpy()
    n_links = np.zeros(len(entries), np.int64)
    neighbours = ids.copy()
    for tile, a, b in _find_candidates(entries, index.codebook):
        start = tile.start
        is_link = (vectors[tile] @ vectors[tile].T)[
            a - start, b - start
        ] >= index.min_cosine
        a, b = a[is_link], b[is_link]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        neighbours[tile] = ids[tile][
            find_local_components(a - start, b - start, tile.stop - start)
        ]
    links = pa.record_batch({"id": ids, "n_links": n_links, "neighbour": neighbours})
    return links.filter(n_links > 0)
