"""An exact Jaccard join on word shingles, by grouped prefixes (Bouros, Ge and Mamoulis, VLDB 2012).

With shingles sorted by ascending frequency, two similar sets must overlap in their prefixes (their
first few shingles). Documents with the same prefix and size pass the same filters, so they are
grouped. Filters run on group pairs, and only passing pairs are expanded to members and verified.

A shingle unique to one document cannot match, so it counts toward the set size but is not stored.
Most documents have only such shingles in their prefix and are pruned before the join.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from airloom.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    segment_ids,
    segment_positions,
    to_lists,
)
from airloom.llm.components import find_connected_components, with_component
from airloom.llm.shared_hashes import shared_features
from airloom.llm.staging import stage_to_parquet
from airloom.llm.words import utf8_texts, word_hashes

_BYTES_PER_WORD = 6

# Each shingle flips one bitmap bit, so Hamming distance is a lower bound on differing shingles.
_BITMAP_WORDS = range(4)

# Target number of groups per salt bucket when joining on a prefix shingle.
_SLICE_GROUPS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least `threshold`.

    A shingle is `shingle_words` consecutive ASCII-lowercased words. A shorter text forms a single
    shingle. A text that is null or has no words yields the empty set, which never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must lie in (0, 1]"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every shingle in a batch of texts."""
        words, n_words = word_hashes(texts, lower_case=True)
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        text_idx = segment_ids(n_shingles)
        offsets = sizes_to_offsets(n_words)
        starts = offsets[text_idx] + segment_positions(n_shingles)
        ends = offsets[text_idx + 1]
        hashes = words[starts]
        for i in range(1, self.shingle_words):
            word_idx = starts + i
            hashes = combine_hashes(
                hashes, words.take(word_idx, mode="clip") * (word_idx < ends)
            )
        return hashes, text_idx

    def reached(self, overlap: Column, union_size: Column) -> Column:
        """Check whether `overlap / union_size` meets the threshold, using exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap.cast("long") * threshold.denominator
            >= union_size * threshold.numerator
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest connected id) for each row.

    The connected components are exact, although pairs known to be connected are never compared.
    The first pass compares each group with one pivot document per prefix shingle, which connects
    large near-duplicate clusters in linear time. The second compares all cross-component pairs that
    pass the filters. Duplicate rows get the same result, and rows with a null id are dropped.
    """
    doc_sets, members = _build_shingle_sets(docs, similarity)

    remaining, size = col("left"), col("size")
    entries = _build_prefix_index(members.withColumn("label", lit(0)))
    # This shorter prefix is enough for sets of similar size. The second pass finds other matches.
    entries = entries.filter(similarity.reached(remaining, 2 * size - remaining))
    centrality = struct(remaining / size, -col("first_id"))
    pivots = entries.groupBy("shingle").agg(max_by(struct("*"), centrality).alias("a"))
    pivot_pairs = _join_and_filter_pairs(
        pivots, _as_join_side(entries, "b"), ["shingle"], similarity
    )
    pivot_groups = pivot_pairs.select(
        col("a.first_id").alias("a"), "b.group"
    ).distinct()
    pivot_candidates = pivot_groups.join(members, "group").select(
        "a", col("doc_id").alias("b")
    )
    initial_components = find_connected_components(
        _verify_candidates(pivot_candidates, members, similarity)
    )
    labels = stage_to_parquet(
        with_component(members.select("doc_id"), "doc_id", initial_components, "label")
    )

    labelled = stage_to_parquet(members.drop("shared").join(labels, "doc_id"))
    cross_label_pairs = _expand_group_pairs(
        _group_pairs_across_labels(labelled, similarity), labelled, similarity
    )
    edges = (
        _verify_candidates(cross_label_pairs, members, similarity)
        .select("a", "b")
        .union(labels)
    )
    components = with_component(
        doc_sets, "representative", find_connected_components(edges), "component_id"
    )
    return components.select("doc_id", col("size").alias("n_shingles"), "component_id")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a document-to-set mapping.

    Pairs have columns `a` < `b` and `jaccard`. Each set is represented by its smallest document
    id; the second DataFrame maps each `doc_id` to its `representative`.
    """
    doc_sets, members = _build_shingle_sets(docs, similarity)
    members = members.withColumn("label", lit(0))
    entries = _build_prefix_index(members)
    with_counts = stage_to_parquet(
        entries.join(entries.groupBy("shingle").count(), "shingle")
    )
    group_pairs = _salted_shingle_join(with_counts, with_counts, similarity).filter(
        "a.first_id <= b.first_id"
    )
    edges = _verify_candidates(
        _expand_group_pairs(group_pairs, members, similarity), members, similarity
    )
    return edges, doc_sets.select("doc_id", "representative")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in their cluster, preserving all columns."""
    duplicates = cluster_near_duplicates(docs, similarity).filter(
        "doc_id != component_id"
    )
    return docs.join(
        stage_to_parquet(duplicates.select("doc_id")), "doc_id", "anti"
    ).select(docs["*"])


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `size` and `representative`, and the distinct sets that can match."""
    size, shared = col("size"), col("shared")
    can_match = (size > 0) & similarity.reached(F.size(shared), size)
    features = shared_features(utf8_texts(docs), similarity.shingles, _BYTES_PER_WORD)
    # A set containing a shingle unique to its document cannot equal any other set.
    set_key = _fingerprint(
        shared, when(~can_match | (F.size(shared) < size), col("doc_id"))
    )
    doc_sets = stage_to_parquet(
        features.withColumns({"identity": set_key, "shared": when(can_match, shared)})
    )

    grouped_sets = doc_sets.filter(shared.isNotNull()).groupBy("identity", size)
    distinct_sets = grouped_sets.agg(
        F.min("doc_id").alias("doc_id"), first(shared).alias("shared")
    )
    prefix = F.filter(shared, lambda _, i: similarity.reached(F.size(shared) - i, size))
    members = distinct_sets.withColumn("prefix", prefix).select(
        "doc_id",
        "identity",
        size,
        shared,
        "prefix",
        _fingerprint(size, col("prefix")).alias("group"),
        F.size(shared).alias("n_shared"),
        arrow_udf(_build_bitmaps, "array<long>")(shared).alias("bitmap"),
    )
    members = stage_to_parquet(members)
    representatives = members.select("identity", col("doc_id").alias("representative"))
    with_representative = doc_sets.join(representatives, "identity", "left").select(
        "doc_id", size, coalesce("representative", "doc_id").alias("representative")
    )
    return with_representative, members.drop("identity")


def _build_prefix_index(members: DataFrame) -> DataFrame:
    """Build an inverted index with one row per group, member `label` and prefix shingle.

    `left` is the number of remaining shingles, including this one. `ones` holds the bits set in
    every member's bitmap, and `zeros` the bits set in none.
    """
    bitmap = [col("bitmap")[word] for word in _BITMAP_WORDS]
    groups = members.groupBy("group", "label", "size", "n_shared", "prefix").agg(
        F.min("doc_id").alias("first_id"),
        array(*map(bit_and, bitmap)).alias("ones"),
        array(*(bitwise_not(bit_or(word)) for word in bitmap)).alias("zeros"),
    )
    entries = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    return entries.withColumn("left", col("n_shared") - col("place")).drop(
        "prefix", "place"
    )


def _group_pairs_across_labels(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair groups with different labels, without self-joining a shingle's most common label."""
    entries = _build_prefix_index(members)
    multi_label_shingles = (
        entries.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            count("*").alias("n_labels"),
            F.sum("count").alias("count"),
            F.max(struct("count", "label"))["label"].alias("main"),
        )
        .filter(col("n_labels") > 1)
    )
    with_counts = stage_to_parquet(
        entries.join(stage_to_parquet(multi_label_shingles), "shingle")
    )
    pairs = _salted_shingle_join(
        with_counts.filter("label != main"), with_counts, similarity
    )
    return pairs.filter("b.label = b.main OR a.label < b.label")


def _salted_shingle_join(
    a: DataFrame, b: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join index entries on shingle, salting keys with a high `count` to mitigate skew."""
    n_salts = ceil(col("count") / _SLICE_GROUPS)
    all_salts = explode(sequence(lit(0), n_salts - 1)).alias("slice")
    salt = pmod(xxhash64("first_id"), n_salts).alias("slice")
    sides = _as_join_side(a, "a", all_salts), _as_join_side(b, "b", salt)
    return _join_and_filter_pairs(*sides, ["shingle", "slice"], similarity)


def _as_join_side(entries: DataFrame, name: str, *extra_cols: Column) -> DataFrame:
    return entries.select("shingle", struct(*entries.columns).alias(name), *extra_cols)


def _join_and_filter_pairs(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the entry pairs `a` and `b` that pass the size, positional and bitmap filters."""
    a, b = col("a"), col("b")
    max_overlap = least(a["left"], b["left"])
    differing_bits = [
        side["ones"][word].bitwiseAND(other["zeros"][word])
        for side, other in ((a, b), (b, a))
        for word in _BITMAP_WORDS
    ]
    return left.join(right, join_keys).filter(
        similarity.reached(max_overlap, a["size"] + b["size"] - max_overlap)
        & _passes_bitmap_filter(differing_bits, similarity)
    )


def _expand_group_pairs(
    group_pairs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Expand group pairs into the member id pairs `a` and `b` that pass the bitmap filter."""
    join_keys = (
        struct(f"{side}.group", f"{side}.label").alias(f"{side}_key") for side in "ab"
    )
    pairs = group_pairs.select(*join_keys).distinct()
    for side in "ab":
        member = struct("doc_id", "size", "n_shared", "bitmap").alias(side)
        keyed_members = members.select(
            struct("group", "label").alias(f"{side}_key"), member
        )
        pairs = pairs.join(keyed_members, f"{side}_key")
    differing_bits = [
        col("a.bitmap")[word].bitwiseXOR(col("b.bitmap")[word])
        for word in _BITMAP_WORDS
    ]
    candidates = pairs.filter(_passes_bitmap_filter(differing_bits, similarity))
    return candidates.select(col("a.doc_id").alias("a"), col("b.doc_id").alias("b"))


def _passes_bitmap_filter(
    differing_bits: list[Column], similarity: SimilarityConfig
) -> Column:
    """Check whether `a` and `b` can match, given differing bits and single-document shingles."""
    total_size = col("a.size") + col("b.size")
    n_unshared = total_size - col("a.n_shared") - col("b.n_shared")
    min_differences = reduce(add, map(bit_count, differing_bits), n_unshared)
    return similarity.reached(
        total_size - min_differences, total_size + min_differences
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    ordered_ids = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    pairs = candidates.filter("a != b").select(*ordered_ids).distinct()
    for side in "ab":
        shingles = struct("size", "shared").alias(f"{side}_set")
        pairs = pairs.join(members.select(col("doc_id").alias(side), shingles), side)
    overlap = F.size(array_intersect("a_set.shared", "b_set.shared")).alias("common")
    total_size = (col("a_set.size") + col("b_set.size")).alias("sizes")
    pair_stats = stage_to_parquet(pairs.select("a", "b", overlap, total_size))
    union_size = col("sizes") - col("common")
    matches = pair_stats.filter(similarity.reached(col("common"), union_size))
    return matches.select(
        "a", "b", (col("common") / union_size).alias("jaccard")
    ).distinct()


def _fingerprint(*columns: Column) -> Column:
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def _build_bitmaps(sets: pa.Array) -> pa.Array:
    width = 64 * len(_BITMAP_WORDS)
    bits = (
        segment_ids(sets.value_lengths().to_numpy()) * width
        + sets.flatten().to_numpy() % width
    )
    is_odd = np.bincount(bits, minlength=len(sets) * width) % 2 == 1
    return to_lists(
        np.packbits(is_odd).view(np.int64), np.arange(len(sets) + 1) * width // 64
    )
