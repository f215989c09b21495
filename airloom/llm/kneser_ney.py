"""An interpolated modified Kneser-Ney language model (Chen and Goodman 1998), without pruning.

A text is tokenized into ASCII-lowercased words plus one EOS token; a null text has only EOS. BOS
tokens pad the context of the first tokens. Spark counts every n-gram into one table of sorted hash
arrays per order, and scoring tasks memory-map those tables from the shared directory.

Lower orders need sums over the *distinct* n-grams of the next higher order. These come from another
pass over the texts, in which each occurrence of an n-gram is weighted by 1 / count. Every shuffle
is therefore keyed by a full n-gram, which avoids the skew of grouping by a frequent word or
context.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, when, zeroifnull

from airloom.llm.arrays import sizes_to_offsets, combine_hashes, split_text_batches
from airloom.llm.hash_arrays import HashTable, TableReader
from airloom.llm.staging import stage_to_parquet
from airloom.llm.tallies import (
    HASH_BUCKET_SCHEMA,
    HashPartitioner,
    bucket_count,
    distinct,
)
from airloom.llm.words import total_bytes, utf8_texts, word_hashes
from airloom.sources.files import Directory, unique_path

_START = 0x243F6A8885A308D3
_END = 0x13198A2E03707344
_BYTES_PER_WORD = 6
_METADATA_FILE = "model.json"

# Count vector layout: raw count; continuation count (distinct preceding tokens); sum of the
# successors' adjusted counts; and the number of successors with a count of 1, 2 and 3+.
# The highest order stores only the raw count, which is also its adjusted count.
_OCCURRENCES = 0
_PREDECESSORS = 1
_FOLLOWING = 2
_FOLLOWERS = slice(3, 6)
_SINGLETON_COUNTS = (1, 1, 1, 1, 0, 0)


class NgramLevel(NamedTuple):
    """The n-grams of one order. `with_count` holds counts of counts for adjusted counts 1 to 4."""

    table: HashTable
    n_grams: int
    occurrences: int
    adjusted_total: int
    with_count: tuple[int, int, int, int]

    def adjusted(self, counts: np.ndarray) -> np.ndarray:
        """Return the adjusted counts used to estimate n-gram probabilities."""
        return counts[:, _PREDECESSORS if self.table.width > 1 else _OCCURRENCES]

    def discounts(self) -> np.ndarray:
        """Return discounts for counts 0, 1, 2 and 3+, falling back to count / 2 on sparse data."""
        counts = np.arange(1, 4)
        n = np.array(self.with_count, float)
        if n.all():
            estimate = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            if (estimate > 0).all():
                return np.array([0, *estimate])
        return np.arange(4) / 2

    def shares(self, counts: np.ndarray) -> np.ndarray:
        """Return each n-gram's per-occurrence contribution to its suffix and prefix counts."""
        count = self.adjusted(counts)
        contributions = np.column_stack(
            [count > 0, count, count == 1, count == 2, count >= 3]
        )
        return contributions / np.maximum(counts[:, [_OCCURRENCES]], 1)


class _Tokens(NamedTuple):
    """Token hashes for a batch of texts, with one BOS token before each text."""

    hashes: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words, n_words = word_hashes(texts, lower_case=True)
        special_tokens = np.resize(
            np.array([_START, _END], np.uint64), 2 * len(n_words)
        )
        hashes = np.insert(
            words, sizes_to_offsets(n_words).repeat(2)[1:-1], special_tokens
        )
        return cls(hashes, sizes_to_offsets(n_words + 2))

    def grams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        ngrams = self.hashes
        for _ in range(order - 1):
            ngrams = combine_hashes(np.roll(ngrams, 1), self.hashes)
            ngrams[self.text_bounds[:-1]] = _START
        return ngrams

    def is_token(self) -> np.ndarray:
        return self.hashes != _START

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * self.is_token(), self.text_bounds[:-1])


def fit_kneser_ney(docs: DataFrame, folder: str, order: int = 3) -> list[NgramLevel]:
    """Fit a model on every `text`, including duplicates, and save it to `folder`.

    Returns the model's levels, from unigrams up. A model fitted on empty input assigns probability
    1 to every token, because its vocabulary contains only the unknown token.
    """
    if order < 1:
        raise ValueError("the order must be 1 or more")
    model_dir = Directory(docs.sparkSession, folder)
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    n_shards = bucket_count(total_bytes(texts) / _BYTES_PER_WORD)
    levels = []
    for n in range(order, 0, -1):
        table = HashTable(
            unique_path(model_dir.absolute_path()),
            n_shards,
            len(_SINGLETON_COUNTS) if levels else 1,
        )
        levels.insert(0, _count_ngrams(texts, n, table, levels[0] if levels else None))
    metadata = [
        [[*table[:-1], sorted(table.empty_shards)], *rest] for table, *rest in levels
    ]
    model_dir.create_json(_METADATA_FILE, metadata)
    return levels


def load_kneser_ney(spark: SparkSession, folder: str) -> list[NgramLevel]:
    """Load the model that `fit_kneser_ney` saved to `folder`."""
    return [
        NgramLevel(
            HashTable(*table[:-1], frozenset(table[-1])),
            *totals,
            tuple(counts_of_counts),
        )
        for table, *totals, counts_of_counts in Directory(spark, folder).read_json(
            _METADATA_FILE
        )
    ]


def score_texts(docs: DataFrame, model: list[NgramLevel]) -> DataFrame:
    """Score the full `text` of every row, including duplicates, without a shuffle.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), the log10 probability
    `score`, per-token `perplexity`, and a baseline `unigram_score` with add-0.5 smoothing.
    All out-of-vocabulary tokens share one additional vocabulary entry.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pairwise([*model, None])
        readers = [
            TableReader(level.table, partial(_compute_smoothing_terms, level, above))
            for level, above in pairs
        ]
        for batch in split_text_batches(batches):
            scores = _score_tokens(_Tokens.of(batch["text"]), model, readers)
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    scored = utf8_texts(docs).mapInArrow(score_batches, schema)
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _count_ngrams(
    texts: DataFrame, order: int, table: HashTable, above: NgramLevel | None
) -> NgramLevel:
    partitioner = HashPartitioner(table.n_shards, _SINGLETON_COUNTS[: table.width])

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = above and TableReader(above.table, above.shares)
        for batch in split_text_batches(batches):
            yield partitioner.deal(
                *_count_batch_ngrams(_Tokens.of(batch["text"]), order, above, reader)
            )

    def write_shard(rows: pa.Table) -> pa.Table:
        hashes, partial_counts, _ = partitioner.gather(rows)
        ngrams, inverse = distinct(hashes)
        sums = [
            np.bincount(inverse, col).round().astype(np.int64)
            for col in partial_counts.T
        ]
        shard = rows["bucket"][0].as_py()
        table.write(shard, ngrams, np.array(sums).T)
        adjusted = sums[_PREDECESSORS if above else _OCCURRENCES]
        counts_of_counts = np.bincount(adjusted.clip(max=5), minlength=5)[1:5]
        totals = [
            np.count_nonzero(adjusted),
            sums[_OCCURRENCES].sum(),
            adjusted.sum(),
            *counts_of_counts,
        ]
        return pa.table({"shard": [shard], "totals": [totals]})

    bucketed = texts.mapInArrow(partition_counts, HASH_BUCKET_SCHEMA)
    shard_stats = stage_to_parquet(
        partitioner.by_bucket(bucketed).applyInArrow(
            write_shard, "shard long, totals array<long>"
        )
    )
    shards = (
        texts.sparkSession.range(table.n_shards)
        .toDF("shard")
        .join(shard_stats, "shard", "left")
    )
    empty_shards, *totals = shards.agg(
        collect_list(when(F.col("totals").isNull(), F.col("shard"))),
        *(zeroifnull(F.sum(F.col("totals")[i])) for i in range(7)),
    ).first()
    return NgramLevel(
        table._replace(empty_shards=frozenset(empty_shards)),
        *totals[:3],
        tuple(totals[3:]),
    )


def _count_batch_ngrams(
    tokens: _Tokens, order: int, above: NgramLevel | None, reader: TableReader | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in a batch and their partial counts."""
    ngrams, inverse = distinct(tokens.grams(order))
    is_token = tokens.is_token()
    columns = [np.bincount(inverse, is_token)]
    if above:
        suffix_weights, *prefix_weights = reader.look_up(
            tokens.grams(order + 1)[is_token]
        ).T
        columns.append(np.bincount(inverse[is_token], suffix_weights, len(ngrams)))
        prefixes = inverse[:-1][is_token[1:]]
        columns.extend(
            np.bincount(prefixes, weights, len(ngrams)) for weights in prefix_weights
        )
    return ngrams, np.array(columns).T


def _compute_smoothing_terms(
    level: NgramLevel, above: NgramLevel | None, counts: np.ndarray
) -> np.ndarray:
    """Return each n-gram's discounted count, context total, context backoff mass and raw count."""
    count = level.adjusted(counts)
    terms = np.zeros((len(counts), 4))
    terms[:, 0], terms[:, 3] = (
        count - level.discounts()[count.clip(max=3)],
        counts[:, _OCCURRENCES],
    )
    if above:
        terms[:, 1] = counts[:, _FOLLOWING]
        terms[:, 2] = counts[:, _FOLLOWERS] @ above.discounts()[1:]
    return terms


def _score_tokens(
    tokens: _Tokens, model: list[NgramLevel], readers: list[TableReader]
) -> dict[str, np.ndarray]:
    unigrams = model[0]
    n1, n2 = unigrams.with_count[:2]
    total = unigrams.adjusted_total
    backoff_mass = unigrams.discounts() @ [0, n1, n2, unigrams.n_grams - n1 - n2]
    probs = np.full(len(tokens.hashes), 1 / (unigrams.n_grams + 1))
    for order, reader in enumerate(readers, start=1):
        discounted, totals, backoff_masses, occurrences = reader.look_up(
            tokens.grams(order)
        ).T
        np.divide(
            discounted[1:] + backoff_mass * probs[1:],
            total,
            out=probs[1:],
            where=total > 0,
        )
        # A token's context is the (n-1)-gram ending at the previous position.
        total = totals[:-1]
        backoff_mass = backoff_masses[:-1]
        if order == 1:
            unigram_counts = occurrences.astype(np.int64)
    unigram_probs = (unigram_counts + 0.5) / (
        unigrams.occurrences + 0.5 * (unigrams.n_grams + 1)
    )
    return {
        "n_tokens": np.diff(tokens.text_bounds) - 1,
        "n_known": tokens.text_sums(np.sign(unigram_counts)),
        "unigram_score": tokens.text_sums(np.log10(unigram_probs)),
        "score": tokens.text_sums(np.log10(probs)),
    }
