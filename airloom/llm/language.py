"""Language identification with error-correcting output codes.

Every language has a codeword, and one binary classifier over byte n-grams predicts each bit
(Dietterich and Bakiri, JAIR 1995). Loss-weighted decoding then picks the nearest codeword,
weighting each bit by its accuracy for that language (Escalera, Pujol and Radeva, TPAMI 2010).
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from airloom.operators.frames import keep_first_with_rank

UNDETERMINED = "und"

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_EXCERPT_BYTES = 60
_EPOCHS = 6
_EXAMPLES_PER_STEP = 32
_LEARNING_RATE = 0.4

# Up to this many languages, use an exhaustive code with one bit per binary split.
_EXHAUSTIVE_LANGUAGES = 6


class NgramProfile(NamedTuple):
    """The hashed n-grams of a text as a sparse vector with unit L2 norm."""

    features: np.ndarray
    values: np.ndarray


class LanguageModel(NamedTuple):
    """Per-language ±1 codewords and decoding weights, and classifier weights by feature and bit."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities based on codeword distance."""
        positive_loss = (
            np.logaddexp(0, -margins) @ (self.trust * (self.codewords > 0)).T
        )
        negative_loss = np.logaddexp(0, margins) @ (self.trust * (self.codewords < 0)).T
        # Rescale: two codewords differ in about half their bits, all predicted from the same input.
        distances = (positive_loss + negative_loss) / max(
            self.codewords.shape[1] / 2, 1
        )
        odds = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, per_language: int = 1000, max_documents: int = 8000
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of a bounded, hash-based sample.

    The sample has up to `per_language` texts per language, reduced evenly to stay within
    `max_documents`. Each text is used in full and also as an excerpt, to cover short inputs.
    Rows with a null language or no letters are skipped, and duplicates count once. A model fitted
    without any usable rows predicts `und` for every text.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text", xxhash64("lang", "text").alias("draw")
    )
    # Keep one text per language and hash bucket, so a common language does not skew one task.
    buckets = labelled.groupBy("lang", pmod("draw", lit(per_language)))
    ranked = keep_first_with_rank(
        buckets.agg(F.min("draw").alias("draw")), ["lang"], ["draw"], per_language
    )
    sample_keys = ranked.orderBy("rank", "lang").limit(max_documents).select("draw")
    sample = labelled.join(broadcast(sample_keys), "draw", "semi").dropDuplicates(
        ["draw"]
    )
    schema = "draw long, whole boolean, lang string, features binary, values binary"
    examples = (
        sample.withColumn("text", _text_bytes()).mapInArrow(_examples, schema).toArrow()
    )
    order = pc.sort_indices(
        examples, [("draw", "ascending"), ("whole", "ascending")]
    ).to_pylist()

    def read_array(column: str, row: int, dtype: type) -> np.ndarray:
        return np.frombuffer(examples[column][row].as_buffer(), dtype)

    example_langs = examples["lang"].to_pylist()
    languages = sorted(set(example_langs))
    labels = np.array([languages.index(example_langs[row]) for row in order], int)
    profiles = [
        NgramProfile(
            read_array("features", row, np.uint16),
            read_array("values", row, np.float16),
        )
        for row in order
    ]
    codebook = codewords(len(languages))
    weights = _fit_bit_classifiers(profiles, codebook[labels])
    n_correct = np.ones(codebook.shape)
    np.add.at(
        n_correct, labels, _compute_margins(profiles, weights) * codebook[labels] > 0
    )
    decoding_weights = (
        codebook.shape[1] * n_correct / n_correct.sum(axis=1, keepdims=True)
    )
    return LanguageModel(languages, codebook, decoding_weights, weights)


def predict_language(model: LanguageModel, min_score_gap: float = 0.2) -> Column:
    """Return a struct of `lang_pred`, `score`, `runner_up` and `ambiguous` for the full `text`.

    The score is the probability (0 to 1) of the nearest codeword. A prediction is ambiguous if it
    beats the runner-up by less than `min_score_gap`; ties go to the language that sorts first.
    A text that is null or has no letters gets `und` with score 0 and is not ambiguous.
    """
    schema = (
        "struct<lang_pred string, score double, runner_up string, ambiguous boolean>"
    )
    fallback = {
        "lang_pred": UNDETERMINED,
        "score": 0.0,
        "runner_up": None,
        "ambiguous": False,
    }
    if not model.languages:
        return struct(*map(lit, fallback.values())).cast(schema)

    def predict_batch(texts: pa.Array) -> pa.Array:
        profiles = (_build_profile(text.as_py() or b"") for text in texts)
        probs = np.pad(
            model.chances(_compute_margins(profiles, model.weights)), ((0, 0), (0, 1))
        )
        top_two = np.argsort(-probs.round(12), axis=1, kind="stable")[:, :2]
        best, second = np.take_along_axis(probs, top_two, axis=1).T
        languages = pa.array([*model.languages, None], pa.string())
        fields = (
            languages.take(top_two[:, 0]),
            best,
            languages.take(top_two[:, 1]),
            best - second < min_score_gap,
        )
        predictions = pa.StructArray.from_arrays(
            fields, list(fallback), mask=texts.is_null()
        )
        return predictions.fill_null(pa.scalar(fallback, predictions.type))

    return arrow_udf(predict_batch, schema)(when(_has_letter(), _text_bytes()))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for every row, including duplicates."""
    predictions = docs.select(
        "doc_id", predict_language(model, min_score_gap).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Keep rows whose predicted language is neither `und` nor ambiguous, preserving all columns."""
    prediction = predict_language(model, min_score_gap)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & ~prediction["ambiguous"]
    )


def codewords(n_languages: int) -> np.ndarray:
    """Build well-separated ±1 codewords: an exhaustive code, or the best of many random codes."""
    if n_languages <= _EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2**n_languages // 2)
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1

    def max_pairwise_similarity(codebook: np.ndarray) -> int:
        return (codebook @ codebook.T)[np.triu_indices(n_languages, 1)].max()

    rng = np.random.default_rng(0)
    balanced = np.resize([1, -1], (n_languages, 1)).repeat(
        math.ceil(10 * math.log2(n_languages)), 1
    )
    return min(
        (rng.permuted(balanced, axis=0) for _ in range(200)),
        key=max_pairwise_similarity,
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _text_bytes() -> Column:
    return col("text").cast("binary")


def _build_profile(text: bytes) -> NgramProfile:
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    ngrams = np.zeros(len(data) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | data[offset:]
        counts += np.bincount(
            ngrams * 0x9E3779B1 >> (32 - _FEATURE_BITS), minlength=len(counts)
        )
    features = np.flatnonzero(counts > 0)
    nonzero_counts = counts[features]
    return NgramProfile(features, np.sqrt(nonzero_counts / nonzero_counts.sum()))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_example(draw: int, lang: str, text: bytes, whole: bool) -> dict:
        start = draw % max(len(text) - _EXCERPT_BYTES, 1)
        features, values = _build_profile(
            text if whole else text[start : start + _EXCERPT_BYTES]
        )
        return {
            "draw": draw,
            "whole": whole,
            "lang": lang,
            "features": features.astype(np.uint16).tobytes(),
            "values": values.astype(np.float16).tobytes(),
        }

    for batch in filter(len, batches):
        rows = [
            build_example(**row, whole=whole)
            for row in batch.to_pylist()
            for whole in (True, False)
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _compute_margins(
    profiles: Iterator[NgramProfile] | Sequence[NgramProfile], weights: np.ndarray
) -> np.ndarray:
    rows = [values @ weights.take(features, axis=0) for features, values in profiles]
    return np.array(rows).reshape(len(rows), weights.shape[1])


def _fit_bit_classifiers(
    profiles: Sequence[NgramProfile], bits: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per codeword bit with AdaGrad, vectorized across bits."""
    weights = np.zeros((1 << _FEATURE_BITS, bits.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-3)
    targets = (bits > 0).astype(np.float32)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        order = rng.permutation(len(profiles))
        for start in range(0, len(order), _EXAMPLES_PER_STEP):
            batch_idx = order[start : start + _EXAMPLES_PER_STEP]
            inputs = np.zeros((len(batch_idx), len(weights)), np.float32)
            for row, index in zip(inputs, batch_idx, strict=True):
                row[profiles[index].features] = profiles[index].values
            gradient = inputs.T @ (
                0.5 + 0.5 * np.tanh(inputs @ weights / 2) - targets[batch_idx]
            )
            squared_grad_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights.astype(float)
