"""Tests for the Kneser-Ney model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from airloom.llm import kneser_ney, tallies
from airloom.llm.hash_arrays import HashTable, TableReader
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, split_lowercase_words


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimate = [
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimate] if min(estimate) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = ["start"] * (self.order - 1) + split_lowercase_words(text) + ["end"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.chance(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def score(self, text):
        return sum(
            n * math.log10(self.chance(g)) for g, n in Counter(self.grams(text)).items()
        )


def generate_markov_texts(seed, n_texts):
    """Generate texts from a first-order Markov chain over words."""
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        word_ids = [0]
        for _ in range(rng.randrange(60)):
            word_ids.append((3 * word_ids[-1]) % 17 + int(rng.paretovariate(0.8)))
        texts.append(" ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids))
    return texts


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(strained, tmp_path, monkeypatch, order):
    monkeypatch.setattr(tallies, "HASHES_PER_BUCKET", 2000)
    training = [*generate_markov_texts(1, 300), *EDGE_CASE_TEXTS, "la " * 200_000]
    rows = [
        *enumerate(training + generate_markov_texts(2, 40) + ["never seen É"]),
        (None, "w0"),
        (0, training[0]),
    ]
    model = kneser_ney.fit_kneser_ney(
        make_df(strained, rows[: len(training)]), str(tmp_path), order
    )
    assert kneser_ney.load_kneser_ney(strained, str(tmp_path)) == model

    reference = ReferenceModel(training, order)
    texts = dict(rows)
    unigram_counts = Counter(
        token for text in training for token in [*split_lowercase_words(text), "end"]
    )
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    actual = kneser_ney.score_texts(make_df(strained, rows), model).collect()
    assert len(actual) == len(rows)
    for row in actual:
        counts = [
            unigram_counts[token]
            for token in [*split_lowercase_words(texts[row.doc_id]), "end"]
        ]
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.unigram_score == pytest.approx(
            np.log10((np.array(counts) + 0.5) / smoothed_total).sum()
        )
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]))
    held_out = [row for row in actual if (row.doc_id or 0) >= len(training)]
    entropy_ratio = sum(row.score for row in held_out) / sum(
        row.unigram_score for row in held_out
    )
    assert (
        entropy_ratio < 0.8
        if order > 1
        else entropy_ratio == pytest.approx(1, abs=0.01)
    )


@pytest.mark.parametrize(
    "context", [("start", "start"), (b"w0", b"w1"), (b"?", b"w1"), (b"?", b"?")]
)
def test_reference_model_probabilities_sum_to_one(context):
    reference = ReferenceModel(generate_markov_texts(1, 300), 3)
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.chance((*context, token)) for token in vocabulary
    ) == pytest.approx(1)


def test_lookup_distinguishes_hashes_with_same_upper_32_bits(tmp_path):
    table = HashTable(str(tmp_path), n_shards=1, width=1)
    stored_keys = np.array([5, 6, 9, 2**64 - 1], np.uint64)
    table.write(0, stored_keys, np.array([[1], [2], [2**40], [4]]))
    lookup_keys = np.array([9, 7, 2**64 - 1, 5, 2**64 - 2, 6, 9], np.uint64)
    assert TableReader(table).look_up(lookup_keys)[:, 0].tolist() == [
        2**40,
        0,
        4,
        1,
        0,
        2,
        2**40,
    ]


def test_handles_empty_input(spark, tmp_path):
    model = kneser_ney.fit_kneser_ney(make_df(spark, []), str(tmp_path))
    assert kneser_ney.score_texts(make_df(spark, []), model).collect() == []
    assert kneser_ney.score_texts(make_df(spark, [(1, "a")]), model).first() == (
        1,
        2,
        0,
        0,
        0,
        1,
    )
