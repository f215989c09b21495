"""Tests for the grouped prefix-filter join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from airloom.llm import jaccard, tallies
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    apply_random_edits,
    make_df,
    split_lowercase_words,
    random_text,
)


def corpus():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  two",
        "one\nTWO",
        "É b",
        "é b",
        "a a a a a a",
        "a a a a a",
    ]
    for n_words, n_copies in [(30, 20), (90, 120), (300, 30), (30_000, 2)]:
        base = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 2 + n_words // 40))
            for _ in range(n_copies)
        ]
    revisions = [random_text(rng, 120)]
    for _ in range(30):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    template = random_text(rng, 60)
    footer = random_text(rng, 40)
    texts += [
        *revisions,
        *[revisions[5]] * 20,
        *(f"{template} {number}" for number in range(30)),
    ]
    texts += [f"{random_text(rng, rng.randint(1, 9))} {footer}" for _ in range(40)]
    numbers = [str(number) for number in range(24)]
    texts += [" ".join(numbers[:n_words]) for n_words in (20, 23, 24)]
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts))


def brute_force(rows, similarity):
    shingle_sets = {}
    shingle_size = similarity.shingle_words
    for doc_id, text in sorted(rows):
        words = split_lowercase_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = frozenset(
            tuple(words[i : i + shingle_size]) for i in starts
        )
    edges = {}
    for a, b in combinations(shingle_sets, 2):
        if overlap := len(shingle_sets[a] & shingle_sets[b]):
            score = Fraction(
                overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            )
            if score >= Fraction(str(similarity.threshold)):
                edges[a, b] = float(score)
    return shingle_sets, edges


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(tallies, "HASHES_PER_BUCKET", 5000)
    monkeypatch.setattr(jaccard, "_SLICE_GROUPS", 8)


@pytest.mark.parametrize(
    "similarity",
    [jaccard.SimilarityConfig(4, 0.85), jaccard.SimilarityConfig()],
    ids=str,
)
def test_clusters_match_brute_force(strained, similarity):
    rows = corpus()
    shingle_sets, edges = brute_force(rows, similarity)
    labels = connected_components(shingle_sets, edges)
    rows += rows[20:30]
    actual = jaccard.cluster_near_duplicates(
        make_df(strained, rows), similarity
    ).collect()
    assert sorted(actual) == sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id, _ in rows
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = corpus()
    similarity = jaccard.SimilarityConfig(4, 0.85)
    shingle_sets, edges = brute_force(rows, similarity)
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    expected = {
        pair: score
        for pair, score in edges.items()
        if set(pair) <= set(canonical_ids.values())
    }
    pairs, members = jaccard.find_similar_pairs(make_df(spark, rows), similarity)
    assert 0.85 in expected.values()
    assert sorted(pairs.collect()) == sorted(
        (*pair, score) for pair, score in expected.items()
    )
    assert dict(members.collect()) == {
        doc_id: canonical_ids.get(shingle_sets[doc_id], doc_id)
        for doc_id in shingle_sets
    }


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [(3, "a b"), (2, "A b"), (2, "A b"), (None, "a b"), (4, None), (5, None)]
    docs = (
        make_df(spark, rows)
        .select("source", "*")
        .toDF("first", *make_df(spark, []).columns)
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        2,
        2,
        4,
        5,
    ]


def test_handles_empty_input(spark):
    assert jaccard.cluster_near_duplicates(make_df(spark, [])).collect() == []
