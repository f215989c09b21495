"""Tests for language identification, using synthetic languages with different alphabets."""

import random

import numpy as np
import pytest

from airloom.llm import language
from tests.llm.corpora import make_df, random_text

ALPHABETS = [
    "abcde",
    "cdefg",
    "fghij",
    "ijklm",
    "mnopq",
    "qrstu",
    "αβγδε",
    "жзик",
    "山川日月",
]


def generate_labelled_texts(seed, n_per_language, alphabets):
    rng = random.Random(seed)
    samples = [
        (random_text(rng, rng.randint(8, 80), a), a)
        for a in alphabets
        for _ in range(n_per_language)
    ]
    return [(doc_id, *sample) for doc_id, sample in enumerate(samples)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (-1, None, "no text"),
        (-2, "123", "no letter"),
        (-3, "xyz xyz", None),
    ]
    return language.fit_language_model(
        make_df(spark, generate_labelled_texts(1, 30, ALPHABETS) + invalid_rows)
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(n_languages):
    codewords = language.codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert distances.min() >= 0.3 * codewords.shape[1]
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_predicts_language_of_unseen_texts(spark, model):
    rows = generate_labelled_texts(2, 20, ALPHABETS)
    unlabelled_df = make_df(spark, [row[:2] for row in rows])
    predictions = language.identify_languages(unlabelled_df, model).collect()
    assert model.languages == sorted(ALPHABETS)
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        row[0]: row[2] for row in rows
    }
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_decoding_corrects_bit_errors(model):
    margins = 2.0 * model.codewords
    margins[:, :4] *= -1
    assert model.chances(margins).argmax(axis=1).tolist() == list(range(len(ALPHABETS)))


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(3)
    long_text = (
        random_text(rng, 20_000, "abcde") + " " + random_text(rng, 400_000, "qrstu")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, long_text),
        (None, "жзи кик"),
        (6, "αβ"),
        (6, "αβ"),
    ]
    docs = make_df(spark, rows)
    predictions = language.identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "жзик",
        *["und"] * 3,
        "qrstu",
        *["αβγδε"] * 2,
    ]
    assert [row.score for row in predictions[1:4]] == [0, 0, 0]
    filtered_df = language.filter_identified_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        4,
        6,
        6,
    ]


def test_tie_is_ambiguous_and_resolves_to_first_language(spark, model):
    tied_model = model._replace(
        weights=0 * model.weights, trust=np.ones_like(model.trust)
    )
    docs = make_df(spark, [(1, "abc")])
    prediction = language.identify_languages(docs, tied_model).first()
    assert (prediction.lang_pred, prediction.ambiguous) == ("abcde", True)
    assert language.filter_identified_languages(docs, tied_model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "ab", "x")], ("x", 1))]
)
def test_handles_models_with_zero_or_one_language(spark, rows, expected):
    model = language.fit_language_model(make_df(spark, rows))
    assert (
        language.identify_languages(make_df(spark, [(1, "cd")]), model).first()[1:3]
        == expected
    )
    assert language.identify_languages(make_df(spark, []), model).collect() == []


def test_small_training_sample_retains_rare_language(spark):
    rows = generate_labelled_texts(4, 200, ["abcde"]) + generate_labelled_texts(
        5, 2, ["qrstu"]
    )
    model = language.fit_language_model(make_df(spark, rows), max_documents=6)
    assert model.languages == ["abcde", "qrstu"]
