"""Tests for minimum bin slack packing and the round trip from texts to token sequences."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airloom.llm.bin_slack import find_best_fit_subset, plan_windows
from airloom.llm.packing import build_sequences, pack_pieces
from airloom.llm.token_ids import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, random_text

AWKWARD = [
    "",
    "Ärger, ÿµß. Été.. x.,",
    "It's 12́ e ́ ΟΔΟΣ Σ J̌",
    "a<|endoftext|>b <|endoftext|>",
    "x\x1cy\x85z ' s",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json")


@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 60))
def test_best_fit_subset_has_largest_sum_within_capacity(lengths, capacity):
    subset_sums = {
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    }
    best_subset = find_best_fit_subset(Counter(lengths), capacity)
    assert best_subset <= Counter(lengths)
    assert sum(best_subset.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_assigns_each_piece_exactly_once(histogram):
    assigned = Counter()
    for pattern in plan_windows(histogram, 64):
        assert pattern.size <= 64
        assigned.update(
            {length: n * pattern.repeats for length, n in pattern.pieces.items()}
        )
    assert assigned == Counter(histogram)


def test_fills_windows_where_greedy_packing_fails():
    assert [pattern.size for pattern in plan_windows({5: 1, 4: 2, 3: 1, 2: 2}, 10)] == [
        10,
        10,
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(name):
    vocabulary = Vocabulary.load(name)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("".join(AWKWARD) + "\t\n\v", k=40)) for _ in range(300)
    ] + AWKWARD
    expected = Tokenizer.from_str(vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    actual = vocabulary.encoder()(pa.array(["skipped", *texts]).slice(1)).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in actual] == [
        encoding.ids for encoding in expected
    ]


def test_sequences_contain_each_token_once_within_max_slack(strained, vocabulary):
    rng = random.Random(2)
    texts = [random_text(rng, rng.randint(1, 90)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *AWKWARD,
        random_text(rng, 30_000),
        *["a " * 69] * 400,
        "a " * 127,
    ]
    rows = [*enumerate(texts), (None, "no id")]
    pieces = pack_pieces(
        make_df(strained, rows), vocabulary, end_id=2, window=128, max_slack=1
    )
    sequences = build_sequences(pieces).orderBy("sequence_id").collect()
    token_ids = [np.frombuffer(row.ids, "<u2").tolist() for row in sequences]
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert [row.n_tokens for row in sequences] == list(map(len, token_ids))
    assert set(map(len, token_ids[:-1])) <= {127, 128}

    reconstructed = {doc_id: [] for doc_id, _ in rows}
    for piece in pieces.orderBy("start").collect():
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += token_ids[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in rows:
        assert reconstructed[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    assert sum(map(len, reconstructed.values())) == sum(map(len, token_ids))


@pytest.mark.parametrize("n_copies", [0, 3])
def test_handles_empty_input_and_duplicate_rows(spark, vocabulary, n_copies):
    pieces = pack_pieces(
        make_df(spark, [(1, "a b")] * n_copies), vocabulary, end_id=2
    ).collect()
    assert sorted(piece.offset for piece in pieces) == [0, 3, 6][:n_copies]
