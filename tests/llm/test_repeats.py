"""Tests comparing suffix arrays and repeated substring removal with brute-force references."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airloom.llm.repeats import remove_repeats, repeat_groups
from airloom.llm.suffix_arrays import NO_BYTE, maximal_repeats
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, make_df, random_text


def brute_force_removal(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        windows = [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        removed_mask = np.zeros(len(data), bool)
        for start in (i for i, window in enumerate(windows) if window in seen):
            removed_mask[start : start + min_length] = True
        seen.update(windows)
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_id] = (
            len(data),
            spans.tolist(),
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def assert_removes_like_brute_force(spark, rows, min_length, **settings):
    actual = remove_repeats(make_df(spark, rows), min_length, **settings).collect()
    expected = brute_force_removal(rows, min_length)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_bytes, list(map(list, row.spans)), row.kept) == expected[
            row.doc_id
        ]


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes), st.integers(1, 4)
)
def test_finds_all_occurrences_of_maximal_repeats(text, min_length):
    starts_by_substring = defaultdict(set)
    for start in range(len(text)):
        for end in range(start + min_length, len(text) + 1):
            starts_by_substring[text[start:end]].add(start)
    expected = {
        (len(repeat), frozenset(starts))
        for repeat, starts in starts_by_substring.items()
        if len({text[:i][-1:] for i in starts}) > 1
        and len({text[i + len(repeat) :][:1] for i in starts}) > 1
    }
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    preceding_bytes = np.array([NO_BYTE, *text])[:-1]
    actual = maximal_repeats(
        data, starts, len(text) - starts, preceding_bytes, min_length
    )
    groups = map(frozenset, np.split(actual.suffixes, actual.bounds[1:-1]))
    assert set(zip(actual.lengths.tolist(), groups)) == expected


@pytest.mark.parametrize("segments_per_anchor", [5000, 3])
def test_handles_duplicates_shared_passages_and_edge_cases(
    strained, segments_per_anchor
):
    rng = random.Random(1)
    passage = random_text(rng, 60, "aéb😀c")
    base = random_text(rng, 200)
    texts = [
        random_text(rng, 20) + passage[: rng.randrange(300)] + random_text(rng, 9)
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(40)]
    texts += [
        base[:49],
        base[:49],
        base[100:150],
        base[300:325],
        base[325:350],
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 999,
        "ab" * 300,
        "ba" * 70,
        "\0" * 60,
        "\0" * 80 + "x",
    ]
    texts += [
        (repeated_text := random_text(rng, 30)) + repeated_text,
        "é" * 25,
        "ê" + "é" * 24 + "è",
        "©" + "é" * 24 + "è",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_removes_like_brute_force(
        strained, rows + rows[:5], 50, segments_per_anchor=segments_per_anchor
    )


def test_handles_overlapping_repeats_in_two_letter_alphabet(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randrange(400))) for _ in range(150)]
    assert_removes_like_brute_force(spark, list(enumerate(texts)), 17)


def test_handles_very_long_text(spark):
    long_text = random_text(random.Random(3), 150_000)
    assert_removes_like_brute_force(
        spark, [(1, long_text[-70:]), (2, long_text), (3, "x" + long_text[9:])], 50
    )


def test_repeat_groups_list_every_occurrence_of_full_passage(spark):
    passage = random_text(random.Random(4), 100)
    rows = [
        (1, f"1{passage}2"),
        (2, f"333{passage}4{passage}"),
        (3, passage),
        (4, passage),
        (5, "5"),
    ]
    actual = repeat_groups(make_df(spark, rows)).collect()
    assert {(row.group_id, row.n_occurrences, row.length) for row in actual} == {
        (actual[0].group_id, 5, len(passage))
    }
    expected_positions = [(1, 1), (2, 3), (2, len(passage) + 4), (3, 0), (4, 0)]
    assert sorted((row.doc_id, row.start) for row in actual) == expected_positions


@pytest.mark.parametrize(
    "rows", [[], [(None, "x" * 60), (1, "x" * 60), (None, "x" * 60)]]
)
def test_handles_empty_input_and_null_ids(spark, rows):
    assert [row.kept for row in remove_repeats(make_df(spark, rows)).collect()] == [
        b"x" * 60
    ] * len(rows)
