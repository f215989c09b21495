"""Tests for line quality rules and text statistics. All pages, including spam, are synthetic."""

import random
from collections import Counter

from airloom.llm.line_quality import LineRules, clean_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, random_text, split_words

GOOD_LINE = "The river rose overnight and the ferry stayed in port until the water had gone down again."
INVALID_LINES = {
    "© 2024 Example. All Rights Reserved.": "boilerplate",
    "Please enable JavaScript to go on.": "boilerplate",
    "Home | News | About us | Contact.": "navigation",
    "Start > Garden > Tools": "navigation",
    "» Read more...": "navigation",
    "a line that never ends": "punctuation",
    "buy### now%%% cheap***.": "punctuation",
}
VALID_LINES = [
    GOOD_LINE,
    "",
    " \r",
    "He said “stop.”\r",
    "It ended. Or did it",
    "雨です。",
    GOOD_LINE * 3 + " Terms of use.",
]


def statistics(text):
    words = split_words(text)
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeat_starts = [
        i for i in range(len(words) - 2) if trigram_counts[tuple(words[i : i + 3])] > 1
    ]
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def test_reports_first_failed_rule_per_line(spark):
    expected = INVALID_LINES | dict.fromkeys(VALID_LINES)
    docs = make_df(spark, list(enumerate(expected)))
    assert dict(docs.select("text", LineRules().fault(docs.text)).collect()) == expected


def test_flags_documents_by_fraction_of_text_removed(spark):
    texts = [
        "\n".join([*INVALID_LINES, *[GOOD_LINE] * 6, "", GOOD_LINE]),
        "\n".join([GOOD_LINE, *INVALID_LINES]),
        "Seven .\nabc",
        "Seven .\nabcd",
        None,
        "",
    ]
    rows = (
        clean_lines(make_df(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    assert [row.kept for row in rows] == [True, False, True, False, False, False]
    assert [row.clean_text for row in rows[1:]] == [
        GOOD_LINE,
        "Seven .",
        "Seven .",
        None,
        "",
    ]
    assert rows[0][1:5] == ("\n".join([*[GOOD_LINE] * 6, "", GOOD_LINE]), 2, 3, 2)
    assert [row.lost_share for row in rows[2:]] == [0.3, 4 / 11, 0, 0]


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a", "b", "A", "é#", "<*>", "x" * 200, " ", " ", "\n", "\r\n", "\t", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "a a a a",
        random_text(rng, 900_000, "abcd"),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a b c a b c")]
    actual = clean_lines(make_df(spark, rows)).select("doc_id", "statistics").collect()
    assert len(actual) == len(rows)
    expected = {doc_id: statistics(text) for doc_id, text in rows}
    assert all(counts.asDict() == expected[doc_id] for doc_id, counts in actual)


def test_handles_empty_input(spark):
    assert clean_lines(make_df(spark, [])).collect() == []
