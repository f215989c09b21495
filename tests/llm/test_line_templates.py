"""Tests for template line detection and removal. All notices and addresses are synthetic."""

import random

import pytest

from airloom.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_template_lines,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, random_text, uses_python_udf

TREE = TemplateTreeConfig(min_documents=4)
NOTICE = "This site stores small files on your device to remember your choices"


def pages():
    """Return six pages in which lines 0, 2 and 5 follow templates."""
    rng = random.Random(1)
    return [
        [
            f"Posted by {random_text(rng, 1)} on 2024-0{i + 1}-05 in the forum",
            random_text(rng, 12),
            f"{i + 2} comments,  write to\tu{i}@example.org today\r",
            "",
            f"It was {random_text(rng, 1)}",
            "All rights reserved.",
            f"{i} {i + 1} {i + 2}",
            f"In the end {random_text(rng, 9)}",
        ]
        for i in range(6)
    ]


def bylines(pattern, n_lines):
    """Generate lines from `pattern` using 200 first names, 500 surnames and 100 cities, all synthetic."""
    rng = random.Random(2)
    field_values = [random_text(rng, n_values).split() for n_values in (200, 500, 100)]
    return [pattern.format(*map(rng.choice, field_values)) for _ in range(n_lines)]


def variants(line):
    """Return one variant per word after the first two, with that word replaced by a random one."""
    rng, words = random.Random(3), line.split()
    positions = range(2, len(words))
    return [
        " ".join([*words[:i], random_text(rng, 1, "xyz"), *words[i + 1 :]])
        for i in positions
    ]


def extract_templates(spark, texts, config=TemplateTreeConfig()):
    """Map the ID of each matching single-line text to its (template, n_documents, first_id)."""
    matches = find_template_lines(
        make_df(spark, list(enumerate(texts))), config
    ).collect()
    assert len(matches) == len({row.doc_id for row in matches})
    return {
        row.doc_id: (row.template, row.n_documents, row.first_id) for row in matches
    }


def test_masks_variable_fields_and_ignores_prose(spark):
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(pages())]
    actual = find_template_lines(make_df(spark, rows), TREE).drop("doc_id").collect()
    assert sorted(map(tuple, actual)) == [
        *[(0, "Posted by <*> on <*> in the forum", 6, 0)] * 6,
        *[(2, "<*> comments, write to <*> today", 6, 0)] * 6,
        *[(5, "All rights reserved.", 6, 0)] * 6,
    ]


def test_drops_template_lines_from_all_but_first_document(strained):
    long_text = "\n".join(f"only here {i}" for i in range(50_000))
    unchanged = [
        *EDGE_CASE_TEXTS,
        "said often\n" * 9,
        *["in three documents"] * 3,
        "\n".join(pages()[0]),
    ]
    cases = [(text, text) for text in unchanged]
    cases += [("\n".join(p), "\n".join([p[1], *p[3:5], *p[6:]])) for p in pages()[1:]]
    cases += [
        ("All rights reserved.", ""),
        (f"{long_text}\nAll rights reserved.", long_text),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    rows += [rows[8], rows[-3], (None, "All rights reserved.", "All rights reserved.")]
    cleaned_df = drop_template_lines(make_df(strained, rows), TREE)
    assert not uses_python_udf(cleaned_df)
    actual = cleaned_df.collect()
    assert len(actual) == len(rows)
    expected = {doc_id: expected_text for doc_id, _, expected_text in rows}
    assert all(row.text == expected[row.document.doc_id] for row in actual)


def test_keep_first_false_drops_lines_from_all_documents(spark):
    rows = [(doc_id, "Back to top") for doc_id in range(4)]
    cleaned_df = drop_template_lines(make_df(spark, rows), TREE, keep_first=False)
    assert [(row.text, row.dropped_lines) for row in cleaned_df.collect()] == [
        ("", [0])
    ] * 4


@pytest.mark.parametrize("n_documents", [300, 20_000])
def test_masks_name_fields_regardless_of_corpus_size(spark, n_documents):
    actual = extract_templates(
        spark, bylines("Posted by {} {} in the {} forum", n_documents)
    )
    assert len(actual) == n_documents
    assert set(actual.values()) == {
        ("Posted by <*> <*> in the <*> forum", n_documents, 0)
    }


@pytest.mark.parametrize("n_verbatim", [0, 30])
def test_lines_edited_at_different_positions_share_a_template(spark, n_verbatim):
    similar_lines = [*variants(NOTICE), *[NOTICE] * n_verbatim]
    dissimilar_line = (
        "This site stores small files about birds that nest along the coast"
    )
    actual = extract_templates(spark, [*similar_lines, dissimilar_line])
    assert actual == dict.fromkeys(
        range(len(similar_lines)), (NOTICE, len(similar_lines), 0)
    )


@pytest.mark.parametrize("n_verbatim", [4, 12])
def test_matches_variants_whose_words_occur_in_more_frequent_lines(
    strained, n_verbatim
):
    line = "Read more about our new spring garden tools"
    similar_lines = [*variants(line), *[line] * n_verbatim]
    rng, words = random.Random(5), line.split()
    frequent_lines = []
    for i in range(2, len(words)):
        other_words = [*words[:2], *random_text(rng, len(words) - 2).split()]
        frequent_lines.append(
            " ".join([*other_words[:i], words[i], *other_words[i + 1 :]])
        )
    actual = extract_templates(strained, similar_lines + frequent_lines * 20)
    assert {actual.get(doc_id) for doc_id in range(len(similar_lines))} == {
        (line, len(similar_lines), 0)
    }
    assert {template for template, _, _ in actual.values()} == {line, *frequent_lines}


def test_long_lines_use_lower_document_frequency_threshold(spark):
    rng = random.Random(4)
    long_line = random_text(rng, 20)
    short_line = random_text(rng, 19)
    unique_line = random_text(rng, 20)
    texts = [long_line, long_line, unique_line, *[short_line] * 9]
    actual = extract_templates(spark, texts, TemplateTreeConfig(min_long_documents=2))
    assert actual == dict.fromkeys([0, 1], (long_line, 2, 0))


def test_handles_empty_input(spark):
    assert drop_template_lines(make_df(spark, [])).collect() == []
