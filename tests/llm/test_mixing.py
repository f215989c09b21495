"""Tests for per-source target sizes and systematic sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest

from airloom.llm import mixing
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, uses_python_udf, split_words

WEIGHT_FN = mixing.cycling_weights([1, 2, 3])


def corpus():
    rng = random.Random(1)
    counts = {
        "hot": 900,
        "Z": 150,
        "a10": 4,
        "a9": 200,
        "": 90,
        "￿": 30,
        "😀": 60,
        None: 2,
    }
    sources = list(Counter(counts).elements())
    rows = [("w " * int(rng.lognormvariate(4, 1)), None, source) for source in sources]
    rows += [(text, None, "hot") for text in EDGE_CASE_TEXTS] + [
        (None, None, "wordless")
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def test_sampled_size_approximates_capped_target_per_source(strained):
    rows = corpus()
    plan = mixing.plan_mix(make_df(strained, rows), WEIGHT_FN)
    assert not uses_python_udf(plan)
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        assert row.size == len(split_words(row.document.text))
        sizes[row.document.source] += row.size
        rows_by_source[row.document.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, target in expected_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert {(row.source_size, row.target) for row in source_rows} == {
            source_rows[0][2:4]
        }
        assert source_rows[0][2:4] == (sizes[source], pytest.approx(target))
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, strained):
    def get_copy_counts(session, rows, seed):
        plan = mixing.plan_mix(make_df(session, rows), WEIGHT_FN, seed=seed)
        return dict(plan.select("document.doc_id", "copies").collect())

    baseline = get_copy_counts(spark, corpus(), 0)
    assert (
        baseline
        == get_copy_counts(strained, corpus()[::-1], 0)
        != get_copy_counts(spark, corpus(), 1)
    )


def test_upsampling_duplicates_entire_rows(spark):
    rows = [(1, "a b", None, "x"), (1, "a b", None, "x"), (None, "c", None, "x")]
    docs = make_df(spark, [*rows, (2, "long " * 500_000, None, "y")])
    mixed_df = mixing.mix_sources(docs, mixing.named_weights({"x": 1}), max_copies=2)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row[:4] for row in mixed_df.collect()) == Counter(rows * 2)


def test_handles_empty_input(spark):
    assert mixing.plan_mix(make_df(spark, []), WEIGHT_FN).collect() == []
