"""Tests for connected components, using a low per-task edge limit to force multiple iterations."""

import random

from airloom.llm.components import find_connected_components
from airloom.operators.frames import create_small_df
from tests.llm.corpora import connected_components


def test_matches_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 1200))]
    edges += [tuple(rng.sample(range(2**40, 2**40 + 300), 2)) for _ in range(150)]
    edges_df = create_small_df(
        spark, [*edges, edges[0], (7000, 7000), (None, 1)], "a long, b long"
    )
    actual = find_connected_components(edges_df, links_per_task=40).collect()
    assert sorted(actual) == sorted(
        connected_components({n for edge in edges for n in edge}, edges).items()
    )
