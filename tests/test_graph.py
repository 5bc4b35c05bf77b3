"""Tests for keyword co-occurrence edges and graph algorithms, checked against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from moodgrid.operators.cooccurrence import build_cooccurrence_edges
from moodgrid.operators.graph import connected_components, personalized_pagerank
from tests.rows import make_post, values


def make_posts_with_keywords(make, keyword_lists):
    return make.posts(
        *(
            make_post(post_id=n, top_keywords=keywords)
            for n, keywords in enumerate(keyword_lists)
        )
    )


def test_edge_weights_are_exact_for_any_keyword_count(make):
    rng = random.Random(11)
    vocabulary = [f"k{n}" for n in range(250)]
    keyword_lists = [
        rng.sample(vocabulary, length)
        for length in [2, 3, 5, 8] * 40 + [32, 33, 33, 70, 140]
    ]
    pair_counts = Counter(
        pair for keywords in keyword_lists for pair in combinations(sorted(keywords), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert (
        values(
            build_cooccurrence_edges(make_posts_with_keywords(make, keyword_lists)),
            "a",
            "b",
            "weight",
        )
        == expected
    )


def test_keyword_stuffed_post_is_counted_without_pair_explosion(make):
    """One post has 40,000 keywords that each appear elsewhere too; enumerating them would yield 800 million pairs."""
    vocabulary = [f"k{n:05d}" for n in range(40_000)]
    pairs = [vocabulary[n : n + 2] for n in range(0, len(vocabulary), 2)]
    posts = make.table(
        "post_id bigint, top_keywords array<string>", *enumerate([vocabulary, *pairs])
    )
    assert values(build_cooccurrence_edges(posts), "a", "b", "weight") == [
        (*pair, 2) for pair in pairs
    ]


def test_connected_components_handles_long_chains_and_large_stars(make):
    nodes = [f"n{n:03d}" for n in range(500)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:498]
    pair = nodes[498:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), pair]
    actual = connected_components(make.table("a string, b string", *map(sorted, edges)))
    assert values(actual) == sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )


def test_pagerank_is_zero_when_no_seed_is_in_graph(make):
    edges = make.table("a string, b string, weight bigint", ("x", "y", 2))
    ranks = personalized_pagerank(
        edges, make.table("node string", ("unlinked",)), iterations=2
    )
    assert values(ranks) == [("x", False, 0.0), ("y", False, 0.0)]


def test_pagerank_distributes_scores_by_edge_weight(make):
    edges = make.table(
        "a string, b string, weight bigint", ("x", "y", 3), ("x", "z", 1)
    )
    ranks = personalized_pagerank(
        edges, make.table("node string", ("x",), ("x",)), iterations=1
    )
    assert dict(values(ranks, "node", "score")) == pytest.approx(
        {"x": 0.15, "y": 0.85 * 0.75, "z": 0.85 * 0.25}
    )
