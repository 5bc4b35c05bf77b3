"""Tests for near-duplicate clustering, checked against brute force on adversarial corpora."""

import random
from itertools import combinations

import pytest

from moodgrid.llm import near_duplicates
from moodgrid.llm.bottom_k import SimilarityOptions
from moodgrid.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.texts import generate_text, words
from tests.rows import values


def apply_random_edits(tokens: list[str], seed, n_edits: int) -> list[str]:
    tokens = list(tokens)
    for pos, word in zip(
        random.Random(seed).sample(range(len(tokens)), n_edits),
        words(f"edit {seed}", n_edits),
    ):
        tokens[pos] = word
    return tokens


def cluster_brute_force(
    texts: list[list[str]], percent: int
) -> list[tuple[int, int, int]]:
    shingles = [
        {tuple(text[pos : pos + 5]) for pos in range(max(len(text) - 4, 1))}
        for text in texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= percent * len(shingles[a] | shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label) for n, label in enumerate(labels)]


@pytest.fixture(scope="module")
def hard_corpus() -> list[list[str]]:
    """Build a corpus with a near-threshold cluster, a long chain, templated pairs, short texts and exact duplicates."""
    chain = words("chain", 500)
    template = words("template", 90)
    texts = [apply_random_edits(words("crowd", 130), n, 1 + n % 4) for n in range(120)]
    texts += [chain[start : start + 100] for start in range(0, 400, 7)]
    texts += [
        template + words(f"page {n // 2}", 4 + n // 2) + words(f"end {n}", n % 5)
        for n in range(80)
    ]
    texts += [words("short", n) for n in range(1, 30)]
    texts += texts[::17]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "block_weight"), [(85, 500_000), (85, 12_000), (80, 30_000)]
)
def test_groups_match_brute_force(documents, hard_corpus, percent, block_weight):
    groups = find_near_duplicates(
        documents(*map(" ".join, hard_corpus)), SimilarityOptions(percent), block_weight
    )
    assert values(
        groups, "doc_id", "n_shingles", "component_id"
    ) == cluster_brute_force(hard_corpus, percent)


def test_comparison_cost_scales_linearly_with_group_size(documents, monkeypatch):
    """Use equal numbers of exact duplicates, near duplicates and pages that are 75% shared boilerplate."""
    tile_sizes = []
    original_compare = near_duplicates._compare

    def compare_spy(tile_assignments, *args):
        tile_sizes.extend(values(tile_assignments.groupBy("tile").count(), "count"))
        return original_compare(tile_assignments, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    variants = [
        " ".join(apply_random_edits(words("near", 300), n, 1)) for n in range(1_000)
    ]
    pages = [
        f"{generate_text('template', 150)} {generate_text(n, 50)}" for n in range(1_000)
    ]
    groups = find_near_duplicates(
        documents(*[generate_text("copy", 100)] * 1_000, *variants, *pages),
        block_weight=60_000,
    )
    assert values(groups.filter("kept"), "doc_id") == [0, 1_000, *range(2_000, 3_000)]
    assert sum(tile_sizes) < 2_200 and max(tile_sizes) < 100


def test_handles_threshold_boundary_and_long_texts(documents):
    long_text = words("long", 150_000)
    texts = [
        generate_text("at", 24),
        generate_text("at", 21),
        generate_text("below", 104),
        generate_text("below", 88),
        *map(" ".join, (long_text, long_text[900:])),
    ]
    groups = find_near_duplicates(documents(*texts), SimilarityOptions(percent=85))
    assert values(groups, "component_id") == [0, 0, 2, 3, 4, 4]


def test_handles_nulls_duplicates_and_column_name_collisions(make):
    rows = [
        (None, "a b"),
        (1, None),
        (2, None),
        (3, " "),
        (4, "A B"),
        (5, "a\nb"),
        (5, "a\nb"),
        (6, None),
        (6, "c"),
    ]
    docs = make.table("doc_id bigint, text string", *rows).selectExpr(
        "*", "0 AS kept", "1 AS hashes", "2 AS fingerprint"
    )
    groups = find_near_duplicates(docs)
    assert values(groups) == [
        (None, 1, None, True),
        *((n, 0, n, True) for n in (1, 2, 3)),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
    ]
    assert values(drop_near_duplicates(docs, groups)) == [
        (*row, 0, 1, 2) for row in rows if row[0] != 5
    ]


def test_handles_empty_input(documents):
    assert find_near_duplicates(documents()).collect() == []


def test_rejects_sketch_too_small_for_threshold(documents):
    with pytest.raises(ValueError, match="too small"):
        find_near_duplicates(documents("a"), SimilarityOptions(percent=10))
