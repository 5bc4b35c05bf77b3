"""Tests for URL rule matching and the character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from moodgrid.llm.urls import fit_url_model, classify_urls, match_rules
from tests.rows import values

RULES_SCHEMA = "host string, path string, verdict string"
EXAMPLES_SCHEMA = "url string, verdict string"
WORDS_BY_VERDICT = {
    "allow": ["library", "museum", "science", "garden"],
    "block": ["casino", "pills", "jackpot", "xxx"],
}


def generate_labeled_urls(seed: int, n: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (
            f"https://{'-'.join(rng.sample(words, 2))}{rng.randrange(99)}.example/{rng.randrange(10**6)}",
            verdict,
        )
        for verdict, words in WORDS_BY_VERDICT.items()
        for _ in range(n)
    ]


def compute_witten_bell_score(training_urls: list[str], url: str, order: int) -> float:
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [
            [(padded[pos - n : pos], padded[pos]) for n in range(order + 1)]
            for pos in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        pair
        for text in training_urls
        for ngrams in extract_ngrams(text)
        for pair in ngrams
    ):
        counts_by_context[context][character] += 1
    log_likelihood = 0.0
    for ngrams in extract_ngrams(url):
        probability = 1 / 256
        for context, character in ngrams:
            if counts := counts_by_context[context]:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


@pytest.mark.parametrize("limit", [200_000, 100, 0])
def test_log_ratios_match_brute_force_for_any_broadcast_limit(make, limit):
    examples = generate_labeled_urls(0, 15)
    model = fit_url_model(
        make.table(EXAMPLES_SCHEMA, *examples),
        order=3,
        broadcast_ngrams=limit,
        calibration_share=0,
    )
    allowed, blocked = (
        [url for url, verdict in examples if verdict == label]
        for label in WORDS_BY_VERDICT
    )
    urls = [
        "",
        "https://casino.example/1",
        "\U0001f680\n漢",
        examples[0][0],
        "pills-garden/" * 200,
    ]
    expected = {
        url: compute_witten_bell_score(blocked, url, 3)
        - compute_witten_bell_score(allowed, url, 3)
        for url in urls
    }
    assert dict(
        model.log_ratios(make.table("url string", *zip(urls))).collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("limit", [200_000, 400])
def test_classifies_unseen_urls_and_rules_take_precedence(make, limit):
    model = fit_url_model(
        make.table(EXAMPLES_SCHEMA, *generate_labeled_urls(0, 100)),
        broadcast_ngrams=limit,
    )
    assert (
        sum(len(row.next) for row in model.contexts.filter("is_frequent").collect())
        <= limit
    )
    pages = make.table(
        "url string, expected string",
        *generate_labeled_urls(1, 50),
        ("https://casino-pills.test/", "allow"),
    )
    classified = classify_urls(
        pages,
        match_rules(pages, make.table(RULES_SCHEMA, ("test", "/", "allow"))),
        model,
    ).collect()
    assert len(classified) == 101 and all(
        row.verdict == row.expected for row in classified
    )
    assert [row.block_probability > 0.5 for row in classified if row.rule] == [True]


def test_breaks_ties_between_rules(make):
    rules = [
        ("a.b", "/", "allow"),
        ("b", "/xy", "block"),
        ("c", "", "allow"),
        ("c", "", "block"),
        (None, "/", "block"),
    ]
    pages = make.table("url string", ("x://a.b/xy",), ("x://c",), (None,))
    assert values(match_rules(pages, make.table(RULES_SCHEMA, *rules))) == [
        ("x://a.b/xy", "a.b/", "allow"),
        ("x://c", "c", "block"),
    ]


def test_untrained_model_allows_null_and_empty_urls(make):
    pages = make.table(
        "url string, host int, page int, log_ratio int",
        (None, 1, 2, 3),
        (None, 1, 2, 3),
        ("", 1, 2, 3),
    )
    rule_matches = match_rules(pages, make.table(RULES_SCHEMA))
    model = fit_url_model(rule_matches)
    classified = values(
        classify_urls(pages, rule_matches, model),
        "host",
        "path",
        "page",
        "log_ratio",
        "rule",
        "verdict",
    )
    assert classified == [("", "", 2, 3, None, "allow")] * 3
    assert classify_urls(pages.limit(0), rule_matches, model).collect() == []
