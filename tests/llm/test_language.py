"""Tests for language identification, comparing hashed n-gram Naive Bayes with an unhashed reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moodgrid.llm.language import (
    fit_language_model,
    identify_language,
    sparse_ngram_counts,
)
from tests.llm.texts import generate_text
from tests.rows import values

EXAMPLES_SCHEMA = "lang string, text string"
SENTENCES = [
    ("en", "the house is small"),
    ("en", "the cat"),
    ("de", "das Haus ist klein"),
    ("ru", "Дом маленький"),
]


def ngrams(text: str) -> Counter:
    padded = f" {text.lower()} "
    return Counter(
        padded[pos : pos + n] for n in range(1, 5) for pos in range(len(padded) - n + 1)
    )


def compute_dense_counts(texts: list[str]) -> list[Counter]:
    totals = [Counter() for _ in texts]
    for entries in sparse_ngram_counts(pa.array(texts, pa.large_string())):
        for text_index, bucket, count in zip(*entries):
            totals[text_index][bucket] += count
    return totals


def test_ngram_counts_are_independent_of_batching_and_windowing():
    texts = [
        "",
        "Ab\U0001f680",
        generate_text(0, 9_000, 50),
        "x",
        generate_text(1, 5_000, 50),
        *[""] * 9_000,
        "end",
    ]
    batch_counts = compute_dense_counts(texts)
    assert [counts.total() for counts in batch_counts] == [
        ngrams(text).total() for text in texts
    ]
    assert all(
        batch_counts[i] == compute_dense_counts([texts[i]])[0]
        for i in (0, 1, 2, 3, 4, -2, -1)
    )


def test_probabilities_match_brute_force(make, documents):
    model = fit_language_model(
        make.table(EXAMPLES_SCHEMA, *SENTENCES, (None, "no language"), ("fr", None))
    )
    assert model.languages == ("de", "en", "ru")
    texts = ["is", "a", "ДОМ", "haus"]
    for row in identify_language(documents(*texts), model).collect():
        scores = []
        for language in model.languages:
            language_texts = [text for lang, text in SENTENCES if lang == language]
            counts = sum(map(ngrams, language_texts), Counter())
            total = counts.total() + 0.1 * model.log_probabilities.shape[1]
            log_likelihood = sum(
                n * math.log((counts[ngram] + 0.1) / total)
                for ngram, n in ngrams(row.text).items()
            )
            scores.append(math.log(len(language_texts)) + log_likelihood)
        assert row.lang_pred == model.languages[np.argmax(scores)]
        assert row.score == pytest.approx(
            1 / np.exp(scores - np.max(scores)).sum(), rel=1e-4
        )


def test_handles_edge_case_texts(make):
    model = fit_language_model(make.table(EXAMPLES_SCHEMA, *SENTENCES))
    texts = [
        None,
        None,
        "",
        "12 + 3 \U0001f680",
        "the cat " * 1_000 + "das Haus " * 300_000,
    ]
    docs = make.table("text string, score string", *((text, "old") for text in texts))
    assert values(identify_language(docs, model), "lang_pred", "score") == [
        ("de", 1.0),
        *[("und", 0.0)] * 4,
    ]
    assert identify_language(docs.limit(0), model).collect() == []


def test_handles_ties_and_empty_training_set(make, documents):
    tied_model = fit_language_model(
        make.table(EXAMPLES_SCHEMA, ("b", "same"), ("a", "same"))
    )
    assert values(
        identify_language(documents("same"), tied_model), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert values(
        identify_language(
            documents("same"), fit_language_model(make.table(EXAMPLES_SCHEMA))
        ),
        "lang_pred",
    ) == ["und"]


def test_rejects_more_than_max_languages(make):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(make.table(EXAMPLES_SCHEMA, *SENTENCES), max_languages=2)
