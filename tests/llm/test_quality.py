"""Tests for quality scoring, covering likelihood ratios against brute force and filtering of edge cases."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from moodgrid.llm.quality import (
    QualityRules,
    fit_quality_model,
    score_quality,
    ngram_buckets,
)
from tests.llm.texts import generate_text, words
from tests.rows import values

HIGH_QUALITY_TEXTS = [generate_text(n, 120, 30) for n in range(40)]
LOW_QUALITY_TEXTS = ["!! ".join(words(n, 120, 30)).upper() for n in range(10)]


def test_log_ratio_matches_multinomial_reference(documents):
    docs = documents(*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS)
    n_buckets = 256
    prior = 2.0
    model = fit_quality_model(docs, col("doc_id") < 20, bucket_bits=8, prior=prior)
    buckets = dict(
        docs.select("doc_id", ngram_buckets(col("text"), n_buckets)).collect()
    )
    assert len(buckets[0]) == 120 + 119
    raw, target = (
        Counter(bucket for n in range(end) for bucket in buckets[n]) for end in (50, 20)
    )

    def compute_log_ratio(bucket):
        p_raw = (raw[bucket] + 1) / (raw.total() + n_buckets)
        return math.log(
            (target[bucket] + prior * n_buckets * p_raw)
            / (target.total() + prior * n_buckets)
            / p_raw
        )

    for row in score_quality(docs, model).collect():
        doc_buckets = buckets[row.doc_id]
        assert row.log_ratio == pytest.approx(
            sum(map(compute_log_ratio, doc_buckets)) / len(doc_buckets), abs=5e-4
        )
        assert row.kept == (row.doc_id < len(HIGH_QUALITY_TEXTS))


def test_word_count_and_repetition_rules_at_thresholds(documents):
    repeated = words("repeated", 13)
    half_repeated = [*repeated, *words("own", 26), *repeated]
    docs = documents(
        generate_text(0, 49),
        generate_text(0, 50),
        " ".join(half_repeated),
        " ".join(half_repeated[:20] + half_repeated[21:]),
    )
    scored = score_quality(docs, fit_quality_model(docs, lit(None).cast("boolean")))
    assert values(scored, "doc_id", "n_repeat_words", "log_ratio", "kept") == [
        (0, 0, 0.0, False),
        (1, 0, 0.0, True),
        (2, 26, 0.0, True),
        (3, 26, 0.0, False),
    ]


def test_hash_collisions_are_not_counted_as_repetition(documents):
    """Use 400,000 distinct windows so that some 32-bit hashes collide."""
    docs = documents(" ".join(map(str, range(400_000))) + " 7 8 9")
    assert values(
        score_quality(docs, fit_quality_model(documents(), lit(True))), "n_repeat_words"
    ) == [6]


def test_handles_nulls_duplicates_and_column_name_collisions(make):
    docs = make.table(
        "doc_id bigint, text string, kept string, bucket int",
        *[(None, None, "old", 7)] * 2,
    )
    scored = score_quality(
        docs, fit_quality_model(docs, lit(True)), QualityRules(min_words=0)
    )
    assert (
        values(scored, "doc_id", "bucket", "n_words", "log_ratio", "kept")
        == [(None, 7, 0, 0.0, True)] * 2
    )


def test_handles_empty_input(documents):
    assert (
        score_quality(documents(), fit_quality_model(documents(), lit(True))).collect()
        == []
    )
