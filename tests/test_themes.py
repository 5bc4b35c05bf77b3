"""Compare blockwise theme fitting with a dense NumPy reference implementation."""

import random
from datetime import date

import numpy as np
import pytest

from moodgrid.models import themes
from moodgrid.models.store import ModelStore
from tests.rows import values

KEYWORD_SETS_SCHEMA = "asset string, post_date date, keywords array<string>, n bigint"
DAY = date(2023, 10, 17)
WORDS = sorted(["a", "B", "é", "\uffee", "\U0001f680", *(f"w{n}" for n in range(20))])


def test_blockwise_iteration_matches_dense_reference(
    spark, make, tmp_path, monkeypatch
):
    monkeypatch.setattr(themes, "MENTIONS_PER_BLOCK", 20)
    rng = random.Random(1)
    rows = [
        ("a", DAY, sorted(rng.sample(WORDS, 1 + i % 4)), 1 + i % 3) for i in range(200)
    ]
    keyword_sets = make.table(KEYWORD_SETS_SCHEMA, *rows)
    store = ModelStore(spark, str(tmp_path))
    term_matrix = np.array([[word in row[2] for word in WORDS] for row in rows])
    counts = np.array([row[3:] for row in rows])

    def fit_mentions(iterations: int) -> np.ndarray:
        themes.train_themes(keyword_sets, store, k=3, max_iterations=iterations)
        model_rows = values(
            spark.read.parquet(store.location), "keyword", "theme_id", "mentions"
        )
        return np.array([mentions for *_, mentions in model_rows]).reshape(-1, 3)

    def run_reference_iteration(mentions: np.ndarray) -> np.ndarray:
        priors = mentions.sum(axis=0) / mentions.sum()
        weights = priors * np.exp(term_matrix @ np.log1p(mentions / (5 * priors)))
        return term_matrix.T @ (counts * weights / weights.sum(axis=1, keepdims=True))

    initial_mentions = fit_mentions(0)
    fitted_mentions = fit_mentions(1)
    np.testing.assert_allclose(
        fitted_mentions, run_reference_iteration(initial_mentions)
    )
    actual = values(themes.theme_shares(keyword_sets, store), "theme_id", "mentions")
    assert [mentions for _, mentions in actual] == pytest.approx(
        run_reference_iteration(fitted_mentions).sum(axis=0)
    )
    unseen_keyword_shares = values(
        themes.theme_shares(
            make.table(KEYWORD_SETS_SCHEMA, ("a", DAY, ["new"], 1)), store
        ),
        "theme_id",
        "theme_share",
    )
    assert [share for _, share in unseen_keyword_shares] == pytest.approx(
        store.report["shares"]
    )
