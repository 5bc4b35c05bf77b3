"""Tests for the Kneser-Ney toxicity models, using synthetic text in which all insults start with ``grawl``."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from moodgrid.llm.frames import BROADCAST_SETTING
from moodgrid.llm.toxicity import (
    ToxicityOptions,
    fit_toxicity_model,
    fit_toxicity_on_labels,
    score_toxicity,
)
from tests.llm.texts import generate_text, words
from tests.rows import values

EXAMPLES_SCHEMA = "text string, toxic boolean"
INSULTS = [f"grawl{suffix}" for suffix in ("ix", "er", "ing", "ed", "s", "ish")]
VOCABULARY_SIZE = 300


def insulting(seed: int, insults=INSULTS, n_words: int = 100) -> str:
    rng = random.Random(seed)
    tokens = words(seed, n_words, VOCABULARY_SIZE)
    for pos in rng.sample(range(n_words), 3 * n_words // 100):
        tokens[pos] = rng.choice(insults)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def examples(make):
    toxic_rows = [(insulting(n) + " w1 w2 w3" * (n % 2), True) for n in range(60)]
    return make.table(
        EXAMPLES_SCHEMA,
        *toxic_rows,
        *((generate_text(n, 100, VOCABULARY_SIZE), False) for n in range(60, 500)),
        (None, True),
        ("w1", None),
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(examples, col("toxic"))


@pytest.fixture(scope="module")
def all_weights(model):
    (block,) = model.blocks(with_shared=True)
    return block


@pytest.mark.parametrize("context", ["", "w1", "w7", "grawlix", "unknown"])
def test_conditional_probabilities_sum_to_one(all_weights, context):
    vocabulary = [*INSULTS, *(f"w{n}" for n in range(VOCABULARY_SIZE)), "other"]
    texts = pa.array(
        [context, *(f"{context} {word}" for word in vocabulary)], pa.large_string()
    )
    _, totals = all_weights.log_likelihoods(texts)
    np.testing.assert_allclose(np.exp(totals[1:] - totals[0]).sum(axis=0), 1)


def test_classifies_unseen_texts(make, model):
    toxic = [
        *map(insulting, range(1_000, 1_050)),
        insulting(0).upper(),
        insulting(1, n_words=100_000),
    ]
    non_toxic = [
        generate_text(n, 100, 2 * VOCABULARY_SIZE) for n in range(2_000, 2_050)
    ] + [generate_text(0, 100_000, VOCABULARY_SIZE)]
    docs = make.table(
        EXAMPLES_SCHEMA,
        *((text, True) for text in toxic),
        *((text, False) for text in non_toxic),
    )
    assert set(values(score_toxicity(docs, model), "toxic", "predicted")) == {
        (False, 0),
        (True, 1),
    }


def test_toxic_bigrams_and_unseen_inflections_increase_log_ratio(documents, model):
    scored = score_toxicity(documents("w3 w2", "w2 w3", "w3 grawly"), model)
    non_toxic_ratio, bigram_ratio, inflection_ratio = (
        ratio for _, ratio in values(scored, "doc_id", "log_ratio")
    )
    assert non_toxic_ratio < 0 < min(bigram_ratio, inflection_ratio)


def test_multi_block_scores_match_single_block(documents, model, all_weights):
    texts = [
        "",
        "w2 w3 grawly",
        insulting(7),
        insulting(7),
        generate_text(8, 100, 2 * VOCABULARY_SIZE),
    ]
    n_words, totals = all_weights.log_likelihoods(pa.array(texts, pa.large_string()))
    non_toxic, toxic = totals.T / (n_words + model.options.neutral_words)
    multi_block_model = replace(model, options=ToxicityOptions(block_entries=150))
    tables = [
        (block.stems, block.words, block.contexts, block.bigrams)
        for block in multi_block_model.blocks(with_shared=True)
    ]
    assert (
        len(tables) > 2
        and max(sum(len(table.keys) for table in block) for block in tables) <= 150
    )

    scored = score_toxicity(
        documents(None, *texts[1:]), multi_block_model, likelihoods=True
    )
    actual = values(scored, "doc_id", "ordinary_log_likelihood", "toxic_log_likelihood")
    np.testing.assert_allclose(np.array(actual)[:, 1:].T, [non_toxic, toxic])
    ratios_without_shared = values(
        score_toxicity(documents(*texts), model), "doc_id", "log_ratio"
    )
    np.testing.assert_allclose(np.array(ratios_without_shared)[:, 1], toxic - non_toxic)


def test_labels_above_broadcast_limit_produce_same_model(
    make, documents, setting, examples, model
):
    setting(BROADCAST_SETTING, 4)
    texts, labels = zip(*examples.collect())
    docs = documents(*texts, *map(insulting, range(3_000, 3_020)))
    model_from_labels = fit_toxicity_on_labels(
        docs, make.table("doc_id int, mark boolean", *enumerate(labels)), col("mark")
    )
    actual, expected = (
        values(score_toxicity(docs, fitted), "doc_id", "score")
        for fitted in (model_from_labels, model)
    )
    np.testing.assert_allclose(actual, expected)


def test_handles_nulls_duplicates_and_column_name_collisions(make, model):
    docs = make.table(
        "text string, score string",
        (None, "old"),
        (None, "old"),
        ("", "old"),
        ("?!", "old"),
    )
    (result,) = set(
        values(score_toxicity(docs, model), "log_ratio", "predicted", "score")
    )
    assert result[:2] == (0.0, 0) and 0 < result[2] < 0.5
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([False], 0), ([True], 1)])
def test_handles_missing_classes(make, documents, labels, predicted):
    model = fit_toxicity_model(
        make.table(EXAMPLES_SCHEMA, *(("a b", label) for label in labels)), col("toxic")
    )
    assert (
        values(score_toxicity(documents("a b", "c"), model), "predicted")
        == [predicted] * 2
    )
