"""Tests for helpers shared across operators."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, exp, spark_partition_id

from moodgrid.llm.batches import (
    ALPHANUMERIC,
    NOT_SPACE,
    Words,
    hash_words,
    iter_text_slices,
)
from moodgrid.llm.calibration import fit_calibration
from moodgrid.llm.columns import uniform
from moodgrid.llm.frames import (
    BROADCAST_SETTING,
    approx_top_k_condition,
    join_narrow,
    with_prefix_sums,
)
from tests.rows import values


@pytest.mark.parametrize(
    ("word_bytes", "pattern"),
    [(NOT_SPACE, rb"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+")],
    ids=["spaced", "alphanumeric"],
)
@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aB1 \n\x1c,é\U0001f680", max_size=12),
        min_size=1,
        max_size=8,
    )
)
def test_tokenization_matches_regex(word_bytes, pattern, texts):
    actual = []
    for text_slice in iter_text_slices(
        pa.array(["skipped", *texts], pa.string())[1:], 16
    ):
        words = Words.of(text_slice, word_bytes)
        encoded_words = [
            word.encode() for word in words.vocabulary.take(words.ids).to_pylist()
        ]
        entries = list(zip(encoded_words, words.starts, words.ends))
        actual += [
            entries[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        assert len(set(hash_words(words.vocabulary))) == len(words.vocabulary)
    lowercased = [(text or "").encode().lower() for text in texts]
    assert actual == [
        [(match[0], *match.span()) for match in re.finditer(pattern, text)]
        for text in lowercased
    ]


def test_prefix_sums_split_skewed_group_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(2_000).selectExpr("id", "id % 10 = 0 AS rare")
    result = with_prefix_sums(df, {"before": col("id")}, ["id"], ["rare"]).filter(
        "NOT rare"
    )
    ids = [n for n in range(2_000) if n % 10]
    assert values(result, "id", "before") == list(zip(ids, accumulate(ids, initial=0)))
    assert (
        result.select(spark_partition_id(), "before")
        .groupBy("SPARK_PARTITION_ID()")
        .max("before")
        .count()
        > 1
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_join_broadcasts_only_within_row_limit(make, setting, limit, strategy):
    setting(BROADCAST_SETTING, limit)
    docs = make.table(
        "doc_id bigint, text string, mark string",
        (1, "a", "old"),
        (None, "b", "old"),
        (3, "c", "old"),
    )
    joined = join_narrow(
        docs, make.table("doc_id bigint, mark int", (1, 10), (None, 20)), "left"
    )
    assert strategy in joined._jdf.queryExecution().executedPlan().toString()
    assert values(joined) == [(None, "b", 20), (1, "a", 10), (3, "c", None)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_returns_same_rows_above_broadcast_limit(spark, setting, how):
    docs = spark.range(2_000).selectExpr(
        "nullif(id, 5) AS doc_id", "string(id) AS text"
    )
    narrow_df = spark.range(300).selectExpr(
        "int(nullif(id div 2 * 7, 0)) AS doc_id", "id AS mark"
    )
    expected = values(join_narrow(docs, narrow_df, how))
    setting(BROADCAST_SETTING, 8)
    assert values(join_narrow(docs, narrow_df, how)) == expected


def test_approx_top_k_never_exceeds_limit(make):
    df = make.table("n int", *zip([0, None, 1, 1, 1, 5, 5, 90]))
    top_by_limit = {
        limit: values(df.filter(approx_top_k_condition(df, col("n"), limit)))
        for limit in (0, 2, 5, 9)
    }
    assert top_by_limit == {0: [], 2: [90], 5: [5, 5, 90], 9: [1, 1, 1, 5, 5, 90]}


def test_calibration_recovers_logistic_curve(spark):
    df = spark.range(50_000).withColumn("x", col("id") / 25_000 - 1)
    curve = fit_calibration(
        df, col("x"), uniform("id") < 1 / (1 + exp(1 - 4 * col("x")))
    )
    np.testing.assert_allclose([curve.slope, curve.intercept], [4, -1], atol=0.1)
    separable_fit = fit_calibration(df, col("x"), col("x") > 0.5)
    assert -separable_fit.intercept / separable_fit.slope == pytest.approx(
        0.5, abs=0.01
    )
    assert fit_calibration(df, col("x"), col("x") < 0).slope == 0
