"""Compare chunked time series operators with unchunked reference results, including across chunk boundaries."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from moodgrid.analytics.sentiment import decayed_sentiment
from moodgrid.defaults import DAY, HOUR, MINUTE, QUARTER_HOUR
from moodgrid.operators import series
from moodgrid.operators.prices import with_prices_as_of, with_bucket_prices
from moodgrid.operators.quantiles import exact_quantiles
from tests.rows import at, values

START = at("00:00")
SCHEMA = "asset string, __time timestamp_ntz, value double"


@pytest.fixture
def sparse(monkeypatch):
    """Return series with gaps and null runs of varying length, and reduce the chunk size to seven steps."""
    monkeypatch.setattr(series, "STEPS_PER_CHUNK", 7)
    rng = random.Random(3)
    specs = {
        "dense": (280, 0.7),
        "mostly null": (280, 0.04),
        "thin": (15, 0.5),
        "single": (1, 1),
        None: (40, 0.0),
    }
    return {
        asset: {
            i: float(rng.randrange(100)) if rng.random() < non_null_rate else None
            for i in sorted(rng.sample(range(300), size))
        }
        for asset, (size, non_null_rate) in specs.items()
    }


def make_series_df(make, points):
    rows = [
        (asset, START + i * MINUTE, value)
        for asset, steps in points.items()
        for i, value in steps.items()
    ]
    return make.table(SCHEMA, *rows)


def collect_points(df, column="value"):
    points = {}
    for asset, time, value in values(df, "asset", "__time", column):
        assert (time - START) // MINUTE not in points.setdefault(asset, {})
        points[asset][(time - START) // MINUTE] = value
    return points


def test_densify_adds_exactly_the_missing_buckets(make, sparse):
    expected = {
        asset: {i: steps.get(i) for i in range(min(steps), max(steps) + 1)}
        for asset, steps in sparse.items()
    }
    assert (
        collect_points(series.densify(make_series_df(make, sparse), MINUTE)) == expected
    )


def test_densify_fills_multi_decade_gap(make):
    df = make.table(SCHEMA, ("a", START - 10_000 * DAY, 1.0), ("a", START, 2.0))
    assert series.densify(df, QUARTER_HOUR).count() == 10_000 * 96 + 1


def test_interpolation_matches_pandas(make, sparse):
    actual = collect_points(
        series.interpolate(make_series_df(make, sparse), ["value"], MINUTE)
    )
    for asset, steps in sparse.items():
        expected = pd.Series(steps, dtype=float).interpolate("index")
        pd.testing.assert_series_equal(pd.Series(actual[asset], dtype=float), expected)


def test_lookback_window_spans_chunk_boundaries(make, sparse):
    lookback = series.LookbackWindow(make_series_df(make, sparse), MINUTE, 5)
    counts = lookback.own_rows(
        lookback.rows.withColumn("n", count("*").over(lookback.steps_ago(5, 1)))
    )
    expected = {
        asset: {i: sum(i - 5 <= j < i for j in steps) for i in steps}
        for asset, steps in sparse.items()
    }
    assert collect_points(counts, "n") == expected


def test_order_by_time_distributes_single_series_across_partitions(
    make, sparse, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    sorted_df = series.order_by_time(
        make_series_df(make, {"a": sparse["dense"]})
    ).select("__time", spark_partition_id())
    times, partition_ids = zip(*sorted_df.collect())
    assert list(times) == sorted(times)
    assert len(set(partition_ids)) == 8


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.tuples(st.floats(-1e9, 1e9), st.integers(1, 9)), min_size=1),
        min_size=8,
        max_size=20,
    )
)
def test_exact_quantiles_match_numpy(make, groups):
    groups = [
        *groups,
        [(1 + i / 1e6, 1) for i in range(50)],
        [(-5e-324, 1), (0.0, 2), (5e-324, 1), (1e300, 1)],
    ]
    counts = make.table(
        "g int, value double, n bigint",
        *(
            (group_id, *entry)
            for group_id, group in enumerate(groups)
            for entry in group
        ),
    )
    probabilities = {
        "low": 0.0,
        "quartile": 0.25,
        "median": 0.5,
        "tail": 0.95,
        "high": 1.0,
    }
    for (_, *actual), group in zip(
        values(exact_quantiles(counts, ["g"], probabilities)), groups, strict=True
    ):
        assert actual == pytest.approx(
            np.quantile(np.repeat(*zip(*group)), list(probabilities.values())), abs=1e-6
        )


def test_exact_quantiles_refine_oversized_bins_before_sorting(spark, monkeypatch):
    monkeypatch.setattr("moodgrid.operators.quantiles.MAX_SORTED_ROWS", 20)
    skewed_df = spark.range(100_000).selectExpr(
        "0 AS g", "1 + pow(id / 1e5, 4) / 100 AS value", "1 + id % 3 AS n"
    )
    counts = skewed_df.union(spark.range(50).selectExpr("1", "7D", "1"))
    result = exact_quantiles(counts, ["g"], {"quartile": 0.25, "top": 1.0})
    assert spark.read.parquet(*result.inputFiles()).count() < 25_000
    expected = np.quantile(
        np.repeat(*skewed_df.toPandas()[["value", "n"]].to_dict("series").values()),
        [0.25, 1.0],
    )
    assert values(result) == [
        (0, *(pytest.approx(value, rel=1e-14) for value in expected)),
        (1, 7.0, 7.0),
    ]


def test_decayed_sentiment_does_not_truncate_history(make):
    """The latest post is neutral, so any remaining sentiment comes from a post 900 half-lives earlier."""
    posts = [("a", START, 1.0), ("a", START + 900 * MINUTE, 0.0)]
    matches = make.table("asset string, __time timestamp_ntz, sentiment double", *posts)
    assert values(decayed_sentiment(matches, MINUTE), "sentiment") == pytest.approx(
        [0.5**900, 1.0], rel=1e-9, abs=0
    )


def test_decayed_sentiment_does_not_overflow_on_long_time_ranges(make):
    rng = random.Random(5)
    posts = [
        (START + timedelta(seconds=rng.randrange(200_000)), rng.uniform(-1, 1))
        for _ in range(700)
    ]
    posts += [posts[0], (START + 900 * DAY, 0.25)]
    matches = make.table(
        "asset string, __time timestamp_ntz, sentiment double",
        *(("a", *post) for post in posts),
    )
    actual = values(
        decayed_sentiment(matches, half_life=2 * MINUTE),
        "__time",
        "attention",
        "sentiment",
    )
    assert [time for time, *_ in actual] == sorted({time for time, _ in posts})
    for as_of, attention, sentiment in actual:
        weights, scores = zip(
            *(
                (0.5 ** ((as_of - time) / (2 * MINUTE)), score)
                for time, score in posts
                if time <= as_of
            )
        )
        assert (attention, sentiment) == pytest.approx(
            (sum(weights), np.average(scores, weights=weights)), rel=1e-9
        )


@pytest.fixture
def prices(make):
    return make.prices(
        ("01:00", "t", 1.0),
        ("01:00", "t", 2.0),
        ("01:00", "t", 1.5),
        ("10-19 00:10", "t", 3.0),
        ("00:00", "u", 9.0),
    )


def test_as_of_join_returns_latest_price_within_one_day(make, prices):
    expected = {
        "00:59:59": (None, 2.0),
        "01:00": (2.0, 2.0),
        "10-18 01:00": (2.0, None),
        "10-18 01:00:00.000001": (None, None),
        "10-18 23:10": (None, 3.0),
        "10-20 00:10": (3.0, None),
        "10-20 00:11": (None, None),
    }
    left_df = make.table(
        "token string, __time timestamp_ntz", *(("t", at(time)) for time in expected)
    )
    joined_df = with_prices_as_of(left_df, prices, {"now": timedelta(0), "next": HOUR})
    assert values(joined_df, "__time", "now", "next") == [
        (at(time), *pair) for time, pair in expected.items()
    ]


def test_bucket_prices_match_as_of_prices(make, prices):
    hourly_rows = [
        (token, START + i * HOUR) for token in ("t", "u", None) for i in range(-2, 80)
    ]
    left_df = make.table("token string, __time timestamp_ntz", *hourly_rows)
    offsets = {"before": -HOUR, "after": 2 * HOUR}
    assert values(with_bucket_prices(left_df, prices, offsets, HOUR)) == values(
        with_prices_as_of(left_df, prices, offsets)
    )
