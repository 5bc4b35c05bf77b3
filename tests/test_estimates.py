"""Tests for reports with no SQL equivalent, checked against brute-force results in pandas."""

import math
import unicodedata
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from moodgrid.analytics import sketches
from moodgrid.analytics.regimes import sentiment_regimes
from moodgrid.defaults import HOUR
from moodgrid.queries import quality, signals
from moodgrid.queries.features_sql import features
from moodgrid.queries.inputs import Inputs
from moodgrid.queries.inputs_sql import CUTOFF, FRESH_ROLLUP, MATCHES
from moodgrid.schemas import SCORES
from tests.compare import run_sql
from tests.rows import at, values


@pytest.fixture(scope="module")
def matches_by_asset(awkward_dir):
    grouped = {}
    for match in run_sql(
        f"WITH {MATCHES} SELECT * FROM matches", awkward_dir
    ).to_pylist():
        grouped.setdefault(match["asset"], []).append(
            match | {"keywords": set(match["top_keywords"] or []) - {None}}
        )
    return grouped


def test_score_quantile_rank_error_is_within_half_a_percent(spark, medium_dir):
    matches = run_sql(f"WITH {MATCHES} SELECT * FROM matches", medium_dir).to_pandas()
    scores = (
        matches.melt("asset", SCORES)
        .dropna()
        .sort_values("value")
        .groupby(["asset", "variable"])
        .value.agg(list)
    )
    actual = signals.approx_score_quantiles(spark, medium_dir).collect()
    assert len(actual) == len(scores)
    for row in actual:
        sorted_scores = scores[row.asset, row.score_name]
        size = len(sorted_scores)
        assert (row.n_values, row.min_value, row.max_value) == (
            size,
            sorted_scores[0],
            sorted_scores[-1],
        )
        for prob, estimate in zip((0.25, 0.5, 0.75, 0.99), row[-4:]):
            low = max(math.floor((prob - 0.005) * size), 1)
            high = min(math.ceil((prob + 0.005) * size) + 1, size)
            assert sorted_scores[low - 1] <= estimate <= sorted_scores[high - 1]


def test_weekly_reach_is_within_five_percent(spark, awkward_dir, matches_by_asset):
    actual = signals.approx_distinct_reach(spark, awkward_dir).collect()
    asset_days = {
        (asset, match["__time"].date())
        for asset, matches in matches_by_asset.items()
        for match in matches
    }
    assert sorted(row[:2] for row in actual) == sorted(asset_days)
    for asset, day, volume, *estimates in actual:
        week_matches = [
            match
            for match in matches_by_asset[asset]
            if timedelta(0) <= day - match["__time"].date() < timedelta(7)
        ]
        post_ids, domains = (
            {match[name] for match in week_matches} - {None}
            for name in ("post_id", "domain")
        )
        keywords = set().union(*(match["keywords"] for match in week_matches))
        assert volume == len(week_matches)
        assert estimates == pytest.approx(
            [len(post_ids), len(domains), len(keywords)], rel=0.05
        )


def test_frequent_keywords_meet_accuracy_guarantees(
    spark, awkward_dir, matches_by_asset
):
    actual = sketches.frequent_keywords(Inputs(spark, awkward_dir).matches).collect()
    for asset, matches in matches_by_asset.items():
        counts = Counter(
            keyword for match in matches for keyword in match["keywords"] - {""}
        )
        reported = {row.keyword: row for row in actual if row.asset == asset}
        assert {
            keyword for keyword, count in counts.items() if count >= 0.02 * len(matches)
        } <= set(reported)
        for keyword, row in reported.items():
            assert row.n_matches == len(matches) and counts[keyword] >= 0.01 * len(
                matches
            )
            assert row.approx_rows == counts[keyword]


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    """Use 300,000 posts with uniformly distributed scores. Each has a unique keyword; some also have a shared one."""
    n_posts = 300_000
    matches = spark.range(n_posts, numPartitions=4).selectExpr(
        "'a' AS asset",
        "id AS post_id",
        "TIMESTAMP_NTZ '2023-10-17' AS __time",
        "string(id div 3) AS domain",
        "array(string(id), if(id % 50 = 0, 'common', null), if(id % 101 = 0, 'rare', null)) AS top_keywords",
        f"id / {n_posts} AS sentiment",
        *(f"double(null) AS {name}" for name in SCORES[1:]),
    )
    partial_sketches = sketches.partial_score_sketches(matches).where(
        "score_name = 'sentiment'"
    )
    assert values(partial_sketches, "n_values") == [n_posts / 4] * 4
    (quantiles,) = values(sketches.score_quantiles(matches), *sketches.QUANTILES)
    assert quantiles == pytest.approx(tuple(sketches.QUANTILES.values()), abs=0.005)
    (reach,) = values(sketches.trailing_reach(sketches.daily_reach_sketches(matches)))
    assert reach[2:] == pytest.approx(
        (n_posts, n_posts, n_posts / 3, n_posts + 2), rel=0.05
    )
    assert values(sketches.frequent_keywords(matches)) == [
        ("a", "common", n_posts, pytest.approx(n_posts / 50, abs=n_posts / 100)),
    ]


def test_keyword_near_misses_match_brute_force(spark, awkward_dir):
    def normalize(keyword):
        return unicodedata.normalize("NFKC", keyword).lower().strip(" #$")

    posts = run_sql(
        f"SELECT topics, top_keywords FROM posts WHERE __time >= {CUTOFF}", awkward_dir
    ).to_pylist()
    post_counts = Counter()
    unmatched_counts = Counter()
    for rule in run_sql("SELECT * FROM asset_rules", awkward_dir).to_pylist():
        topic_ids, keywords = (
            set(rule[name] or []) - {None} for name in ("topic_ids", "keywords")
        )
        normalized_keywords = set(map(normalize, keywords)) - {""}
        for post in posts:
            topics, post_keywords = (
                set(terms or []) - {None} for terms in post.values()
            )
            for variant in post_keywords - keywords:
                if normalize(variant) in normalized_keywords:
                    post_counts[rule["asset"], variant, normalize(variant)] += 1
                    unmatched_counts[
                        rule["asset"], variant, normalize(variant)
                    ] += not (topics & topic_ids or post_keywords & keywords)
    assert ("snorfl", "ｓｎｏｒｆｌ", "snorfl") in post_counts
    assert values(quality.keyword_near_misses(spark, awkward_dir)) == sorted(
        (*key, post_counts[key], unmatched_counts[key]) for key in post_counts
    )


def test_synthetic_bursts_are_classified_as_hype_and_panic(make):
    bursts = dict.fromkeys(range(100, 106), 0.75) | dict.fromkeys(
        range(200, 206), -0.75
    )
    hourly_rows = [
        (
            str(at("00:00") + n * HOUR),
            80 if n in bursts else 9 + n % 3,
            "a.example",
            "social",
            bursts.get(n, 0.0),
        )
        for n in range(260)
    ]
    intervals = values(
        sentiment_regimes(make.saved(*hourly_rows), make.channel_rules()),
        "started_at",
        "regime",
    )
    assert [((start - at("00:00")) // HOUR, regime) for start, regime in intervals] == [
        (0, "calm"),
        (100, "hype"),
        (109, "calm"),
        (200, "panic"),
        (209, "calm"),
    ]


def test_regimes_cover_each_asset_without_gaps_or_overlaps(spark, awkward_dir):
    sql = f"""WITH {FRESH_ROLLUP}, {features("fresh", "1 hour")}
        SELECT asset, min(__time) AS first, max(__time) AS last, sum(volume) AS volume FROM features GROUP BY 1"""
    actual = sorted(signals.sentiment_regimes(spark, awkward_dir).collect())
    for expected in run_sql(sql, awkward_dir).to_pylist():
        intervals = [
            interval for interval in actual if interval.asset == expected["asset"]
        ]
        assert (intervals[0].started_at, intervals[-1].ended_at) == (
            expected["first"],
            expected["last"] + HOUR,
        )
        assert (
            sum(interval.total_volume for interval in intervals) == expected["volume"]
        )
        assert all(
            prev.ended_at == curr.started_at and prev.regime != curr.regime
            for prev, curr in pairwise(intervals)
        )
