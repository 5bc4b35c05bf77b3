"""Tests for post-to-asset matching and rollups, using hand-computed expected results."""

from collections import defaultdict

import pytest

from moodgrid import presets
from moodgrid.defaults import HOUR, MINUTE
from moodgrid.operators.channels import explode_channels
from moodgrid.operators.lookup import INLINE_LIMIT_SETTING
from moodgrid.operators.matching import (
    has_topic,
    match_posts,
    tag_assets,
    filter_tracked_rules,
)
from moodgrid.operators.rollup import roll_up, roll_up_periods
from moodgrid.sources.tables import InputTables
from tests.compare import assert_same_rows
from tests.rows import INF, NAN, at, make_post, values

# Each case is (time, topics, keywords, expected assets, additional assets expected only in legacy mode).
CASES = [
    ("00:00", ["366"], [], ["btc"], []),
    ("10-16 23:59:59", ["366"], [], [], []),
    ("10-16 12:00", ["366"], ["$pepe"], [], ["pepe"]),
    ("00:05", ["3812", "2883", "3812"], [], ["xrp"], []),
    ("00:05", ["366", "1143"], ["tesla"], ["btc", "eth", "tsla"], []),
    ("00:05", ["2500"], ["pepe"], ["pepe"], []),
    ("00:05", ["tesla"], ["Apple", "pineapple", "apple ", "wif", "366"], [], []),
    ("00:05", None, [None, "aramco"], ["2222"], []),
]


@pytest.mark.parametrize("legacy", [False, True])
@pytest.mark.parametrize("inline_limit", [0, 1000])
def test_posts_match_watchlist_assets(spark, make, setting, legacy, inline_limit):
    setting(INLINE_LIMIT_SETTING, inline_limit)
    posts = make.posts(
        *(
            make_post(case[0], post_id=i, topics=case[1], top_keywords=case[2])
            for i, case in enumerate(CASES)
        )
    )
    actual = defaultdict(list)
    matches = match_posts(
        posts, presets.watchlist_asset_rules(spark), keywords_bypass_cutoff=legacy
    )
    for post_id, asset in values(matches, "post_id", "asset"):
        actual[post_id].append(asset)
    assert [actual[i] for i in range(len(CASES))] == [
        assets + (extra if legacy else []) for *_, assets, extra in CASES
    ]


def test_joined_and_inlined_rules_return_same_rows(spark, awkward_dir, setting):
    tables = InputTables(spark, awkward_dir)

    def collect_tagged_posts():
        df = explode_channels(
            tag_assets(tables.posts, tables.asset_rules), tables.channel_rules
        )
        return df.select(
            "post_id", "__time", "asset", "channel", "by_topic", "by_keyword"
        ).toArrow()

    inlined_result = collect_tagged_posts()
    setting(INLINE_LIMIT_SETTING, 3)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(collect_tagged_posts(), inlined_result)


def test_watchlist_has_expected_rule_counts(spark):
    assert filter_tracked_rules(presets.watchlist_asset_rules(spark)).count() == 34
    crypto_rules = [
        presets.watchlist_channel_rules(spark, legacy).filter("channel = 'crypto'")
        for legacy in (False, True)
    ]
    assert [rules.distinct().count() for rules in crypto_rules] == [30, 28]


def test_negated_topic_predicate_is_null_safe(make):
    posts = make.posts(
        *(make_post(topics=topics) for topics in (["1"], ["2", None], [], None))
    )
    assert posts.filter(~has_topic(["1"])).count() == 3


def test_rollup_counts_all_posts_and_ignores_null_and_non_finite_scores(make):
    posts = make.posts(
        make_post("00:00:00", sentiment=0.5, emotion_joy=0.25, emotion_fear=NAN),
        make_post("00:07:00", sentiment=None, emotion_joy=0.5, emotion_fear=INF),
        make_post("00:14:59.999", sentiment=-0.25, emotion_joy=0.75),
        make_post("00:15:00", sentiment=1.0, emotion_joy=1.0, emotion_fear=2.0),
    )
    rollup = roll_up(match_posts(posts, make.rules()), emotion_means=True)
    assert len(rollup.columns) == 1 + 53
    columns = (
        "__time",
        "volume",
        "sentiment",
        "avg_emotion_joy",
        "sum_emotion_joy",
        "sum_emotion_fear",
    )
    assert values(rollup, *columns) == [
        (at("00:00"), 3, 0.125, 0.5, 1.5, None),
        (at("00:15"), 1, 1.0, 1.0, 1.0, 2.0),
    ]


def test_rollup_periods_must_be_multiples_of_smallest_period(make):
    with pytest.raises(ValueError, match="multiple"):
        roll_up_periods(
            match_posts(make.posts(), make.rules()), {"odd": 7 * MINUTE, "hour": HOUR}
        )
