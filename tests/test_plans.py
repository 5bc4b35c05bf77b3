"""Regression tests for the physical plan properties that queries need to scale."""

import re

import pytest

from moodgrid.analytics.sentiment import domain_bias
from moodgrid.defaults import HOUR, MINUTE
from moodgrid.operators import rollup
from moodgrid.operators.features import aggregate_channel_buckets_with_counts
from moodgrid.operators.joins import skew_aware_join
from moodgrid.operators.lookup import DEFAULT_INLINE_LIMIT, INLINE_LIMIT_SETTING
from moodgrid.operators.matching import match_posts
from moodgrid.plans.extraction import extract_rollups
from moodgrid.queries import market, quality, signals, stages
from moodgrid.queries.inputs import Inputs
from tests.rows import at, make_post, values


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plan_text(setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)


def test_extraction_uses_one_scan_and_one_shuffle(spark, awkward_dir):
    plan = get_physical_plan(stages.asset_rollups(spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert "partial_count" in plan
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(__time", plan)


def test_scan_prunes_unused_columns(spark, awkward_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(stages.rollup_volumes(spark, awkward_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "__time",
        "domain",
        "source_type",
        "topics",
        "top_keywords",
    ]


@pytest.mark.parametrize(
    ("inline_limit", "exchanges"),
    [(DEFAULT_INLINE_LIMIT, 1), (100, 6)],
    ids=["inlined", "joined"],
)
def test_large_rule_set_scans_posts_once(
    spark, make, awkward_dir, setting, inline_limit, exchanges
):
    setting(INLINE_LIMIT_SETTING, inline_limit)
    rules = make.rules(**{f"a{i}": ([str(i)], [f"k{i}"]) for i in range(2_500)})
    plan = get_physical_plan(extract_rollups(Inputs(spark, awkward_dir).posts, rules))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") <= exchanges


def test_channel_aggregation_uses_one_scan_and_one_shuffle(spark, awkward_dir):
    tables = Inputs(spark, awkward_dir)
    plan = get_physical_plan(
        aggregate_channel_buckets_with_counts(
            tables.saved_rollups, tables.channel_rules
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_wide_features_shuffle_only_before_pivot(spark, awkward_dir):
    plan = get_physical_plan(stages.wide_features(spark, awkward_dir))
    assert "saved_rollups" not in plan and "Join" not in plan
    assert re.findall(r"Exchange (\w+)", plan) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
    assert re.search(
        r"Exchange hashpartitioning.*\n.*functions=\[partial_min\(__time#\d+\), partial_max",
        plan,
    )
    assert plan.rindex("AS microblog_volume") < plan.index("Exchange")


def test_period_rollups_have_bounded_partition_size(make, monkeypatch):
    monkeypatch.setattr(rollup, "TOTALS_PER_TASK", 50, raising=False)
    matches = match_posts(
        make.posts(*(make_post(at("00:00") + i * MINUTE) for i in range(600))),
        make.rules(),
    )
    totals = rollup.roll_up_periods(matches, {"minute": MINUTE, "hour": HOUR})
    assert (
        max(
            values(
                totals.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        <= 50
    )
    assert values(totals, "volume") == [1] * 600 + [60] * 10


def test_domain_bias_joins_support_skew_splitting(spark, awkward_dir):
    plan = get_physical_plan(
        domain_bias(Inputs(spark, awkward_dir).matches, iterations=2)
    )
    assert plan.count("Join") == plan.count("SortMergeJoin") == 3
    assert (
        len(
            re.findall(
                r"Sort .*\n.*Exchange hashpartitioning.*ENSURE_REQUIREMENTS", plan
            )
        )
        == 6
    )


def test_token_filter_is_pushed_down(spark, awkward_dir):
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(token",
        get_physical_plan(market.token_price_series(spark, awkward_dir)),
    )


def test_preview_applies_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(quality.preview_asset_rollups(spark, awkward_dir)),
    )


def test_join_with_aggregate_splits_skewed_partition(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(50_000).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS payload"
    )
    joined_df = skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_keyword_normalization_udf_runs_after_aggregation(spark, awkward_dir):
    plan = get_physical_plan(quality.keyword_near_misses(spark, awkward_dir))
    pre_aggregation_plan = plan[
        plan.index("partial_count") : plan.index("posts.parquet")
    ]
    assert "Python" in plan and "Python" not in pre_aggregation_plan


@pytest.mark.parametrize(
    "query",
    [
        stages.wide_features,
        stages.interpolated_series,
        signals.rolling_asset_signals,
        signals.decayed_sentiment,
        signals.sentiment_regimes,
        quality.source_outages,
        market.token_daily_risk,
        market.spike_price_response,
        market.domain_signal_hit_rate,
    ],
    ids=lambda query: query.__name__,
)
def test_window_partitions_do_not_span_entire_series(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    partition_specs = re.findall(r"windowspecdefinition\(((?:\w+#\d+L?, )*)", plan)
    assert partition_specs and all(keys.count("#") >= 2 for keys in partition_specs)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
