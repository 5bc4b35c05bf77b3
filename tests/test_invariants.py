"""Tests for cross-job invariants that hold for any input, checked on the sample tables."""

import pytest
from pyspark.sql import functions as F

from moodgrid.defaults import CUTOFF, FOUR_HOURS, QUARTER_HOUR
from moodgrid.functions.time import since
from moodgrid.operators.features import FeatureOptions, build_features
from moodgrid.plans.extraction import LEGACY_OPTIONS, extract_rollups
from moodgrid.queries.inputs import Inputs
from moodgrid.schemas import ROLLUP_KEY
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return Inputs(spark, medium_dir)


@pytest.fixture(scope="module")
def rollup(tables):
    return extract_rollups(tables.posts, tables.asset_rules)


def test_rollup_volume_equals_match_count(tables, rollup):
    assert rollup.select(F.sum("volume")).first()[0] == tables.matches.count()


def test_rollup_is_independent_of_input_partitioning(tables, rollup):
    assert_same_rows(
        extract_rollups(tables.posts.repartition(13), tables.asset_rules), rollup
    )


def test_legacy_extract_differs_only_before_cutoff(tables, rollup):
    legacy_rollup = extract_rollups(tables.posts, tables.asset_rules, LEGACY_OPTIONS)
    assert_same_rows(legacy_rollup.filter(since(CUTOFF)), rollup)
    assert not legacy_rollup.filter(~since(CUTOFF)).isEmpty()


def test_downsampling_preserves_asset_totals(tables, rollup):
    def compute_totals(period):
        additive_df = rollup.select(*ROLLUP_KEY, "volume", "sum_emotion_fear")
        return (
            build_features(additive_df, tables.channel_rules, FeatureOptions(period))
            .groupBy("asset")
            .sum()
        )

    assert_same_rows(compute_totals(FOUR_HOURS), compute_totals(QUARTER_HOUR))
