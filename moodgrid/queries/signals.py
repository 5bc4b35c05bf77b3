"""Queries for attention, sentiment and keyword analytics."""

from pyspark.sql import DataFrame, SparkSession

from moodgrid.analytics import (
    attention,
    cross_asset,
    keywords,
    regimes,
    sentiment,
    sketches,
)
from moodgrid.plans.extraction import extract_rollups
from moodgrid.queries.inputs import Inputs
from moodgrid.session import new_scratch_path
from moodgrid.sources.writers import write_partitioned


def rolling_asset_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour volume and sentiment per asset, with day-over-day changes."""
    return attention.rolling_signals(Inputs(spark, data_dir).matches)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each asset's hourly post volume."""
    return attention.volume_spikes(Inputs(spark, data_dir).matches)


def daily_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by their daily share of post volume within their asset class."""
    tables = Inputs(spark, data_dir)
    return attention.share_of_voice(tables.matches, tables.asset_rules)


def daily_source_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each asset's daily post volume across sources."""
    return attention.source_concentration(Inputs(spark, data_dir).matches)


def asset_class_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sentiment and fear share for each asset class and for the whole market."""
    tables = Inputs(spark, data_dir)
    return cross_asset.class_index(tables.posts, tables.asset_rules)


def asset_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of assets mentioned in the same posts."""
    tables = Inputs(spark, data_dir)
    return cross_asset.co_mentions(tables.posts, tables.asset_rules)


def cross_asset_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the assets' four-hour sentiment series."""
    return cross_asset.sentiment_correlations(Inputs(spark, data_dir).matches)


def daily_top_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three emotions per asset and day."""
    return sentiment.top_emotions(Inputs(spark, data_dir).saved_rollups)


def news_sentiment_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sentiment between news and all other sources."""
    return sentiment.news_divergence(Inputs(spark, data_dir).matches)


def decayed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially decayed attention and sentiment at each post timestamp, with a six-hour half-life."""
    return sentiment.decayed_sentiment(Inputs(spark, data_dir).matches)


def domain_sentiment_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each domain's sentiment bias, controlling for the sentiment of the assets it covers."""
    return sentiment.domain_bias(Inputs(spark, data_dir).matches)


def sentiment_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each asset's time series into calm, hype and panic regimes."""
    tables = Inputs(spark, data_dir)
    return regimes.sentiment_regimes(
        extract_rollups(tables.posts, tables.asset_rules), tables.channel_rules
    )


def trending_asset_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fastest-growing keywords per asset and day."""
    return keywords.trending_keywords(Inputs(spark, data_dir).matches)


def keyword_storylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring keywords into storylines."""
    return keywords.cluster_keywords(Inputs(spark, data_dir).recent_posts)


def keyword_proximity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords by proximity to the rule keywords, using personalized PageRank."""
    tables = Inputs(spark, data_dir)
    return keywords.keyword_proximity_to_rules(tables.recent_posts, tables.asset_rules)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every score per asset."""
    return sketches.score_quantiles(Inputs(spark, data_dir).matches)


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's distinct posts, sources and keywords over the trailing week from stored daily sketches."""
    daily_sketches = sketches.daily_reach_sketches(Inputs(spark, data_dir).matches)
    return sketches.trailing_reach(
        write_partitioned(
            daily_sketches, new_scratch_path(spark, "reach"), ["post_date"]
        )
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent keywords in each asset's posts."""
    return sketches.frequent_keywords(Inputs(spark, data_dir).matches)
