"""Data quality queries for rollups, matching rules and post ingestion."""

from pyspark.sql import DataFrame, SparkSession

from moodgrid.analytics import collection, profile, rollup_quality, rules
from moodgrid.operators.cleaning import filter_valid_times
from moodgrid.queries.inputs import Inputs
from moodgrid.schemas import SOURCE_COLUMNS, TIME
from moodgrid.session import new_scratch_path


def validate_saved_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in each asset's saved rollup and write the invalid rows to Parquet."""
    saved_rollups = Inputs(spark, data_dir).saved_rollups
    rollup_quality.invalid_rows(saved_rollups).write.parquet(
        new_scratch_path(spark, "faulty-rollups")
    )
    return rollup_quality.violation_counts(saved_rollups)


def preview_asset_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each asset's saved rollup."""
    rollups = filter_valid_times(
        Inputs(spark, data_dir).saved_rollups.select(
            "asset", TIME, *SOURCE_COLUMNS, "volume", "sentiment"
        )
    )
    return profile.preview(rollups).select(
        "asset", "row_no", TIME, "volume", *SOURCE_COLUMNS, "sentiment"
    )


def channel_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching rollup rows per asset and channel."""
    tables = Inputs(spark, data_dir)
    return rollup_quality.channel_row_counts(tables.saved_rollups, tables.channel_rules)


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much volume is counted in multiple channels or in none."""
    tables = Inputs(spark, data_dir)
    return rollup_quality.channel_overlap(tables.saved_rollups, tables.channel_rules)


def feature_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much legacy feature files inflate each channel's volume."""
    tables = Inputs(spark, data_dir)
    return rollup_quality.legacy_inflation(tables.saved_rollups, tables.channel_rules)


def assets_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assets that have data but no prices, with the reason."""
    tables = Inputs(spark, data_dir)
    return rules.assets_without_prices(
        tables.posts, tables.asset_rules, tables.saved_rollups, tables.prices
    )


def rule_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts matched by each term of each asset rule."""
    tables = Inputs(spark, data_dir)
    return rules.term_hits(tables.posts, tables.asset_rules)


def keyword_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of rule keywords that exact matching misses."""
    tables = Inputs(spark, data_dir)
    return rules.keyword_near_misses(tables.posts, tables.asset_rules)


def suggest_asset_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten new keywords for each asset's rule."""
    tables = Inputs(spark, data_dir)
    return rules.suggest_keywords(tables.posts, tables.asset_rules)


def unassigned_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sources whose posts match an asset but no channel."""
    tables = Inputs(spark, data_dir)
    return rules.unassigned_sources(
        tables.posts, tables.asset_rules, tables.channel_rules
    )


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unusually long gaps between posts from each source."""
    return collection.source_outages(Inputs(spark, data_dir).recent_posts)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize post ingestion latency per channel and day."""
    tables = Inputs(spark, data_dir)
    return collection.arrival_delays(tables.recent_posts, tables.channel_rules)


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's daily volume and sentiment before and after deduplicating redelivered posts."""
    return collection.redelivery_impact_by_day(Inputs(spark, data_dir).matches)


def daily_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each score's distribution."""
    return collection.score_drift(Inputs(spark, data_dir).recent_posts)
