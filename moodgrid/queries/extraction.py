"""Queries that aggregate posts into rollups."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from moodgrid.defaults import CUTOFF, DAY, HOUR, MINUTE, QUARTER_HOUR
from moodgrid.functions.time import parse_time
from moodgrid.operators.cleaning import nullify_non_finite
from moodgrid.operators.matching import matches_asset
from moodgrid.operators.rollup import roll_up, roll_up_periods
from moodgrid.plans.extraction import (
    LEGACY_OPTIONS,
    STANDARD,
    ExtractionOptions,
    get_extraction_status,
    read_rollups,
    run_extraction,
)
from moodgrid.queries.inputs import FOCUS_TOPIC, Inputs, new_asset_folder
from moodgrid.schemas import TIME
from moodgrid.session import new_scratch_path
from moodgrid.sources.writers import write_partitioned


def extract_asset_rollups(
    spark: SparkSession, data_dir: str, options: ExtractionOptions = STANDARD
) -> DataFrame:
    """Write every tracked asset's 15-minute rollup as CSV, and return what was written."""
    tables = Inputs(spark, data_dir)
    output = new_asset_folder(spark, "rollups")
    run_extraction(tables.posts, tables.asset_rules, output, options)
    return read_rollups(output, options.emotion_means).withColumn(
        TIME, parse_time(TIME)
    )


def extract_legacy_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rollups with legacy semantics, where keyword matches ignore the cutoff."""
    return extract_asset_rollups(spark, data_dir, LEGACY_OPTIONS)


def resume_asset_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an extraction from the saved rollups, and return the status of every tracked asset."""
    tables = Inputs(spark, data_dir)
    output = new_asset_folder(spark, "rollups")
    output.write(tables.saved_rollups)
    skipped = run_extraction(tables.posts, tables.asset_rules, output)
    return get_extraction_status(tables.asset_rules, read_rollups(output), skipped)


def full_emotion_rollup(
    spark: SparkSession,
    data_dir: str,
    topic_ids: Collection[str] = (FOCUS_TOPIC,),
    cutoff: datetime = CUTOFF,
    period: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Roll up one topic with the mean as well as the sum of every emotion."""
    posts = Inputs(spark, data_dir).posts.filter(
        matches_asset(topic_ids, cutoff=cutoff)
    )
    return roll_up(nullify_non_finite(posts), period, emotion_means=True, by=())


def tag_posts_with_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each post's asset matches, flagged as topic or keyword matches."""
    tags = Inputs(spark, data_dir).matches.select(
        "post_id", TIME, "domain", "asset", "by_topic", "by_keyword"
    )
    output = new_asset_folder(spark, "tagged-posts", "parquet")
    output.write(tags)
    return output.read(tags.schema)


def multi_period_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rollups at minute, hour and day granularity."""
    rollups = roll_up_periods(
        Inputs(spark, data_dir).matches, {"PT1M": MINUTE, "PT1H": HOUR, "P1D": DAY}
    )
    return write_partitioned(
        rollups, new_scratch_path(spark, "rollups"), ["granularity", "asset"]
    )
