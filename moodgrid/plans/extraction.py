"""Extraction job that aggregates scored posts and writes one rollup per asset."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from moodgrid.defaults import CUTOFF, QUARTER_HOUR
from moodgrid.operators.cleaning import filter_assets
from moodgrid.operators.matching import match_posts, filter_tracked_rules
from moodgrid.operators.rollup import roll_up
from moodgrid.operators.series import fill_zero
from moodgrid.schemas import rollup_schema
from moodgrid.sources.asset_folders import AssetFolder, create_assets_df


@dataclass(frozen=True)
class ExtractionOptions:
    """Options for aggregating posts into a rollup.

    Attributes:
        cutoff: Posts published before this time are excluded.
        period: Duration of a time bucket.
        emotion_means: Include each emotion's mean as well as its sum.
        keywords_bypass_cutoff: Allow posts before the cutoff to match by keyword, as in legacy extracts.
    """

    cutoff: datetime | None = CUTOFF
    period: timedelta = QUARTER_HOUR
    emotion_means: bool = False
    keywords_bypass_cutoff: bool = False


STANDARD = ExtractionOptions()
LEGACY_OPTIONS = ExtractionOptions(keywords_bypass_cutoff=True)


def extract_rollups(
    posts: DataFrame, rules: DataFrame, options: ExtractionOptions = STANDARD
) -> DataFrame:
    """Compute the rollups of all tracked assets with one scan of the posts and one shuffle."""
    matches = match_posts(posts, rules, options.cutoff, options.keywords_bypass_cutoff)
    return roll_up(matches, options.period, options.emotion_means)


def get_pending_rules(rules: DataFrame, completed_assets: DataFrame) -> DataFrame:
    """Return the rules for tracked assets that are not in the ``asset`` column of ``completed_assets``."""
    return filter_tracked_rules(rules).join(
        completed_assets.select("asset").distinct(), "asset", "left_anti"
    )


def run_extraction(
    posts: DataFrame,
    rules: DataFrame,
    output: AssetFolder,
    options: ExtractionOptions = STANDARD,
    skip_existing: bool = True,
) -> set[str]:
    """Write the rollup of every tracked asset that has matches, and return the skipped assets.

    By default an asset that already has complete output is skipped, even if that output is stale, so an
    interrupted run can be resumed by rerunning it. With ``skip_existing=False``, every tracked asset is overwritten.
    """
    completed_assets = output.finished_assets() if skip_existing else set()
    if completed_assets:
        rules = get_pending_rules(
            rules, create_assets_df(output.spark, completed_assets)
        )
        if rules.isEmpty():
            return completed_assets
    with output.guarded_run(completed_assets), output.replacing(
        filter_tracked_rules(rules)
    ):
        output.write(extract_rollups(posts, rules, options))
    return completed_assets


def read_rollups(folder: AssetFolder, emotion_means: bool = False) -> DataFrame:
    """Read the rollups in a folder. CSV timestamps are read as strings, as other tools may have written them."""
    return folder.read(
        rollup_schema(emotion_means, time_as_text=folder.file_format == "csv")
    )


def get_extraction_status(
    rules: DataFrame, rollups: DataFrame, skipped: Collection[str]
) -> DataFrame:
    """Return each tracked asset's row count, volume and status: ``skipped``, ``written`` or ``empty``."""
    assets = filter_tracked_rules(rules).select("asset")
    grouped = filter_assets(rollups, assets).groupBy("asset")
    totals = grouped.agg(count("*").alias("n_rows"), F.sum("volume").alias("volume"))
    skipped_df = create_assets_df(rules.sparkSession, skipped).withColumn(
        "skipped", lit(True)
    )
    status = (
        when(col("skipped"), "skipped")
        .when(col("n_rows") > 0, "written")
        .otherwise("empty")
    )
    report = assets.join(totals, "asset", "left").join(skipped_df, "asset", "left")
    return fill_zero(report.select("asset", status.alias("status"), "n_rows", "volume"))
