"""Queries that build and profile feature tables. Wide tables are unpivoted to one row per channel."""

from pyspark.sql import DataFrame, SparkSession

from moodgrid.analytics import profile, reconcile
from moodgrid.defaults import CHANNELS, FOUR_HOURS, HOUR
from moodgrid.operators.cells import FeatureCells
from moodgrid.operators.channels import unpivot_channels
from moodgrid.operators.features import (
    LEGACY_OPTIONS,
    DEFAULT_OPTIONS,
    FeatureOptions,
    build_features,
    interpolate_channel_sentiment,
    build_observed_features,
    drop_emotion_columns,
)
from moodgrid.plans import exports
from moodgrid.plans.extraction import ExtractionOptions, extract_rollups
from moodgrid.plans.features import (
    run_feature_job,
    run_posts_to_features,
    write_features,
)
from moodgrid.queries.inputs import Inputs, new_asset_folder
from moodgrid.session import new_scratch_path
from moodgrid.sources.csv_files import CsvFiles

FOUR_HOURLY = FeatureOptions(period=FOUR_HOURS)


def _run_job_and_unpivot(
    tables: Inputs,
    rollup: DataFrame,
    label: str,
    options: FeatureOptions,
    assets: DataFrame | None = None,
) -> DataFrame:
    result = write_features(
        rollup,
        tables.channel_rules,
        new_asset_folder(tables.spark, label),
        options,
        assets,
    )
    return unpivot_channels(result.features, options.channels)


def _load_saved_feature_cells(spark: SparkSession, data_dir: str) -> FeatureCells:
    tables = Inputs(spark, data_dir)
    return FeatureCells.of_rollup(tables.saved_rollups, tables.channel_rules)


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled 15-minute feature table per asset from a folder of saved rollups."""
    tables = Inputs(spark, data_dir)
    rollup_folder = new_asset_folder(spark, "rollups")
    rollup_folder.write(tables.saved_rollups)
    result = run_feature_job(
        rollup_folder, tables.channel_rules, new_asset_folder(spark, "features")
    )
    return unpivot_channels(result.features, CHANNELS)


def build_legacy_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features that match legacy files, including their channel join fan-out and summed means."""
    tables = Inputs(spark, data_dir)
    return _run_job_and_unpivot(
        tables, tables.saved_rollups, "features-legacy", LEGACY_OPTIONS
    )


def build_four_hour_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features on a four-hour grid."""
    tables = Inputs(spark, data_dir)
    return _run_job_and_unpivot(
        tables, tables.saved_rollups, "features-4h", FOUR_HOURLY
    )


def build_interpolated_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly features, interpolating missing channel sentiment instead of filling it with 0."""
    tables = Inputs(spark, data_dir)
    options = FeatureOptions(period=HOUR, interpolate_means=True)
    return _run_job_and_unpivot(
        tables, tables.saved_rollups, "features-interpolated", options
    )


def rebuild_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild features only for assets that have a rule."""
    tables = Inputs(spark, data_dir)
    return _run_job_and_unpivot(
        tables,
        tables.saved_rollups,
        "features",
        DEFAULT_OPTIONS,
        assets=tables.asset_rules,
    )


def posts_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction and feature jobs end to end."""
    tables = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "posts-to-features")
    result = run_posts_to_features(
        tables.posts, tables.asset_rules, tables.channel_rules, output_dir
    )
    return unpivot_channels(result.features, CHANNELS)


def full_emotion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 352-column feature table, including emotion means, on a four-hour grid."""
    tables = Inputs(spark, data_dir)
    rollup = extract_rollups(
        tables.posts, tables.asset_rules, ExtractionOptions(emotion_means=True)
    )
    return _run_job_and_unpivot(tables, rollup, "features-full-4h", FOUR_HOURLY)


def align_channels_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot volume and sentiment into per-channel columns at each observed timestamp."""
    tables = Inputs(spark, data_dir)
    return build_observed_features(
        drop_emotion_columns(tables.saved_rollups), tables.channel_rules
    )


def interpolate_sentiment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each channel's sentiment by forward linear interpolation."""
    tables = Inputs(spark, data_dir)
    return interpolate_channel_sentiment(tables.saved_rollups, tables.channel_rules)


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per asset and feature column."""
    return profile.describe_features(_load_saved_feature_cells(spark, data_dir))


def zero_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature columns that are zero in more than 90% of an asset's time buckets."""
    return profile.zero_columns(
        _load_saved_feature_cells(spark, data_dir), threshold=0.9
    )


def feature_family_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and nonzero feature columns per asset and feature family."""
    return profile.family_coverage(_load_saved_feature_cells(spark, data_dir))


def legacy_feature_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature columns whose values differ between the legacy and default options."""
    tables = Inputs(spark, data_dir)
    legacy, rebuilt = (
        build_features(tables.saved_rollups, tables.channel_rules, options)
        for options in (LEGACY_OPTIONS, DEFAULT_OPTIONS)
    )
    return reconcile.feature_differences(legacy, rebuilt)


def build_features_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table from each exported rollup file, using the emotion columns present in that file."""
    tables = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "export-features")
    files = CsvFiles.of_texts(tables.rollup_files)
    return exports.build_export_features(
        files, tables.channel_rules, output_dir, root="exports"
    )


def reconcile_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values and time buckets that differ between legacy files and features rebuilt from their rollups."""
    tables = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "reconciliation")
    files = CsvFiles.of_texts(tables.feature_files)
    return exports.reconcile_feature_files(
        files, tables.legacy_rollups, tables.channel_rules, output_dir
    ).differences
