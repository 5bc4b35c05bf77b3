"""Jobs that build features, standalone or directly after extraction, and profile the output."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from moodgrid.analytics import profile
from moodgrid.operators.cells import FeatureCells
from moodgrid.operators.cleaning import filter_assets, utc_time
from moodgrid.operators.features import (
    DEFAULT_OPTIONS,
    FeatureOptions,
    aggregate_channel_buckets_with_counts,
    build_feature_grid,
)
from moodgrid.operators.matching import filter_tracked_rules
from moodgrid.plans import extraction
from moodgrid.schemas import TIME
from moodgrid.session import materialize
from moodgrid.sources.asset_folders import AssetFolder, create_assets_df
from moodgrid.sources.files import Journal

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureJobResult:
    """The wide ``features`` table after a run, and the number of input rows with unparseable timestamps."""

    features: DataFrame
    unreadable_rows: int


def write_features(
    rollup: DataFrame,
    channel_rules: DataFrame,
    output: AssetFolder,
    options: FeatureOptions = DEFAULT_OPTIONS,
    assets: Collection[str] | DataFrame | None = None,
) -> FeatureJobResult:
    """Overwrite each asset's wide feature table, sorted by time.

    With an allow-list of ``assets``, only those are rebuilt and returned, and all other output is unchanged. If an
    asset in the list (or in the rollup, when no list is given) no longer has features, its old output is deleted.
    """
    if assets is not None and not isinstance(assets, DataFrame):
        rollup = filter_assets(rollup, assets)
        assets = create_assets_df(output.spark, assets)
    buckets = materialize(
        aggregate_channel_buckets_with_counts(
            filter_assets(rollup, assets), channel_rules, options
        )
    )
    features = build_feature_grid(buckets, options)
    with output.replacing(rollup if assets is None else assets):
        output.write_as_arranged(features)
    n_unparseable = (
        buckets.filter(col(TIME).isNull()).agg(F.sum("n_rows")).first()[0] or 0
    )
    result = FeatureJobResult(
        filter_assets(output.read(features.schema), assets), n_unparseable
    )
    output.reports().add({"unreadable_rows": result.unreadable_rows})
    log.info(
        "Wrote features to %s; left out %d rows with unreadable times",
        output.path,
        result.unreadable_rows,
    )
    return result


def run_feature_job(
    rollups: AssetFolder,
    channel_rules: DataFrame,
    output: AssetFolder,
    options: FeatureOptions = DEFAULT_OPTIONS,
    assets: Collection[str] | DataFrame | None = None,
    emotion_means: bool = False,
) -> FeatureJobResult:
    """Build features from a rollup folder, which may not exist, and write them to ``output``.

    Set ``emotion_means`` if the rollups include emotion means (53 columns instead of 29).
    """
    if rollups.path == output.path:
        raise ValueError(
            "The features would overwrite the rollups; give them a folder of their own"
        )
    return write_features(
        extraction.read_rollups(rollups, emotion_means),
        channel_rules,
        output,
        options,
        assets,
    )


def run_posts_to_features(
    posts: DataFrame,
    asset_rules: DataFrame,
    channel_rules: DataFrame,
    output_dir: str,
    extraction_options: extraction.ExtractionOptions = extraction.STANDARD,
    feature_options: FeatureOptions = DEFAULT_OPTIONS,
) -> FeatureJobResult:
    """Extract Parquet rollups into ``<output_dir>/rollups``, then build CSV features in ``<output_dir>/features``.

    A run interrupted after extraction resumes from the rollups without rereading the posts.
    """
    spark = posts.sparkSession
    rollups = AssetFolder(spark, f"{output_dir}/rollups", "parquet")
    stage_journal = Journal(spark, f"{output_dir}/_stages")
    extraction_marker = {"finished": "extraction", "options": repr(extraction_options)}
    if stage_journal.latest != extraction_marker:
        extraction.run_extraction(
            posts, asset_rules, rollups, extraction_options, skip_existing=False
        )
        stage_journal.add(extraction_marker)
    feature_folder = AssetFolder(spark, f"{output_dir}/features")
    result = run_feature_job(
        rollups,
        channel_rules,
        feature_folder,
        feature_options,
        filter_tracked_rules(asset_rules),
        extraction_options.emotion_means,
    )
    stage_journal.add({"finished": "features"})
    return result


def read_features(folder: AssetFolder) -> DataFrame:
    """Read the features in a folder, deriving the schema from their channel and metric column names.

    In CSV files, metrics are read as doubles and timestamps as strings, for compatibility with legacy files.
    """
    is_csv = folder.file_format == "csv"
    schema = (
        StructType()
        .add("asset", "string")
        .add(TIME, "string" if is_csv else "timestamp_ntz")
    )
    for name in folder.columns():
        if name != TIME:
            schema.add(
                name, "long" if name.endswith("_volume") and not is_csv else "double"
            )
    features = folder.read(schema)
    return features.withColumn(TIME, utc_time(features))


def write_profiles(features: AssetFolder, output_dir: str) -> None:
    """Write per-asset CSV profiles: ``summary`` (statistics), ``zeros`` (all-zero columns), ``families`` (coverage)."""
    cells = FeatureCells.of_table(read_features(features))
    profilers = {
        "summary": profile.describe_features,
        "zeros": profile.zero_columns,
        "families": profile.family_coverage,
    }
    for name, profiler in profilers.items():
        AssetFolder(features.spark, f"{output_dir}/{name}").write(profiler(cells))
