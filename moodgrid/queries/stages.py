"""Queries that expose the intermediate stages of the posts-to-features pipeline.

Use these to inspect each stage's output when debugging an unexpected value in a feature file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from moodgrid import schemas
from moodgrid.analytics import profile
from moodgrid.defaults import (
    CHANNELS,
    CUTOFF,
    DAY,
    FOUR_HOURS,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
)
from moodgrid.functions.text import asset_from_path
from moodgrid.functions.time import parse_time, since, time_floor
from moodgrid.operators import channels, series
from moodgrid.operators.cells import FeatureCells
from moodgrid.operators.cleaning import (
    nullify_non_finite,
    filter_assets,
    filter_valid_times,
)
from moodgrid.operators.features import (
    FeatureOptions,
    build_features,
    aggregate_channel_buckets,
    resample,
    drop_emotion_columns,
)
from moodgrid.operators.matching import (
    has_keyword,
    has_topic,
    matches_asset,
    tag_assets,
)
from moodgrid.plans.extraction import (
    ExtractionOptions,
    extract_rollups,
    get_pending_rules,
    read_rollups,
)
from moodgrid.plans.features import write_features
from moodgrid.queries.extraction import extract_asset_rollups
from moodgrid.queries.inputs import Inputs, new_asset_folder
from moodgrid.schemas import (
    EMOTION_MEANS_AND_SUMS,
    EMOTION_SUMS,
    ROLLUP_KEY,
    SOURCE_COLUMNS,
    TIME,
)
from moodgrid.session import materialize
from moodgrid.sources.responses import decode_responses
from moodgrid.sources.tables import read_table

# Asset rule used by the single-rule stages; it has both topics and keywords.
RULE_TOPICS = ("52418", "58298")
RULE_KEYWORDS = ("snorfl", "snorflcoin", "$snorfl", "snorfl token")

PLATFORMS = ("microblog", "linkboard", "video", "imageboard")
HOST_LISTS = ("financial", "crypto")
PERIODS = {
    "minute": MINUTE,
    "quarter_hour": QUARTER_HOUR,
    "hour": HOUR,
    "four_hours": FOUR_HOURS,
    "day": DAY,
}

_WITH_MEANS = ExtractionOptions(emotion_means=True)
_DAILY = FeatureOptions(period=DAY)


def _load_filtered_posts(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    return nullify_non_finite(
        Inputs(spark, data_dir)
        .posts.filter(condition)
        .select("post_id", TIME, *SOURCE_COLUMNS, "sentiment")
    )


def _load_channel_rows(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> DataFrame:
    tables = Inputs(spark, data_dir)
    return channels.explode_channels(
        filter_valid_times(tables.saved_rollups), tables.channel_rules, names
    )


def _daily_features_with_means(spark: SparkSession, data_dir: str) -> FeatureCells:
    tables = Inputs(spark, data_dir)
    rollup = extract_rollups(tables.posts, tables.asset_rules, _WITH_MEANS)
    return FeatureCells.of_rollup(rollup, tables.channel_rules, _DAILY)


def checked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schema-validated posts with non-finite scores set to null and term arrays joined with ``|``."""
    posts = nullify_non_finite(
        read_table(
            spark, Inputs(spark, data_dir).location("posts"), schemas.POSTS_SCHEMA
        )
    )
    return posts.withColumns(
        {name: concat_ws("|", name) for name in ("topics", "top_keywords")}
    )


def checked_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schema-validated prices with non-finite values set to null."""
    return nullify_non_finite(
        read_table(
            spark, Inputs(spark, data_dir).location("prices"), schemas.PRICES_SCHEMA
        )
    )


def asset_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed prices of each asset's token at or after the cutoff."""
    tables = Inputs(spark, data_dir)
    prices = nullify_non_finite(tables.prices).filter(since(CUTOFF))
    return prices.join(tables.asset_rules, "token").select("asset", TIME, "value")


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid query responses into records with their fetch timestamps."""
    return decode_responses(Inputs(spark, data_dir).query_responses)


def export_file_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each exported CSV file's asset from its path."""
    files = Inputs(spark, data_dir).rollup_files.filter(
        col("file_path").endswith(".csv")
    )
    return files.select("file_path", asset_from_path("file_path").alias("asset"))


def posts_since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts at or after the cutoff."""
    return _load_filtered_posts(spark, data_dir, since(CUTOFF))


def posts_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that match any topic in ``RULE_TOPICS``."""
    return _load_filtered_posts(spark, data_dir, has_topic(RULE_TOPICS))


def posts_with_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that match any keyword in ``RULE_KEYWORDS``."""
    return _load_filtered_posts(spark, data_dir, has_keyword(RULE_KEYWORDS))


def posts_matching_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that match a rule in legacy extraction, flagging those that also match in standard extraction."""
    posts = Inputs(spark, data_dir).posts.filter(
        matches_asset(RULE_TOPICS, RULE_KEYWORDS, keywords_bypass_cutoff=True)
    )
    return posts.select(
        "post_id",
        TIME,
        *SOURCE_COLUMNS,
        matches_asset(RULE_TOPICS, RULE_KEYWORDS).alias("in_standard"),
    )


def post_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and matching asset, including keyword-only assets."""
    tables = Inputs(spark, data_dir)
    return tag_assets(tables.posts, tables.asset_rules).select(
        "post_id", TIME, "asset", "by_topic", "by_keyword"
    )


def post_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of each post's time bucket for every period in ``PERIODS``."""
    bucket_starts = [
        time_floor(TIME, period).alias(f"{name}_start")
        for name, period in PERIODS.items()
    ]
    return Inputs(spark, data_dir).posts.select("post_id", TIME, *bucket_starts)


def pending_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked assets that have no saved rollup yet."""
    tables = Inputs(spark, data_dir)
    return get_pending_rules(tables.asset_rules, tables.saved_rollups).select(
        "asset", "asset_class", "token"
    )


def asset_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rollup for every tracked asset without writing it."""
    tables = Inputs(spark, data_dir)
    return extract_rollups(tables.posts, tables.asset_rules)


def rollup_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup's post counts without reading any score columns."""
    return asset_rollups(spark, data_dir).select(*ROLLUP_KEY, "volume")


def rollup_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup's mean sentiment."""
    return asset_rollups(spark, data_dir).select(*ROLLUP_KEY, "sentiment")


def rollup_emotion_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup's emotion sums."""
    return asset_rollups(spark, data_dir).select(*ROLLUP_KEY, *EMOTION_SUMS)


def rollup_emotion_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup's emotion means and sums."""
    tables = Inputs(spark, data_dir)
    return extract_rollups(tables.posts, tables.asset_rules, _WITH_MEANS).select(
        *ROLLUP_KEY, *EMOTION_MEANS_AND_SUMS
    )


def written_full_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 53-column rollups to CSV and read them back."""
    return extract_asset_rollups(spark, data_dir, _WITH_MEANS)


def saved_rollups_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved rollups to per-asset CSV files and read them back as the feature job does."""
    folder = new_asset_folder(spark, "rollups")
    folder.write(Inputs(spark, data_dir).saved_rollups)
    return nullify_non_finite(read_rollups(folder))


def parsed_rollup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw time string and parsed UTC timestamp of each saved rollup row."""
    saved_rollups = Inputs(spark, data_dir).saved_rollups
    return saved_rollups.select(
        "asset", col(TIME).alias("time_text"), parse_time(TIME).alias(TIME)
    )


def rollups_of_ruled_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the saved rollups using the assets that have a rule as an allowlist."""
    tables = Inputs(spark, data_dir)
    return filter_valid_times(filter_assets(tables.saved_rollups, tables.asset_rules))


def platform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved rollup rows for single-host channels."""
    return _load_channel_rows(spark, data_dir, PLATFORMS)


def news_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved rollup rows for the news channel, which matches on source type."""
    return _load_channel_rows(spark, data_dir, ("news",))


def host_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved rollup rows for channels defined by a list of hosts."""
    return _load_channel_rows(spark, data_dir, HOST_LISTS)


def rollup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the saved rollup columns used to build features."""
    return channels.select_metrics(
        filter_valid_times(Inputs(spark, data_dir).saved_rollups)
    )


def news_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news channel's metrics with channel-prefixed feature names."""
    return channels.prefix_metrics(
        channels.select_metrics(news_rows(spark, data_dir)), "news"
    )


def saved_beside_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join saved and newly extracted volume and sentiment on asset and time bucket."""
    rollups = {
        "saved": filter_valid_times(Inputs(spark, data_dir).saved_rollups),
        "fresh": asset_rollups(spark, data_dir),
    }
    resampled = {
        name: resample(drop_emotion_columns(df), QUARTER_HOUR)
        for name, df in rollups.items()
    }
    return channels.align_on_time(resampled)


def four_hour_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every saved rollup metric, including means, per asset and four-hour bucket."""
    return resample(rollup_metrics(spark, data_dir), FOUR_HOURS, sum_means=True)


def wide_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all channels to wide format for non-empty time buckets, without filling gaps or nulls."""
    tables = Inputs(spark, data_dir)
    return channels.pivot_channels(
        aggregate_channel_buckets(tables.saved_rollups, tables.channel_rules), CHANNELS
    )


def zero_filled_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide-format time buckets with missing channel metrics filled with 0."""
    return series.fill_zero(wide_steps(spark, data_dir))


def step_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-channel and total volume for each non-empty time bucket."""
    tables = Inputs(spark, data_dir)
    buckets = aggregate_channel_buckets(
        tables.saved_rollups.select(*ROLLUP_KEY, "volume"), tables.channel_rules
    )
    return channels.with_total_volume(
        channels.pivot_channels(buckets, CHANNELS), CHANNELS
    )


def ordered_step_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket volumes with per-asset row numbers in write order: by asset, then by time."""
    sorted_df = series.order_by_time(step_volumes(spark, data_dir))
    # Derive row numbers from physical position rather than timestamp, so they reflect the actual row order.
    indexed_df = materialize(
        sorted_df.withColumns(
            {"task": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed_df.groupBy("asset", "task").agg(
        F.max("row").alias("last_row"), count("*").alias("n")
    )
    offset = F.sum("n").over(Window.partitionBy("asset").orderBy("task")) - col(
        "last_row"
    )
    joined_df = indexed_df.join(
        partition_stats.select("asset", "task", offset.alias("shift")),
        ["asset", "task"],
    )
    return joined_df.select(
        *sorted_df.columns, (col("row") + col("shift")).alias("row_no")
    )


def gap_free_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's overall volume and sentiment on a dense time grid, with nulls for missing buckets."""
    rollups = filter_valid_times(
        drop_emotion_columns(Inputs(spark, data_dir).saved_rollups)
    )
    return series.densify(resample(rollups, QUARTER_HOUR), QUARTER_HOUR)


def interpolated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing sentiment values in the densified series."""
    return series.interpolate(
        gap_free_series(spark, data_dir), ["sentiment"], QUARTER_HOUR
    )


def wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 184-column feature table from the saved rollups without writing it."""
    tables = Inputs(spark, data_dir)
    return build_features(tables.saved_rollups, tables.channel_rules)


def written_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly 184-column feature table to CSV and read it back."""
    tables = Inputs(spark, data_dir)
    output = new_asset_folder(spark, "features-1h")
    return write_features(
        tables.saved_rollups, tables.channel_rules, output, FeatureOptions(period=HOUR)
    ).features


def first_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 prices for each token."""
    return profile.preview(
        nullify_non_finite(Inputs(spark, data_dir).prices), 100, by=["token"]
    )


def daily_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the daily 352-column feature table built from the posts."""
    return profile.describe_features(_daily_features_with_means(spark, data_dir))


def daily_all_zero_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the all-zero columns in the daily 352-column feature table."""
    return profile.zero_columns(_daily_features_with_means(spark, data_dir))


def daily_column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per column family in the daily 352-column feature table."""
    return profile.family_coverage(_daily_features_with_means(spark, data_dir))
