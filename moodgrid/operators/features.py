"""Build *features* from a rollup: a dense grid of one row per asset and time bucket, with metrics per channel."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from moodgrid.defaults import CHANNELS, QUARTER_HOUR
from moodgrid.functions.evaluation import evaluate_once
from moodgrid.functions.numbers import weighted_mean
from moodgrid.operators.channels import (
    SERIES_KEY,
    all_channels,
    explode_channels,
    fan_out_factor,
    feature_name,
    metric_columns,
    nest_channels,
    flatten_channels,
    pivot_channels,
    with_channels,
    with_total_volume,
)
from moodgrid.operators.cleaning import nullify_non_finite, filter_valid_times, utc_time
from moodgrid.operators.rollup import bucket_column
from moodgrid.operators.series import (
    densify_chunks,
    fill_zero,
    range_partition_by_chunk,
    interpolate,
    interpolated,
    order_by_time,
    forward_fill_rows,
    with_nearest_non_null,
)
from moodgrid.schemas import SOURCE_COLUMNS, TIME
from moodgrid.session import materialize


@dataclass(frozen=True)
class FeatureOptions:
    """Options for computing features.

    Attributes:
        period: Length of a time bucket.
        channels: The channels that get a block of columns, in column order, whether or not they have rows.
        sum_means: Sum means like any other metric, instead of weighting them by volume.
        fan_out: Count a channel's rows once per combination of the other channels' rows at the same timestamp.
            Volumes are then doubles.
        interpolate_means: Interpolate a channel's missing means from neighbouring buckets, instead of using 0.
    """

    period: timedelta = QUARTER_HOUR
    channels: Sequence[str] = CHANNELS
    sum_means: bool = False
    fan_out: bool = False
    interpolate_means: bool = False

    def __post_init__(self) -> None:
        if (
            not self.channels
            or len({"total", *self.channels}) != len(self.channels) + 1
        ):
            raise ValueError(
                "Features need at least one channel, all named differently and none named 'total'"
            )


DEFAULT_OPTIONS = FeatureOptions()
# Reproduces the values in legacy feature files, for comparison or for models that were trained on them.
LEGACY_OPTIONS = FeatureOptions(sum_means=True, fan_out=True)


def is_mean_metric(metric: str) -> bool:
    return metric == "sentiment" or metric.startswith("avg_")


def _metric_aggs(metrics: Sequence[str], sum_means: bool = False) -> list[Column]:
    mean_metrics = (
        [] if sum_means else [name for name in metrics if is_mean_metric(name)]
    )
    return [
        (weighted_mean(name) if name in mean_metrics else F.sum(name)).alias(name)
        for name in metrics
    ]


def drop_emotion_columns(rollup: DataFrame) -> DataFrame:
    """Return the rollup with volume and sentiment as its only metrics."""
    return rollup.select(*SERIES_KEY, "volume", *SOURCE_COLUMNS, "sentiment")


def resample(
    df: DataFrame,
    period: timedelta,
    by: Sequence[str] = ("asset",),
    sum_means: bool = False,
) -> DataFrame:
    """Aggregate metrics per time bucket, summing totals and weighting means by volume."""
    return df.groupBy(*by, bucket_column(period)).agg(
        *_metric_aggs(metric_columns(df), sum_means)
    )


def _simulate_join_fan_out(channel_rows: DataFrame, sum_means: bool) -> DataFrame:
    """Aggregate each channel's metrics per raw timestamp, inflated as if the channels were joined on that raw value."""
    metrics = metric_columns(channel_rows)
    grouped = channel_rows.groupBy(*SERIES_KEY, "utc", "channel").agg(
        count("*").alias("n_rows"), *_metric_aggs(metrics, sum_means)
    )
    summed_metrics = [name for name in metrics if sum_means or not is_mean_metric(name)]
    return grouped.withColumn("factor", fan_out_factor()).withColumns(
        {name: expr(f"{name} * factor") for name in summed_metrics}
    )


def aggregate_channel_buckets_with_counts(
    rollup: DataFrame, rules: DataFrame, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate like ``aggregate_channel_buckets``, adding each bucket's input row count as ``n_rows``.

    Rows with unparseable timestamps are counted under a null timestamp.
    """
    parsed = nullify_non_finite(rollup).withColumn(
        "utc", evaluate_once(utc_time(rollup))
    )
    channels = when(col("utc").isNotNull(), col("channels")).otherwise(array(lit(None)))
    channel_rows = with_channels(parsed, rules, options.channels).withColumn(
        "channel", explode(channels)
    )
    counted = (
        _simulate_join_fan_out(channel_rows, options.sum_means)
        if options.fan_out
        else channel_rows.withColumn("n_rows", lit(1))
    )
    grouped = counted.withColumn(TIME, col("utc")).groupBy(
        "asset", "channel", bucket_column(options.period)
    )
    return grouped.agg(
        *_metric_aggs(metric_columns(rollup), options.sum_means),
        F.sum("n_rows").alias("n_rows"),
    )


def aggregate_channel_buckets(
    rollup: DataFrame, rules: DataFrame, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate metrics per asset, channel and non-empty bucket, giving features in sparse, long format."""
    return (
        aggregate_channel_buckets_with_counts(rollup, rules, options)
        .filter(col(TIME).isNotNull())
        .drop("n_rows")
    )


def build_feature_grid(
    buckets: DataFrame, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the wide feature table from materialized channel buckets, ordered by asset and time.

    The buckets are shuffled once, while they are still sparse and narrow. Only interpolation needs more shuffles.
    """
    chunked = range_partition_by_chunk(
        buckets.filter(col(TIME).isNotNull()), options.period
    )
    grid = densify_chunks(
        nest_channels(chunked, ("asset", "chunk", TIME)), options.period
    )
    wide = flatten_channels(
        grid, options.channels, zero_filled=not options.interpolate_means
    )
    if options.interpolate_means:
        mean_metrics = [
            name for name in metric_columns(buckets) if is_mean_metric(name)
        ]
        columns = [
            feature_name(channel, name)
            for channel in options.channels
            for name in mean_metrics
        ]
        wide = fill_zero(order_by_time(interpolate(wide, columns, options.period)))
    return with_total_volume(wide, options.channels)


def build_features(
    rollup: DataFrame, rules: DataFrame, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the wide feature table for all assets from a single scan of ``rollup``.

    An asset's grid spans its first to its last bucket with a row assigned to a channel. Missing values are
    filled with 0. The rollup's timestamps may be strings, and rows with unparseable timestamps are dropped.
    """
    return build_feature_grid(
        materialize(aggregate_channel_buckets(rollup, rules, options)), options
    )


def build_observed_features(
    rollup: DataFrame, rules: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Pivot channel metrics into columns at their observed timestamps. A channel with no data is null, not 0."""
    channel_rows = explode_channels(filter_valid_times(rollup), rules, channels)
    observations = channel_rows.groupBy(*SERIES_KEY, "channel").agg(
        *_metric_aggs(metric_columns(rollup))
    )
    return with_total_volume(pivot_channels(observations, channels), channels)


def _get_grid_bounds(buckets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each asset's first and last bucket, repeated for every channel."""
    bounds = buckets.groupBy("asset").agg(
        array_distinct(array(F.min(TIME), F.max(TIME))).alias(TIME)
    )
    bounds = bounds.withColumn(TIME, explode(TIME)).withColumn(
        "channel", all_channels(rules)
    )
    return bounds.withColumn("channel", explode("channel"))


def interpolate_channel_sentiment(
    rollup: DataFrame, rules: DataFrame, period: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Fill gaps in each channel's sentiment on its asset's grid, and record how each value was filled.

    ``fill_kind`` is ``observed``, ``interpolated`` between two observations, ``carried`` after the last,
    or ``zero`` before the first. Neighbours are found among the non-empty buckets, and the much larger dense
    grid is only generated at the end.
    """
    by = ("asset", "channel")
    buckets = materialize(
        resample(
            explode_channels(filter_valid_times(drop_emotion_columns(rollup)), rules),
            period,
            by,
        )
    )
    with_bounds = buckets.join(_get_grid_bounds(buckets, rules), [*by, TIME], "full")
    with_neighbours = with_nearest_non_null(with_bounds, ["sentiment"], period, by)
    grid = forward_fill_rows(with_neighbours, by, period, ["sentiment_after"])
    is_source_row = col("offset") == 0
    sentiment_after = when(is_source_row, col("sentiment_after")).otherwise(
        col("next.sentiment_after")
    )
    fill_kind = (
        when(is_source_row & col("sentiment").isNotNull(), "observed")
        .when(col("sentiment_before").isNull(), "zero")
        .when(col("sentiment_after").isNull(), "carried")
        .otherwise("interpolated")
    )
    filled = grid.withColumn("sentiment_after", sentiment_after).select(
        *by,
        TIME,
        when(is_source_row, col("volume")).alias("volume"),
        interpolated("sentiment").alias("sentiment"),
        fill_kind.alias("fill_kind"),
    )
    return fill_zero(filled)
