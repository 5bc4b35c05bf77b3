"""Segment each asset's feature series into calm, hype and panic regimes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, when

from moodgrid.defaults import HOUR
from moodgrid.functions.numbers import non_null_weight_sum, weighted_sum
from moodgrid.operators.features import FeatureOptions, aggregate_channel_buckets
from moodgrid.operators.series import (
    LookbackWindow,
    densify,
    fill_zero,
    with_nearest_non_null,
    with_next_row,
)
from moodgrid.schemas import TIME

HOURLY = FeatureOptions(period=HOUR)

# Window sizes in buckets. Activity in the recent window is compared with the baseline window that precedes it.
RECENT_STEPS = 4
BASELINE_STEPS = 72


def _total_across_channels(
    rollup: DataFrame, channel_rules: DataFrame, options: FeatureOptions
) -> DataFrame:
    """Sum features across channels into a dense series per asset."""
    by_bucket = aggregate_channel_buckets(rollup, channel_rules, options).groupBy(
        "asset", TIME
    )
    totals = by_bucket.agg(
        F.sum("volume").alias("volume"),
        weighted_sum("sentiment").alias("tone"),
        non_null_weight_sum("sentiment").alias("scored"),
        F.sum("sum_emotion_excitement").alias("excitement"),
        F.sum("sum_emotion_fear").alias("fear"),
        count("*").alias("n_channels"),
    )
    return fill_zero(densify(totals, options.period))


def _with_signals(series: DataFrame, period: timedelta) -> DataFrame:
    """Add recent ``mood``, and recent vs. baseline volume as a ratio (``lift``) and Poisson z-score (``surprise``)."""
    lookback = LookbackWindow(series, period, RECENT_STEPS + BASELINE_STEPS - 1)
    recent = lookback.steps_ago(RECENT_STEPS - 1)
    baseline = lookback.steps_ago(RECENT_STEPS + BASELINE_STEPS - 1, RECENT_STEPS)
    volume = F.sum("volume").over(recent)
    expected = when(
        count("*").over(baseline) >= RECENT_STEPS,
        avg("volume").over(baseline) * RECENT_STEPS,
    )
    signals = {
        "lift": (volume + 1) / (expected + 1),
        "surprise": (volume - expected) / sqrt(expected + 1),
        "mood": F.sum(col("tone") + col("excitement") - col("fear")).over(recent),
    }
    return lookback.own_rows(lookback.rows.withColumns(signals))


def _fill_nearest(
    df: DataFrame, value: Column, side: str, output_col: str, period: timedelta
) -> DataFrame:
    """Add ``value`` as ``output_col``, forward-filled if ``side`` is ``before`` or backward-filled if ``after``."""
    neighbours = with_nearest_non_null(
        df.withColumn(output_col, value), [output_col], period, ["asset"], sides=[side]
    )
    return neighbours.withColumn(output_col, col(f"{output_col}_{side}.value")).drop(
        f"{output_col}_{side}"
    )


def _aggregate_regime_runs(classified: DataFrame, period: timedelta) -> DataFrame:
    """Aggregate each run of consecutive buckets with the same ``regime``. Runs are keyed by their end time."""
    with_next = with_next_row(classified, ["asset"], period, ["regime"])
    run_end = when(~col("regime").eqNullSafe(col("next.regime")), col(TIME) + period)
    metrics = {
        "n_steps": count("*"),
        "total_volume": F.sum("volume"),
        "sentiment": try_divide(F.sum("tone"), F.sum("scored")),
        "peak_lift": F.max("lift"),
        "peak_channels": F.max("n_channels"),
    }
    runs = _fill_nearest(with_next, run_end, "after", "ended_at", period).groupBy(
        "asset", "regime", "ended_at"
    )
    run_stats = runs.agg(
        F.min(TIME).alias("started_at"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return run_stats.select("asset", "started_at", "ended_at", "regime", *metrics)


def sentiment_regimes(
    rollup: DataFrame,
    channel_rules: DataFrame,
    options: FeatureOptions = HOURLY,
    entry_lift: float = 2.0,
    exit_lift: float = 1.25,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return one row per contiguous regime run. An asset's runs cover its time grid without gaps or overlaps.

    An asset leaves ``calm`` when its recent volume reaches ``entry_lift`` times its baseline with a z-score of at
    least ``min_z_score``. The regime is ``panic`` if fear exceeds sentiment plus excitement, and ``hype`` otherwise.
    It returns to ``calm`` only once lift falls to ``exit_lift``; this hysteresis prevents flapping.
    A bucket's regime never depends on later buckets (no look-ahead).
    """
    period = options.period
    is_spike = (col("lift") >= entry_lift) & (col("surprise") >= min_z_score)
    regime = (
        when(is_spike & (col("mood") >= 0), "hype")
        .when(is_spike, "panic")
        .when(col("lift").isNull() | (col("lift") <= exit_lift), "calm")
    )
    signals = _with_signals(
        _total_across_channels(rollup, channel_rules, options), period
    )
    return _aggregate_regime_runs(
        _fill_nearest(signals, regime, "before", "regime", period), period
    )
