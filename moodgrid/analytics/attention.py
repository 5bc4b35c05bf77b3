"""Reports on post volume per asset over time. Each takes the matches produced by ``match_posts``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    rank,
    struct,
    try_divide,
    when,
)

from moodgrid.defaults import CUTOFF, DAY, HOUR, QUARTER_HOUR
from moodgrid.functions.time import date_of, since
from moodgrid.operators.rollup import (
    SENTIMENT_TOTALS,
    sentiment_total_aggs,
    bucket_column,
    sum_aggs,
    with_mean_sentiment,
)
from moodgrid.operators.series import LookbackWindow, densify, fill_zero
from moodgrid.schemas import TIME


def rolling_signals(matches: DataFrame, period: timedelta = QUARTER_HOUR) -> DataFrame:
    """Build a dense series per asset with rolling 24-hour volume and sentiment and their day-over-day changes."""
    buckets_per_day = DAY // period
    grid = fill_zero(
        densify(
            matches.groupBy("asset", bucket_column(period)).agg(
                *sentiment_total_aggs()
            ),
            period,
        )
    )
    lookback = LookbackWindow(grid, period, 2 * buckets_per_day - 1)
    volume, total, count = (
        F.sum(name).over(lookback.steps_ago(buckets_per_day - 1))
        for name in SENTIMENT_TOTALS
    )
    rolling = lookback.rows.withColumns(
        {"volume_24h": volume, "sentiment_24h": try_divide(total, count)}
    )
    changes = {
        f"{name}_change": col(f"{name}_24h")
        - lookback.earlier(f"{name}_24h", buckets_per_day)
        for name in ("volume", "sentiment")
    }
    return lookback.own_rows(rolling.withColumns(changes)).drop(
        "sentiment_sum", "sentiment_count"
    )


def volume_spikes(
    matches: DataFrame,
    history_start: datetime = CUTOFF,
    min_volume: int = 5,
    spike_factor: float = 3,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find hours where an asset's volume exceeds ``spike_factor`` times its mean over the prior ``baseline_hours``.

    Each spike includes its sentiment and top domain by volume. Hours whose baseline window starts
    before ``history_start`` are excluded.
    """
    by_domain = matches.groupBy("asset", bucket_column(HOUR), "domain").agg(
        *sentiment_total_aggs()
    )
    top_domain = F.min(
        when(col("domain").isNotNull(), struct(-col("volume"), "domain"))
    )["domain"]
    series = by_domain.groupBy("asset", TIME).agg(
        *sum_aggs(SENTIMENT_TOTALS), top_domain.alias("top_domain")
    )
    lookback = LookbackWindow(with_mean_sentiment(series), HOUR, baseline_hours)
    trailing_volume = coalesce(
        F.sum("volume").over(lookback.steps_ago(baseline_hours, 1)), lit(0)
    )
    spikes = lookback.own_rows(
        lookback.rows.withColumn("recent", trailing_volume)
    ).filter(
        since(history_start + baseline_hours * HOUR)
        & (col("volume") >= min_volume)
        & (col("volume") * baseline_hours > col("recent") * spike_factor)
    )
    baseline = (col("recent") / baseline_hours).alias("baseline")
    return spikes.select("asset", TIME, "volume", baseline, "sentiment", "top_domain")


def share_of_voice(matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each asset's daily volume share and rank within its asset class, and its day-over-day rank gain."""
    daily_volume = matches.groupBy("asset", bucket_column(DAY)).agg(
        F.count("*").alias("volume")
    )
    class_window = Window.partitionBy("asset_class", TIME)
    ranked = daily_volume.join(
        rules.select("asset", "asset_class"), "asset"
    ).withColumns(
        {
            "volume_share": col("volume") / F.sum("volume").over(class_window),
            "place": rank().over(class_window.orderBy(desc("volume"))),
        }
    )
    lookback = LookbackWindow(ranked, DAY, 1)
    rank_changes = lookback.own_rows(
        lookback.rows.withColumn(
            "places_gained", lookback.earlier("place", 1) - col("place")
        )
    )
    return rank_changes.select(
        "asset",
        date_of().alias("post_date"),
        "asset_class",
        "volume",
        "volume_share",
        "place",
        "places_gained",
    )


def source_concentration(matches: DataFrame) -> DataFrame:
    """Measure the domain concentration of each asset's daily volume. High values make sentiment easy to manipulate.

    ``effective_domains`` is the inverse Herfindahl index: the equivalent number of equal-volume domains.
    """
    matches_with_domain = matches.filter(col("domain").isNotNull())
    domain_counts = matches_with_domain.groupBy(
        "asset", date_of().alias("post_date"), "domain"
    ).count()
    volume = F.sum("count")
    return domain_counts.groupBy("asset", "post_date").agg(
        volume.alias("volume"),
        F.count("*").alias("n_domains"),
        (F.max("count") / volume).alias("top_share"),
        (volume**2 / F.sum(col("count") ** 2)).alias("effective_domains"),
    )
