"""Cross-asset reports.

Each report pre-aggregates posts by asset set or time bucket, so the cost of comparing assets depends on the
rule table and the time range rather than the number of posts.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from moodgrid.defaults import CUTOFF, FOUR_HOURS, HOUR
from moodgrid.functions.numbers import correlation
from moodgrid.operators.matching import filter_tracked_rules, with_matched_assets
from moodgrid.operators.rollup import (
    SENTIMENT_TOTALS,
    build_sentiment_series,
    sentiment_total_aggs,
    bucket_column,
    sum_aggs,
    with_mean_sentiment,
)
from moodgrid.schemas import TIME
from moodgrid.session import materialize


def class_index(
    posts: DataFrame,
    rules: DataFrame,
    cutoff: datetime | None = CUTOFF,
    period: timedelta = HOUR,
) -> DataFrame:
    """Aggregate volume, sentiment and fear per time bucket and asset class. A null class is the market-wide total.

    A post is counted once per output row, even if it matches several assets. ``fear_share`` is
    fear / (fear + optimism).
    """
    fear_plus_optimism = col("emotion_fear") + col("emotion_optimism")
    asset_sets = (
        with_matched_assets(posts, filter_tracked_rules(rules), cutoff)
        .groupBy(bucket_column(period), sort_array("assets").alias("assets"))
        .agg(
            *sentiment_total_aggs(),
            F.sum(when(fear_plus_optimism.isNotNull(), col("emotion_fear"))).alias(
                "fear"
            ),
            F.sum(fear_plus_optimism).alias("outlook"),
        )
    )
    asset_classes = rules.select("asset", "asset_class")
    exploded = asset_sets.withColumn("asset", explode_outer("assets")).join(
        asset_classes, "asset"
    )
    exploded = exploded.withColumn(
        "asset_class", explode(array("asset_class", lit(None)))
    )
    is_first_asset = col("asset") == F.min("asset").over(
        Window.partitionBy(TIME, "assets", "asset_class")
    )
    deduped_sums = {
        name: F.sum(when(col("counts"), col(name)))
        for name in (*SENTIMENT_TOTALS, "fear", "outlook")
    }
    return (
        exploded.withColumn("counts", is_first_asset)
        .groupBy("asset_class", TIME)
        .agg(
            deduped_sums["volume"].alias("volume"),
            count_distinct("asset").alias("n_assets"),
            try_divide(
                deduped_sums["sentiment_sum"], deduped_sums["sentiment_count"]
            ).alias("sentiment"),
            try_divide(deduped_sums["fear"], deduped_sums["outlook"]).alias(
                "fear_share"
            ),
        )
    )


def co_mentions(
    posts: DataFrame, rules: DataFrame, cutoff: datetime | None = CUTOFF
) -> DataFrame:
    """Compute post count, ``lift`` (observed / expected) and mean sentiment for each pair of co-mentioned assets."""
    matched = with_matched_assets(posts, filter_tracked_rules(rules), cutoff)
    asset_sets = materialize(
        matched.groupBy(sort_array("assets").alias("assets")).agg(
            *sentiment_total_aggs()
        )
    )
    n_matched = asset_sets.filter(size("assets") > 0).select(F.sum("volume")).scalar()
    exploded = asset_sets.select("*", posexplode("assets").alias("place", "asset_a"))
    asset_counts = exploded.groupBy("asset_a").agg(F.sum("volume").alias("n_a"))
    pairs = exploded.withColumn(
        "asset_b", explode(F.slice("assets", col("place") + 2, size("assets")))
    )
    pair_totals = with_mean_sentiment(
        pairs.groupBy("asset_a", "asset_b").agg(*sum_aggs(SENTIMENT_TOTALS))
    )
    pair_stats = pair_totals.join(asset_counts, "asset_a").join(
        asset_counts.toDF("asset_b", "n_b"), "asset_b"
    )
    lift = (col("volume") / col("n_a")) * (n_matched / col("n_b"))
    return pair_stats.select(
        "asset_a",
        "asset_b",
        col("volume").alias("n_both"),
        "n_a",
        "n_b",
        lift.alias("lift"),
        "sentiment",
    )


def sentiment_correlations(
    matches: DataFrame, period: timedelta = FOUR_HOURS, min_buckets: int = 6
) -> DataFrame:
    """Correlate mean sentiment for each pair of assets over the time buckets where both have a value."""
    series = materialize(
        build_sentiment_series(matches, period)
        .select(TIME, "asset", "sentiment")
        .dropna()
    )
    aligned = series.toDF(TIME, "asset_a", "a").join(
        series.toDF(TIME, "asset_b", "b"), TIME
    )
    pairs = aligned.filter(col("asset_a") < col("asset_b")).groupBy(
        "asset_a", "asset_b"
    )
    correlations = pairs.agg(
        count("*").alias("n_steps"), correlation("a", "b").alias("correlation")
    )
    return correlations.filter(col("n_steps") >= min_buckets)
