"""Ingestion quality reports: source outages, arrival delays, redeliveries and score drift."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from moodgrid.defaults import GRACE, HOUR, QUARTER_HOUR
from moodgrid.functions.numbers import share_of_group
from moodgrid.functions.text import string_array_literal
from moodgrid.functions.time import (
    MICROSECOND,
    date_of,
    is_late,
    micros,
    steps_between,
    time_floor,
)
from moodgrid.operators.channels import explode_channels
from moodgrid.operators.cleaning import nullify_non_finite
from moodgrid.operators.quantiles import exact_quantiles
from moodgrid.operators.rollup import (
    SENTIMENT_TOTALS,
    sentiment_total_aggs,
    sum_aggs,
    with_mean_sentiment,
)
from moodgrid.operators.series import with_next_row
from moodgrid.schemas import SCORES, TIME
from moodgrid.session import materialize


def source_outages(
    posts: DataFrame, min_gap: timedelta = HOUR, gap_factor: int = 5
) -> DataFrame:
    """Find gaps between a domain's posts that exceed both ``min_gap`` and ``gap_factor`` times its mean gap.

    Such a gap cannot fit inside a ``min_gap``-sized bucket, so only each bucket's first and last posts are compared.
    """
    timestamps = (
        posts.filter(col("domain").isNotNull()).select("domain", TIME).distinct()
    )
    buckets = materialize(
        timestamps.groupBy("domain", time_floor(TIME, min_gap).alias("slot"))
        .agg(
            F.min(TIME).alias(TIME),
            F.max(TIME).alias("silent_from"),
            count("*").alias("n_times"),
        )
        .drop("slot")
    )
    domain_stats = buckets.groupBy("domain").agg(
        steps_between(F.min(TIME), F.max("silent_from"), MICROSECOND).alias("span"),
        (F.sum("n_times") - 1).alias("n_gaps"),
    )
    gaps = with_next_row(buckets, ["domain"], min_gap).withColumn(
        "silent_until", col(f"next.{TIME}")
    )
    gaps = gaps.withColumn(
        "gap", steps_between("silent_from", "silent_until", MICROSECOND)
    )
    is_outlier = col("gap") > call_function(
        "div", col("span") * gap_factor, nullif("n_gaps", lit(0))
    )
    outages = (
        gaps.filter(col("gap") > micros(min_gap))
        .join(domain_stats, "domain")
        .filter(is_outlier)
    )
    return outages.select(
        "domain",
        "silent_from",
        "silent_until",
        (col("gap") / 1e6).alias("gap_seconds"),
        (col("span") / 1e6 / col("n_gaps")).alias("mean_gap_seconds"),
    )


def arrival_delays(
    posts: DataFrame,
    channel_rules: DataFrame,
    period: timedelta = QUARTER_HOUR,
    grace: timedelta = GRACE,
) -> DataFrame:
    """Compute exact quantiles of publication-to-ingestion delay and count late posts, per channel and date."""
    group_cols = ["channel", "post_date"]
    delay_seconds = steps_between(TIME, "ingested_at", MICROSECOND) / 1e6
    delay_counts = materialize(
        explode_channels(posts, channel_rules)
        .groupBy("channel", date_of().alias("post_date"), delay_seconds.alias("value"))
        .agg(count("*").alias("n"), count_if(is_late(period, grace)).alias("n_late"))
    )
    totals = delay_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_rows"),
        F.max("value").alias("max_seconds"),
        F.sum("n_late").alias("n_late"),
    )
    quantiles = exact_quantiles(
        delay_counts, group_cols, {"p50_seconds": 0.5, "p95_seconds": 0.95}
    )
    return totals.join(quantiles, group_cols).select(
        *group_cols, "n_rows", "p50_seconds", "p95_seconds", "max_seconds", "n_late"
    )


def redelivery_impact_by_day(matches: DataFrame) -> DataFrame:
    """Measure how much redelivered posts distort each asset's daily volume and sentiment.

    Rollups count every delivery. The ``current`` metrics are deduplicated to the latest delivery of each post.
    """
    post_totals = matches.groupBy("asset", date_of().alias("post_date"), "post_id").agg(
        *sentiment_total_aggs(),
        F.max(struct("ingested_at", "sentiment"))["sentiment"].alias("latest"),
    )
    daily_totals = post_totals.groupBy("asset", "post_date").agg(
        *sum_aggs(SENTIMENT_TOTALS),
        count("*").alias("current_volume"),
        avg("latest").alias("current_sentiment"),
    )
    return with_mean_sentiment(daily_totals)


def score_drift(posts: DataFrame, bins_per_unit: int = 10) -> DataFrame:
    """Measure day-over-day drift in each score's distribution to detect changes in the scoring model.

    ``drift`` is the total variation distance between the two days' histograms: the share of posts that would have
    to change bins to make them equal. It is null if the previous day has no values. Scores are clamped to
    [-1, 1] before binning.
    """
    scores = (
        nullify_non_finite(posts)
        .select(TIME, posexplode(array(*SCORES)).alias("score_no", "value"))
        .dropna()
    )
    clamped = greatest(lit(-1.0), least(lit(1.0), "value"))
    bins = scores.groupBy(
        "score_no", date_of().alias("day"), floor(clamped * bins_per_unit).alias("bin")
    ).count()
    shares = bins.withColumn("share", share_of_group("count", "score_no", "day"))
    # Emit each bin twice: its share is added on its own day and subtracted on the next.
    exploded = shares.withColumn("age", explode(lit([0, 1])))
    is_same_day = col("age") == 0
    bin_deltas = exploded.groupBy(
        "score_no", date_add("day", "age").alias("post_date"), "bin"
    ).agg(
        F.sum(when(is_same_day, col("count"))).alias("count"),
        F.sum(when(is_same_day, col("share")).otherwise(-col("share"))).alias("change"),
        F.max("age").alias("age"),
    )
    drift = bin_deltas.groupBy(
        string_array_literal(SCORES)[col("score_no")].alias("score_name"), "post_date"
    ).agg(
        F.sum("count").alias("n_values"),
        when(F.max("age") == 1, F.sum(F.abs("change")) / 2).alias("drift"),
    )
    return drift.filter(col("n_values") > 0)
