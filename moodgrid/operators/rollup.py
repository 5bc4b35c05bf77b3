"""Aggregate posts into volume, mean sentiment and emotion totals per time bucket.

Every grouping key includes the bucket and every aggregate is partially computed before the shuffle, so a hot
asset or host does not overload a single task. Scores must be finite or null, as they are in matches.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from moodgrid.defaults import QUARTER_HOUR
from moodgrid.functions.time import time_floor
from moodgrid.schemas import (
    EMOTION_SCORES,
    EMOTION_SUMS,
    ROLLUP_COLUMNS,
    SOURCE_COLUMNS,
    TIME,
)
from moodgrid.session import materialize

# Target rows per task in a multi-period rollup. Each row may become a separate group in the task's memory.
TOTALS_PER_TASK = 200_000


def bucket_column(period: timedelta) -> Column:
    """Return the grouping column that assigns each row to its time bucket."""
    return time_floor(TIME, period).alias(TIME)


def emotion_aggs(*stats: str) -> list[Column]:
    """Return an aggregate expression for each emotion and each of ``stats``, such as ``sum_emotion_joy``."""
    return [
        expr(f"{stat}({score}) AS {stat}_{score}")
        for score in EMOTION_SCORES
        for stat in stats
    ]


def roll_up(
    posts: DataFrame,
    period: timedelta = QUARTER_HOUR,
    emotion_means: bool = False,
    by: Sequence[str] = ("asset",),
) -> DataFrame:
    """Build the *rollup*: one row per ``by``, bucket, domain and source type that has posts."""
    emotion_exprs = emotion_aggs("avg", "sum") if emotion_means else emotion_aggs("sum")
    grouped = posts.groupBy(*by, bucket_column(period), *SOURCE_COLUMNS).agg(
        count("*").alias("volume"), avg("sentiment").alias("sentiment"), *emotion_exprs
    )
    leading_columns = [*by, TIME, "volume"]
    return grouped.select(
        *leading_columns,
        *(name for name in grouped.columns if name not in leading_columns),
    )


def build_sentiment_series(matches: DataFrame, period: timedelta) -> DataFrame:
    """Compute ``volume`` and mean ``sentiment`` per asset and bucket that has matches."""
    return matches.groupBy("asset", bucket_column(period)).agg(
        count("*").alias("volume"), avg("sentiment").alias("sentiment")
    )


SENTIMENT_TOTALS = ("volume", "sentiment_sum", "sentiment_count")
ROLLUP_TOTALS = (*SENTIMENT_TOTALS, *EMOTION_SUMS)


def sentiment_total_aggs() -> list[Column]:
    """Return aggregates for ``SENTIMENT_TOTALS``. Unlike means, totals are additive across batches and buckets."""
    return [
        count("*").alias("volume"),
        F.sum("sentiment").alias("sentiment_sum"),
        count("sentiment").alias("sentiment_count"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Return aggregates for ``ROLLUP_TOTALS``."""
    return [*sentiment_total_aggs(), *emotion_aggs("sum")]


def sum_aggs(totals: Sequence[str]) -> list[Column]:
    """Return aggregates that sum each column in ``totals``, keeping its name."""
    return [expr(f"sum({name}) AS {name}") for name in totals]


def with_mean_sentiment(totals: DataFrame) -> DataFrame:
    """Replace the sentiment sum and count columns with the mean ``sentiment``."""
    with_mean = totals.withColumn(
        "sentiment_sum", try_divide("sentiment_sum", "sentiment_count")
    )
    return with_mean.withColumnRenamed("sentiment_sum", "sentiment").drop(
        "sentiment_count"
    )


def roll_up_periods(matches: DataFrame, periods: Mapping[str, timedelta]) -> DataFrame:
    """Build rollups for several periods in one scan, with each period's name in ``granularity``.

    The finest period is aggregated first and the others are summed from it, so it must divide them evenly. Its
    totals are materialized and counted so that the number of partitions scales with them. A coarser bucket
    receives at most one row per fine bucket, regardless of its source's volume.
    """
    finest_period = min(periods.values())
    if any(period % finest_period for period in periods.values()):
        raise ValueError("Every period must be a multiple of the shortest")
    base_totals = materialize(
        matches.groupBy("asset", bucket_column(finest_period), *SOURCE_COLUMNS).agg(
            *rollup_total_aggs()
        )
    )
    bucket_starts = [
        struct(lit(name).alias("granularity"), time_floor(TIME, period).alias(TIME))
        for name, period in periods.items()
    ]
    exploded = base_totals.select(
        inline(array(*bucket_starts)), "asset", *SOURCE_COLUMNS, *ROLLUP_TOTALS
    )
    group_keys = ("granularity", "asset", TIME, *SOURCE_COLUMNS)
    n_cores = matches.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        ceil(base_totals.count() * len(periods) / TOTALS_PER_TASK), n_cores
    )
    totals = (
        exploded.repartition(n_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(*sum_aggs(ROLLUP_TOTALS))
    )
    return with_mean_sentiment(totals).select("granularity", *ROLLUP_COLUMNS)
