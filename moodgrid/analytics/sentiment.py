"""Per-asset sentiment analytics: top emotions, news divergence, domain bias and exponential decay."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    transform,
    try_divide,
    var_samp,
    when,
)

from moodgrid.functions.numbers import share_of_group, varies
from moodgrid.functions.text import string_array_literal
from moodgrid.functions.time import (
    MICROSECOND,
    date_of,
    micros,
    steps_between,
    time_floor,
)
from moodgrid.operators.cleaning import filter_valid_times
from moodgrid.operators.joins import shuffle_join, skew_aware_join
from moodgrid.operators.ranking import top_n_per_group
from moodgrid.operators.rollup import sum_aggs
from moodgrid.schemas import EMOTION_SUMS, EMOTIONS, TIME
from moodgrid.session import iterate, materialize

HALF_LIFE = timedelta(hours=6)
_DECAYED_TOTALS = ("weight", "tone")
_SLICES_PER_HALF_LIFE = 24
# Caps the scale factor at 2 ** 256, well within the range of a double.
_HALF_LIVES_PER_ERA = 256


def top_emotions(rollup: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` emotions per asset and date, with each one's share of all positive totals."""
    group_keys = ["asset", "post_date"]
    daily = (
        filter_valid_times(rollup)
        .groupBy("asset", date_of().alias("post_date"))
        .agg(*sum_aggs(EMOTION_SUMS))
    )
    emotion_map = map_from_arrays(string_array_literal(EMOTIONS), array(*EMOTION_SUMS))
    totals = daily.select(
        *group_keys, explode(emotion_map).alias("emotion", "emotion_total")
    ).filter(col("emotion_total") > 0)
    shares = totals.withColumn(
        "emotion_share", share_of_group("emotion_total", *group_keys)
    )
    ranked = top_n_per_group(shares, group_keys, [desc("emotion_total"), "emotion"], n)
    return ranked.select(
        *group_keys, "place", "emotion", "emotion_total", "emotion_share"
    )


def news_divergence(matches: DataFrame) -> DataFrame:
    """Compare news and non-news sentiment per asset and date, using Welch's t statistic."""
    is_news = col("source_type").eqNullSafe("news")
    news = when(is_news, col("sentiment"))
    crowd = when(~is_news, col("sentiment"))
    divergence = avg(news) - avg(crowd)
    std_error = sqrt(
        try_divide(var_samp(news), count(news))
        + try_divide(var_samp(crowd), count(crowd))
    )
    daily = matches.groupBy("asset", date_of().alias("post_date")).agg(
        count(news).alias("n_news"),
        count(crowd).alias("n_crowd"),
        avg(news).alias("news_sentiment"),
        avg(crowd).alias("crowd_sentiment"),
        divergence.alias("divergence"),
        when(varies(news) | varies(crowd), try_divide(divergence, std_error)).alias(
            "t_value"
        ),
    )
    return daily.filter(col("divergence").isNotNull())


def _growth_factor(start: str, end: Column | str, half_life: timedelta) -> Column:
    """Return the weight of a post at ``end`` relative to one at ``start``."""
    return F.pow(2.0, steps_between(start, end, MICROSECOND) / micros(half_life))


def _carryover_totals(slices: DataFrame, half_life: timedelta) -> DataFrame:
    """Compute the decayed totals of all preceding slices at the start of each slice.

    Slices are summed within coarser time buckets (eras), scaled relative to the era start to avoid overflow. An era's
    opening totals are the decayed totals of all preceding eras; an asset has only a few eras per year.
    """
    scale = _growth_factor("era", "slice", half_life)
    scaled = slices.withColumn(
        "era", time_floor("slice", half_life * _HALF_LIVES_PER_ERA)
    )
    scaled = scaled.withColumns({name: col(name) * scale for name in _DECAYED_TOTALS})
    era_window = (
        Window.partitionBy("asset")
        .orderBy("era")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    eras = scaled.groupBy("asset", "era").agg(*sum_aggs(_DECAYED_TOTALS))
    eras = eras.withColumn(
        "past", collect_list(struct("era", *_DECAYED_TOTALS)).over(era_window)
    )

    def sum_prior_eras(name: str) -> Column:
        decayed = transform(
            "past", lambda era: era[name] * _growth_factor("era", era["era"], half_life)
        )
        return aggregate(decayed, lit(0.0), lambda acc, x: acc + x).alias(
            f"opening_{name}"
        )

    joined = scaled.join(
        materialize(eras.select("asset", "era", *map(sum_prior_eras, _DECAYED_TOTALS))),
        ["asset", "era"],
    )
    slice_window = (
        Window.partitionBy("asset", "era")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_cols = {
        f"earlier_{name}": (
            col(f"opening_{name}") + coalesce(F.sum(name).over(slice_window), lit(0))
        )
        / scale
        for name in _DECAYED_TOTALS
    }
    return joined.withColumns(carryover_cols).select("asset", "slice", *carryover_cols)


def decayed_sentiment(
    matches: DataFrame, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Compute each asset's exponentially decayed count and mean of sentiment scores at every scored timestamp.

    Scaling each weight by its growth factor from a fixed origin turns the decay into a running sum. That sum is
    computed within short time slices, and a second one over the slice totals gives each slice's carryover.
    """
    grouped = matches.filter(col("sentiment").isNotNull()).groupBy("asset", TIME)
    scaled = (
        materialize(
            grouped.agg(count("*").alias("weight"), F.sum("sentiment").alias("tone"))
        )
        .withColumn("slice", time_floor(TIME, half_life / _SLICES_PER_HALF_LIFE))
        .withColumn("scale", _growth_factor("slice", TIME, half_life))
        .withColumns({name: col(name) * col("scale") for name in _DECAYED_TOTALS})
    )
    carryover = _carryover_totals(
        scaled.groupBy("asset", "slice").agg(*sum_aggs(_DECAYED_TOTALS)), half_life
    )
    running_window = Window.partitionBy("asset", "slice").orderBy(TIME)
    weight, sentiment_sum = (
        col(f"earlier_{name}") + F.sum(name).over(running_window)
        for name in _DECAYED_TOTALS
    )
    return shuffle_join(scaled, carryover, ["asset", "slice"]).select(
        "asset",
        TIME,
        (weight / col("scale")).alias("attention"),
        (sentiment_sum / weight).alias("sentiment"),
    )


def domain_bias(
    matches: DataFrame, iterations: int = 10, shrinkage: float = 10
) -> DataFrame:
    """Estimate each domain's sentiment ``bias`` relative to a baseline per asset and date.

    Baselines and biases are fitted alternately. ``shrinkage`` is a pseudo-count of neutral posts that regularizes
    low-volume domains towards 0. Posts are scanned once; the fit runs on their totals per asset, date and domain.
    """
    scored = matches.filter(col("sentiment").isNotNull() & col("domain").isNotNull())
    totals = materialize(
        scored.groupBy("asset", date_of().alias("post_date"), "domain").agg(
            count("*").alias("n"), F.sum("sentiment").alias("total")
        )
    )
    baseline_agg = (F.sum(col("total") - col("n") * col("bias")) / F.sum("n")).alias(
        "mood"
    )
    domain_aggs = [
        F.sum("n").alias("n_matches"),
        (F.sum("total") / F.sum("n")).alias("raw_sentiment"),
        (F.sum(col("total") - col("n") * col("mood")) / (F.sum("n") + shrinkage)).alias(
            "bias"
        ),
    ]

    def fit_biases(totals_with_bias: DataFrame) -> DataFrame:
        baselines = totals_with_bias.groupBy("asset", "post_date").agg(baseline_agg)
        return (
            skew_aware_join(totals, baselines, ["asset", "post_date"])
            .groupBy("domain")
            .agg(*domain_aggs)
        )

    def update_biases(biases: DataFrame) -> DataFrame:
        return fit_biases(
            skew_aware_join(totals, biases.select("domain", "bias"), "domain")
        )

    return iterate(
        update_biases, fit_biases(totals.withColumn("bias", lit(0.0))), iterations - 1
    )
