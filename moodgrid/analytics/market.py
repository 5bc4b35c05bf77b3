"""Reports that relate posts to prices. Inputs are matches, asset rules (for token lookup) and valid prices."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    lag,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
)

from moodgrid.defaults import DAY, FOUR_HOURS, HOUR, QUARTER_HOUR
from moodgrid.functions.numbers import correlation, relative_change, varies
from moodgrid.functions.time import date_of, time_floor
from moodgrid.operators.prices import (
    deduplicate_prices,
    filter_asset_prices,
    with_prices_as_of,
    with_bucket_prices,
    with_token,
)
from moodgrid.operators.rollup import build_sentiment_series
from moodgrid.operators.series import densify, fill_zero
from moodgrid.schemas import TIME

# Predictors are treated as collinear when their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def with_asset_prices(
    series: DataFrame,
    rules: DataFrame,
    prices: DataFrame,
    offsets: Mapping[str, timedelta],
    period: timedelta = HOUR,
) -> DataFrame:
    """Add one column per offset with the asset's token price at that offset from the start of the time bucket."""
    return with_bucket_prices(
        with_token(series, rules), filter_asset_prices(prices, rules), offsets, period
    ).drop("token")


def daily_risk(prices: DataFrame, bar_period: timedelta = QUARTER_HOUR) -> DataFrame:
    """Compute return, realised volatility and maximum drawdown per token and date.

    Prices are sorted only within time buckets and aggregated to OHLC bars. The bars are then combined, accounting
    for the return between consecutive bars and the drawdown from the highest price in the day's earlier bars.
    """
    bucketed = deduplicate_prices(prices).withColumns(
        {"price_date": date_of(), "slice": time_floor(TIME, bar_period)}
    )
    day_keys = ["token", "price_date"]
    bar_window = Window.partitionBy(*day_keys, "slice").orderBy(TIME)
    tick_metrics = bucketed.withColumns(
        {
            "squares": log(col("value") / lag("value").over(bar_window)) ** 2,
            "fall": 1 - col("value") / F.max("value").over(bar_window),
        }
    )
    bars = tick_metrics.groupBy(*day_keys, "slice").agg(
        count("*").alias("n_prices"),
        min_by("value", TIME).alias("open"),
        max_by("value", TIME).alias("close"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.sum("squares").alias("squares"),
        F.max("fall").alias("fall"),
    )
    day_window = Window.partitionBy(*day_keys).orderBy("slice")
    bar_metrics = bars.withColumns(
        {
            "opening_square": log(col("open") / lag("close").over(day_window)) ** 2,
            "long_fall": 1
            - col("low")
            / F.max("high").over(day_window.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    return (
        fill_zero(bar_metrics)
        .groupBy(*day_keys)
        .agg(
            F.sum("n_prices").alias("n_prices"),
            (max_by("close", "slice") / min_by("open", "slice") - 1).alias(
                "day_return"
            ),
            sqrt(F.sum(col("squares") + col("opening_square"))).alias("volatility"),
            F.max(greatest("fall", "long_fall")).alias("max_drawdown"),
        )
    )


def features_with_prices(
    matches: DataFrame,
    rules: DataFrame,
    prices: DataFrame,
    period: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Build a dense volume and sentiment series per asset, with each bucket's closing price and forward returns."""
    grid = fill_zero(densify(build_sentiment_series(matches, period), period))
    offsets = {
        "price": period,
        "after_1h": period + HOUR,
        "after_4h": period + FOUR_HOURS,
    }
    return with_asset_prices(grid, rules, prices, offsets, period).select(
        *grid.columns,
        "price",
        relative_change("price", "after_1h").alias("return_1h"),
        relative_change("price", "after_4h").alias("return_4h"),
    )


def lag_correlations(
    matches: DataFrame,
    rules: DataFrame,
    prices: DataFrame,
    max_lag: int = 6,
    min_pairs: int = 10,
) -> DataFrame:
    """Correlate each asset's hourly sentiment with its return ``lag_hours`` later (earlier for negative lags)."""
    hourly = build_sentiment_series(matches, HOUR).dropna()
    lagged = hourly.withColumn(
        "lag_hours", explode(sequence(lit(-max_lag), lit(max_lag)))
    )
    lagged = lagged.withColumn(TIME, col(TIME) + lit(HOUR) * col("lag_hours"))
    priced = with_asset_prices(
        lagged, rules, prices, {"start": timedelta(0), "end": HOUR}
    )
    pairs = priced.withColumn("change", relative_change("start", "end")).filter(
        col("change").isNotNull()
    )
    correlations = pairs.groupBy("asset", "lag_hours").agg(
        count("*").alias("n_pairs"),
        correlation("sentiment", "change").alias("correlation"),
    )
    return correlations.filter(col("n_pairs") >= min_pairs)


def event_returns(events: DataFrame, rules: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the asset's returns before, during and after each event. An event spans one clock hour."""
    offsets = {
        "before": -FOUR_HOURS,
        "start": timedelta(0),
        "end": HOUR,
        "after_4h": HOUR + FOUR_HOURS,
        "after_24h": HOUR + DAY,
    }
    return with_asset_prices(events, rules, prices, offsets).select(
        *events.columns,
        relative_change("before", "start").alias("return_before"),
        relative_change("start", "end").alias("return_during"),
        relative_change("end", "after_4h").alias("return_4h"),
        relative_change("end", "after_24h").alias("return_24h"),
    )


def domain_hit_rates(
    matches: DataFrame,
    rules: DataFrame,
    prices: DataFrame,
    horizon: timedelta = FOUR_HOURS,
) -> DataFrame:
    """Compute, per domain, how often a post's sentiment matches the price direction over the following ``horizon``.

    Neutral posts and posts with an unknown or zero forward return do not count as directional calls.
    """
    signals = with_token(matches.filter(col("sentiment") != 0), rules).filter(
        col("token").isNotNull()
    )
    signals = signals.groupBy(
        "token", TIME, "domain", signum("sentiment").alias("direction")
    ).count()
    priced = with_prices_as_of(
        signals,
        filter_asset_prices(prices, rules),
        {"then": timedelta(0), "later": horizon},
    )
    directional_calls = priced.filter(col("then") != col("later"))
    is_hit = signum(col("later") - col("then")) == col("direction")
    n_calls = F.sum("count")
    n_hits = F.sum(when(is_hit, col("count")).otherwise(0))
    signed_returns = F.sum(
        col("count") * col("direction") * relative_change("then", "later")
    )
    return directional_calls.groupBy("domain").agg(
        n_calls.alias("n_calls"),
        n_hits.alias("n_hits"),
        (n_hits / n_calls).alias("hit_rate"),
        (signed_returns / n_calls).alias("mean_signed_return"),
    )


def return_regressions(
    matches: DataFrame, rules: DataFrame, prices: DataFrame, min_hours: int = 20
) -> DataFrame:
    """Fit a per-asset OLS regression of the next hour's return on the current hour's sentiment and return.

    All assets are fitted from their covariances in a single aggregation. The coefficients are null if there is
    no unique solution or the next-hour return is constant.
    """
    offsets = {"start": timedelta(0), "end": HOUR, "next_end": 2 * HOUR}
    observations = with_asset_prices(
        build_sentiment_series(matches, HOUR), rules, prices, offsets
    ).select(
        "asset",
        col("sentiment").alias("s"),
        relative_change("start", "end").alias("r"),
        relative_change("end", "next_end").alias("y"),
    )
    ss, rr, yy, sr, sy, ry = (
        covar_pop(*pair) for pair in ("ss", "rr", "yy", "sr", "sy", "ry")
    )
    is_solvable = (
        varies("s")
        & varies("r")
        & varies("y")
        & (ss * rr - sr * sr > _COLLINEARITY_TOLERANCE * ss * rr)
    )
    determinant = when(is_solvable, ss * rr - sr * sr)
    sentiment_beta = try_divide(sy * rr - ry * sr, determinant)
    return_beta = try_divide(ry * ss - sy * sr, determinant)
    regressions = (
        observations.dropna()
        .groupBy("asset")
        .agg(
            count("*").alias("n_hours"),
            (avg("y") - sentiment_beta * avg("s") - return_beta * avg("r")).alias(
                "intercept"
            ),
            sentiment_beta.alias("sentiment_beta"),
            return_beta.alias("return_beta"),
            try_divide(sentiment_beta * sy + return_beta * ry, yy).alias("r_squared"),
        )
    )
    return regressions.filter(col("n_hours") >= min_hours)
