"""Backtest a portfolio that is long the highest-sentiment assets and short the lowest.

Posts are aggregated to one signal per asset and time bucket. Downstream stages have at most one row per asset rule
and bucket, regardless of the number of posts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, product, row_number, when

from moodgrid.analytics.market import with_asset_prices
from moodgrid.defaults import FOUR_HOURS
from moodgrid.functions.numbers import relative_change
from moodgrid.functions.time import time_floor
from moodgrid.operators.series import densify, fill_zero
from moodgrid.schemas import TIME


def sentiment_positions(
    matches: DataFrame,
    rules: DataFrame,
    prices: DataFrame,
    period: timedelta = FOUR_HOURS,
    n_per_side: int = 3,
) -> DataFrame:
    """Return the ranked assets in each bucket with their ``signal``, ``weight`` and ``asset_return`` over the bucket.

    The signal is the previous bucket's mean sentiment, using only posts ingested before it ended. Assets without an
    entry price are not ranked. Each side gets half the capital, or none if there are too few assets to fill both.
    """
    traded_at = time_floor(TIME, period) + period
    available = matches.filter(
        col("sentiment").isNotNull() & (col("ingested_at") < traded_at)
    )
    signals = available.groupBy("asset", traded_at.alias(TIME)).agg(
        avg("sentiment").alias("signal")
    )
    priced = with_asset_prices(
        signals, rules, prices, {"entry": timedelta(0), "exit": period}, period
    )
    window = Window.partitionBy(TIME)
    rank = row_number().over(window.orderBy(desc("signal"), "asset"))
    n_ranked = count("*").over(window)
    side = (
        when(n_ranked < 2 * n_per_side, 0)
        .when(rank <= n_per_side, 1)
        .when(rank > n_ranked - n_per_side, -1)
    )
    weight = side.otherwise(0) / (2 * n_per_side)
    asset_return = relative_change("entry", "exit")
    tradable = priced.filter(col("entry").isNotNull())
    return tradable.select(
        TIME,
        "asset",
        "signal",
        weight.alias("weight"),
        asset_return.alias("asset_return"),
    )


def portfolio_returns(
    positions: DataFrame, period: timedelta = FOUR_HOURS, cost_rate: float = 0.001
) -> DataFrame:
    """Compute returns, turnover and compounded ``equity`` per bucket, from the first to the last with a position.

    ``cost_rate`` is the transaction cost per unit of turnover. A position without a closing price has a return of 0.
    """
    weight = col("weight")
    gross_returns = positions.groupBy(TIME).agg(
        count("*").cast("int").alias("n_ranked"),
        F.sum(weight * col("asset_return")).alias("gross_return"),
    )
    holdings = positions.filter(weight != 0).select("asset", TIME, "weight")
    trades = holdings.union(holdings.select("asset", col(TIME) + period, -weight))
    weight_changes = trades.groupBy("asset", TIME).agg(
        F.abs(F.sum(weight)).alias("change")
    )
    turnover = weight_changes.groupBy(TIME).agg(F.sum("change").alias("turnover"))
    time_spine = densify(
        holdings.select(TIME, lit(True).alias("is_invested")).distinct(), period, by=()
    ).select(TIME)
    returns = fill_zero(
        time_spine.join(gross_returns, TIME, "left").join(turnover, TIME, "left")
    )
    net_return = col("gross_return") - cost_rate * col("turnover")
    return returns.withColumns(
        {
            "net_return": net_return,
            "equity": product(1 + net_return).over(Window.orderBy(TIME)),
        }
    )
