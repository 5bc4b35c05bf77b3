"""Queries on prices and their relationship to post volume and sentiment."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodgrid.analytics import attention, backtest, market
from moodgrid.defaults import CUTOFF
from moodgrid.operators.prices import interpolate_prices, get_price_series
from moodgrid.plans.prices import export_price_bars
from moodgrid.queries.inputs import FOCUS_TOKEN, Inputs, new_asset_folder
from moodgrid.schemas import TIME


def token_price_series(
    spark: SparkSession,
    data_dir: str,
    token: str = FOCUS_TOKEN,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return one token's observed prices at or after the cutoff."""
    return get_price_series(Inputs(spark, data_dir).prices, token, cutoff)


def export_asset_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every asset's 15-minute price bars as CSV."""
    tables = Inputs(spark, data_dir)
    return export_price_bars(
        tables.prices, tables.asset_rules, new_asset_folder(spark, "price-bars")
    ).bars


def interpolate_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each token's prices to a 15-minute grid and interpolate the gaps."""
    return interpolate_prices(Inputs(spark, data_dir).usable_prices)


def token_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's daily return, volatility and maximum drawdown."""
    return market.daily_risk(Inputs(spark, data_dir).usable_prices)


def features_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each asset's 15-minute volume and sentiment joined with its price and forward returns."""
    tables = Inputs(spark, data_dir)
    output = new_asset_folder(spark, "priced-features", "parquet")
    priced_features = market.features_with_prices(
        tables.matches, tables.asset_rules, tables.usable_prices
    )
    output.write(priced_features, in_time_order=True)
    return output.read(priced_features.schema)


def sentiment_return_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between hourly sentiment and returns."""
    tables = Inputs(spark, data_dir)
    return market.lag_correlations(
        tables.matches, tables.asset_rules, tables.usable_prices
    )


def spike_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns before, during and after each spike in post volume."""
    tables = Inputs(spark, data_dir)
    spikes = attention.volume_spikes(tables.matches).select("asset", TIME, "volume")
    return market.event_returns(spikes, tables.asset_rules, tables.usable_prices)


def domain_signal_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each domain's sentiment has the same sign as the four-hour forward return."""
    tables = Inputs(spark, data_dir)
    return market.domain_hit_rates(
        tables.matches, tables.asset_rules, tables.usable_prices
    )


def sentiment_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each asset's next-hour return on sentiment, controlling for the current return."""
    tables = Inputs(spark, data_dir)
    return market.return_regressions(
        tables.matches, tables.asset_rules, tables.usable_prices
    )


def backtest_sentiment_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sentiment-based positions, rebalanced every four hours, and compute returns net of transaction costs."""
    tables = Inputs(spark, data_dir)
    output = new_asset_folder(spark, "positions", "parquet")
    positions = backtest.sentiment_positions(
        tables.matches, tables.asset_rules, tables.usable_prices
    )
    output.write(positions)
    return backtest.portfolio_returns(output.read(positions.schema))
