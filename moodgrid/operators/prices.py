"""Price series: cleaning, OHLC bars, regular grids and as-of joins."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    inline,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from moodgrid.defaults import CUTOFF, DAY, QUARTER_HOUR
from moodgrid.functions.numbers import finite
from moodgrid.functions.time import since, steps_between, time_ceil, time_floor
from moodgrid.operators.rollup import bucket_column
from moodgrid.operators.series import forward_fill_rows
from moodgrid.schemas import TIME

# Prices older than this are considered stale.
MAX_PRICE_AGE = DAY


def get_price_series(
    prices: DataFrame, token: str, cutoff: datetime | None = CUTOFF
) -> DataFrame:
    """Return one token's observed prices at or after ``cutoff``, with non-finite values set to null."""
    return prices.filter((col("token") == token) & since(cutoff)).select(
        TIME, finite("value").alias("value")
    )


def is_valid_price(cutoff: datetime | None = CUTOFF) -> Column:
    """Check whether a row has a token, a finite positive value and a timestamp at or after ``cutoff``. Never null."""
    value = col("value")
    return (
        col("token").isNotNull()
        & since(cutoff)
        & value.isNotNull()
        & (value > 0)
        & (value < float("inf"))
    )


def usable_prices(prices: DataFrame, cutoff: datetime | None = CUTOFF) -> DataFrame:
    """Keep only valid price rows, as expected by the other operators in this module."""
    return prices.filter(is_valid_price(cutoff))


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate prices by token and timestamp, keeping the highest value."""
    return prices.groupBy("token", TIME).agg(F.max("value").alias("value"))


def latest_price() -> Column:
    """Return an aggregate for the latest price as a (time, value) struct, breaking ties by highest value."""
    return F.max(struct(TIME, "value"))


def with_token(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each asset's ``token``, which may be null."""
    return df.join(rules.select("asset", "token"), "asset", "left")


def filter_asset_prices(prices: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep the prices whose token belongs to an asset."""
    return prices.join(rules.select("token"), "token", "left_semi")


def price_bars(deduplicated_prices: DataFrame, period: timedelta) -> DataFrame:
    """Compute OHLC values and a price count per token and bucket from the output of ``deduplicate_prices``."""
    return deduplicated_prices.groupBy("token", bucket_column(period)).agg(
        min_by("value", TIME).alias("open_value"),
        F.max("value").alias("high_value"),
        F.min("value").alias("low_value"),
        max_by("value", TIME).alias("close_value"),
        count("*").alias("n_prices"),
    )


def interpolate_prices(
    prices: DataFrame, period: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return each token's closing price on a dense grid, linearly interpolating buckets that are not ``observed``."""
    closes = prices.groupBy("token", bucket_column(period)).agg(
        latest_price()["value"].alias("value")
    )
    grid = forward_fill_rows(closes, ["token"], period, ["value"])
    offset, value = col("offset"), col("value")
    fraction = offset / (offset + steps_between(TIME, f"next.{TIME}", period))
    interpolated_value = when(offset == 0, value).otherwise(
        value + (col("next.value") - value) * fraction
    )
    return grid.select(
        "token",
        TIME,
        interpolated_value.alias("value"),
        (offset == 0).alias("observed"),
    )


def forward_fill_prices(
    prices: DataFrame, period: timedelta, max_age: timedelta = MAX_PRICE_AGE
) -> DataFrame:
    """Forward-fill each token's latest ``quote`` (time and value) to each bucket boundary within ``max_age``."""
    latest = prices.groupBy("token", time_ceil(TIME, period).alias(TIME)).agg(
        latest_price().alias("quote")
    )
    filled = forward_fill_rows(latest, ["token"], period, at_most=max_age // period + 1)
    return filled.filter(col(TIME) <= col(f"quote.{TIME}") + max_age).select(
        "token", TIME, "quote"
    )


def _shift_quotes(
    quotes: DataFrame, offsets: Mapping[str, timedelta], period: timedelta
) -> DataFrame:
    """Emit one row per quote and offset, with the row's timestamp shifted back by that offset."""
    if any(offset % period for offset in offsets.values()):
        raise ValueError(f"Every offset must be a multiple of {period}")
    shifted_times = [
        struct(lit(name).alias("offset"), (col(TIME) - offset).alias(TIME))
        for name, offset in offsets.items()
    ]
    return quotes.select("token", inline(array(*shifted_times)), "quote")


def with_bucket_prices(
    df: DataFrame,
    prices: DataFrame,
    offsets: Mapping[str, timedelta],
    period: timedelta,
    max_age: timedelta = MAX_PRICE_AGE,
) -> DataFrame:
    """Add prices like ``with_prices_as_of`` to rows aligned to bucket boundaries, using only an equi-join."""
    shifted = _shift_quotes(
        forward_fill_prices(prices, period, max_age), offsets, period
    )
    grid = shifted.groupBy("token", TIME).agg(
        *(
            F.max(when(col("offset") == name, col("quote.value"))).alias(name)
            for name in offsets
        )
    )
    return df.join(grid, ["token", TIME], "left")


def with_prices_as_of(
    df: DataFrame,
    prices: DataFrame,
    offsets: Mapping[str, timedelta],
    max_age: timedelta = MAX_PRICE_AGE,
    slice_length: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Add a column per offset with the latest price of the row's ``token`` at or before its time plus the offset.

    The value is null if that price is older than ``max_age``. Rows and prices are unioned and sorted by time
    within time slices, each seeded with the last known price at its start. This avoids a range join and
    spreads a hot token across one window partition per slice.
    """
    observed = deduplicate_prices(prices).select(
        "token", TIME, struct(TIME, "value").alias("quote")
    )
    quotes = _shift_quotes(
        observed.unionByName(forward_fill_prices(prices, slice_length, max_age)),
        offsets,
        slice_length,
    )
    as_of_window = (
        Window.partitionBy("token", time_floor(TIME, slice_length))
        .orderBy(TIME, asc_nulls_last("offset"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = df.unionByName(quotes, allowMissingColumns=True).withColumns(
        {
            name: last(when(col("offset") == name, col("quote")), True).over(
                as_of_window
            )
            for name in offsets
        }
    )
    fresh_prices = {
        name: when(
            col(TIME) + (offset - max_age) <= col(name)[TIME], col(name)["value"]
        )
        for name, offset in offsets.items()
    }
    return (
        merged.filter(col("offset").isNull())
        .withColumns(fresh_prices)
        .drop("offset", "quote")
    )
