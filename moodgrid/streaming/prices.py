"""Streaming jobs for price data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodgrid.defaults import CUTOFF, HOUR
from moodgrid.functions.time import time_floor
from moodgrid.operators.joins import filter_by_keys
from moodgrid.operators.prices import (
    deduplicate_prices,
    latest_price,
    price_bars,
    usable_prices,
)
from moodgrid.operators.rollup import (
    sentiment_total_aggs,
    bucket_column,
    with_mean_sentiment,
)
from moodgrid.schemas import TIME
from moodgrid.session import cached
from moodgrid.streaming.job import PostStreamJob, StreamJob

_KEY_COLUMNS = ("token", TIME)


class PriceBarStream(StreamJob):
    """Maintains price bars per token from a stream with duplicate and late prices.

    A higher price for an existing timestamp replaces the stored one, which may raise a bar's low without changing
    its count. Bars are therefore not additive, and those affected by a batch are recomputed from stored prices.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        cutoff: datetime | None = CUTOFF,
        period: timedelta = HOUR,
    ):
        if timedelta(days=1) % period:
            raise ValueError("The period must divide a day")
        super().__init__(spark, output_dir)
        self.cutoff = cutoff
        self.period = period

    def prepare(self, prices: DataFrame) -> DataFrame:
        return usable_prices(prices, self.cutoff)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        prices = self.table("prices")
        bars = self.table("bars")
        if not prices.has_batch(batch_id):
            prices.accumulate(
                deduplicate_prices(batch),
                _KEY_COLUMNS,
                {"batch": batch_id},
                greatest=["value"],
            )
        if bars.has_batch(batch_id):
            return
        bar_start = time_floor(TIME, self.period)
        with cached(
            batch.select("token", bar_start.alias("bar")).distinct()
        ) as affected_keys:
            days = prices.days_of(affected_keys.withColumnRenamed("bar", TIME))
            stored_prices = prices.read(
                days,
                lambda df: filter_by_keys(
                    df.withColumn("bar", bar_start), affected_keys
                ).drop("bar"),
            )
            bars.upsert(
                price_bars(stored_prices, self.period),
                _KEY_COLUMNS,
                {"batch": batch_id},
            )

    def result(self) -> DataFrame:
        return self.table("bars").read()


class SentimentPriceStream(PostStreamJob):
    """Combines a post stream and a price stream into volume, sentiment and closing price per asset and time bucket.

    Both streams update the same rows, so neither blocks the other and their arrival order does not matter.
    """

    columns = ("sentiment",)

    def __init__(
        self,
        rules: DataFrame,
        output_dir: str,
        cutoff: datetime | None = CUTOFF,
        period: timedelta = HOUR,
    ):
        super().__init__(rules, output_dir, cutoff)
        self.period = period

    def prepare(self, posts: DataFrame, prices: DataFrame) -> DataFrame:
        return (
            super()
            .prepare(posts)
            .unionByName(usable_prices(prices, self.cutoff), allowMissingColumns=True)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        buckets = self.table("steps")
        if buckets.has_batch(batch_id):
            return
        sentiment_totals = (
            self.matches(batch)
            .groupBy("asset", bucket_column(self.period))
            .agg(*sentiment_total_aggs())
        )
        close_prices = batch.join(self.rules.select("asset", "token"), "token")
        close_prices = close_prices.groupBy("asset", bucket_column(self.period)).agg(
            latest_price().alias("close")
        )
        updates = sentiment_totals.join(close_prices, ["asset", TIME], "full")
        buckets.accumulate(
            updates, ["asset", TIME], {"batch": batch_id}, greatest=["close"]
        )

    def result(self) -> DataFrame:
        buckets = with_mean_sentiment(self.table("steps").read()).filter(
            col("volume") > 0
        )
        return buckets.select(
            "asset",
            TIME,
            "volume",
            "sentiment",
            col("close.value").alias("close_value"),
        )
