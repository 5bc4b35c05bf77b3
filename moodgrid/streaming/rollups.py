"""Streaming jobs that incrementally update rollups, channel features and post counts."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from moodgrid.defaults import CHANNELS, CUTOFF, HOUR, QUARTER_HOUR
from moodgrid.functions.numbers import non_null_weight_sum, weighted_sum
from moodgrid.operators.channels import (
    explode_channels,
    pivot_channels,
    with_total_volume,
)
from moodgrid.operators.cleaning import filter_valid_times
from moodgrid.operators.features import drop_emotion_columns
from moodgrid.operators.rollup import (
    rollup_total_aggs,
    bucket_column,
    with_mean_sentiment,
)
from moodgrid.operators.series import fill_zero
from moodgrid.schemas import ROLLUP_COLUMNS, ROLLUP_KEY, SCORES, SOURCE_COLUMNS, TIME
from moodgrid.session import cached
from moodgrid.streaming.job import PostStreamJob, StreamJob


class RollupStream(PostStreamJob):
    """Continuously extracts the rollup of every tracked asset, including arbitrarily late posts."""

    columns = (*SOURCE_COLUMNS, *SCORES)

    def __init__(
        self,
        rules: DataFrame,
        output_dir: str,
        cutoff: datetime | None = CUTOFF,
        period: timedelta = QUARTER_HOUR,
    ):
        super().__init__(rules, output_dir, cutoff)
        self.period = period

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rollups = self.table("rollups")
        if not rollups.has_batch(batch_id):
            totals = (
                self.matches(batch)
                .groupBy("asset", bucket_column(self.period), *SOURCE_COLUMNS)
                .agg(*rollup_total_aggs())
            )
            rollups.accumulate(totals, ROLLUP_KEY, {"batch": batch_id})

    def result(self) -> DataFrame:
        return with_mean_sentiment(self.table("rollups").read()).select(*ROLLUP_COLUMNS)


class DistinctPostStream(PostStreamJob):
    """Deduplicates matches on (asset, post, time) across all batches, with no limit on redelivery delay."""

    columns = ("post_id",)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        matches_table = self.table("matches")
        if matches_table.has_batch(batch_id):
            return
        incoming = self.matches(batch).select("asset", "post_id", TIME).distinct()
        if not matches_table.days:
            matches_table.commit(incoming, progress={"batch": batch_id})
            return
        with cached(incoming):
            new_matches = incoming.join(
                matches_table.read(matches_table.days_of(incoming)),
                incoming.columns,
                "left_anti",
            )
            matches_table.commit(new_matches, progress={"batch": batch_id})

    def result(self, period: timedelta = QUARTER_HOUR) -> DataFrame:
        """Return the distinct post count and the first and last post times per asset and time bucket."""
        matches = self.table("matches").read().withColumn("published", col(TIME))
        return matches.groupBy("asset", bucket_column(period)).agg(
            count("*").alias("volume"),
            F.min("published").alias("first_time"),
            F.max("published").alias("last_time"),
        )


class ChannelFeatureStream(StreamJob):
    """Aggregates a stream of rollup rows into each channel's volume and sentiment per asset and time bucket."""

    def __init__(
        self,
        rules: DataFrame,
        output_dir: str,
        period: timedelta = HOUR,
        channels: Sequence[str] = CHANNELS,
    ):
        super().__init__(rules.sparkSession, output_dir)
        self.rules = rules
        self.period = period
        self.channels = channels

    def prepare(self, rollup: DataFrame) -> DataFrame:
        return filter_valid_times(drop_emotion_columns(rollup))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        features = self.table("features")
        if features.has_batch(batch_id):
            return
        channel_rows = explode_channels(batch, self.rules, self.channels)
        totals = channel_rows.groupBy(
            "asset", bucket_column(self.period), "channel"
        ).agg(
            F.sum("volume").alias("volume"),
            weighted_sum("sentiment").alias("sentiment_sum"),
            non_null_weight_sum("sentiment").alias("sentiment_count"),
        )
        features.accumulate(totals, ["asset", TIME, "channel"], {"batch": batch_id})

    def result(self) -> DataFrame:
        pivoted = pivot_channels(
            with_mean_sentiment(self.table("features").read()), self.channels
        )
        return with_total_volume(fill_zero(pivoted), self.channels)
