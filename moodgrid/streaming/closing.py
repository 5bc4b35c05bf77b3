"""Streaming jobs that finalize each time window once, after its grace period for late posts expires."""

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, when

from moodgrid.defaults import CUTOFF, GRACE, HOUR, QUARTER_HOUR
from moodgrid.functions.time import (
    EPOCH,
    MICROSECOND,
    is_late,
    since,
    step_deadline,
    timestamp,
)
from moodgrid.operators.rollup import (
    rollup_total_aggs,
    sentiment_total_aggs,
    bucket_column,
    sum_aggs,
    with_mean_sentiment,
)
from moodgrid.schemas import SCORES, SOURCE_COLUMNS, TIME
from moodgrid.session import cached
from moodgrid.sources.versioned import VersionedTable
from moodgrid.streaming.job import PostStreamJob

# Alerts are partitioned by the day they clear. Open alerts use this sentinel date, so a batch never scans history.
OPEN_WINDOW_SENTINEL = datetime(9999, 12, 31)


class WindowFinalizationJob(PostStreamJob):
    """Aggregates open windows per asset and publishes each once the watermark passes its end plus ``grace``.

    The watermark (stored as ``clock``) is the latest ``ingested_at`` among on-time matches. An event-time watermark
    would let a single future-dated post close windows early. Posts should arrive in ``ingested_at`` order;
    a post for an already published window is treated as late. Late matches are stored in ``late``.
    """

    def __init__(
        self,
        rules: DataFrame,
        output_dir: str,
        cutoff: datetime | None,
        period: timedelta,
        grace: timedelta,
    ):
        super().__init__(rules, output_dir, cutoff)
        self.period = period
        self.grace = grace

    @abstractmethod
    def output(self) -> VersionedTable:
        """Return the table that ``publish`` writes to."""

    @abstractmethod
    def totals(self) -> list[Column]:
        """Return the additive aggregates to maintain per asset and window."""

    @abstractmethod
    def publish(self, closed_windows: DataFrame, progress: dict) -> None:
        """Write the results for newly closed windows to the output in a single commit that records ``progress``."""

    def late(self) -> VersionedTable:
        """Return the table of matches that arrived too late for their window, partitioned by ingestion date."""
        return self.table("late", "ingested_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state_table = self.table("open_steps")
        if state_table.has_batch(batch_id):
            return
        matches = self.matches(batch)
        is_on_time = ~is_late(self.period, self.grace) & self._unpublished()
        if not self.late().has_batch(batch_id):
            self.late().commit(
                matches.filter(~is_on_time), progress={"batch": batch_id}
            )
        latest_arrival = F.max("ingested_at").alias("ingested_at")
        windows = (
            matches.filter(is_on_time)
            .groupBy("asset", bucket_column(self.period))
            .agg(*self.totals(), latest_arrival)
        )
        if state_table.days:
            total_columns = windows.drop("asset", TIME, "ingested_at").columns
            combined = (
                state_table.read().filter(self._unpublished()).unionByName(windows)
            )
            windows = combined.groupBy("asset", TIME).agg(
                *sum_aggs(total_columns), latest_arrival
            )
        self._advance(windows, latest_arrival, {"batch": batch_id})

    def finish(self) -> None:
        """Finalize all open windows. Call this after the stream has stopped and no more input will arrive."""
        state_table = self.table("open_steps")
        if state_table.days:
            final_watermark = (
                F.max(step_deadline(self.period, self.grace)) + MICROSECOND
            )
            self._advance(
                state_table.read().filter(self._unpublished()), final_watermark, {}
            )

    def _unpublished(self) -> Column:
        return since(
            self.output().progress_time("clock"), step_deadline(self.period, self.grace)
        )

    def _advance(
        self, windows: DataFrame, watermark_expr: Column, progress: dict
    ) -> None:
        """Publish closed windows, then save open ones. State is written last so a replayed batch reads it unchanged."""
        with cached(windows):
            watermark = windows.select(watermark_expr).first()[0] or EPOCH
            is_open = since(watermark, step_deadline(self.period, self.grace))
            published_watermark = self.output().progress_time("clock")
            if published_watermark is None or published_watermark < watermark:
                self.publish(
                    windows.filter(~is_open).drop("ingested_at"), {"clock": watermark}
                )
            state_table = self.table("open_steps")
            state_table.commit(windows.filter(is_open), state_table.days, progress)


class FinalizedWindowStream(WindowFinalizationJob):
    """Appends each asset's finalized windows to ``published`` exactly once and routes late matches to ``late``."""

    columns = ("post_id", "ingested_at", *SOURCE_COLUMNS, *SCORES)

    def __init__(
        self,
        rules: DataFrame,
        output_dir: str,
        cutoff: datetime | None = CUTOFF,
        period: timedelta = QUARTER_HOUR,
        grace: timedelta = GRACE,
    ):
        super().__init__(rules, output_dir, cutoff, period, grace)

    def output(self) -> VersionedTable:
        return self.table("published")

    def totals(self) -> list[Column]:
        return rollup_total_aggs()

    def publish(self, closed_windows: DataFrame, progress: dict) -> None:
        self.output().commit(with_mean_sentiment(closed_windows), progress=progress)

    def result(self) -> DataFrame:
        return self.output().read()


def detect_sentiment_alerts(
    series: DataFrame, opens_at: float, clears_at: float
) -> DataFrame:
    """Return one row per alert, which opens at sentiment <= ``opens_at`` and clears at sentiment >= ``clears_at``.

    Low-sentiment windows share an alert if and only if the same window clears them, so a group-by replaces a
    sequential scan. ``series`` has one row per asset and window, regardless of post volume.
    """
    time_desc_window = Window.partitionBy("asset").orderBy(desc(TIME))
    next_clear_time = F.min(when(col("sentiment") >= clears_at, col(TIME))).over(
        time_desc_window
    )
    low_sentiment = series.withColumn("cleared_at", next_clear_time).filter(
        col("sentiment") <= opens_at
    )
    alerts = low_sentiment.groupBy("asset", "cleared_at").agg(
        F.min(TIME).alias("opened_at"), F.min("sentiment").alias("lowest_sentiment")
    )
    return alerts.select("asset", "opened_at", "cleared_at", "lowest_sentiment")


class SentimentAlertStream(WindowFinalizationJob):
    """Opens an alert when an asset's mean sentiment falls to ``opens_at`` and clears it on recovery to ``clears_at``.

    Windows with fewer than ``min_posts`` scored posts are skipped because the sample is too small.
    """

    columns = ("post_id", "ingested_at", "sentiment")

    def __init__(
        self,
        rules: DataFrame,
        output_dir: str,
        cutoff: datetime | None = CUTOFF,
        period: timedelta = HOUR,
        grace: timedelta = GRACE,
        opens_at: float = -0.25,
        clears_at: float = 0.0,
        min_posts: int = 3,
    ):
        if opens_at >= clears_at:
            raise ValueError(
                "An alert must clear at a higher sentiment than it opens at"
            )
        super().__init__(rules, output_dir, cutoff, period, grace)
        self.opens_at = opens_at
        self.clears_at = clears_at
        self.min_posts = min_posts

    def output(self) -> VersionedTable:
        return self.table("alerts", "filed_at")

    def totals(self) -> list[Column]:
        return sentiment_total_aggs()

    def publish(self, closed_windows: DataFrame, progress: dict) -> None:
        alerts = self.output()
        series = with_mean_sentiment(
            closed_windows.filter(col("sentiment_count") >= self.min_posts)
        ).drop("volume")
        open_partitions = [OPEN_WINDOW_SENTINEL.date().isoformat()]
        if alerts.exists:
            # Carry each open alert forward as a single low-sentiment window at its opening time.
            open_alerts = alerts.read(open_partitions).withColumnsRenamed(
                {"opened_at": TIME, "lowest_sentiment": "sentiment"}
            )
            series = series.unionByName(open_alerts.select(*series.columns))
        updated_alerts = detect_sentiment_alerts(series, self.opens_at, self.clears_at)
        partition_time = coalesce("cleared_at", timestamp(OPEN_WINDOW_SENTINEL))
        alerts.commit(
            updated_alerts.withColumn("filed_at", partition_time),
            open_partitions,
            progress,
        )

    def result(self) -> DataFrame:
        return self.output().read().drop("filed_at")
