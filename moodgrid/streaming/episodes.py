"""Sessionize posts into attention episodes per asset and source, split on inactivity gaps."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least

from moodgrid.defaults import CUTOFF
from moodgrid.functions.time import time_floor
from moodgrid.operators.rollup import (
    SENTIMENT_TOTALS,
    sentiment_total_aggs,
    sum_aggs,
    with_mean_sentiment,
)
from moodgrid.schemas import TIME
from moodgrid.session import cached
from moodgrid.streaming.job import PostStreamJob

MAX_GAP = timedelta(minutes=30)

_KEY_COLUMNS = ("asset", "domain", "first_time", "last_time")


def build_partial_episodes(matches: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate matches to one row per asset, domain and time bucket of length ``max_gap``.

    A bucket cannot span two episodes, and downstream stages see one row per bucket regardless of a source's volume.
    """
    buckets = matches.groupBy(
        "asset", "domain", time_floor(TIME, max_gap).alias("slot")
    )
    return buckets.agg(
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        *sentiment_total_aggs()
    ).drop("slot")


def fuse_episodes(partial_episodes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge partial or complete episodes that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy("asset", "domain").orderBy("first_time")
    merge_deadline = (
        F.max("last_time").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + max_gap
    )
    flagged = partial_episodes.withColumn("starts", col("first_time") > merge_deadline)
    numbered = flagged.withColumn("episode", count_if("starts").over(window))
    episodes = numbered.groupBy("asset", "domain", "episode").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *sum_aggs(SENTIMENT_TOTALS)
    )
    return episodes.drop("episode")


class EpisodeStream(PostStreamJob):
    """Maintains episodes incrementally. A late post may extend one episode or merge two, replacing the old rows."""

    columns = ("domain", "sentiment")

    def __init__(
        self,
        rules: DataFrame,
        output_dir: str,
        cutoff: datetime | None = CUTOFF,
        max_gap: timedelta = MAX_GAP,
    ):
        super().__init__(rules, output_dir, cutoff)
        self.max_pause = max_gap

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        episodes = self.table("episodes", "last_time")
        if episodes.has_batch(batch_id):
            return
        partial_episodes = build_partial_episodes(self.matches(batch), self.max_pause)
        if not episodes.days:
            episodes.upsert(
                fuse_episodes(partial_episodes, self.max_pause),
                _KEY_COLUMNS,
                {"batch": batch_id},
            )
            return
        with cached(partial_episodes):
            # Episodes are partitioned by end date, so prune partitions that are too old to merge with this batch.
            min_end_time = (
                partial_episodes.select(F.min("first_time") - self.max_pause).first()[0]
                or datetime.max
            )
            days = [
                day for day in episodes.days if day >= min_end_time.date().isoformat()
            ]
            with cached(
                episodes.read(days, lambda stored: self._near(stored, partial_episodes))
            ) as affected_episodes:
                merged = fuse_episodes(
                    affected_episodes.unionByName(partial_episodes), self.max_pause
                )
                episodes.upsert(
                    merged,
                    _KEY_COLUMNS,
                    {"batch": batch_id},
                    removing=affected_episodes,
                )

    def _near(self, episodes: DataFrame, partial_episodes: DataFrame) -> DataFrame:
        """Return the episodes within the maximum gap of a partial episode with the same asset and domain."""
        old = episodes.alias("old")
        new = partial_episodes.alias("new")
        keys_match = (col("old.asset") == col("new.asset")) & col(
            "old.domain"
        ).eqNullSafe(col("new.domain"))
        gap = greatest("old.first_time", "new.first_time") - least(
            "old.last_time", "new.last_time"
        )
        return old.join(new, keys_match & (gap <= self.max_pause), "left_semi")

    def result(self) -> DataFrame:
        return with_mean_sentiment(self.table("episodes", "last_time").read())
