"""Queries that replay the input tables through the streaming jobs, and return the jobs' final output."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from moodgrid.queries.inputs import BATCH_STARTS, Inputs
from moodgrid.schemas import SOURCE_COLUMNS, TIME
from moodgrid.session import new_scratch_path
from moodgrid.streaming.arrivals import ArrivalStream
from moodgrid.streaming.closing import FinalizedWindowStream, SentimentAlertStream
from moodgrid.streaming.episodes import EpisodeStream
from moodgrid.streaming.job import PostStreamJob
from moodgrid.streaming.prices import PriceBarStream, SentimentPriceStream
from moodgrid.streaming.replay import (
    ReplaySource,
    assign_batches_by_time,
    replay,
    assign_shuffled_batches,
)
from moodgrid.streaming.rollups import (
    ChannelFeatureStream,
    DistinctPostStream,
    RollupStream,
)

Job = TypeVar("Job", bound=PostStreamJob)


def _unordered_feed(df: DataFrame) -> ReplaySource:
    return ReplaySource(df, assign_shuffled_batches(df, len(BATCH_STARTS) + 1))


def _replay_posts(
    spark: SparkSession, data_dir: str, job_type: type[Job], *others: ReplaySource
) -> Job:
    """Replay the posts through a job in ingestion order, selecting only the required columns."""
    tables = Inputs(spark, data_dir)
    job = job_type(tables.asset_rules, new_scratch_path(spark, "stream"))
    posts = tables.posts.select(*dict.fromkeys((*job.post_columns, "ingested_at")))
    replay(
        job,
        ReplaySource(posts, assign_batches_by_time("ingested_at", BATCH_STARTS)),
        *others
    )
    return job


def stream_asset_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each tracked asset's rollup as posts arrive."""
    return _replay_posts(spark, data_dir, RollupStream).result()


def stream_distinct_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per asset and time bucket, deduplicating redeliveries."""
    return _replay_posts(spark, data_dir, DistinctPostStream).result()


def stream_attention_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming posts into episodes per asset and source."""
    return _replay_posts(spark, data_dir, EpisodeStream).result()


def stream_closed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window once, five minutes after it ends, and record later arrivals separately."""
    job = _replay_posts(spark, data_dir, FinalizedWindowStream)
    job.finish()
    return job.result()


def stream_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when an asset's hourly sentiment crosses a negative threshold, and clear it on recovery."""
    job = _replay_posts(spark, data_dir, SentimentAlertStream)
    job.finish()
    return job.result()


def stream_sentiment_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the post stream and the price stream into one hourly table."""
    price_source = _unordered_feed(Inputs(spark, data_dir).prices)
    return _replay_posts(spark, data_dir, SentimentPriceStream, price_source).result()


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each token's hourly bars, handling duplicate and late-arriving prices."""
    job = PriceBarStream(spark, new_scratch_path(spark, "stream"))
    replay(job, _unordered_feed(Inputs(spark, data_dir).prices))
    return job.result()


def stream_channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly channel volume and sentiment as rollup files arrive."""
    tables = Inputs(spark, data_dir)
    job = ChannelFeatureStream(tables.channel_rules, new_scratch_path(spark, "stream"))
    replay(job, _unordered_feed(tables.saved_rollups))
    return job.result()


def stream_source_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving posts per source and hour."""
    job = ArrivalStream(spark, new_scratch_path(spark, "stream"))
    posts = Inputs(spark, data_dir).posts.select(TIME, "ingested_at", *SOURCE_COLUMNS)
    replay(
        job, ReplaySource(posts, assign_batches_by_time("ingested_at", BATCH_STARTS))
    )
    return job.result()
