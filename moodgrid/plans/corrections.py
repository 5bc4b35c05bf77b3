"""Backfill and restatement jobs that correct history after rule changes or late-arriving posts, with a change log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, size

from moodgrid.defaults import CUTOFF, GRACE, QUARTER_HOUR
from moodgrid.functions.time import is_late, since
from moodgrid.operators.joins import filter_by_keys
from moodgrid.operators.matching import tag_assets
from moodgrid.operators.rollup import (
    rollup_total_aggs,
    bucket_column,
    with_mean_sentiment,
)
from moodgrid.operators.series import fill_zero
from moodgrid.schemas import ROLLUP_COLUMNS, ROLLUP_KEY, SOURCE_COLUMNS, TIME
from moodgrid.session import materialize
from moodgrid.sources.versioned import VersionedTable
from moodgrid.sources.writers import write_partitioned

FEATURE_KEY = ("asset", TIME, "channel")


def _log_and_apply_changes(
    table: VersionedTable, changes: DataFrame, key: Sequence[str], log_dir: str
) -> DataFrame:
    """Log the changes under the next table version, then upsert them. A retry overwrites its own log partition."""
    version = table.version + 1
    change_log = write_partitioned(
        changes.withColumn("version", lit(version)), log_dir, ["version"]
    )
    change_log = change_log.filter(col("version") == version).drop("version")
    table.upsert(
        change_log.select(
            *(name for name in change_log.columns if not name.startswith("old_"))
        ),
        key,
    )
    return change_log


def backfill_keywords(
    table: VersionedTable,
    posts: DataFrame,
    rules: DataFrame,
    log_dir: str,
    period: timedelta = QUARTER_HOUR,
    cutoff: datetime | None = CUTOFF,
) -> DataFrame:
    """Backfill keyword matches into a rollup that was built from topic matches only.

    Only assets with keywords are recomputed, including those that have no topic. Returns the rows whose
    volume increased, each with its ``old_volume``.
    """
    matches = tag_assets(posts, rules.filter(size("keywords") > 0), cutoff)
    totals = matches.groupBy("asset", bucket_column(period), *SOURCE_COLUMNS).agg(
        *rollup_total_aggs(), count_if("by_topic").alias("old_volume")
    )
    changes = with_mean_sentiment(totals).filter(col("volume") > col("old_volume"))
    return _log_and_apply_changes(
        table, changes.select(*ROLLUP_COLUMNS, "old_volume"), ROLLUP_KEY, log_dir
    )


def _channel_features(channel_matches: DataFrame, period: timedelta) -> DataFrame:
    features = channel_matches.groupBy("asset", bucket_column(period), "channel").agg(
        count("*").alias("volume"), avg("sentiment").alias("sentiment")
    )
    return fill_zero(features)


def publish_on_time_features(
    table: VersionedTable,
    channel_matches: DataFrame,
    period: timedelta = QUARTER_HOUR,
    grace: timedelta = GRACE,
) -> None:
    """Upsert each channel's volume and sentiment as of ``grace`` after the end of each time bucket.

    ``channel_matches`` are matches split by channel.
    """
    table.upsert(
        _channel_features(channel_matches.filter(~is_late(period, grace)), period),
        FEATURE_KEY,
    )


def restate_features(
    table: VersionedTable,
    channel_matches: DataFrame,
    log_dir: str,
    period: timedelta = QUARTER_HOUR,
    grace: timedelta = GRACE,
    arrived_from: datetime | None = None,
) -> DataFrame:
    """Restate published features for time buckets with late-arriving posts, and return the old and new values.

    Only affected buckets are recomputed and read. Use ``arrived_from`` to skip late posts handled by an earlier run.
    """
    late_matches = channel_matches.filter(
        since(arrived_from, "ingested_at") & is_late(period, grace)
    )
    affected_keys = materialize(
        late_matches.select("asset", bucket_column(period), "channel").distinct()
    )
    restated = _channel_features(
        filter_by_keys(
            channel_matches.withColumn(TIME, bucket_column(period)), affected_keys
        ),
        period,
    )
    published = table.read(
        table.days_of(affected_keys), lambda df: filter_by_keys(df, affected_keys)
    )
    published = published.withColumnsRenamed(
        {"volume": "old_volume", "sentiment": "old_sentiment"}
    )
    joined = fill_zero(restated.join(published, list(FEATURE_KEY), "left"))
    changes = joined.filter(col("volume") != col("old_volume")).select(
        *FEATURE_KEY, "old_volume", "old_sentiment", "volume", "sentiment"
    )
    return _log_and_apply_changes(table, changes, FEATURE_KEY, log_dir)
