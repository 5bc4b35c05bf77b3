"""Incremental jobs that upsert redelivered posts and refetched or re-extracted rollups into stored tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from moodgrid.defaults import CUTOFF, QUARTER_HOUR
from moodgrid.functions.time import MICROSECOND, within
from moodgrid.operators.cleaning import (
    nullify_non_finite,
    filter_valid_times,
    unreadable_rows,
)
from moodgrid.operators.joins import split_by_bitmap, filter_by_keys
from moodgrid.operators.matching import match_posts
from moodgrid.operators.ranking import max_row_per_group
from moodgrid.operators.rollup import (
    rollup_total_aggs,
    bucket_column,
    with_mean_sentiment,
)
from moodgrid.schemas import (
    EMOTION_SUMS,
    POSTS_SCHEMA,
    ROLLUP_COLUMNS,
    ROLLUP_KEY,
    SOURCE_COLUMNS,
    TIME,
)
from moodgrid.session import cached, materialize
from moodgrid.sources.responses import decode_responses
from moodgrid.sources.versioned import VersionedTable
from moodgrid.sources.writers import write_partitioned

# Sort order for selecting a post's latest delivery. The remaining columns are only deterministic tie-breakers.
_PRIMARY_SORT_COLUMNS = ("ingested_at", "sentiment", TIME, "domain")
_DEDUP_SORT_COLUMNS = (
    *_PRIMARY_SORT_COLUMNS,
    *(
        name
        for name in POSTS_SCHEMA.names
        if name not in ("post_id", *_PRIMARY_SORT_COLUMNS)
    ),
)


def _current_posts(deliveries: DataFrame) -> DataFrame:
    latest = deliveries.groupBy("post_id").agg(
        F.max(struct(*_DEDUP_SORT_COLUMNS)).alias("current"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.min("first_ingested_at").alias("first_ingested_at"),
    )
    return latest.select("*", "current.*").select(*deliveries.columns)


def _find_duplicate_ids(ids: DataFrame) -> DataFrame:
    return materialize(
        ids.groupBy("post_id").count().filter(col("count") > 1).select("post_id")
    )


def upsert_posts(table: VersionedTable, posts: DataFrame, batch_id: int) -> None:
    """Upsert a batch of deliveries, keeping the latest row per post and its total delivery count.

    Batch ids must increase; an already committed batch is ignored. Only the posts in the batch are aggregated and
    written. Their existing rows may be in any day partition, so files are pruned by the batch's id range.
    Duplicates are detected from the ids alone, so the rows of unique posts are neither sorted nor shuffled by id.
    """
    if table.has_batch(batch_id):
        return
    deliveries = nullify_non_finite(posts).withColumns(
        {"n_deliveries": lit(1).cast("bigint"), "first_ingested_at": col("ingested_at")}
    )
    key = ["post_id", table.time_column]
    progress = {"batch": batch_id}
    if not table.days:
        duplicate_candidates, unique_posts = split_by_bitmap(
            deliveries, _find_duplicate_ids(posts.select("post_id"))
        )
        table.upsert(
            _current_posts(duplicate_candidates).unionByName(unique_posts),
            key,
            progress,
        )
        return
    in_id_range = col("post_id").between(
        *posts.select(F.min("post_id"), F.max("post_id")).first()
    )
    existing = table.read(only=lambda df: df.filter(in_id_range))
    duplicate_ids = _find_duplicate_ids(
        posts.select("post_id").union(existing.select("post_id"))
    )
    duplicate_candidates, unique_posts = split_by_bitmap(deliveries, duplicate_ids)

    def filter_redelivered(df: DataFrame) -> DataFrame:
        return filter_by_keys(
            split_by_bitmap(df.filter(in_id_range), duplicate_ids)[0], duplicate_ids
        )

    with cached(table.read(only=filter_redelivered)) as existing_matches:
        table.upsert(
            _current_posts(
                existing_matches.unionByName(duplicate_candidates)
            ).unionByName(unique_posts),
            key,
            progress,
            removing=existing_matches,
        )


def upsert_responses(table: VersionedTable, responses: DataFrame) -> None:
    """Upsert fetched rollup rows, keeping the latest fetch per key regardless of batch arrival order."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return max_row_per_group(
            df, ROLLUP_KEY, ["fetched_at", "response_id", "record_no"]
        )

    records = decode_responses(responses).filter(col(TIME).isNotNull())
    table.merge(
        get_latest_records(records),
        ROLLUP_KEY,
        lambda existing, incoming: get_latest_records(existing.unionByName(incoming)),
    )


def initialize_archive(
    table: VersionedTable, saved: DataFrame, quarantine_dir: str
) -> None:
    """Commit saved rollups as the first version of an archive, unless the table already exists.

    Rows are deduplicated by key, keeping the highest by volume, then sentiment, then emotion sums. Rows with
    unparseable timestamps are quarantined.
    """
    if table.exists:
        return
    invalid_df = unreadable_rows(saved).withColumn("reason", lit("bad_time"))
    write_partitioned(invalid_df, quarantine_dir, ["reason"])
    deduplicated = max_row_per_group(
        filter_valid_times(saved), ROLLUP_KEY, ["volume", "sentiment", *EMOTION_SUMS]
    )
    table.commit(deduplicated.withColumn("outcome", lit("kept")))


def merge_into_archive(table: VersionedTable, fresh: DataFrame) -> None:
    """Upsert new rollup rows into the archive by key, preserving all other history.

    ``outcome`` records each key's last merge action: ``inserted``, ``updated``, or ``kept`` since the initial load.
    """

    def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.withColumn("fresh", lit(False)).unionByName(
            incoming.withColumn("fresh", lit(True))
        )
        with_match_flag = combined.withColumn(
            "paired", count("*").over(Window.partitionBy(*ROLLUP_KEY)) > 1
        )
        outcome = when(col("paired"), "updated").otherwise(col("outcome"))
        return (
            with_match_flag.filter(col("fresh") | ~col("paired"))
            .withColumn("outcome", outcome)
            .drop("fresh", "paired")
        )

    table.merge(fresh.withColumn("outcome", lit("inserted")), ROLLUP_KEY, merge_rows)


def refresh_rollups(
    table: VersionedTable,
    posts: DataFrame,
    rules: DataFrame,
    until: datetime | None = None,
    period: timedelta = QUARTER_HOUR,
    cutoff: datetime | None = CUTOFF,
) -> None:
    """Incrementally update the stored rollup with posts ingested since the last run and before ``until``.

    Late posts are added to their event-time buckets. The high-water mark is committed atomically with the rows,
    so a rerun never double-counts. Without ``until``, all newly ingested posts are processed; pass a timestamp
    safely in the past if rows become visible some time after their ``ingested_at``.
    """
    high_water_mark = table.progress_time("ingested_before")
    if until is None:
        max_ingested_at = (
            posts.filter(within(high_water_mark, None, "ingested_at"))
            .select(F.max("ingested_at"))
            .first()[0]
        )
        until = (
            high_water_mark
            if max_ingested_at is None
            else max_ingested_at + MICROSECOND
        )
    if high_water_mark is not None and until <= high_water_mark:
        return
    matches = match_posts(
        posts.filter(within(high_water_mark, until, "ingested_at")), rules, cutoff
    )
    totals = matches.groupBy("asset", bucket_column(period), *SOURCE_COLUMNS).agg(
        *rollup_total_aggs(),
        lit(1).alias("n_batches"),
        F.max("ingested_at").alias("last_ingested_at")
    )
    table.accumulate(
        totals, ROLLUP_KEY, {"ingested_before": until}, greatest=["last_ingested_at"]
    )


def read_refreshed_rollups(table: VersionedTable) -> DataFrame:
    """Read the rollup maintained by ``refresh_rollups``, with each row's batch count and latest ingestion time."""
    return with_mean_sentiment(table.read()).select(
        *ROLLUP_COLUMNS, "n_batches", "last_ingested_at"
    )
