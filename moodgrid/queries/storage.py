"""Queries that ingest raw input and maintain stored tables."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from moodgrid.functions.time import within
from moodgrid.operators.channels import explode_channels
from moodgrid.operators.matching import disable_keywords
from moodgrid.plans import corrections, ingestion, upserts
from moodgrid.plans.extraction import extract_rollups
from moodgrid.queries.inputs import BATCH_STARTS, Inputs
from moodgrid.schemas import POSTS_SCHEMA, ROLLUP_COLUMNS, TIME
from moodgrid.session import new_scratch_path
from moodgrid.sources.csv_files import CsvFiles
from moodgrid.sources.tables import read_table
from moodgrid.sources.versioned import VersionedTable

_BATCH_RANGES = tuple(pairwise((None, *BATCH_STARTS, None)))
_LOAD_ID = "history"


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid posts partitioned by day, quarantine invalid ones, and return counts by validation status."""
    posts = read_table(spark, Inputs(spark, data_dir).location("posts"), POSTS_SCHEMA)
    return ingestion.count_by_validation_status(
        ingestion.ingest_posts(posts, new_scratch_path(spark, "posts"), _LOAD_ID)
    )


def decode_query_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode saved query responses into typed rollup rows, and quarantine invalid responses."""
    responses = Inputs(spark, data_dir).query_responses
    return ingestion.ingest_responses(
        responses, new_scratch_path(spark, "responses"), _LOAD_ID
    ).accepted.drop("fetched_at")


def load_rollup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports with either rollup schema into one table, and quarantine malformed lines."""
    files = CsvFiles.of_texts(Inputs(spark, data_dir).rollup_files)
    return ingestion.ingest_exports(
        files, new_scratch_path(spark, "exports"), _LOAD_ID
    ).accepted


def upsert_post_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all post deliveries in three batches, keeping the latest version of each post."""
    posts = Inputs(spark, data_dir).posts
    table = VersionedTable(
        spark, new_scratch_path(spark, "current-posts"), time_column="ingested_at"
    )
    for batch_id, (start, end) in enumerate(_BATCH_RANGES):
        upserts.upsert_posts(
            table, posts.filter(within(start, end, "ingested_at")), batch_id
        )
    return table.read().select(
        "post_id",
        TIME,
        "ingested_at",
        "domain",
        "sentiment",
        "n_deliveries",
        "first_ingested_at",
    )


def upsert_fetched_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses into a rollup table in three batches, keeping the most recently fetched row per key."""
    responses = Inputs(spark, data_dir).query_responses
    table = VersionedTable(spark, new_scratch_path(spark, "fetched"))
    for start, end in _BATCH_RANGES:
        upserts.upsert_responses(
            table, responses.filter(within(start, end, "fetched_at"))
        )
    return table.read().select(*ROLLUP_COLUMNS, "response_id", "fetched_at")


def merge_rollup_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an archive from the saved rollups and merge newly extracted rollups into it."""
    tables = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "archive")
    archive = VersionedTable(spark, f"{output_dir}/rollups")
    upserts.initialize_archive(
        archive, tables.saved_rollups, f"{output_dir}/quarantine"
    )
    upserts.merge_into_archive(
        archive, extract_rollups(tables.posts, tables.asset_rules)
    )
    return archive.read()


def incremental_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rollup in three incremental runs, each reading only newly ingested posts."""
    tables = Inputs(spark, data_dir)
    table = VersionedTable(spark, new_scratch_path(spark, "rollups"))
    for _, end in _BATCH_RANGES:
        upserts.refresh_rollups(table, tables.posts, tables.asset_rules, end)
    return upserts.read_refreshed_rollups(table)


def backfill_keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill keyword matches into a topic-only rollup, and return the changed rows."""
    tables = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    table = VersionedTable(spark, f"{output_dir}/rollups")
    table.commit(extract_rollups(tables.posts, disable_keywords(tables.asset_rules)))
    return corrections.backfill_keywords(
        table, tables.posts, tables.asset_rules, f"{output_dir}/changes"
    )


def restate_late_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate published channel features to include late-arriving posts, and return the change log."""
    tables = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "restatement")
    table = VersionedTable(spark, f"{output_dir}/features")
    channel_matches = explode_channels(tables.matches, tables.channel_rules)
    corrections.publish_on_time_features(table, channel_matches)
    return corrections.restate_features(table, channel_matches, f"{output_dir}/changes")
