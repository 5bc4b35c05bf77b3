"""Ingestion jobs that store valid raw records and quarantine invalid ones with a rejection reason.

Each run is a named *load*. Rows are partitioned by load name, so rerunning a load overwrites all of its
own rows and never those of other loads.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    expr,
    flatten,
    lit,
    size,
    when,
)

from moodgrid.functions.time import date_of
from moodgrid.schemas import EMOTION_SCORES, POSTS_SCHEMA, TIME
from moodgrid.session import create_literal_df
from moodgrid.sources.csv_files import CsvFiles
from moodgrid.sources.exports import REJECTED_LINE, parse_export_lines
from moodgrid.sources.responses import parse_responses, split_responses
from moodgrid.sources.tables import conform_to_schema
from moodgrid.sources.writers import (
    overwrite_partitions,
    restore_empty_partition_values,
    superseding,
)


@dataclass(frozen=True)
class LoadResult:
    """The accepted and quarantined rows written by one load."""

    accepted: DataFrame
    quarantined: DataFrame


def _write_load(
    df: DataFrame, is_valid: Column, path: str, partition_column: str, load_name: str
) -> DataFrame:
    """Write a load in one pass, under ``zone=accepted`` and ``zone=quarantine``. Each zone reads as a table."""
    with_partitions = df.withColumns(
        {
            "zone": when(is_valid, "accepted").otherwise("quarantine"),
            "load": lit(load_name),
        }
    )
    partition_glob = f"zone=*/{partition_column}=*/load={re.sub('[^A-Za-z0-9]+', '*', load_name) or '*'}"
    spark = df.sparkSession
    with superseding(
        spark,
        path,
        partition_glob,
        create_literal_df(spark, [(load_name,)], "load string"),
    ):
        overwrite_partitions(
            with_partitions.hint("rebalance", "zone", partition_column),
            path,
            ["zone", partition_column, "load"],
        )
    stored = restore_empty_partition_values(
        spark.read.schema(with_partitions.schema).parquet(path),
        [partition_column, "load"],
    )
    return stored.filter(col("load") == load_name).select(*df.columns)


def post_validation_status() -> Column:
    """Return a post's first validation error, or ``ok``. Null scores are valid; NaN fails every range check."""
    no_terms = (
        size(array_compact(flatten(array_compact(array("topics", "top_keywords")))))
        == 0
    )
    range_checks = [
        "sentiment BETWEEN -1 AND 1",
        *(f"{score} BETWEEN 0 AND 1" for score in EMOTION_SCORES),
    ]
    return (
        when(col("domain").isNull() | (col("domain") == ""), "no_source")
        .when(no_terms, "no_terms")
        .when(~expr(" AND ".join(range_checks)), "bad_score")
        .when(col(TIME) > col("ingested_at"), "future_time")
        .otherwise("ok")
    )


def ingest_posts(posts: DataFrame, output_dir: str, load_name: str) -> LoadResult:
    """Validate posts and write them partitioned by ``post_date``, with the validation status in ``verdict``."""
    validated = conform_to_schema(posts, POSTS_SCHEMA).withColumns(
        {"verdict": post_validation_status(), "post_date": date_of()}
    )
    is_valid = col("verdict") == "ok"
    stored = _write_load(validated, is_valid, output_dir, "post_date", load_name)
    return LoadResult(stored.filter(is_valid), stored.filter(~is_valid))


def count_by_validation_status(load_result: LoadResult) -> DataFrame:
    """Count rows and distinct posts per date and validation status."""
    validated = load_result.accepted.unionByName(load_result.quarantined)
    return validated.groupBy("post_date", "verdict").agg(
        count("*").alias("n_rows"), count_distinct("post_id").alias("n_posts")
    )


def ingest_responses(
    responses: DataFrame, output_dir: str, load_name: str
) -> LoadResult:
    """Write the records of valid responses and quarantine invalid responses in full, partitioned by asset."""
    stored = _write_load(
        parse_responses(responses),
        col("reason").isNull(),
        output_dir,
        "asset",
        load_name,
    )
    return LoadResult(*split_responses(stored))


def ingest_exports(files: CsvFiles, output_dir: str, load_name: str) -> LoadResult:
    """Write valid CSV export lines as rollup rows and quarantine invalid lines as raw text, partitioned by asset."""
    is_valid = col("reason").isNull()
    lines = parse_export_lines(files).withColumn("line", when(~is_valid, col("line")))
    stored = _write_load(lines, is_valid, output_dir, "asset", load_name)
    return LoadResult(
        stored.filter(is_valid).drop("line", "reason"),
        stored.filter(~is_valid).select(*REJECTED_LINE),
    )
