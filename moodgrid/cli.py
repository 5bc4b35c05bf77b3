"""Turn scored posts into per-asset rollups and features, and keep them current."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from moodgrid import presets, schemas
from moodgrid.analytics.reconcile import feature_differences
from moodgrid.defaults import CUTOFF, QUARTER_HOUR
from moodgrid.operators.cleaning import nullify_non_finite
from moodgrid.operators.features import LEGACY_OPTIONS, FeatureOptions
from moodgrid.operators.matching import matches_asset
from moodgrid.operators.prices import get_price_series
from moodgrid.operators.rollup import roll_up
from moodgrid.plans import exports, ingestion, upserts
from moodgrid.plans.extraction import ExtractionOptions, read_rollups, run_extraction
from moodgrid.plans.features import (
    read_features,
    run_feature_job,
    run_posts_to_features,
    write_profiles,
)
from moodgrid.plans.prices import export_price_bars
from moodgrid.queries.catalog import QUERIES, describe_queries
from moodgrid.session import build_session
from moodgrid.sources.asset_folders import AssetFolder
from moodgrid.sources.csv_files import CsvFiles
from moodgrid.sources.files import Folder
from moodgrid.sources.tables import read_table
from moodgrid.sources.versioned import VersionedTable
from moodgrid.streaming.closing import FinalizedWindowStream, SentimentAlertStream
from moodgrid.streaming.episodes import EpisodeStream
from moodgrid.streaming.job import read_file_stream
from moodgrid.streaming.rollups import DistinctPostStream, RollupStream

log = logging.getLogger(__name__)

POST_STREAMS = {
    "rollups": RollupStream,
    "distinct-posts": DistinctPostStream,
    "closed-steps": FinalizedWindowStream,
    "episodes": EpisodeStream,
    "alerts": SentimentAlertStream,
}


def period(text: str) -> timedelta:
    """Parse a positive duration, such as ``15min``, ``4h``, ``PT15M`` or ``P1D``."""
    duration = pd.Timedelta(text)
    if not duration > timedelta(0):
        raise ValueError(text)
    return duration.to_pytimedelta()


OPTIONS = {
    "posts": {"required": True, "help": "the scored posts"},
    "prices": {"required": True, "help": "the observed prices"},
    "input": {"required": True, "help": "the folder to read"},
    "rebuilt": {"required": True, "help": "the folder to compare the input with"},
    "rollups": {
        "required": True,
        "help": "the folder of per-asset rollups behind the input",
    },
    "token": {"required": True, "help": "the token whose prices are wanted"},
    "topics": {
        "required": True,
        "nargs": "+",
        "help": "the topic ids whose posts are wanted",
    },
    "output": {"required": True, "help": "the folder to write"},
    "input-format": {
        "default": "parquet",
        "help": "a Spark format, or 'table' for a catalog table",
    },
    "folder-format": {
        "default": "csv",
        "choices": ["csv", "parquet"],
        "help": "format of the per-asset folders",
    },
    "asset-rules": {
        "help": "a Parquet table of asset rules; the built-in watchlist if left out"
    },
    "channel-rules": {
        "help": "a Parquet table of channel rules; the built-in channels if left out"
    },
    "channels": {
        "nargs": "+",
        "help": "the channels that get columns, in order; all of the rules' if left out",
    },
    "assets": {"nargs": "*", "help": "rebuild only these assets"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "default": CUTOFF,
        "help": "leave out anything older (UTC)",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "take only posts that arrived before this (UTC)",
    },
    "period": {
        "type": period,
        "default": QUARTER_HOUR,
        "help": "length of a step, such as 15min, 4h or P1D",
    },
    "every": {
        "type": period,
        "help": "keep running and look for new files at this interval",
    },
    "load": {
        "required": True,
        "help": "a name for this load; running it again replaces its rows",
    },
    "emotion-means": {
        "action": "store_true",
        "help": "rollups hold each emotion's mean as well as its sum",
    },
    "interpolate": {
        "action": "store_true",
        "help": "fill missing means linearly instead of with 0",
    },
    "legacy": {"action": "store_true", "help": "reproduce the numbers of legacy files"},
    "overwrite": {
        "action": "store_true",
        "help": "also extract the assets that already have output",
    },
}


def _read_posts(
    spark: SparkSession,
    args: argparse.Namespace,
    schema: StructType = schemas.POST_CONTENT_SCHEMA,
) -> DataFrame:
    return read_table(spark, args.posts, schema, args.input_format)


def _asset_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.asset_rules:
        return read_table(spark, args.asset_rules, schemas.ASSET_RULES_SCHEMA)
    return presets.watchlist_asset_rules(spark)


def _channel_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.channel_rules:
        return read_table(spark, args.channel_rules, schemas.CHANNEL_RULES_SCHEMA)
    return presets.watchlist_channel_rules(spark, args.legacy)


def _extraction_options(
    args: argparse.Namespace, rollup_period: timedelta
) -> ExtractionOptions:
    return ExtractionOptions(
        args.cutoff,
        rollup_period,
        args.emotion_means,
        keywords_bypass_cutoff=args.legacy,
    )


def _channels(spark: SparkSession, args: argparse.Namespace) -> list[str]:
    """Return the requested channels, defaulting to those in the rules in order of first appearance."""
    numbered = (
        _channel_rules(spark, args)
        .select("channel", monotonically_increasing_id().alias("row"))
        .dropna()
    )
    ordered_channels = (
        numbered.groupBy("channel").agg(F.min("row").alias("row")).orderBy("row")
    )
    return args.channels or [row.channel for row in ordered_channels.collect()]


def _feature_options(spark: SparkSession, args: argparse.Namespace) -> FeatureOptions:
    return FeatureOptions(
        args.period, _channels(spark, args), args.legacy, args.legacy, args.interpolate
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each tracked asset's rollup."""
    output = AssetFolder(spark, args.output, args.folder_format)
    options = _extraction_options(args, args.period)
    skipped = run_extraction(
        _read_posts(spark, args),
        _asset_rules(spark, args),
        output,
        options,
        not args.overwrite,
    )
    log.info("Extracted to %s; %d assets already had output", output.path, len(skipped))


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build gap-filled feature tables from a folder of rollups."""
    rollups, output = (
        AssetFolder(spark, path, args.folder_format)
        for path in (args.input, args.output)
    )
    has_emotion_means = any(name.startswith("avg_") for name in rollups.columns())
    options = _feature_options(spark, args)
    run_feature_job(
        rollups,
        _channel_rules(spark, args),
        output,
        options,
        args.assets,
        has_emotion_means,
    )


def _export_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build features from each exported rollup CSV file under a folder, using that file's emotion columns."""
    files = CsvFiles.in_folder(spark, args.input)
    root = Folder(spark, args.input).qualified_path
    exports.build_export_features(
        files,
        _channel_rules(spark, args),
        args.output,
        _feature_options(spark, args),
        root,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract rollups and build features in a single run."""
    rollup_period = args.period if args.period % QUARTER_HOUR else QUARTER_HOUR
    rules = _asset_rules(spark, args), _channel_rules(spark, args)
    options = _extraction_options(args, rollup_period), _feature_options(spark, args)
    run_posts_to_features(_read_posts(spark, args), *rules, args.output, *options)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write summary statistics, all-zero columns and column families of a folder of features."""
    write_profiles(AssetFolder(spark, args.input, args.folder_format), args.output)


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a report of the columns that differ between original and rebuilt features."""
    old, new = (
        read_features(AssetFolder(spark, path, args.folder_format))
        for path in (args.input, args.rebuilt)
    )
    AssetFolder(spark, args.output).write(feature_differences(old, new))


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a cell-level diff of legacy feature files of any column count against a rebuild from their rollups."""
    rollup = read_rollups(AssetFolder(spark, args.rollups, args.folder_format))
    files = CsvFiles.in_folder(spark, args.input)
    options = replace(LEGACY_OPTIONS, channels=_channels(spark, args))
    exports.reconcile_feature_files(
        files, rollup, _channel_rules(spark, args), args.output, options
    )


def _topic_rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll up posts for the given topics, with every emotion's mean and sum, into a new Parquet folder."""
    posts = nullify_non_finite(
        _read_posts(spark, args).where(matches_asset(args.topics, cutoff=args.cutoff))
    )
    roll_up(posts, args.period, emotion_means=True, by=()).write.parquet(args.output)


def _price_series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one token's observed prices into a new Parquet folder."""
    prices = read_table(spark, args.prices, schemas.PRICES_SCHEMA, args.input_format)
    get_price_series(prices, args.token, args.cutoff).write.parquet(args.output)


def _price_bars(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each asset's price bars, aligned with its features."""
    prices = read_table(spark, args.prices, schemas.PRICES_SCHEMA, args.input_format)
    output = AssetFolder(spark, args.output, args.folder_format)
    export_price_bars(
        prices, _asset_rules(spark, args), output, args.period, args.cutoff
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store valid posts by day and quarantine invalid ones."""
    _log_load_counts(
        ingestion.ingest_posts(
            _read_posts(spark, args, schemas.POSTS_SCHEMA), args.output, args.load
        )
    )


def _load_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of exported rollup CSV files of any column count, quarantining invalid lines."""
    _log_load_counts(
        ingestion.ingest_exports(
            CsvFiles.in_folder(spark, args.input), args.output, args.load
        )
    )


def _load_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse saved JSON query responses into rollup rows, quarantining malformed ones."""
    responses = read_table(
        spark, args.input, schemas.QUERY_RESPONSES_SCHEMA, args.input_format
    )
    _log_load_counts(ingestion.ingest_responses(responses, args.output, args.load))


def _log_load_counts(result: ingestion.LoadResult) -> None:
    log.info(
        "Accepted %d rows and quarantined %d",
        result.accepted.count(),
        result.quarantined.count(),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a stored rollup table with newly ingested posts."""
    table = VersionedTable(spark, args.output)
    posts = _read_posts(spark, args, schemas.POSTS_SCHEMA)
    upserts.refresh_rollups(
        table, posts, _asset_rules(spark, args), args.until, args.period, args.cutoff
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files of posts as they arrive in a folder."""
    job = POST_STREAMS[args.job](_asset_rules(spark, args), args.output, args.cutoff)
    job.start(
        read_file_stream(spark, args.posts, schemas.POSTS_SCHEMA), every=args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables, and write its result to a new folder as Parquet."""
    QUERIES[args.name](spark, args.input).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodgrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        return subparser

    extraction_flags = "posts input-format asset-rules cutoff"
    feature_flags = "channel-rules channels period interpolate legacy"
    add_command(
        "extract",
        _extract,
        f"{extraction_flags} output folder-format period emotion-means legacy overwrite",
    )
    add_command(
        "features", _features, f"input output folder-format {feature_flags} assets"
    )
    add_command("export-features", _export_features, f"input output {feature_flags}")
    add_command("run", _run, f"{extraction_flags} output {feature_flags} emotion-means")
    add_command("profile", _profile, "input output folder-format")
    add_command("compare", _compare, "input rebuilt output folder-format")
    reconcile = add_command(
        "reconcile",
        _reconcile,
        "input rollups output folder-format channel-rules channels",
    )
    reconcile.set_defaults(legacy=True)
    add_command(
        "topic-rollup", _topic_rollup, "posts input-format topics output cutoff period"
    )
    add_command(
        "price-series", _price_series, "prices input-format token output cutoff"
    )
    add_command(
        "price-bars",
        _price_bars,
        "prices input-format asset-rules output folder-format cutoff period",
    )
    add_command("ingest", _ingest, "posts input-format output load")
    add_command("load-exports", _load_exports, "input output load")
    add_command("load-responses", _load_responses, "input input-format output load")
    add_command("refresh", _refresh, f"{extraction_flags} output period until")
    add_command(
        "stream", _stream, "posts asset-rules output cutoff every"
    ).add_argument("job", choices=POST_STREAMS)
    query = add_command("query", _query, "input output")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.epilog = f"queries:\n{describe_queries()}"
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodgrid").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
