"""Assign rows to channels and pivot the channels into columns.

A row belongs to each channel that has a rule whose ``match_value`` equals the row's ``domain`` or
``source_type``, as specified by the rule's ``match_column``. A row may match several channels or none.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    col,
    collect_list,
    collect_set,
    explode_outer,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from moodgrid.functions.text import quoted
from moodgrid.operators.lookup import RuleIndex
from moodgrid.schemas import TIME

SERIES_KEY = ("asset", TIME)


def feature_name(channel: str, metric: str) -> str:
    return f"{channel}_{metric}"


def metric_columns(df: DataFrame) -> list[str]:
    """List the metric columns present in ``df``: ``volume``, ``sentiment`` and any emotion columns."""
    core = [name for name in ("volume", "sentiment") if name in df.columns]
    return core + [name for name in df.columns if "emotion_" in name]


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
    ).cast("array<double>")


def select_metrics(rollup: DataFrame) -> DataFrame:
    """Select the asset, time and metric columns, dropping the source columns."""
    return rollup.select(*SERIES_KEY, *metric_columns(rollup))


def prefix_metrics(rollup: DataFrame, channel: str) -> DataFrame:
    """Rename each metric to ``<channel>_<metric>``."""
    return rollup.withColumnsRenamed(
        {metric: feature_name(channel, metric) for metric in metric_columns(rollup)}
    )


def all_channels(rules: DataFrame) -> Column:
    """Return the distinct channel names as a scalar subquery. Channels become columns, so there are only a few."""
    return rules.select(collect_set("channel")).scalar()


def with_channels(
    df: DataFrame, rules: DataFrame, include: Collection[str] | None = None
) -> DataFrame:
    """Add a ``channels`` array of the distinct channels each row matches, optionally restricted to ``include``."""
    if include is not None:
        rules = rules.filter(col("channel").isin(list(include)))
    index = RuleIndex(rules.select("match_column", "match_value", "channel"))
    df = index.with_labels(df, {"domain": "by_domain", "source_type": "by_type"})
    return df.withColumn("channels", array_union("by_domain", "by_type")).drop(
        "by_domain", "by_type"
    )


def explode_channels(
    df: DataFrame, rules: DataFrame, include: Collection[str] | None = None
) -> DataFrame:
    """Return one row per input row and matching ``channel``."""
    exploded = with_channels(df, rules, include).withColumn(
        "channel", explode_outer("channels")
    )
    return exploded.filter(col("channel").isNotNull()).drop("channels")


def fan_out_factor() -> Column:
    """Compute how many copies of a channel's rows an outer join of all channels on time would produce.

    This is the product of the other channels' row counts, so the join never has to run. Expects a table
    with one row per asset, time and channel, with the channel's row count in ``n_rows``. The product
    is a double because it could overflow an integer type.
    """
    counts = collect_list(struct("channel", "n_rows")).over(
        Window.partitionBy(*SERIES_KEY)
    )
    other_counts = F.filter(counts, lambda entry: entry["channel"] != col("channel"))
    return aggregate(other_counts, lit(1.0), lambda acc, entry: acc * entry["n_rows"])


def nest_channels(df: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Collect each key's per-channel rows into a ``blocks`` map of channel to metrics. Null channels are skipped."""
    entry = when(
        col("channel").isNotNull(), struct("channel", struct(*metric_columns(df)))
    )
    return df.groupBy(*key).agg(map_from_entries(collect_list(entry)).alias("blocks"))


def flatten_channels(
    nested: DataFrame, channels: Sequence[str], zero_filled: bool = False
) -> DataFrame:
    """Flatten ``blocks`` into ``<channel>_<metric>`` columns. Missing values are null, or 0 if ``zero_filled``."""
    metrics = nested.schema["blocks"].dataType.valueType.names
    blocks = nested.select(
        *SERIES_KEY,
        *(col("blocks")[name].alias(f"block_{i}") for i, name in enumerate(channels)),
    )
    template = "coalesce({}, 0)" if zero_filled else "{}"
    columns = [
        f"{template.format(f'block_{i}.{metric}')} AS {quoted(feature_name(channel, metric))}"
        for i, channel in enumerate(channels)
        for metric in metrics
    ]
    return blocks.selectExpr(*SERIES_KEY, *columns)


def pivot_channels(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Pivot from one row per asset, time and channel to one row per asset and time, without a join."""
    return flatten_channels(nest_channels(df), channels)


def with_total_volume(wide_df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Add ``total_volume``, the sum of the channels' volumes. A post in two channels counts twice."""
    total = " + ".join(
        f"coalesce({quoted(feature_name(channel, 'volume'))}, 0)"
        for channel in channels
    )
    return wide_df.selectExpr("*", f"{total} AS total_volume")


def unpivot_channels(features: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Unpivot a wide feature table into one row per asset, time and ``channel``."""
    columns = [
        name for name in features.columns if name not in (*SERIES_KEY, "total_volume")
    ]
    metrics = [
        name.removeprefix(f"{channels[0]}_")
        for name in columns[: len(columns) // len(channels)]
    ]
    structs = ", ".join(
        "struct("
        + ", ".join(
            f"{quoted(feature_name(channel, metric))} AS {metric}" for metric in metrics
        )
        + ")"
        for channel in channels
    )
    stacked = features.selectExpr(
        *SERIES_KEY, f"posexplode(array({structs})) AS (place, block)", "total_volume"
    )
    channel = lit(list(channels))[col("place")]
    return stacked.select(
        *SERIES_KEY, channel.alias("channel"), "block.*", "total_volume"
    )


def align_on_time(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Outer-join separate metric tables on asset and time, prefixing each table's metrics with its name.

    Duplicate join keys cause fan-out, so aggregate each table first. For channels of a single table,
    ``pivot_channels`` is cheaper.
    """
    prefixed = [prefix_metrics(select_metrics(df), name) for name, df in tables.items()]
    return reduce(
        lambda left, right: left.join(right, list(SERIES_KEY), "full"), prefixed
    )
