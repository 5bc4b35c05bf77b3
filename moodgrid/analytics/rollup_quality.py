"""Data quality checks on rollups before feature generation, and on how their rows map to channels."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from moodgrid.defaults import QUARTER_HOUR
from moodgrid.functions.evaluation import evaluate_once
from moodgrid.functions.numbers import finite
from moodgrid.functions.time import time_floor
from moodgrid.operators.channels import (
    SERIES_KEY,
    all_channels,
    explode_channels,
    fan_out_factor,
    with_channels,
)
from moodgrid.operators.cleaning import filter_valid_times, utc_time
from moodgrid.operators.joins import skew_aware_join
from moodgrid.operators.series import fill_zero
from moodgrid.schemas import SOURCE_COLUMNS


def _row_violation_conditions(period: timedelta) -> dict[str, Column]:
    """Return the row-level violation conditions by name. They expect the parsed timestamp in ``instant``."""
    return {
        "bad_time": col("instant").isNull(),
        "off_step": col("instant") != time_floor("instant", period),
        "bad_volume": col("volume").isNull() | (col("volume") < 1),
        "no_sentiment": finite("sentiment").isNull(),
    }


def violation_counts(rollup: DataFrame, period: timedelta = QUARTER_HOUR) -> DataFrame:
    """Report the row count, violation counts, duplicate count and valid timestamp range per asset."""
    checks = _row_violation_conditions(period)
    key_counts = (
        rollup.withColumn("instant", utc_time(rollup))
        .groupBy("asset", "instant", *SOURCE_COLUMNS)
        .agg(
            count("*").alias("rows"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )
    return key_counts.groupBy("asset").agg(
        *(F.sum(name).alias(f"n_{name}") for name in ("rows", *checks)),
        (F.sum("rows") - F.sum("bad_time") - count("instant")).alias("n_repeated"),
        F.min("instant").alias("first_time"),
        F.max("instant").alias("last_time"),
    )


def invalid_rows(rollup: DataFrame, period: timedelta = QUARTER_HOUR) -> DataFrame:
    """Return invalid rows unchanged, with their violations in ``faults``. Includes every row with a duplicate key."""
    keyed = rollup.withColumn("instant", utc_time(rollup)).withColumn(
        "key", struct("asset", "instant", *SOURCE_COLUMNS)
    )
    duplicates = (
        keyed.groupBy("key")
        .count()
        .filter((col("count") > 1) & col("key.instant").isNotNull())
    )
    checks = _row_violation_conditions(period) | {"repeated": col("count").isNotNull()}
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    checked = skew_aware_join(keyed, duplicates, "key", "left").select(
        *rollup.columns, evaluate_once(violations).alias("faults")
    )
    return checked.filter(size("faults") > 0)


def channel_row_counts(rollup: DataFrame, rules: DataFrame) -> DataFrame:
    """Count rollup rows and distinct domains per asset and channel, including channels with no rows."""
    sources = with_channels(
        rollup.groupBy("asset", *SOURCE_COLUMNS).count(), rules
    ).withColumn("all", all_channels(rules))
    in_channel = array_contains("channels", col("channel"))
    return (
        sources.withColumn("channel", explode("all"))
        .groupBy("asset", "channel")
        .agg(
            F.sum(when(in_channel, col("count")).otherwise(0)).alias("n_rows"),
            count_distinct(when(in_channel, col("domain"))).alias("n_domains"),
        )
    )


def channel_overlap(rollup: DataFrame, rules: DataFrame) -> DataFrame:
    """Break down each asset's volume by matched channel set, showing how many times ``total_volume`` counts it."""
    tagged = with_channels(filter_valid_times(rollup), rules)
    channel_sets = tagged.groupBy(
        "asset", sort_array("channels").alias("channels")
    ).agg(count("*").alias("n_rows"), F.sum("volume").alias("volume"))
    n_channels = size("channels")
    return fill_zero(channel_sets).select(
        "asset",
        when(n_channels == 0, "(none)")
        .otherwise(array_join("channels", "+"))
        .alias("channel_set"),
        n_channels.alias("n_channels"),
        "n_rows",
        "volume",
        (col("volume") * n_channels).alias("counted_volume"),
    )


def legacy_inflation(rollup: DataFrame, rules: DataFrame) -> DataFrame:
    """Measure how much fan-out inflated each channel's volume in an asset's legacy feature file."""
    channel_buckets = (
        explode_channels(rollup, rules)
        .groupBy(*SERIES_KEY, "channel")
        .agg(count("*").alias("n_rows"), F.sum("volume").alias("volume"))
    )
    with_fan_out = filter_valid_times(
        fill_zero(channel_buckets).withColumn("factor", fan_out_factor())
    )
    totals = with_fan_out.groupBy("asset", "channel").agg(
        F.sum("volume").alias("volume"),
        F.sum(col("volume") * col("factor")).alias("as_written_volume"),
        F.max("factor").alias("max_factor"),
    )
    return totals.withColumn("inflation", try_divide("as_written_volume", "volume"))
