"""Range-partition records by key into shards of roughly equal byte size, using sampled boundaries.

A size-weighted sample provides quantile boundaries for many small ranges. Range sizes are computed exactly, oversized
ranges are resampled and split, and consecutive ranges are packed into shards. Small ranges also let multiple tasks
number the records of one shard in parallel. Only built-in functions are used. The sizes of the sample, the boundary
list and the range statistics are bounded by the options, regardless of the record count.
"""

import json
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    col,
    collect_set,
    floor,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from moodgrid.functions.evaluation import evaluate_once
from moodgrid.llm.columns import array_literal, uniform
from moodgrid.llm.frames import unpack_struct
from moodgrid.session import materialize


@dataclass(frozen=True)
class SplitOptions:
    """Range granularity. A range is oversized if, excluding its largest record, it exceeds ``tolerance`` of a shard."""

    ranges_per_shard: int = 128
    samples_per_range: int = 32
    tolerance: float = 0.03

    def __post_init__(self):
        if self.tolerance * self.ranges_per_shard < 2:
            raise ValueError("The tolerance must be at least two ranges")


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    tiebreaker: Column,
    options: SplitOptions = SplitOptions(),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard, ordered by ``key``.

    ``key`` is a number, a string or a struct of these; nulls sort first. Rows with equal keys stay in one shard unless
    their range is oversized, in which case it is split by a hash of ``tiebreaker``. Rows equal in both get adjacent
    slots. A ``size`` that is null or below 1 counts as 1. With few or very large records, a shard may be empty.
    """
    sort_key = struct(key.alias("key"), xxhash64(tiebreaker).alias("tie"))
    weight = greatest(size.cast("bigint"), lit(1))
    records = df.select(
        struct("*").alias("row"), sort_key.alias("place"), weight.alias("size")
    )
    key_stats = materialize(
        records.groupBy("place").agg(
            F.sum("size").alias("size"), F.count("*").alias("n_rows")
        )
    )
    boundaries, range_stats = _compute_range_boundaries(key_stats, n_shards, options)
    shard_ids, slot_offsets = _pack_ranges_into_shards(
        range_stats, len(boundaries) + 1, n_shards
    )
    rank = row_number().over(Window.partitionBy("range").orderBy("place")) - 1
    shard = array_literal(shard_ids, "int")[col("range")]
    slot = array_literal(slot_offsets, "bigint")[col("range")] + rank
    sharded_df = _with_range(records, boundaries).withColumns(
        {"shard": shard, "slot": slot}
    )
    return unpack_struct(
        sharded_df, "row", {"shard": col("shard"), "slot": col("slot")}
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Within a partition, slots ascend in file name order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_range_boundaries(
    key_stats: DataFrame, n_shards: int, options: SplitOptions
) -> tuple[list[dict], list[Row]]:
    """Split ranges until none is oversized, then return the sorted boundaries and per-range statistics."""
    shard_size = (key_stats.agg(F.sum("size")).first()[0] or 1) / n_shards
    boundaries, oversized_ids = [], [0]
    for attempt in count():
        oversized_df = _with_range(key_stats, boundaries).filter(
            col("range").isin(oversized_ids)
        )
        quantiles = _sample_quantiles(
            oversized_df,
            shard_size / options.ranges_per_shard,
            options.samples_per_range,
            attempt,
        )
        # A boundary with a null tiebreaker sorts before all records with its key, keeping them in one range.
        boundary = (
            col("place")
            if attempt
            else col("place").withField("tie", lit(None).cast("bigint"))
        )
        merged = sort_array(
            array_union(_boundary_array(key_stats, boundaries), collect_set(boundary))
        )
        boundaries = json.loads(quantiles.agg(to_json(merged)).first()[0])
        agg_exprs = (
            F.sum("size").alias("size"),
            F.sum("n_rows").alias("n_rows"),
            F.max("size").alias("largest"),
        )
        range_stats = sorted(
            _with_range(key_stats, boundaries)
            .groupBy("range")
            .agg(*agg_exprs)
            .collect()
        )
        oversized_ids = [
            stats.range
            for stats in range_stats
            if stats.size - stats.largest > options.tolerance * shard_size
        ]
        if not oversized_ids:
            return boundaries, range_stats


def _sample_quantiles(
    key_stats: DataFrame, range_size: float, samples_per_range: int, seed: int
) -> DataFrame:
    """Return sampled sort keys that split each range into buckets of about ``range_size``."""
    stride = range_size / samples_per_range
    sample = key_stats.filter(uniform("place", lit(seed)) * stride < col("size"))
    preceding_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket = floor(
        F.sum(greatest("size", lit(stride))).over(preceding_window) / range_size
    )
    candidates = sample.withColumn("piece", bucket).filter(col("piece") > 0)
    return candidates.groupBy("range", "piece").agg(F.min("place").alias("place"))


def _boundary_array(df: DataFrame, boundaries: list[dict]) -> Column:
    return array_literal(boundaries, df.schema["place"].dataType.simpleString())


def _with_range(df: DataFrame, boundaries: list[dict]) -> DataFrame:
    """Add ``range``, the number of boundaries at or before each sort key, using binary search."""
    boundary_array = _boundary_array(df, boundaries)
    strides = array_literal(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def search_step(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= col("place"), index + stride
        ).otherwise(index)

    return df.withColumn(
        "range", evaluate_once(aggregate(strides, lit(0), search_step))
    )


def _pack_ranges_into_shards(
    range_stats: list[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and the slot of its first row."""
    total_size = sum(stats.size for stats in range_stats)
    shard_ids = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    row_counts = [0] * n_shards
    byte_offset = 0
    for stats in range_stats:
        shard = (2 * byte_offset + stats.size) * n_shards // (2 * total_size)
        shard_ids[stats.range], slot_offsets[stats.range] = shard, row_counts[shard]
        row_counts[shard] += stats.n_rows
        byte_offset += stats.size
    return shard_ids, slot_offsets
