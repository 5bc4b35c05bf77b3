"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    when,
    width_bucket,
)

from moodgrid.session import materialize

# Values in the same histogram bin are within about 4% of each other.
BINS_PER_DOUBLING = 16
# A target bin with more rows than this is split into finer bins instead of being sorted.
MAX_SORTED_ROWS = 100_000
_REFINEMENT_BINS = 1024


def _bin_index(value: Column) -> Column:
    """Return a log-scale bin index that is non-decreasing in ``value``. All doubles fit in under 70,000 bins."""
    magnitude = floor((log2(F.abs(value)) + 1075) * BINS_PER_DOUBLING)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute a column per named quantile for each group, from rows of ``by``, a finite ``value`` and its count ``n``.

    Quantile p lies at the zero-based rank ``p * (size - 1)`` of the sorted values, interpolated linearly.

    Spark's ``percentile`` collects all values of a group in one task's memory. Here, a histogram locates the few
    bins containing the target ranks, large bins are refined with further histograms, and only the remaining values
    are sorted. ``counts`` is read twice, so it should be cheap to read, and its grouping keys must not be null.
    """
    n = col("n")
    ranks = {name: (col("size") - 1) * p for name, p in quantiles.items()}

    def count_preceding(order_by: str, *partition_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return (
            F.sum(n).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - n
        )

    def contains_rank(rank: Column) -> Column:
        return rank.between(col("first"), col("first") + n - 1)

    rank_conditions = {
        name: (contains_rank(floor(rank)), contains_rank(ceil(rank)))
        for name, rank in ranks.items()
    }

    def interpolate_quantile(name: str) -> Column:
        lower, upper = (
            F.max(when(condition, col("value"))) for condition in rank_conditions[name]
        )
        return (
            lower + (upper - lower) * F.max(ranks[name] - floor(ranks[name]))
        ).alias(name)

    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    binned = counts.filter(n > 0).withColumn("band", _bin_index(col("value")))
    parent_keys = []
    while True:
        histogram = binned.groupBy(*by, *parent_keys, "band").agg(
            F.sum(n).alias("n"), count("*").alias("n_rows"), *bounds
        )
        if not parent_keys:
            histogram = histogram.withColumns(
                {"size": F.sum(n).over(Window.partitionBy(*by)), "start": lit(0)}
            )
        ranked_bins = histogram.withColumn(
            "first", col("start") + count_preceding("band", *by, *parent_keys)
        )
        target_bins = materialize(
            ranked_bins.filter(reduce(or_, chain(*rank_conditions.values()))).drop("n")
        )
        candidates = (
            binned.join(target_bins, [*by, *parent_keys, "band"])
            .drop("start")
            .withColumnRenamed("first", "start")
        )
        candidates = candidates.groupBy(
            *by, "size", "start", "low", "high", "value"
        ).agg(F.sum(n).alias("n"))
        if target_bins.filter(
            (col("n_rows") > MAX_SORTED_ROWS) & (col("low") < col("high"))
        ).isEmpty():
            ranked_values = candidates.withColumn(
                "first", col("start") + count_preceding("value", *by, "start")
            )
            return ranked_values.groupBy(*by).agg(*map(interpolate_quantile, ranks))
        refined_bin = coalesce(
            width_bucket("value", "low", "high", _REFINEMENT_BINS), lit(0)
        )
        binned = materialize(
            candidates.withColumn("band", refined_bin).drop("low", "high")
        )
        parent_keys = ["size", "start"]
