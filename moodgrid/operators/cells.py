"""A sparse, long-format view of a feature table, for applying the same operation to hundreds of columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, lit, posexplode

from moodgrid.functions.numbers import finite
from moodgrid.functions.text import string_array_literal
from moodgrid.functions.time import steps_between
from moodgrid.operators.channels import (
    SERIES_KEY,
    feature_name,
    metric_columns,
    to_double_array,
)
from moodgrid.operators.features import (
    DEFAULT_OPTIONS,
    FeatureOptions,
    build_features,
    aggregate_channel_buckets,
)
from moodgrid.operators.joins import shuffle_join
from moodgrid.schemas import TIME
from moodgrid.session import materialize

COLUMN_KEY = ("asset", "column_no")


def _unpivot(columns: Sequence[str]) -> Column:
    return posexplode(to_double_array(columns)).alias("column_no", "value")


def _asset_time_ranges(df: DataFrame, n_rows: Column) -> DataFrame:
    time_bounds = F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time")
    return df.groupBy("asset").agg(n_rows.alias("n_rows"), *time_bounds)


@dataclass(frozen=True)
class FeatureCells:
    """A sparse representation of a feature table. Zeros, which make up most of the table, are omitted.

    Attributes:
        names: The metric column names; ``column_no`` is an index into this list.
        cells: ``(asset, column_no, value)`` for each non-zero cell. Missing values are null.
        spans: Each asset's ``n_rows``, ``first_time`` and ``last_time``.
    """

    names: Sequence[str]
    cells: DataFrame
    spans: DataFrame

    @classmethod
    def of_table(cls, features: DataFrame) -> Self:
        """Build the sparse view in a single pass over any table of ``asset``, time and numeric columns."""
        names = [name for name in features.columns if name not in SERIES_KEY]
        cells = features.select(*SERIES_KEY, _unpivot(names)).withColumn(
            "value", finite("value")
        )
        is_nonzero = ~col("value").eqNullSafe(0)
        is_row_marker = col("column_no") == 0
        sparse = materialize(cells.filter(is_nonzero | is_row_marker))
        return cls(
            names,
            sparse.filter(is_nonzero).drop(TIME),
            _asset_time_ranges(sparse.filter(is_row_marker), count("*")),
        )

    @classmethod
    def of_rollup(
        cls,
        rollup: DataFrame,
        rules: DataFrame,
        options: FeatureOptions = DEFAULT_OPTIONS,
    ) -> Self:
        """Build the sparse view of a rollup's features. Zero-filled steps and channels are counted, not generated."""
        if options.interpolate_means:
            return cls.of_table(build_features(rollup, rules, options))
        buckets = materialize(aggregate_channel_buckets(rollup, rules, options))
        metrics = metric_columns(buckets)
        names = [
            feature_name(channel, metric)
            for channel in options.channels
            for metric in metrics
        ]
        channel_offset = (
            array_position(string_array_literal(options.channels), col("channel")) - 1
        ) * len(metrics)
        channel_cells = buckets.select("asset", "channel", _unpivot(metrics)).select(
            "asset",
            (channel_offset + col("column_no")).cast("int").alias("column_no"),
            "value",
        )
        totals = buckets.groupBy(*SERIES_KEY).agg(
            lit(len(names)).alias("column_no"), F.sum("volume").alias("value")
        )
        cells = channel_cells.unionByName(totals.drop(TIME)).filter(col("value") != 0)
        n_steps = steps_between(F.min(TIME), F.max(TIME), options.period) + 1
        return cls(
            [*names, "total_volume"], cells, _asset_time_ranges(buckets, n_steps)
        )

    def per_column(self, *aggregates: Column) -> DataFrame:
        """Return one row per asset and column: the asset's span, ``column_name``, ``zero_count`` and ``aggregates``.

        The aggregates cover only non-zero cells, and are null for columns that have none.
        """
        columns = self.spans.select(
            "*",
            posexplode(string_array_literal(self.names)).alias(
                "column_no", "column_name"
            ),
        )
        stats = self.cells.groupBy(*COLUMN_KEY).agg(
            count("*").alias("n_cells"), *aggregates
        )
        zero_count = col("n_rows") - coalesce("n_cells", lit(0))
        return (
            shuffle_join(columns, stats, COLUMN_KEY, "left")
            .withColumn("zero_count", zero_count)
            .drop("n_cells")
        )
