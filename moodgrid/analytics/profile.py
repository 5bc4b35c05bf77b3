"""Data profiling for feature tables, and row previews for any table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from moodgrid.functions.text import quoted
from moodgrid.operators.cells import COLUMN_KEY, FeatureCells
from moodgrid.operators.quantiles import exact_quantiles
from moodgrid.operators.ranking import top_n_per_group
from moodgrid.schemas import TIME
from moodgrid.session import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A column is treated as all-zero when its fraction of zeros exceeds this threshold.
ALL_ZERO_THRESHOLD = 0.999999999

# A metric belongs to every family that is a substring of its name. The last two have few enough columns to list.
FAMILIES = ("emotion_", "avg_", "sum", "sentiment", "volume")
LISTED_FAMILIES = ("sentiment", "volume")


def _moments(features: FeatureCells) -> DataFrame:
    """Compute each column's moments by pooling the statistics of its non-zero values with its zero count."""
    nonzero_stats = features.per_column(
        count("value").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ).fillna(0, ["n", "mean", "variance"])
    n = col("n")
    mean = col("mean")
    n_zeros = col("zero_count")
    zero_if_present = when(n_zeros > 0, 0.0)
    low = least("low", zero_if_present)
    high = greatest("high", zero_if_present)
    sum_sq_dev = when(low == high, 0.0).otherwise(
        n * (col("variance") + mean**2 * try_divide(n_zeros, n + n_zeros))
    )
    return nonzero_stats.select(
        *COLUMN_KEY,
        "column_name",
        "zero_count",
        (n + n_zeros).alias("n_rows"),
        try_divide(n * mean, n + n_zeros).alias("mean_value"),
        sqrt(try_divide(sum_sq_dev, n + n_zeros - 1)).alias("std_value"),
        low.alias("min_value"),
        high.alias("max_value"),
    )


def describe_features(features: FeatureCells) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per asset and metric, ignoring nulls."""
    moments = materialize(_moments(features))
    zero_counts = moments.select(
        *COLUMN_KEY, lit(0.0).alias("value"), col("zero_count").alias("n")
    )
    value_counts = (
        features.cells.dropna().withColumn("n", lit(1)).unionByName(zero_counts)
    )
    summary = moments.join(
        exact_quantiles(value_counts, COLUMN_KEY, QUARTILES), list(COLUMN_KEY), "left"
    )
    return summary.select(
        "asset",
        "column_name",
        "n_rows",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def zero_columns(
    features: FeatureCells,
    threshold: float = ALL_ZERO_THRESHOLD,
    count_nulls: bool = False,
) -> DataFrame:
    """Find each asset's metrics whose fraction of zeros exceeds ``threshold``. ``count_nulls`` treats nulls as zero."""
    column_stats = features.per_column(count_if(col("value").isNull()).alias("n_nulls"))
    if count_nulls:
        column_stats = column_stats.withColumn(
            "zero_count", col("zero_count") + coalesce("n_nulls", lit(0))
        )
    zero_fraction = col("zero_count") / col("n_rows")
    return column_stats.filter(zero_fraction > threshold).select(
        "asset",
        "column_name",
        "zero_count",
        "n_rows",
        (zero_fraction > ALL_ZERO_THRESHOLD).alias("all_zero"),
    )


def family_coverage(features: FeatureCells) -> DataFrame:
    """Report the column count, non-zero column count and time range per asset and column family.

    The ``all`` family also counts the time column.
    """

    def summarize_family(family: str) -> Column:
        pattern = "" if family == "all" else family
        family_cols = [name for name in (TIME, *features.names) if pattern in name]
        return struct(
            lit(family).alias("family"),
            lit(len(family_cols)).alias("n_columns"),
            count_if(col("has_data") & col("column_name").contains(pattern))
            .cast("int")
            .alias("n_nonzero_columns"),
            when(lit(family in LISTED_FAMILIES), ", ".join(family_cols)).alias(
                "column_names"
            ),
        )

    column_stats = features.per_column((count("value") > 0).alias("has_data"))
    family_summaries = array(*map(summarize_family, ("all", *FAMILIES))).alias(
        "families"
    )
    coverage = column_stats.groupBy("asset", "first_time", "last_time").agg(
        family_summaries
    )
    return coverage.select("asset", inline("families"), "first_time", "last_time")


def preview(df: DataFrame, n: int = 5, by: Sequence[str] = ("asset",)) -> DataFrame:
    """Return the earliest ``n`` rows per group, numbered in ``row_no``. The remaining columns break ties, in order."""
    other_cols = [name for name in df.columns if name not in (*by, TIME)]
    sort_order = [asc_nulls_last(quoted(name)) for name in (TIME, *other_cols)]
    return top_n_per_group(df, by, sort_order, n, "row_no").select(
        *by, "row_no", TIME, *map(quoted, other_cols)
    )
