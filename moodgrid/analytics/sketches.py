"""Profiles of matched posts, computed from mergeable sketches and partial aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode_outer,
    sequence,
    spark_partition_id,
    when,
)

from moodgrid.functions.text import distinct_keywords
from moodgrid.functions.time import date_of
from moodgrid.schemas import SCORES
from moodgrid.session import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# KLL sketches of this size take about 50 kB and have a rank error within 0.15% at 99% confidence.
_KLL_SIZE = 2048

# HyperLogLog sketches with 2 ** 14 registers take 8 kB and have a standard error of 0.8%.
_HLL_BITS = 14
_REACH_METRICS = ("posts", "domains", "keywords")

# Number of groups used to merge one asset's sketches in parallel.
MERGE_GROUPS = 64


def partial_score_sketches(matches: DataFrame) -> DataFrame:
    """Compute the count, min, max and KLL sketch of every score per asset and group of input partitions."""
    profiles_sql = ", ".join(
        f"struct('{score}' AS score_name, count({score}) AS n_values, min({score}) AS min_value,"
        f" max({score}) AS max_value, kll_sketch_agg_double({score}, {_KLL_SIZE}) AS sketch)"
        for score in SCORES
    )
    grouped = matches.withColumn(
        "task_group", spark_partition_id() % MERGE_GROUPS
    ).groupBy("asset", "task_group")
    return grouped.agg(expr(f"array({profiles_sql})").alias("profiles")).select(
        "asset", inline("profiles")
    )


def score_quantiles(matches: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles, of every score per asset."""
    partial_sketches = partial_score_sketches(matches).filter(col("n_values") > 0)
    merged = partial_sketches.groupBy("asset", "score_name").agg(
        F.sum("n_values").alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return merged.withColumns(quantiles).drop("sketch")


def daily_reach_sketches(matches: DataFrame) -> DataFrame:
    """Compute the exact volume and HLL sketches of distinct posts, domains and keywords per asset and date."""

    def build_sketch(value: Column) -> Column:
        return hll_sketch_agg(value, _HLL_BITS)

    def add_prefix(name: str) -> Column:
        """Prefix values so that empty strings, which sketches ignore, are counted."""
        return concat(lit("="), name)

    exploded = matches.select(
        "*", posexplode_outer("top_keywords").alias("place", "keyword")
    )
    is_first_row = coalesce("place", lit(0)) == 0
    return exploded.groupBy("asset", date_of().alias("post_date")).agg(
        count_if(is_first_row).alias("volume"),
        build_sketch(when(is_first_row, col("post_id"))).alias("posts"),
        build_sketch(when(is_first_row, add_prefix("domain"))).alias("domains"),
        build_sketch(add_prefix("keyword")).alias("keywords"),
    )


def trailing_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Merge ``daily_reach_sketches`` into rolling volume and approximate distinct counts over ``days`` days."""
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    rolling = exploded.groupBy(
        "asset", date_add("post_date", "age").alias("post_date")
    ).agg(
        F.min("age").alias("newest"),
        F.sum("volume").alias("volume"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in _REACH_METRICS
        ),
    )
    return rolling.filter(col("newest") == 0).drop("newest")


def frequent_keywords(matches: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the keywords that appear in at least ``min_share`` of an asset's matches, with their counts.

    Counts are exact, because a frequent-items sketch loses accuracy when posts have many keywords. They are
    partially aggregated before the shuffle, and grouping by keyword distributes each asset across all tasks.
    """
    # Append a null sentinel keyword to every match, so that its count is the total number of matches.
    exploded = matches.select(
        "asset",
        explode_outer(array_append(distinct_keywords(), lit(None).cast("string"))),
    )
    counts = (
        exploded.toDF("asset", "keyword")
        .groupBy("asset", "keyword")
        .agg(count("*").alias("approx_rows"))
    )
    counts = materialize(counts)
    is_total = col("keyword").isNull()
    totals = counts.filter(is_total).select(
        "asset", col("approx_rows").alias("n_matches")
    )
    frequent = counts.join(totals, "asset").filter(
        ~is_total & (col("approx_rows") >= min_share * col("n_matches"))
    )
    return frequent.select("asset", "keyword", "n_matches", "approx_rows")
