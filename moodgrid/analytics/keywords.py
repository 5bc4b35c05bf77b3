"""Reports on trending keywords and the keyword co-occurrence graph."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, unix_date

from moodgrid.defaults import CUTOFF
from moodgrid.functions.text import distinct_keywords
from moodgrid.functions.time import date_of
from moodgrid.operators.cooccurrence import build_cooccurrence_edges
from moodgrid.operators.graph import connected_components, personalized_pagerank
from moodgrid.operators.joins import skew_aware_join
from moodgrid.operators.ranking import top_n_per_group
from moodgrid.session import materialize


def trending_keywords(
    matches: DataFrame, history_start: datetime = CUTOFF, n: int = 5, min_posts: int = 3
) -> DataFrame:
    """Return the top ``n`` keywords by day-over-day growth for each asset and date.

    The first date of the history is excluded because it has no previous day to compare with.
    """
    mentions = matches.select(
        "asset",
        date_of().alias("post_date"),
        explode(distinct_keywords()).alias("keyword"),
    )
    daily_counts = mentions.groupBy("asset", "keyword", "post_date").agg(
        count("*").alias("n_rows")
    )
    prev_day_window = (
        Window.partitionBy("asset", "keyword")
        .orderBy(unix_date("post_date"))
        .rangeBetween(-1, -1)
    )
    trending = (
        daily_counts.withColumn(
            "n_previous", coalesce(F.sum("n_rows").over(prev_day_window), lit(0))
        )
        .filter(col("post_date") > history_start.date())
        .filter((col("n_rows") >= min_posts) & (col("n_rows") > col("n_previous")))
        .withColumn("growth", (col("n_rows") + 1) / (col("n_previous") + 1))
    )
    top_keywords = top_n_per_group(
        trending, ["asset", "post_date"], [desc("growth"), desc("n_rows"), "keyword"], n
    )
    return top_keywords.select(
        "asset", "post_date", "place", "keyword", "n_rows", "n_previous", "growth"
    )


def cluster_keywords(posts: DataFrame, max_ratio: int = 10) -> DataFrame:
    """Cluster keywords into storylines: the connected components formed by strong co-occurrence edges.

    An edge is strong if its keywords co-occur in two or more posts and have a Jaccard similarity of at least
    ``1 / max_ratio``. Each storyline is labelled with its first keyword.
    """
    edges = build_cooccurrence_edges(posts, max_ratio=max_ratio)
    strong_edges = materialize(
        edges.filter(
            col("weight") * max_ratio >= col("n_a") + col("n_b") - col("weight")
        )
    )
    components = connected_components(strong_edges.select("a", "b")).toDF(
        "keyword", "storyline"
    )
    component_sizes = components.groupBy("storyline").agg(
        count("*").alias("n_keywords")
    )
    frequencies = strong_edges.selectExpr(
        "stack(2, a, n_a, b, n_b) AS (keyword, n_posts)"
    ).distinct()
    enriched = skew_aware_join(
        components.join(frequencies, "keyword"), component_sizes, "storyline"
    )
    return enriched.select("keyword", "storyline", "n_keywords", "n_posts")


def keyword_proximity_to_rules(
    posts: DataFrame, rules: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score each keyword in the co-occurrence graph by personalized PageRank, seeded with the rules' keywords."""
    edges = materialize(build_cooccurrence_edges(posts).select("a", "b", "weight"))
    seeds = rules.select(explode("keywords").alias("node"))
    return personalized_pagerank(edges, seeds, iterations).withColumnRenamed(
        "node", "keyword"
    )
