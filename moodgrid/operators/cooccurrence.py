"""Compute exact co-occurrence counts for keyword pairs that appear together in at least two posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from moodgrid.functions.text import distinct_keywords
from moodgrid.session import materialize

# Posts with more distinct keywords than this are long, and their self-join is salted into tiles of about this size.
LONG_POST_THRESHOLD = 32


def build_cooccurrence_edges(
    posts: DataFrame, max_ratio: int | None = None
) -> DataFrame:
    """Build keyword co-occurrence edges ``(a, b, weight, n_a, n_b)`` with ``a < b``.

    ``weight`` counts the posts containing both keywords, and ``n_a`` and ``n_b`` the posts containing each.
    A post's keywords are the union across all its deliveries. ``max_ratio`` excludes pairs in which one
    keyword is more than that many times as frequent as the other.

    Candidates come from prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).
    Two keywords that share two posts still co-occur after each keyword's longest post is pruned, so a
    keyword-stuffed post generates no candidates and is only probed for pairs found elsewhere. Keywords
    that appear in only one post are dropped.
    """
    postings = materialize(
        posts.select(
            "post_id", explode(distinct_keywords()).alias("keyword")
        ).distinct()
    )
    long_posts = (
        postings.groupBy("post_id")
        .agg(count("*").alias("length"))
        .filter(col("length") > LONG_POST_THRESHOLD)
    )
    postings = postings.join(materialize(long_posts), "post_id", "left")
    long_post = when(col("length").isNotNull(), struct("length", "post_id"))
    keyword_stats = postings.groupBy("keyword").agg(
        count("*").alias("n"), F.max(long_post).alias("aside")
    )
    prefixes = postings.join(
        materialize(keyword_stats.filter(col("n") > 1)), "keyword"
    ).filter(~col("aside.post_id").eqNullSafe(col("post_id")))
    candidates = _generate_candidate_pairs(prefixes, max_ratio)
    return _add_pruned_post_counts(
        candidates, postings.filter(col("length").isNotNull())
    )


def _generate_candidate_pairs(prefixes: DataFrame, max_ratio: int | None) -> DataFrame:
    """Return candidate keyword pairs with their co-occurrence counts in posts pruned for neither keyword."""
    n_tiles = coalesce(ceil(col("length") / LONG_POST_THRESHOLD), lit(1))

    def build_join_side(name: str) -> DataFrame:
        return prefixes.withColumnsRenamed(
            {"keyword": name, "n": f"n_{name}", "aside": f"aside_{name}"}
        )

    left = build_join_side("a").withColumn("tile", pmod(xxhash64("a"), n_tiles))
    right = build_join_side("b").withColumn(
        "tile", explode(sequence(lit(0), n_tiles - 1))
    )
    pairs = left.join(right, ["post_id", "tile"]).filter(col("a") < col("b"))
    if max_ratio is not None:
        pairs = pairs.filter(greatest("n_a", "n_b") <= max_ratio * least("n_a", "n_b"))
    # Of a pair's two pruned posts, only the shorter can contain both keywords.
    a_first = col("aside_a") <= col("aside_b")
    post_to_check = when(a_first, col("aside_a.post_id")).when(
        ~a_first, col("aside_b.post_id")
    )
    pair_counts = pairs.groupBy(
        "a", "b", "n_a", "n_b", a_first.alias("a_first"), post_to_check.alias("post_id")
    ).count()
    return pair_counts.filter((col("count") > 1) | col("post_id").isNotNull())


def _add_pruned_post_counts(
    candidates: DataFrame, long_post_keywords: DataFrame
) -> DataFrame:
    probes = candidates.withColumn(
        "keyword", when(col("a_first"), col("b")).otherwise(col("a"))
    )
    joined = probes.join(long_post_keywords, ["post_id", "keyword"], "left")
    weight = col("count") + col("length").isNotNull().cast("int")
    return joined.select("a", "b", weight.alias("weight"), "n_a", "n_b").filter(
        col("weight") > 1
    )
