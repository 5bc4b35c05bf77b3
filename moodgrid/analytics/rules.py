"""Reports for maintaining asset and channel rules: coverage, missed matches and keyword suggestions."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    posexplode_outer,
    size,
    sort_array,
    when,
)

from moodgrid.defaults import CUTOFF
from moodgrid.functions.text import distinct_keywords, normalize_keyword
from moodgrid.functions.time import since
from moodgrid.operators.channels import with_channels
from moodgrid.operators.lookup import RuleIndex
from moodgrid.operators.matching import (
    explode_rule_terms,
    tag_assets,
    filter_tracked_rules,
    with_matched_assets,
)
from moodgrid.operators.prices import usable_prices
from moodgrid.operators.ranking import top_n_per_group
from moodgrid.operators.series import fill_zero
from moodgrid.schemas import SOURCE_COLUMNS, TIME
from moodgrid.session import materialize


def term_hits(
    posts: DataFrame, rules: DataFrame, cutoff: datetime | None = CUTOFF
) -> DataFrame:
    """Count the posts that contain each rule term, and those that match the asset only through that term.

    Posts are pre-aggregated by their set of rule terms, so later steps process only distinct combinations.
    """
    terms = explode_rule_terms(rules).distinct()
    array_cols = ("topics", "top_keywords")
    term_index = RuleIndex(
        explode_rule_terms(rules).select("column", "term", col("term").alias("label"))
    )
    labeled = term_index.with_labels(
        posts.filter(since(cutoff)),
        {column: f"known_{column}" for column in array_cols},
    )
    term_sets = [
        sort_array(array_distinct(f"known_{name}")).alias(name) for name in array_cols
    ]
    combinations = labeled.groupBy(*term_sets).count()
    stacked = combinations.selectExpr(
        "*",
        "stack(2, 'topics', topics, 'top_keywords', top_keywords) AS (column, held)",
    )
    hits = stacked.withColumn("term", explode("held")).join(terms, ["column", "term"])
    is_only_match = count("*").over(Window.partitionBy(*array_cols, "asset")) == 1
    totals = (
        hits.withColumn("sole", when(is_only_match, col("count")))
        .groupBy(*terms.columns)
        .agg(F.sum("count").alias("n_rows"), F.sum("sole").alias("n_sole"))
    )
    term_kind = when(col("column") == "topics", "topic").otherwise("keyword")
    report = terms.join(totals, terms.columns, "left")
    return fill_zero(
        report.select("asset", term_kind.alias("term_kind"), "term", "n_rows", "n_sole")
    )


def keyword_near_misses(
    posts: DataFrame, rules: DataFrame, cutoff: datetime | None = CUTOFF
) -> DataFrame:
    """Find spellings that match an asset's keyword only after normalization (case, Unicode form, trimming).

    ``n_missed`` counts the posts with the spelling that do not match the asset in any other way.
    """
    spellings = (
        with_matched_assets(posts, rules, cutoff)
        .select("assets", explode(distinct_keywords()).alias("spelling"))
        .groupBy("spelling", "assets")
        .count()
    )
    rule_keywords = rules.select("asset", explode("keywords").alias("spelling"))
    normalized_keywords = rule_keywords.select(
        "asset", normalize_keyword("spelling").alias("folded")
    ).distinct()
    candidates = spellings.withColumn("folded", normalize_keyword("spelling")).join(
        normalized_keywords, "folded"
    )
    missed_count = when(array_contains("assets", col("asset")), 0).otherwise(
        col("count")
    )
    totals = candidates.groupBy("asset", "spelling", "folded").agg(
        F.sum("count").alias("n_rows"), F.sum(missed_count).alias("n_missed")
    )
    return totals.filter(col("folded") != "").join(
        rule_keywords, ["asset", "spelling"], "left_anti"
    )


def suggest_keywords(
    posts: DataFrame,
    rules: DataFrame,
    cutoff: datetime | None = CUTOFF,
    n: int = 10,
    min_posts: int = 3,
) -> DataFrame:
    """Return the top ``n`` new keywords per tracked asset, ranked by the Jaccard similarity of their post sets."""
    # A null asset or keyword acts as a wildcard, so a single scan also produces the marginal counts.
    wildcard = array(lit(None).cast("string"))
    counts = materialize(
        with_matched_assets(posts, filter_tracked_rules(rules), cutoff)
        .select("top_keywords", explode(concat("assets", wildcard)).alias("asset"))
        .select(
            "asset",
            explode_outer(concat(distinct_keywords(), wildcard)).alias("keyword"),
        )
        .groupBy("asset", "keyword")
        .count()
    )
    asset_counts = counts.filter(col("keyword").isNull()).select(
        "asset", col("count").alias("n_asset")
    )
    keyword_counts = counts.filter(col("asset").isNull()).select(
        "keyword", col("count").alias("n_keyword")
    )
    candidates = (
        counts.filter(col("count") >= min_posts)
        .withColumnRenamed("count", "n_both")
        .join(
            rules.select("asset", explode("keywords").alias("keyword")),
            ["asset", "keyword"],
            "left_anti",
        )
        .join(keyword_counts.filter(col("n_keyword") >= min_posts), "keyword")
        .join(asset_counts, "asset")
        .withColumn(
            "score", col("n_both") / (col("n_asset") + col("n_keyword") - col("n_both"))
        )
    )
    suggestions = top_n_per_group(candidates, ["asset"], [desc("score"), "keyword"], n)
    return suggestions.select(
        "asset", "place", "keyword", "n_both", "n_asset", "n_keyword", "score"
    )


def unassigned_sources(
    posts: DataFrame,
    asset_rules: DataFrame,
    channel_rules: DataFrame,
    cutoff: datetime | None = CUTOFF,
) -> DataFrame:
    """Find sources that map to no channel, whose matched posts are therefore missing from the features."""
    matched = with_matched_assets(posts, filter_tracked_rules(asset_rules), cutoff)
    sources = materialize(
        matched.select(
            *SOURCE_COLUMNS, TIME, posexplode_outer("assets").alias("place", "asset")
        )
        .filter(col("asset").isNotNull())
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            count_if(col("place") == 0).alias("n_rows"),
            count_distinct("asset").alias("n_assets"),
            F.max(TIME).alias("last_time"),
        )
    )
    total_rows = sources.select(F.sum("n_rows")).scalar()
    unassigned = (
        with_channels(sources, channel_rules)
        .filter(size("channels") == 0)
        .drop("channels")
    )
    return unassigned.withColumn("row_share", col("n_rows") / total_rows)


def assets_without_prices(
    posts: DataFrame,
    rules: DataFrame,
    rollups: DataFrame,
    prices: DataFrame,
    cutoff: datetime | None = CUTOFF,
) -> DataFrame:
    """Find assets that have posts or rollups but no usable price, because they lack a rule, a token or prices."""
    priced_tokens = usable_prices(prices, cutoff).select("token").distinct()
    post_counts = (
        tag_assets(posts, rules, cutoff)
        .groupBy("asset")
        .agg(count("*").alias("n_post_rows"))
    )
    rollup_counts = rollups.groupBy("asset").agg(count("*").alias("n_saved_rows"))
    reason = when(col("token").isNull(), "no_token").otherwise("no_prices")
    tokens = rules.select("asset", "token", reason.alias("reason"))
    assets = post_counts.join(rollup_counts, "asset", "full").join(
        tokens, "asset", "left"
    )
    unpriced = assets.join(priced_tokens, "token", "left_anti").fillna(
        {"reason": "no_rule"}
    )
    return fill_zero(
        unpriced.select("asset", "token", "reason", "n_post_rows", "n_saved_rows")
    )
