"""Match posts to assets by topic id and keyword.

Terms must match exactly: case, whitespace and Unicode normalization form matter, and nulls never match.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    exists,
    explode,
    lit,
    size,
    when,
)

from moodgrid.defaults import CUTOFF
from moodgrid.functions.time import since
from moodgrid.operators.cleaning import nullify_non_finite
from moodgrid.operators.lookup import RuleIndex


def _contains_any(column: str, terms: Collection[str]) -> Column:
    return coalesce(exists(column, lambda term: term.isin(list(terms))), lit(False))


def has_topic(topic_ids: Collection[str]) -> Column:
    """Check whether a post has any of the topic ids."""
    return _contains_any("topics", topic_ids)


def has_keyword(keywords: Collection[str]) -> Column:
    """Check whether a post has any of the keywords."""
    return _contains_any("top_keywords", keywords)


def matches_asset(
    topic_ids: Collection[str],
    keywords: Collection[str] = (),
    cutoff: datetime | None = CUTOFF,
    keywords_bypass_cutoff: bool = False,
) -> Column:
    """Check whether a post matches a single asset's rule. For a whole rule table, use ``match_posts``."""
    if keywords_bypass_cutoff:
        return (since(cutoff) & has_topic(topic_ids)) | has_keyword(keywords)
    return since(cutoff) & (has_topic(topic_ids) | has_keyword(keywords))


def filter_tracked_rules(rules: DataFrame) -> DataFrame:
    """Keep the rules for assets covered by extraction: those with at least one topic id."""
    return rules.filter(size("topic_ids") > 0)


def disable_keywords(rules: DataFrame) -> DataFrame:
    """Disable keyword matching by setting every rule's keywords to null."""
    return rules.withColumn("keywords", lit(None).cast("array<string>"))


def explode_rule_terms(rules: DataFrame) -> DataFrame:
    """Explode the rules into ``(column, term, asset)`` rows, where ``column`` is the post column to search."""
    term_lists = rules.selectExpr(
        "asset",
        "stack(2, 'topics', topic_ids, 'top_keywords', keywords) AS (column, terms)",
    )
    return term_lists.select("column", explode("terms").alias("term"), "asset").dropna()


def with_matched_assets(
    posts: DataFrame,
    rules: DataFrame,
    cutoff: datetime | None = CUTOFF,
    keywords_bypass_cutoff: bool = False,
) -> DataFrame:
    """Return posts at or after ``cutoff`` with arrays of their matched assets and non-finite scores set to null.

    ``topic_assets`` and ``keyword_assets`` list the assets by match type, and ``assets`` is their deduplicated
    union. With ``keywords_bypass_cutoff``, as in legacy extracts, older posts are kept and match by keyword only.
    """
    index = RuleIndex(explode_rule_terms(rules))
    posts = nullify_non_finite(
        posts if keywords_bypass_cutoff else posts.filter(since(cutoff))
    )
    posts = index.with_labels(
        posts, {"topics": "topic_assets", "top_keywords": "keyword_assets"}
    )
    if keywords_bypass_cutoff:
        posts = posts.withColumn(
            "topic_assets", when(since(cutoff), col("topic_assets")).otherwise(array())
        )
    return posts.withColumn("assets", array_union("topic_assets", "keyword_assets"))


def tag_assets(
    posts: DataFrame,
    rules: DataFrame,
    cutoff: datetime | None = CUTOFF,
    keywords_bypass_cutoff: bool = False,
) -> DataFrame:
    """Return one row per post and ``asset`` matched by any rule, with ``by_topic`` and ``by_keyword`` flags."""
    matches = with_matched_assets(
        posts, rules, cutoff, keywords_bypass_cutoff
    ).withColumn("asset", explode(array_union("topic_assets", "keyword_assets")))
    return matches.select(
        *posts.columns,
        "asset",
        array_contains("topic_assets", col("asset")).alias("by_topic"),
        array_contains("keyword_assets", col("asset")).alias("by_keyword"),
    )


def match_posts(
    posts: DataFrame,
    rules: DataFrame,
    cutoff: datetime | None = CUTOFF,
    keywords_bypass_cutoff: bool = False,
) -> DataFrame:
    """Return the *matches*: one row per post and tracked asset, regardless of how many terms match.

    Scans the posts once, with no shuffle when the rules are inlined.
    """
    return tag_assets(
        posts, filter_tracked_rules(rules), cutoff, keywords_bypass_cutoff
    )
