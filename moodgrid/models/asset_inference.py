"""Predict which asset a post is about from its keywords, training on posts labelled with an asset's topic.

The model is naive Bayes, stored as a table of ``(keyword, asset, weight)``. Training is an aggregation and
inference is a join, so the vocabulary can be of any size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    lit,
    log,
    log1p,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from moodgrid.defaults import CUTOFF
from moodgrid.functions.evaluation import evaluate_once
from moodgrid.functions.text import distinct_keywords
from moodgrid.functions.time import since
from moodgrid.models.store import ModelStore
from moodgrid.operators.joins import skew_aware_join
from moodgrid.operators.matching import disable_keywords, with_matched_assets
from moodgrid.schemas import TIME
from moodgrid.session import materialize

# Sentinel keyword added to every training post, so its weights are the assets' log priors. No real keyword is empty.
_ALL_POSTS_KEY = ""


def labelled_posts(
    posts: DataFrame, rules: DataFrame, cutoff: datetime | None = CUTOFF
) -> DataFrame:
    """Return posts that have ``keywords`` and match at most one asset by topic, with that asset as ``topic_asset``."""
    matched_df = (
        with_matched_assets(posts, disable_keywords(rules), cutoff)
        .withColumn("assets", evaluate_once(col("assets")))
        .withColumn("keywords", evaluate_once(sort_array(distinct_keywords())))
    )
    valid_df = matched_df.filter((size("keywords") > 0) & (size("assets") <= 1))
    return valid_df.select(
        "post_id", TIME, get("assets", 0).alias("topic_asset"), "keywords"
    )


def keyword_weights(labelled_df: DataFrame, smoothing: float = 5.0) -> DataFrame:
    """Compute each keyword's contribution to the log odds of each asset it co-occurs with.

    A keyword's distribution over assets is smoothed with ``smoothing`` pseudocounts, allocated by the priors.
    Unobserved (keyword, asset) pairs then have a weight of 0 and need no row.
    """
    examples = labelled_df.filter(col("topic_asset").isNotNull())
    exploded_df = examples.withColumn(
        "keyword", explode(array_append("keywords", _ALL_POSTS_KEY))
    )
    counts = materialize(
        exploded_df.groupBy("keyword", col("topic_asset").alias("asset")).count()
    )
    asset_counts = counts.filter(col("keyword") == _ALL_POSTS_KEY)
    priors = asset_counts.select(
        "asset",
        (col("count") / asset_counts.select(F.sum("count")).scalar()).alias("prior"),
    )
    evidence = log1p(col("count") / (smoothing * col("prior")))
    weight = when(col("keyword") == _ALL_POSTS_KEY, log("prior")).otherwise(evidence)
    return counts.join(priors, "asset").select(
        "keyword", "asset", weight.alias("weight")
    )


def _priors(weights: DataFrame) -> Column:
    """Return a sorted array of the model's assets and their log priors. There is at most one entry per asset rule."""
    entries = sort_array(collect_list(struct("asset", "weight")))
    return weights.filter(col("keyword") == _ALL_POSTS_KEY).select(entries).scalar()


def _weight_lists(weights: DataFrame) -> DataFrame:
    """Return one row per keyword, with a dense ``weights`` array in the same order as the priors."""
    weight_maps = weights.groupBy("keyword").agg(
        map_from_entries(collect_list(struct("asset", "weight"))).alias("known")
    )
    dense_weights = transform(
        "priors.asset", lambda asset: coalesce(col("known")[asset], lit(0.0))
    )
    return weight_maps.withColumn("priors", _priors(weights)).select(
        "keyword", dense_weights.alias("weights")
    )


def predict_assets(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace ``keywords`` with the ``predicted_asset`` and its probability, ``confidence``.

    Each distinct list of keywords is scored once, for all assets together.
    """
    exploded_df = (
        df.select("keywords").distinct().withColumn("keyword", explode("keywords"))
    )
    weighted_df = skew_aware_join(
        exploded_df, _weight_lists(weights), "keyword", "left"
    )
    evidence_df = weighted_df.groupBy("keywords").agg(
        collect_list("weights").alias("evidence")
    )
    scores = aggregate(
        "evidence", "priors.weight", lambda acc, x: zip_with(acc, x, lambda a, b: a + b)
    )
    scored_df = evidence_df.withColumn("priors", _priors(weights)).withColumn(
        "scores", scores
    )
    softmax_denominator = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - col("best"))
    )
    predictions = scored_df.withColumn("best", array_max("scores")).select(
        "keywords",
        get(
            "priors.asset", array_position("scores", col("best")).cast("int") - 1
        ).alias("predicted_asset"),
        try_divide(lit(1), softmax_denominator).alias("confidence"),
    )
    return skew_aware_join(df, predictions, "keywords").drop("keywords")


def train_asset_model(
    labelled_df: DataFrame, split_time: datetime, store: ModelStore
) -> DataFrame:
    """Train on posts before ``split_time`` and save the weights with their accuracy on the remaining posts.

    Returns the predictions for those holdout posts.
    """
    weights = materialize(keyword_weights(labelled_df.filter(~since(split_time))))
    predictions = materialize(
        predict_assets(labelled_df.filter(since(split_time)), weights)
    )
    is_correct = (col("predicted_asset") == col("topic_asset")).cast("int")
    holdout_metrics = predictions.select(
        count(is_correct).alias("n_rows"), avg(is_correct).alias("accuracy")
    )
    if not store.declines(weights):
        store.save(weights, holdout_metrics.first().asDict())
    return predictions


def infer_assets(labelled_df: DataFrame, store: ModelStore) -> DataFrame:
    """Score posts with the saved model."""
    return predict_assets(labelled_df, store.spark.read.parquet(store.location))
