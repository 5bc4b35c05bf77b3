"""Queries that train a model, save it with its evaluation metrics, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from moodgrid.defaults import DAY
from moodgrid.functions.time import since
from moodgrid.models import (
    asset_inference,
    emotions,
    feature_selection,
    price_direction,
    themes,
    volume_forecast,
)
from moodgrid.models.store import ModelStore
from moodgrid.operators.features import build_features
from moodgrid.plans.extraction import extract_rollups
from moodgrid.queries.inputs import TRAINING_END, Inputs
from moodgrid.session import new_scratch_path


def _new_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_scratch_path(spark, "model"))


def impute_missing_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on emotion scores and predict sentiment for posts outside the training set."""
    posts = emotions.filter_fully_scored(Inputs(spark, data_dir).recent_posts)
    store = _new_store(spark)
    emotions.train_sentiment_model(posts, TRAINING_END, store)
    return emotions.impute_sentiment(
        posts.filter(~emotions.is_sentiment_example(TRAINING_END)), store
    )


def emotion_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts into six emotion profiles."""
    posts = emotions.filter_fully_scored(Inputs(spark, data_dir).recent_posts)
    store = _new_store(spark)
    emotions.train_profiles(posts, store)
    return emotions.assign_profiles(posts, store)


def emotion_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the 24 emotion scores."""
    return emotions.principal_components(
        emotions.filter_fully_scored(Inputs(spark, data_dir).recent_posts)
    )


def predict_price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from recent posts whether an asset's price will be higher in four hours."""
    tables = Inputs(spark, data_dir)
    store = _new_store(spark)
    examples = price_direction.direction_examples(
        tables.matches, tables.asset_rules, tables.usable_prices
    )
    price_direction.train_direction_model(examples, TRAINING_END, store)
    return price_direction.predict_direction(
        examples.filter(since(TRAINING_END)), store
    )


def forecast_asset_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each asset's volume one hour ahead, for every hour of the week after training."""
    store = _new_store(spark)
    examples = volume_forecast.forecast_examples(
        Inputs(spark, data_dir).matches, TRAINING_END, TRAINING_END + 7 * DAY
    )
    volume_forecast.train_volume_model(examples, TRAINING_END, store)
    return volume_forecast.forecast_volume(examples.filter(since(TRAINING_END)), store)


def infer_asset_from_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the asset of each post after the training period from its keywords."""
    tables = Inputs(spark, data_dir)
    labelled_posts = asset_inference.labelled_posts(tables.posts, tables.asset_rules)
    return asset_inference.train_asset_model(
        labelled_posts, TRAINING_END, _new_store(spark)
    )


def keyword_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword theme's daily share of posts per asset."""
    tables = Inputs(spark, data_dir)
    store = _new_store(spark)
    keyword_sets = themes.keyword_sets(tables.matches, tables.asset_rules)
    themes.train_themes(keyword_sets, store)
    return themes.theme_shares(keyword_sets, store)


def select_predictive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten feature columns that jointly best explain the next hour's return."""
    tables = Inputs(spark, data_dir)
    features = build_features(
        extract_rollups(tables.posts, tables.asset_rules), tables.channel_rules
    )
    return feature_selection.select_features(
        features, tables.asset_rules, tables.usable_prices, TRAINING_END
    )
