"""Models built on a post's 24 emotion scores: sentiment regression, k-means profiles and PCA."""

from datetime import datetime
from math import ceil

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    spark_partition_id,
    sqrt,
    when,
    zip_with,
)

from moodgrid.functions.numbers import varies
from moodgrid.functions.time import since
from moodgrid.models.store import ModelStore
from moodgrid.schemas import EMOTION_SCORES, EMOTIONS, TIME
from moodgrid.session import create_literal_df

# k-means caches each partition as one block of deserialized objects, several times its size on disk.
POSTS_PER_TASK = 200_000


def filter_fully_scored(posts: DataFrame) -> DataFrame:
    """Keep posts with all 24 emotion scores in [0, 1], as the other functions in this module expect."""
    return posts.filter(
        " AND ".join(f"{score} BETWEEN 0 AND 1" for score in EMOTION_SCORES)
    )


def _emotion_vector() -> Column:
    return array_to_vector(array(*EMOTION_SCORES)).alias("features")


def _valid_sentiment() -> Column:
    return when(col("sentiment").between(-1, 1), col("sentiment"))


def _predicted_sentiment(model: LinearRegressionModel) -> Column:
    terms = " + ".join(
        f"{score} * double('{weight}')"
        for score, weight in zip(EMOTION_SCORES, model.coefficients)
    )
    return greatest(lit(-1.0), least(lit(1.0), expr(terms) + model.intercept))


def is_sentiment_example(split: datetime) -> Column:
    """Return a predicate for training posts: those with a valid sentiment, published before ``split``."""
    return _valid_sentiment().isNotNull() & ~since(split)


def train_sentiment_model(posts: DataFrame, split: datetime, store: ModelStore) -> None:
    """Fit a linear regression of sentiment on the emotion scores, and save it with its holdout RMSE."""
    train_df = posts.filter(is_sentiment_example(split)).select(
        _emotion_vector(), col("sentiment").alias("label")
    )
    if store.declines(train_df):
        return
    model = LinearRegression(solver="normal", regParam=1e-6).fit(train_df)
    error = _predicted_sentiment(model) - _valid_sentiment()
    metrics = posts.filter(since(split)).select(
        count(error).alias("n_rows"), sqrt(avg(error**2)).alias("rmse")
    )
    store.save(model, metrics.first().asDict())


def impute_sentiment(posts: DataFrame, store: ModelStore) -> DataFrame:
    """Return each post's observed sentiment (null if invalid) and the saved model's prediction."""
    predicted = (
        _predicted_sentiment(LinearRegressionModel.load(store.location))
        if store.has_model
        else lit(0.0)
    )
    return posts.select(
        "post_id",
        TIME,
        _valid_sentiment().alias("sentiment"),
        predicted.alias("predicted_sentiment"),
    )


def _repartition_if_oversized(posts: DataFrame) -> DataFrame:
    """Repartition the posts if any partition has more than ``POSTS_PER_TASK`` rows."""
    partition_sizes = (
        posts.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    n_posts, max_partition_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if max_partition_size <= POSTS_PER_TASK:
        return posts
    n_tasks = max(
        ceil(n_posts / POSTS_PER_TASK),
        posts.sparkSession.sparkContext.defaultParallelism,
    )
    return posts.repartition(
        n_tasks,
        *(name for name in ("post_id", TIME, *EMOTION_SCORES) if name in posts.columns),
    )


def train_profiles(
    posts: DataFrame, store: ModelStore, k: int = 6, seed: int = 1
) -> None:
    """Cluster posts into ``k`` emotion profiles with k-means, and save the model with its centroids and sizes."""
    train_df = posts.select(_emotion_vector())
    if store.declines(train_df):
        return
    # The block solver fails on fewer than k distinct posts, and automatic solver selection costs an extra pass.
    model = KMeans(k=k, seed=seed, tol=1e-3, solver="row").fit(
        _repartition_if_oversized(posts).select(_emotion_vector())
    )
    profiles = [
        {
            "cluster_id": cluster_id,
            "n_rows": size,
            "centre": dict(zip(EMOTIONS, centre.tolist())),
        }
        for cluster_id, (centre, size) in enumerate(
            zip(model.clusterCenters(), model.summary.clusterSizes)
        )
    ]
    store.save(model, {"profiles": profiles})


def assign_profiles(posts: DataFrame, store: ModelStore) -> DataFrame:
    """Assign each post to the nearest saved cluster and compute its Euclidean distance to the centroid."""
    if not store.has_model:
        return posts.selectExpr(
            "post_id", TIME, "int(null) AS cluster_id", "double(null) AS distance"
        )
    model = KMeansModel.load(store.location).setPredictionCol("cluster_id")
    centres = lit([centre.tolist() for centre in model.clusterCenters()])
    diffs = zip_with(
        array(*EMOTION_SCORES),
        centres[col("cluster_id")],
        lambda score, centre: score - centre,
    )
    distance = aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff, sqrt)
    assigned = model.transform(posts.select("*", _emotion_vector()))
    return assigned.select("post_id", TIME, "cluster_id", distance.alias("distance"))


def _emotion_covariance(posts: DataFrame) -> np.ndarray | None:
    """Compute the covariance matrix using one group per matrix row. Return None if all emotions are constant."""
    scores = posts.select(
        *EMOTION_SCORES, posexplode(array(*EMOTION_SCORES)).alias("place", "value")
    )
    products = array(
        *(expr(f"sum(value * {score}) / count(*)") for score in EMOTION_SCORES)
    )
    grouped = scores.groupBy("place").agg(
        avg("value").alias("mean"),
        products.alias("products"),
        varies("value").alias("varies"),
    )
    moments = sorted(grouped.collect())
    if not any(moment.varies for moment in moments):
        return None
    means = np.array([moment.mean for moment in moments])
    return np.array([moment.products for moment in moments]) - np.outer(means, means)


def principal_components(posts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` principal components of the emotion scores, with one loading per component and emotion.

    The 24 x 24 covariance matrix is computed in a single pass and is the only data collected to the driver. Each
    component's sign is chosen so that its largest loading is positive. Returns no rows if all emotions are constant.
    """
    covariance = _emotion_covariance(posts)
    rows = []
    if covariance is not None:
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for component in range(1, k + 1):
            loadings = eigenvectors[:, -component]
            loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            share = float(eigenvalues[-component] / eigenvalues.sum())
            rows += [
                (component, emotion, loading, share)
                for emotion, loading in zip(EMOTIONS, loadings.tolist())
            ]
    schema = "component int, emotion string, loading double, variance_share double"
    return create_literal_df(posts.sparkSession, rows, schema)
