"""Predict from an asset's recent posts whether its price will be higher some hours later."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit

from moodgrid.analytics.market import with_asset_prices
from moodgrid.defaults import FOUR_HOURS, HOUR
from moodgrid.functions.time import since, timestamp
from moodgrid.models.store import ModelStore
from moodgrid.operators.rollup import sentiment_total_aggs, bucket_column
from moodgrid.operators.series import LookbackWindow
from moodgrid.schemas import TIME
from moodgrid.session import materialize

# Window lengths, in hours, of the rolling mean sentiment features.
LOOKBACK_HOURS = (1, 3, 6, 12, 24)
# Pseudo-count of neutral posts that smooths each mean, so that a single post cannot make it extreme.
_PRIOR_NEUTRAL_POSTS = 2


def direction_examples(
    matches: DataFrame,
    rules: DataFrame,
    prices: DataFrame,
    horizon: timedelta = FOUR_HOURS,
) -> DataFrame:
    """Build one example per asset and hour with a scored post and a price change over the following ``horizon``.

    ``features`` uses only posts up to the end of the hour. ``known_at`` is when the ``went_up`` label is available.
    """
    hourly = (
        matches.filter(col("sentiment").isNotNull())
        .groupBy("asset", bucket_column(HOUR))
        .agg(*sentiment_total_aggs())
    )
    lookback = LookbackWindow(hourly, HOUR, max(LOOKBACK_HOURS))
    windows = [lookback.steps_ago(length - 1) for length in LOOKBACK_HOURS]
    means = [
        F.sum("sentiment_sum").over(w)
        / (F.sum("sentiment_count").over(w) + _PRIOR_NEUTRAL_POSTS)
        for w in windows
    ]
    features = lookback.own_rows(lookback.rows.withColumn("moods", array(*means)))
    with_prices = with_asset_prices(
        features, rules, prices, {"now": HOUR, "later": HOUR + horizon}
    )
    examples = with_prices.filter(col("now") != col("later")).select(
        "asset",
        TIME,
        (col(TIME) + (HOUR + horizon)).alias("known_at"),
        (col("later") > col("now")).alias("went_up"),
        "moods",
    )
    return materialize(examples).withColumns(
        {
            "features": array_to_vector(col("moods")),
            "label": col("went_up").cast("double"),
        }
    )


def train_direction_model(
    examples: DataFrame, split: datetime, store: ModelStore
) -> None:
    """Fit a logistic regression on the labels known at ``split``, and save it with its holdout ROC AUC."""
    train_df = examples.filter(col("known_at") <= timestamp(split))
    if store.declines(train_df):
        return
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    holdout_df = examples.filter(since(split))
    n_rows = holdout_df.count()
    auc = (
        BinaryClassificationEvaluator().evaluate(model.transform(holdout_df))
        if n_rows
        else None
    )
    store.save(model, {"n_rows": n_rows, "roc_area": auc})


def predict_direction(examples: DataFrame, store: ModelStore) -> DataFrame:
    """Add the saved model's ``up_probability`` to each example."""
    if not store.has_model:
        return examples.select(
            "asset", TIME, "went_up", lit(0.5).alias("up_probability")
        )
    scored = LogisticRegressionModel.load(store.location).transform(examples)
    # A model trained only on falling prices has a single class, so index 1 may be missing.
    probability = coalesce(get(vector_to_array(col("probability")), 1), lit(0.0))
    return scored.select("asset", TIME, "went_up", probability.alias("up_probability"))
