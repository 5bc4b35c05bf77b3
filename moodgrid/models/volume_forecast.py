"""Forecast each asset's post volume one hour ahead."""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    greatest,
    hour,
    lit,
    sin,
    sqrt,
)

from moodgrid.defaults import HOUR
from moodgrid.functions.time import since, timestamp
from moodgrid.models.store import ModelStore
from moodgrid.operators.cleaning import filter_assets
from moodgrid.operators.rollup import bucket_column
from moodgrid.operators.series import LookbackWindow, densify, fill_zero
from moodgrid.schemas import TIME
from moodgrid.session import materialize

# Window lengths, in hours, of the level features (trailing mean volume).
LEVEL_HOURS = (1, 2, 6, 24, 168)
# Frequencies, in cycles per day, of the Fourier terms that model daily seasonality.
HARMONICS = (1, 2)


def _hourly_volumes(matches: DataFrame, split: datetime, end: datetime) -> DataFrame:
    """Return the zero-filled hourly volume up to ``end`` for each asset that has a match before ``split``."""
    hourly = materialize(
        matches.filter(~since(end))
        .groupBy("asset", bucket_column(HOUR))
        .agg(count("*").alias("volume"))
    )
    train_assets = hourly.filter(~since(split)).select("asset").distinct()
    last_hours = train_assets.select("asset", timestamp(end - HOUR).alias(TIME))
    return fill_zero(
        densify(
            filter_assets(hourly, train_assets).join(
                last_hours, ["asset", TIME], "full"
            ),
            HOUR,
        )
    )


def forecast_examples(matches: DataFrame, split: datetime, end: datetime) -> DataFrame:
    """Build one example per asset and hour before ``end``, with ``features`` computed only from earlier hours.

    The features are trailing mean volumes, plus daily Fourier terms multiplied by the long-run mean. All scale with
    the asset's volume, so one model serves every asset. ``naive_volume`` is the volume a day earlier.
    """
    lookback = LookbackWindow(
        _hourly_volumes(matches, split, end), HOUR, max(LEVEL_HOURS)
    )
    levels = {
        f"level_{hours}": avg("volume").over(lookback.steps_ago(hours, 1))
        for hours in LEVEL_HOURS
    }
    lagged = fill_zero(
        lookback.own_rows(
            lookback.rows.withColumns(
                levels | {"naive_volume": lookback.earlier("volume", 24)}
            )
        )
    )
    long_run_mean = col(f"level_{max(LEVEL_HOURS)}")
    angle = hour(TIME) * (2 * math.pi / 24)
    fourier_terms = [
        long_run_mean * trig_fn(angle * harmonic)
        for harmonic in HARMONICS
        for trig_fn in (sin, cos)
    ]
    examples = lagged.select(
        "asset",
        TIME,
        "volume",
        "naive_volume",
        array(*levels, *fourier_terms).alias("inputs"),
        col("volume").alias("label"),
        (1 / (long_run_mean + 1)).alias("weight"),
    )
    return materialize(examples).withColumn("features", array_to_vector(col("inputs")))


def _with_forecast(examples: DataFrame, model: LinearRegressionModel) -> DataFrame:
    forecast = greatest(col("prediction"), lit(0.0)).alias("forecast_volume")
    return model.transform(examples).select(
        "asset", TIME, "volume", "naive_volume", forecast
    )


def train_volume_model(examples: DataFrame, split: datetime, store: ModelStore) -> None:
    """Fit on the hours before ``split``, and save the model with its holdout RMSE and that of the naive baseline.

    The variance of a count grows with its mean, so hours are weighted by the inverse of the asset's long-run mean.
    """
    train_df = examples.filter(~since(split))
    if store.declines(train_df):
        return
    model = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight").fit(
        train_df
    )
    metrics = _with_forecast(examples.filter(since(split)), model).select(
        count("*").alias("n_rows"),
        sqrt(avg((col("forecast_volume") - col("volume")) ** 2)).alias("rmse"),
        sqrt(avg((col("naive_volume") - col("volume")) ** 2)).alias("naive_rmse"),
    )
    store.save(model, metrics.first().asDict())


def forecast_volume(examples: DataFrame, store: ModelStore) -> DataFrame:
    """Return the saved model's ``forecast_volume`` for each example, with the actual volume and naive baseline."""
    if not store.has_model:
        return examples.selectExpr(
            "asset",
            TIME,
            "volume",
            "naive_volume",
            "double(naive_volume) AS forecast_volume",
        )
    return _with_forecast(examples, LinearRegressionModel.load(store.location))
