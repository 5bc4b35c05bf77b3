"""Select the feature columns that jointly best explain the forward return, using forward selection.

A least-squares fit on any subset of columns can be derived from their Gram matrix (sums of products). The examples
are therefore scanned twice, for the means and for that matrix, and every candidate is evaluated on the matrix alone.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, avg, col, posexplode, when

from moodgrid.analytics.market import with_asset_prices
from moodgrid.defaults import HOUR, QUARTER_HOUR
from moodgrid.functions.numbers import relative_change, varies
from moodgrid.functions.time import since, timestamp
from moodgrid.operators.channels import SERIES_KEY, to_double_array
from moodgrid.schemas import TIME
from moodgrid.session import create_literal_df, materialize

# Tolerance on r2 gains: smaller differences count as a tie or as no improvement.
_EPSILON = 1e-9
# A column is collinear, and adds only rounding error, if the selected ones explain all but this share of its variance.
_COLLINEARITY_TOLERANCE = 1e-11


def select_features(
    features: DataFrame,
    rules: DataFrame,
    prices: DataFrame,
    split: datetime,
    max_features: int = 10,
    period: timedelta = QUARTER_HOUR,
    horizon: timedelta = HOUR,
) -> DataFrame:
    """Return one row per selected feature, with the cumulative r2 on the training and holdout sets.

    Training uses the returns known at ``split``; steps from ``split`` onwards are held out. A step's return is
    measured from its end over ``horizon``, and all assets are pooled. Both r2 values use the training mean as the
    baseline. Selection stops early when no column improves the fit.
    """
    names = sorted(name for name in features.columns if name not in SERIES_KEY)
    vectors = features.select(*SERIES_KEY, to_double_array(names).alias("values"))
    with_prices = with_asset_prices(
        vectors, rules, prices, {"now": period, "later": period + horizon}, period
    )
    target = relative_change("now", "later")
    is_train = col(TIME) + (period + horizon) <= timestamp(split)
    labelled = with_prices.filter(target.isNotNull() & (is_train | since(split)))
    examples = materialize(
        labelled.select(
            since(split).alias("held_out"),
            array_append("values", target).alias("values"),
        )
    )
    selected = _forward_selection(
        *_sums_of_products(examples, len(names) + 1), names, max_features
    )
    return create_literal_df(
        features.sparkSession,
        selected,
        "pick_no int, column_name string, train_r2 double, holdout_r2 double",
    )


def _sums_of_products(examples: DataFrame, n_cols: int) -> np.ndarray:
    """Compute the Gram matrices of the training and holdout sets, both centred on the training means."""
    cells = examples.filter(~col("held_out")).select(
        posexplode("values").alias("place", "value")
    )
    exact_mean = when(varies("value"), avg("value")).otherwise(F.min("value"))
    means = np.zeros(n_cols)
    for index, mean in cells.groupBy("place").agg(exact_mean).collect():
        means[index] = mean

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_cols, n_cols))
        for batch in batches:
            centred = batch["values"].flatten().to_numpy().reshape(-1, n_cols) - means
            is_holdout = batch["held_out"].to_numpy(zero_copy_only=False)
            sums += [
                subset.T @ subset
                for subset in (centred[~is_holdout], centred[is_holdout])
            ]
        yield pa.record_batch(
            {"cell": np.flatnonzero(sums), "product": sums[sums != 0]}
        )

    totals = (
        examples.mapInArrow(compute_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    sums = np.zeros(2 * n_cols * n_cols)
    sums[totals[0].to_numpy()] = totals[1].to_numpy()
    return sums.reshape(2, n_cols, n_cols)


def _forward_selection(
    train: np.ndarray, holdout: np.ndarray, names: Sequence[str], max_features: int
) -> Iterator[tuple]:
    """Select features greedily with the sweep operator. The target is the last row and column of each Gram matrix."""
    residual, selected = train.copy(), []
    while len(selected) < max_features and train[-1, -1] > 0:
        unexplained = residual.diagonal()[:-1]
        is_independent = unexplained > _COLLINEARITY_TOLERANCE * train.diagonal()[:-1]
        gains = (
            residual[:-1, -1] ** 2
            / np.where(is_independent, unexplained, np.inf)
            / train[-1, -1]
        )
        if gains.max() <= _EPSILON:
            return
        best = int(np.argmax(gains >= gains.max() - _EPSILON))
        selected.append(best)
        residual -= np.outer(residual[best], residual[best]) / residual[best, best]
        coefs = np.append(np.zeros(len(names)), 1.0)
        coefs[selected] = -np.linalg.solve(
            train[np.ix_(selected, selected)], train[selected, -1]
        )
        r2 = (
            float(1 - coefs @ gram @ coefs / gram[-1, -1]) if gram[-1, -1] else None
            for gram in (train, holdout)
        )
        yield len(selected), names[best], *r2
