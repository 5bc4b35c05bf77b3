"""Platt scaling: fit a logistic curve that maps raw scores to label probabilities."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, count_if, exp

# Histogram bins have this width near 0 and grow to 1% of the score, giving a few thousand bins in total.
_FINEST_BIN = 1e-4
_BIN_GROWTH = 0.01


@dataclass(frozen=True)
class Calibration:
    slope: float
    intercept: float

    def probability(self, score: Column) -> Column:
        return 1 / (1 + exp(-(self.slope * score + self.intercept)))


def fit_calibration(df: DataFrame, score: Column, label: Column) -> Calibration:
    """Fit a non-decreasing calibration curve for the boolean ``label`` to a score histogram of all rows.

    Single-class input yields a constant probability favouring that class; empty input favours false.
    """
    scale = _FINEST_BIN / _BIN_GROWTH
    bins = (
        df.groupBy(F.round(asinh(score / scale) / _BIN_GROWTH))
        .agg(count_if(label), count_if(~label))
        .collect()
    )
    n_true, n_false = (sum(row[column] for row in bins) for column in (1, 2))
    if not n_true or not n_false:
        return Calibration(
            0.0, math.log(n_true + 1) if n_true else -math.log(n_false + 2)
        )
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    y_pos = (n_true + 1) / (n_true + 2)
    y_neg = 1 / (n_false + 2)
    points = [
        (scale * math.sinh(i * _BIN_GROWTH), pos + neg, pos * y_pos + neg * y_neg)
        for i, pos, neg in sorted(bins)
    ]
    baseline = Calibration(0.0, math.log(n_true / n_false))
    curve = _maximise_likelihood(points, baseline)
    return curve if curve.slope > 0 else baseline


def _maximise_likelihood(
    points: list[tuple[float, int, float]], curve: Calibration
) -> Calibration:
    """Run Newton's method with step halving on (score, row count, smoothed positive count) points."""

    def loss(candidate: Calibration) -> float:
        margins = (
            (candidate.slope * x + candidate.intercept, n, n_pos)
            for x, n, n_pos in points
        )
        return sum(
            n * (max(z, 0) + math.log1p(math.exp(-abs(z)))) - n_pos * z
            for z, n, n_pos in margins
        )

    for _ in range(100):
        fitted = [
            (x, n, n_pos, (1 + math.tanh((curve.slope * x + curve.intercept) / 2)) / 2)
            for x, n, n_pos in points
        ]
        g0, g1 = (
            sum((n * p - n_pos) * x**power for x, n, n_pos, p in fitted)
            for power in (0, 1)
        )
        h0, h1, h2 = (
            sum(n * p * (1 - p) * x**power for x, n, _, p in fitted)
            for power in (0, 1, 2)
        )
        h0, h2 = h0 + 1e-9, h2 + 1e-9
        determinant = h0 * h2 - h1 * h1
        slope_step, intercept_step = (h0 * g1 - h1 * g0) / determinant, (
            h2 * g0 - h1 * g1
        ) / determinant
        candidates = (
            Calibration(
                curve.slope - slope_step / 2**k, curve.intercept - intercept_step / 2**k
            )
            for k in range(30)
        )
        loss_threshold = loss(curve) - 1e-9
        next_curve = next(
            (candidate for candidate in candidates if loss(candidate) < loss_threshold),
            None,
        )
        if next_curve is None:
            break
        curve = next_curve
    return curve
