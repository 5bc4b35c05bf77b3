"""A random forest (Breiman, 2001) for small integer features, trained and scored with built-in functions only.

All trees are trained together, one level per pass: examples are counted by tree, node, feature and value, and only
each node's best split is collected. The trees are embedded in the query plan as arrays, so scoring needs no join.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    dense_rank,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
)

from moodgrid.functions.evaluation import evaluate_once
from moodgrid.llm.columns import array_literal, uniform
from moodgrid.session import materialize

_LEAF = -1
# Poisson(1) CDF: the probability that an example appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(8)))


@dataclass(frozen=True)
class Forest:
    """Decision trees stored as lists indexed by node. The root is node 1; node n has children 2n and 2n + 1.

    Values above a node's threshold go to the right child. ``shares`` holds each node's fraction of positive labels.
    """

    features: list[list[int]]
    thresholds: list[list[int]]
    shares: list[list[float]]

    def leaf(self, tree: Column, values: Column) -> Column:
        """Return the leaf node that the feature vector ``values`` reaches in the tree at index ``tree``."""
        features, thresholds = (
            array_literal(table, "array<int>")[tree]
            for table in (self.features, self.thresholds)
        )
        depth = len(self.features[0]).bit_length() - 2

        def descend(node: Column, _: Column) -> Column:
            child = 2 * node + (get(values, features[node]) > thresholds[node]).cast(
                "int"
            )
            return when(features[node] == _LEAF, node).otherwise(child)

        return aggregate(array_repeat(lit(0), depth), lit(1), descend)

    def probability(self, values: Column) -> Column:
        """Predict the positive class probability by averaging the leaf probabilities over all trees."""
        probs = array_literal(self.shares, "array<double>")
        trees = sequence(lit(0), lit(len(self.shares) - 1))
        total = aggregate(
            trees,
            lit(0.0),
            lambda acc, tree: acc + probs[tree][self.leaf(tree, values)],
        )
        return total / len(self.shares)


def fit_forest(
    examples: DataFrame,
    n_features: int,
    n_trees: int = 24,
    depth: int = 7,
    seed: int = 0,
) -> Forest:
    """Train on rows with an ``id``, an array of ``n_features`` non-null ``values``, and a boolean ``label``.

    Each tree uses a bootstrap sample, and each node picks the split with the lowest Gini impurity among
    sqrt(``n_features``) random features. All randomness is hash-based. With no examples, every probability is 0.5.
    """
    draw = uniform("id", "tree", lit(seed))
    weight = sum((draw >= bound).cast("int") for bound in _POISSON_CDF)
    per_tree = examples.select(
        "id",
        "values",
        "label",
        explode(sequence(lit(0), lit(n_trees - 1))).alias("tree"),
    )
    totals = F.sum(weight).alias("n"), F.sum(weight * col("label").cast("int")).alias(
        "n_true"
    )
    samples = materialize(
        per_tree.groupBy("tree", "values").agg(*totals).filter(col("n") > 0)
    )

    forest = Forest(
        *(
            [[default] * 2 ** (depth + 1) for _ in range(n_trees)]
            for default in (_LEAF, 0, 0.5)
        )
    )
    for tree, root_prob in (
        samples.groupBy("tree").agg(F.sum("n_true") / F.sum("n")).collect()
    ):
        forest.shares[tree][1] = root_prob
    for level in range(depth):
        node_samples = samples.withColumn(
            "node", evaluate_once(forest.leaf(col("tree"), col("values")))
        )
        splits = _best_splits(
            node_samples.filter(col("node") >= 2**level),
            math.ceil(math.sqrt(n_features)),
            seed,
        )
        if not splits:
            break
        for tree, node, feature, threshold, left_prob, right_prob in splits:
            forest.features[tree][node], forest.thresholds[tree][node] = (
                feature,
                threshold,
            )
            forest.shares[tree][2 * node : 2 * node + 2] = left_prob, right_prob
    return forest


def _best_splits(node_samples: DataFrame, max_features: int, seed: int) -> list[Row]:
    """Return each impure node's best split as (tree, node, feature, threshold, left and right probabilities)."""
    histogram = (
        node_samples.select(
            "tree",
            "node",
            "n",
            "n_true",
            posexplode("values").alias("feature", "value"),
        )
        .groupBy("tree", "node", "feature", "value")
        .agg(F.sum("n").alias("n"), F.sum("n_true").alias("n_true"))
        .repartition("tree", "node")
    )
    node_window = Window.partitionBy("tree", "node")
    feature_window = Window.partitionBy("tree", "node", "feature")
    low, low_true = (
        F.sum(name).over(feature_window.orderBy("value")) for name in ("n", "n_true")
    )
    high = F.sum("n").over(feature_window) - low
    high_true = F.sum("n_true").over(feature_window) - low_true
    split_stats = {
        "low": low,
        "high": high,
        "low_share": low_true / low,
        "high_share": try_divide(high_true, high),
    }
    prob_sum = col("low_share") + col("high_share")
    valid_splits = histogram.withColumns(split_stats).filter(
        (prob_sum > 0) & (prob_sum < 2)
    )
    feature_rank = dense_rank().over(
        node_window.orderBy(uniform("tree", "node", "feature", lit(seed)))
    )
    impurity = sum(
        col(side) * col(f"{side}_share") * (1 - col(f"{side}_share"))
        for side in ("low", "high")
    )
    candidates = valid_splits.withColumn("turn", feature_rank).filter(
        col("turn") <= max_features
    )
    ranked = candidates.withColumn(
        "rank", row_number().over(node_window.orderBy(impurity, "turn", "value"))
    )
    return (
        ranked.filter(col("rank") == 1)
        .select("tree", "node", "feature", "value", "low_share", "high_share")
        .collect()
    )
