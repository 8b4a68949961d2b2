"""Random forest training and inference using only DataFrame functions.

Each job grows all trees by one level: examples are aggregated into histograms per node and feature, window functions
compute the Gini impurity of every split, and only the best split per node is collected to the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.session import reliable_checkpoint

_POISSON_CDF = list(accumulate(exp(-1) / factorial(count) for count in range(7)))


@dataclass(frozen=True)
class RandomForest:
    """A random forest stored as arrays indexed by tree and node.

    Each node has a split ``feature`` (-1 for a leaf), a ``threshold`` and a fraction of positive examples, ``share``.
    The root is node 1. The children of node ``n`` are ``2n`` for values up to the threshold, and ``2n + 1`` otherwise.
    """

    depth: int
    feature: list[list[int]]
    threshold: list[list[int]]
    share: list[list[float]]

    def probability(self, features: Column) -> Column:
        """Predict the positive-class probability for a feature array by averaging the leaf values across trees."""
        node_probs = _constant_lookup(self.share, "double")
        tree_ids = F.sequence(F.lit(0), F.lit(len(self.share) - 1))
        total = F.aggregate(
            tree_ids,
            F.lit(0.0),
            lambda acc, tree: acc + node_probs[tree][self.node(features, tree)],
        )
        return total / len(self.share)

    def node(self, features: Column, tree: Column) -> Column:
        """Return the index of the leaf that a feature array reaches in ``tree``."""
        feature = _constant_lookup(self.feature, "int")[tree]
        threshold = _constant_lookup(self.threshold, "int")[tree]

        def descend(node: Column, _: Column) -> Column:
            goes_right = features[feature[node]] > threshold[node]
            return F.when(feature[node] < 0, node).otherwise(
                2 * node + goes_right.cast("int")
            )

        return F.aggregate(F.sequence(F.lit(1), F.lit(self.depth)), F.lit(1), descend)


def fit_random_forest(
    examples: DataFrame,
    num_trees: int = 32,
    max_depth: int = 7,
    feature_fraction: float = 0.5,
    seed: int = 0,
) -> RandomForest:
    """Fit a random forest on ``features``, an array of small integers, and a boolean ``label``.

    Each tree uses a Poisson bootstrap sample of the examples, and each node samples ``feature_fraction`` of the
    features. Both samples are hash-based, so the forest doesn't depend on partitioning or task retries. With no
    examples, every predicted probability is 0.5.
    """
    forest = RandomForest(
        max_depth,
        *(
            [[default] * (2 << max_depth) for _ in range(num_trees)]
            for default in (-1, 0, 0.5)
        ),
    )
    example_counts = examples.groupBy("features", "label").count()
    uniform_sql = f"shiftrightunsigned(xxhash64(features, label, tree, copy, {seed}), 11) / {2**53}D"
    poisson_sql = f"size(filter(array({', '.join(f'{prob}D' for prob in _POISSON_CDF)}), step -> step <= lot))"
    weight_sql = f"aggregate(transform(sequence(1, count), copy -> {uniform_sql}), 0, (sum, lot) -> sum + {poisson_sql}) AS weight"
    examples_per_tree = example_counts.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1)))
    )
    bagged = reliable_checkpoint(
        examples_per_tree.selectExpr("features", "label", "tree", weight_sql).filter(
            "weight > 0"
        )
    )
    for tree, root_prob in (
        bagged.groupBy("tree")
        .agg(F.expr("sum(weight * int(label)) / sum(weight)"))
        .collect()
    ):
        forest.share[tree][1] = root_prob
    for level in range(max_depth):
        node_examples = bagged.withColumn(
            "node", forest.node(F.col("features"), F.col("tree"))
        )
        splits = _best_splits(
            node_examples.filter(f"node >= {1 << level}"), feature_fraction, seed
        ).collect()
        for tree, node, feature, threshold, *child_probs in splits:
            forest.feature[tree][node], forest.threshold[tree][node] = (
                feature,
                threshold,
            )
            forest.share[tree][2 * node : 2 * node + 2] = child_probs
        if not splits:
            break
    return forest


def _best_splits(
    node_examples: DataFrame, feature_fraction: float, seed: int
) -> DataFrame:
    """Find each impure node's best split on its sampled features, falling back to the rest if none can split it."""
    values = node_examples.selectExpr(
        "tree", "node", "label", "weight", "posexplode(features) AS (feature, value)"
    )
    sums = (
        F.expr("sum(weight) AS weight"),
        F.expr("sum(weight * int(label)) AS positive"),
    )
    histograms = (
        values.groupBy("tree", "node", "feature", "value")
        .agg(*sums)
        .repartition("tree", "node")
    )
    partition_sql = "PARTITION BY tree, node, feature"
    split_stats = histograms.selectExpr(
        "*",
        f"sum(weight) OVER ({partition_sql} ORDER BY value) AS low",
        f"sum(positive) OVER ({partition_sql} ORDER BY value) AS low_positive",
        f"sum(weight) OVER ({partition_sql}) AS all",
        f"sum(positive) OVER ({partition_sql}) AS all_positive",
    )
    splits = split_stats.filter(
        "low < all AND all_positive BETWEEN 1 AND all - 1"
    ).selectExpr(
        "*",
        "low_positive / low AS low_share",
        "(all_positive - low_positive) / (all - low) AS high_share",
    )
    not_sampled_sql = f"pmod(xxhash64(tree, node, feature, {seed}), 1000) >= {feature_fraction * 1000}"
    impurity_sql = "low * low_share * (1 - low_share) + (all - low) * high_share * (1 - high_share)"
    best_split_sql = f"min_by(struct(feature, value, low_share, high_share), struct({not_sampled_sql}, {impurity_sql}, feature, value))"
    return (
        splits.groupBy("tree", "node")
        .agg(F.expr(f"{best_split_sql} AS best"))
        .select("tree", "node", "best.*")
    )


def _constant_lookup(values: list[list], sql_type: str) -> Column:
    """Build a nested array literal from JSON, which Spark parses once, to avoid one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<array<{sql_type}>>")
