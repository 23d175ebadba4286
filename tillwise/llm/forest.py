"""A random forest trained with DataFrame aggregations and scored as a single SQL expression.

All trees are trained together, level by level. One aggregation per level computes the class counts per node,
feature and bin. Its output size is bounded by the forest's shape, regardless of the number of examples.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from tillwise.sources.scratch import checkpointed

# CDF of Poisson(1), used to draw the number of times an example appears in a bootstrap sample.
_POISSON_CDF = (0.3679, 0.7358, 0.9197, 0.9810, 0.9963, 0.9994)

# (bin, total weight, positive weight) tuples for one feature at one node, in ascending bin order.
Histogram = list[tuple[int, int, int]]


@dataclass
class Node:
    """A decision tree node: a leaf with its positive rate in ``share``, or a split on ``feature <= threshold``."""

    number: int = 1
    share: float = 0.5
    feature: int = 0
    threshold: int = 0
    children: tuple[Node, Node] | None = None

    def sql(self, leaf_template: str) -> str:
        """Render this subtree as SQL over the ``bins`` array, formatting each leaf node with ``leaf_template``."""
        if not self.children:
            return leaf_template.format(self)
        left_sql, right_sql = (child.sql(leaf_template) for child in self.children)
        return f"if(bins[{self.feature}] <= {self.threshold}, {left_sql}, {right_sql})"


@dataclass(frozen=True)
class RandomForest:
    """A binary random forest classifier over an array of features binned into small integers."""

    roots: list[Node]

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int = 24, max_depth: int = 7, seed: int = 0
    ) -> RandomForest:
        """Train on all ``examples``, which have ``bins``, a boolean ``label`` and an ``id`` that seeds the sampling.

        Each tree uses its own bootstrap sample, and each split considers a random subset of the non-constant
        features. Unlabelled examples are ignored. With no examples, every score is 0.5.
        """
        bootstrap_df = checkpointed(
            _bootstrap(examples.filter("label IS NOT NULL"), num_trees, seed)
        )
        roots = [Node() for _ in range(num_trees)]
        rng = random.Random(seed)
        frontier = {(tree_id, root.number): root for tree_id, root in enumerate(roots)}
        for _ in range(max_depth):
            histograms = _compute_histograms(bootstrap_df, roots)
            parents = frontier
            frontier = {}
            for (tree_id, node_id), node in parents.items():
                _split(node, histograms[tree_id, node_id], rng)
                frontier |= {
                    (tree_id, child.number): child
                    for child in node.children or ()
                    if 0 < child.share < 1
                }
            if not frontier:
                break
        return cls(roots)

    def score(self, features_col: str) -> Column:
        """Return the mean positive rate across trees for ``features_col``, which is evaluated only once."""
        sum_sql = " + ".join(root.sql("{0.share!r}D") for root in self.roots)
        return expr(
            f"transform(array({features_col}), bins -> ({sum_sql}) / {len(self.roots)})[0]"
        )


def _bootstrap(examples: DataFrame, num_trees: int, seed: int) -> DataFrame:
    """Compute the Poisson bootstrap ``weight`` of each distinct (``bins``, ``label``) pair in each ``tree``."""
    samples = examples.selectExpr(
        "bins", "label", "id", f"explode(sequence(0, {num_trees - 1})) AS tree"
    )
    samples = samples.withColumn(
        "chance", expr(f"pmod(xxhash64({seed}, tree, id), 1000000) / 1e6")
    )
    sample_count_sql = " + ".join(f"int(chance >= {bound})" for bound in _POISSON_CDF)
    return (
        samples.groupBy("tree", "bins", "label")
        .agg(expr(f"sum({sample_count_sql}) AS weight"))
        .filter("weight > 0")
    )


def _compute_histograms(
    bootstrap_df: DataFrame, roots: list[Node]
) -> dict[tuple[int, int], dict[int, Histogram]]:
    """Compute the per-feature histograms of each leaf, keyed by (tree id, node id)."""
    when_clauses = " ".join(
        f"WHEN {tree_id} THEN {root.sql('{0.number}')}"
        for tree_id, root in enumerate(roots)
    )
    leaf_id = expr(f"transform(array(bins), bins -> CASE tree {when_clauses} END)[0]")
    counts = (
        bootstrap_df.withColumn("leaf", leaf_id)
        .select("tree", "leaf", "label", "weight", posexplode("bins"))
        .groupBy("tree", "leaf", "pos", "col")
        .agg(F.sum("weight"), expr("sum(if(label, weight, 0))"))
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for tree_id, node_id, feature, *bin_stats in sorted(counts.collect()):
        histograms[tree_id, node_id][feature].append(tuple(bin_stats))
    return histograms


def _split(node: Node, histograms: dict[int, Histogram], rng: random.Random) -> None:
    """Split a leaf in place to minimise Gini impurity, unless it is pure or all its features are constant."""
    if not histograms:
        return
    _, total_weight, total_positive = map(sum, zip(*histograms[0], strict=True))
    node.share = total_positive / total_weight
    splittable_features = [
        feature for feature, histogram in histograms.items() if len(histogram) > 1
    ]
    candidate_splits = []
    for feature in rng.sample(
        splittable_features,
        min(len(splittable_features), math.ceil(math.sqrt(len(histograms)))),
    ):
        left_weight = left_positive = 0
        for threshold, bin_weight, bin_positive in histograms[feature][:-1]:
            left_weight = left_weight + bin_weight
            left_positive = left_positive + bin_positive
            left_rate = left_positive / left_weight
            right_rate = (total_positive - left_positive) / (total_weight - left_weight)
            impurity = left_weight * left_rate * (1 - left_rate) + (
                total_weight - left_weight
            ) * right_rate * (1 - right_rate)
            candidate_splits.append(
                (impurity, feature, threshold, left_rate, right_rate)
            )
    if candidate_splits and 0 < node.share < 1:
        _, node.feature, node.threshold, left_rate, right_rate = min(candidate_splits)
        node.children = Node(2 * node.number, left_rate), Node(
            2 * node.number + 1, right_rate
        )
