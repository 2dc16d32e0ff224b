"""A random forest over small integer features, grown by aggregation and applied as one expression.

All trees grow together, a level per pass. A pass sums the examples into a histogram per node and
feature, and only each node's best split leaves the cluster. The finished trees are nested ``IF``
expressions, so scoring stays inside generated code.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, sequence, struct

from deskflow.llm.sampling import hash_uniform

# The distribution function of a Poisson count with mean one: how often a bootstrap takes a row.
_POISSON_CDF = (0.3679, 0.7358, 0.9197, 0.9810, 0.9963)
_FEATURE_FRACTION = 0.35


@dataclass
class DecisionTree:
    """Node 1 is the root. A split at ``n`` sends values up to its bound to ``2n``, others next."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    positive_share: dict[int, float] = field(default_factory=lambda: {1: 0.5})

    def sql(self, values: dict[int, object], node: int = 1) -> str:
        """The expression that gives the value of the leaf that a row reaches."""
        if node not in self.splits:
            return str(values[node])
        feature, bound = self.splits[node]
        low = self.sql(values, 2 * node)
        high = self.sql(values, 2 * node + 1)
        return f"IF({feature} <= {bound}, {low}, {high})"


@dataclass(frozen=True)
class RandomForest:
    """Trees that vote with the share of positive examples in their leaves."""

    trees: Sequence[DecisionTree]

    def probability(self) -> Column:
        """The mean vote, from the feature columns that the forest was trained on."""
        votes = (
            tree.sql(
                {node: f"{share!r}D" for node, share in tree.positive_share.items()}
            )
            for tree in self.trees
        )
        return expr(" + ".join(votes)) / len(self.trees)


def _find_best_splits(
    reached: DataFrame, features: Sequence[str], min_leaf: int, seed: int
) -> list[Row]:
    """For each node, the cut with the least Gini impurity among a random share of the features."""
    histograms = (
        reached.unpivot(
            ["tree", "node", "times", "hits"], list(features), "feature", "bound"
        )
        .filter(hash_uniform("tree", "node", "feature", lit(seed)) < _FEATURE_FRACTION)
        .groupBy("tree", "node", "feature", "bound")
        .agg(F.sum("times").alias("times"), F.sum("hits").alias("hits"))
    )
    whole = Window.partitionBy("tree", "node", "feature")
    low = {name: F.sum(name).over(whole.orderBy("bound")) for name in ("times", "hits")}
    sides = {f"low_{name}": total for name, total in low.items()}
    sides |= {
        f"high_{name}": F.sum(name).over(whole) - total for name, total in low.items()
    }
    gain = expr(
        "pow(low_hits / low_times - high_hits / high_times, 2) / (1 / low_times + 1 / high_times)"
    )
    best = F.max(struct(gain.alias("gain"), "feature", "bound", *sides)).alias("best")
    return (
        histograms.withColumns(sides)
        .filter(least("low_times", "high_times") >= min_leaf)
        .groupBy("tree", "node")
        .agg(best)
        .select("tree", "node", "best.*")
        .filter("gain > 0")
        .collect()
    )


def train_forest(
    examples: DataFrame,
    features: Sequence[str],
    trees: int = 24,
    depth: int = 7,
    min_leaf: int = 2,
    seed: int = 0,
) -> RandomForest:
    """Grow a forest on a stored table of ``example_id``, boolean ``label`` and ``features``.

    Each tree sees its own bootstrap sample, drawn by hash of the id, so reruns agree. Without any
    example every vote is one half.
    """
    base_rate = examples.selectExpr("coalesce(avg(int(label)), 0.5D)").first()[0]
    forest = RandomForest(
        [DecisionTree(positive_share={1: base_rate}) for _ in range(trees)]
    )
    draw = hash_uniform("example_id", "tree", lit(seed))
    bagged = (
        examples.withColumn("tree", explode(sequence(lit(0), lit(trees - 1))))
        .withColumn("times", sum((draw >= step).cast("long") for step in _POISSON_CDF))
        .withColumn("hits", col("times") * col("label").cast("long"))
        .filter("times > 0")
    )
    for level in range(depth):
        # A leaf that is not pure is tried again in each pass, with other features.
        routes = (
            tree.sql(
                {
                    n: n if 0 < share < 1 else 0
                    for n, share in tree.positive_share.items()
                }
            )
            for tree in forest.trees
        )
        cases = " ".join(
            f"WHEN {number} THEN {route}" for number, route in enumerate(routes)
        )
        reached = bagged.withColumn(
            "node", explode(expr(f"array(CASE tree {cases} END)"))
        )
        splits = _find_best_splits(
            reached.filter("node > 0"), features, min_leaf, seed * depth + level
        )
        for split in splits:
            tree = forest.trees[split.tree]
            tree.splits[split.node] = split.feature, split.bound
            tree.positive_share[2 * split.node] = split.low_hits / split.low_times
            tree.positive_share[2 * split.node + 1] = split.high_hits / split.high_times
    return forest
