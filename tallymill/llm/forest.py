"""A random forest trained with MLlib and evaluated with native Spark SQL expressions."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.plans.scratch import materialize, scratch_path


class Node(NamedTuple):
    """A decision tree node. `share` is the fraction of its training examples that are positive.

    `low` and `high` are the left and right child indices. A leaf points to itself.
    """

    feature: int
    threshold: float
    low: int
    high: int
    share: float


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    return F.from_json(F.lit(str(list(values))), f"array<{element_type}>")


@dataclass(frozen=True)
class Forest:
    """A random forest stored as a flat node list, root indices and the maximum tree depth."""

    nodes: list[Node]
    roots: list[int]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""
        field_types = "int", "double", "int", "int", "double"
        feature, threshold, left, right, positive_rate = map(
            _array_literal, zip(*self.nodes, strict=True), field_types
        )

        def mean_probability(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = values[feature[node]] <= threshold[node]
                return F.when(goes_left, left[node]).otherwise(right[node])

            def add_tree_score(acc: Column, root: Column) -> Column:
                leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
                return acc + positive_rate[leaf]

            return F.aggregate(
                _array_literal(self.roots, "int"), F.lit(0.0), add_tree_score
            ) / len(self.roots)

        # Bind the features to a lambda argument so they are evaluated once, not at every node.
        return F.transform(F.array(features), mean_probability)[0]


def train_forest(examples: DataFrame, n_trees: int, max_depth: int) -> Forest:
    """Train on a `features` array and boolean `label`. With no examples, every score is 1."""
    spark = examples.sparkSession
    examples = materialize(
        examples.withColumn("label", F.col("label").cast("double")), "examples"
    )
    positive_rate = examples.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
    if positive_rate in (0, 1):
        return Forest([Node(0, 0.0, 0, 0, positive_rate)], [0], 0)

    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    model_path = scratch_path(spark, "forest")
    classifier.fit(
        examples.withColumn("features", array_to_vector("features"))
    ).write().save(model_path)
    rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    node_indices = {(row.treeID, row.id): index for index, row in enumerate(rows)}
    nodes = [
        Node(
            feature=max(row.split.featureIndex, 0),
            threshold=next(iter(row.split.leftCategoriesOrThreshold), 0.0),
            low=node_indices.get((row.treeID, row.leftChild), index),
            high=node_indices.get((row.treeID, row.rightChild), index),
            share=row.impurityStats[1] / max(sum(row.impurityStats), 1),
        )
        for index, row in enumerate(rows)
    ]
    return Forest(
        nodes, [node_indices[tree_id, 0] for tree_id in range(n_trees)], max_depth
    )
