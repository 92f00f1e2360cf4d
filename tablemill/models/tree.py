"""An entropy-based decision tree with binary splits on encoded categorical or continuous features.

The tree grows level by level, with one :mod:`tablemill.models.cuts` search per level. Unlike MLlib's tree, which picks
candidate thresholds from a sample, it evaluates every threshold and breaks ties deterministically, so the same rows
always produce the same tree.
"""

from __future__ import annotations

import sys
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import FitError, SizeLimitError
from tablemill.execution import checkpoint, collect_at_most, get_shuffle_partitions
from tablemill.functions.categorical import level_at, literal_array
from tablemill.functions.numeric import all_finite, feature_vector
from tablemill.functions.sql_text import identifier, number
from tablemill.models.base import CONFIDENCE, ClassLabels, Learner, Model, Roles
from tablemill.models.cuts import SplitFinder
from tablemill.operators.metrics import PREDICTION
from tablemill.operators.preparation import build_state_table
from tablemill.primitives.moments import MAX_CLASSES
from tablemill.sources.artifacts import Savable

LEAF_DEPTH = "leaf_depth"
MAX_NODES = 1 << 18
# For larger trees, the nested conditions would generate a method too long for the JVM to compile.
MAX_NESTED_NODES = 127
_MIN_RANGES = 128


@dataclass
class Node(Savable):
    """A tree node with training row counts per class. ``feature <= cut`` routes to ``left``, otherwise ``left + 1``."""

    counts: Sequence[int]
    depth: int = 0
    feature: str | None = None
    cut: float | None = None
    left: int | None = None


def _build_leaf_case_sql(nodes: Sequence[Node], position: int = 0) -> str:
    """Build a nested SQL expression that returns the index of a row's leaf."""
    node = nodes[position]
    if node.feature is None:
        return str(position)
    left_condition = f"{identifier(node.feature)} <= {number(node.cut)}"
    return f"IF({left_condition}, {_build_leaf_case_sql(nodes, node.left)}, {_build_leaf_case_sql(nodes, node.left + 1)})"


def _build_leaf_lookup(
    nodes: Sequence[Node], features: Sequence[str], point: Column
) -> Column:
    """Build a row's leaf index from array lookups, which works for any tree size. Leaves point to themselves."""
    transitions = [
        (
            (features.index(node.feature), node.cut, node.left)
            if node.feature
            else (0, sys.float_info.max, position)
        )
        for position, node in enumerate(nodes)
    ]
    feature_indices, thresholds, left_children = map(
        literal_array, zip(*transitions), ("int", "double", "int")
    )

    def descend(node_index: Column, _: Column) -> Column:
        return left_children[node_index] + (
            point[feature_indices[node_index]] > thresholds[node_index]
        ).cast("int")

    return F.aggregate(F.array_repeat(F.lit(0), nodes[-1].depth), F.lit(0), descend)


@dataclass(frozen=True)
class TreeModel(Model):
    """Predicts the majority class of the row's leaf, adding its proportion as ``confidence``, and ``leaf_depth``.

    Nodes are stored in breadth-first order.
    """

    features: Sequence[str]
    classes: ClassLabels
    nodes: Sequence[Node]

    def predict(self, rows: DataFrame) -> DataFrame:
        labels = [self.classes.values[np.argmax(node.counts)] for node in self.nodes]
        confidences = [max(node.counts) / sum(node.counts) for node in self.nodes]
        leaf = F.col("_leaf")
        output_cols = {
            PREDICTION: level_at(leaf, labels, self.classes.sql_type),
            CONFIDENCE: level_at(leaf, confidences, "double"),
            LEAF_DEPTH: level_at(leaf, [node.depth for node in self.nodes], "int"),
        }
        return (
            rows.withColumn("_leaf", self._leaf())
            .withColumns(output_cols)
            .drop("_leaf")
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        splits = [
            (node.feature, f"cut:{i}", node.cut)
            for i, node in enumerate(self.nodes)
            if node.feature
        ]
        return build_state_table(spark, splits)

    def down_to(self, depth: int) -> TreeModel:
        """Return the tree truncated to ``depth``, which is equivalent to fitting with that maximum depth."""
        return self._ending_at(
            {
                position
                for position, node in enumerate(self.nodes)
                if node.depth >= depth
            }
        )

    def pruned(self, validation: DataFrame, label: str) -> TreeModel:
        """Apply reduced-error pruning: collapse each subtree, bottom-up, unless that increases the validation error."""
        leaves_df = validation.select(
            self._leaf().alias("leaf"),
            self.classes.position_of(F.col(label)).alias("class"),
        )
        class_counts = np.zeros((len(self.nodes), len(self.classes.values)), np.int64)
        for leaf, position, count in (
            leaves_df.groupBy("leaf", "class").count().collect()
        ):
            if leaf is not None and position not in (None, -1):
                class_counts[leaf, position] = count

        n_correct = np.zeros(len(self.nodes), np.int64)
        leaves = set()
        for position, node in reversed(list(enumerate(self.nodes))):
            children = [] if node.left is None else [node.left, node.left + 1]
            class_counts[position] += class_counts[children].sum(axis=0)
            leaf_correct = class_counts[position, np.argmax(node.counts)]
            subtree_correct = n_correct[children].sum()
            n_correct[position] = max(leaf_correct, subtree_correct)
            if leaf_correct >= subtree_correct:
                leaves.add(position)
        return self._ending_at(leaves)

    def _leaf(self) -> Column:
        if len(self.nodes) <= MAX_NESTED_NODES:
            return F.when(
                all_finite(self.features), F.expr(_build_leaf_case_sql(self.nodes))
            )
        return _build_leaf_lookup(
            self.nodes, self.features, feature_vector(self.features)
        )

    def _ending_at(self, leaves: Container[int]) -> TreeModel:
        queue, nodes = [0], []
        for position in queue:
            node = self.nodes[position]
            if node.left is None or position in leaves:
                nodes.append(Node(node.counts, node.depth))
            else:
                nodes.append(replace(node, left=len(queue)))
                queue += [node.left, node.left + 1]
        return replace(self, nodes=nodes)


@dataclass(frozen=True)
class DecisionTree(Learner):
    """Splits each node on the highest information gain; ties go to the earlier feature, then the lower threshold.

    ``classes`` lists the labels to learn, in tie-breaking order for leaves; it defaults to all labels, ascending. With
    ``prune``, a training run prunes the tree on its validation split. ``ranges`` only controls how the split search is
    partitioned; it defaults to one range per shuffle partition for each feature, with a minimum of 128.
    """

    max_depth: int = 5
    classes: Sequence[Any] | None = None
    prune: bool = False
    ranges: int | None = None

    @property
    def uses_validation(self) -> bool:
        return self.prune

    def refine(
        self, model: TreeModel, validation: DataFrame, roles: Roles
    ) -> TreeModel:
        return model.pruned(validation, roles.label) if self.prune else model

    def fit_grid(
        self, settings: Sequence[Mapping[str, Any]], train: DataFrame, roles: Roles
    ) -> list[Model]:
        """Fit one model per setting. If only depth and pruning vary, fit the deepest tree once and truncate it."""
        if any(set(setting) - {"max_depth", "prune"} for setting in settings):
            return super().fit_grid(settings, train, roles)
        depths = [self.with_setting(setting).max_depth for setting in settings]
        deepest_tree = replace(self, max_depth=max(depths)).fit(train, roles)
        return [deepest_tree.down_to(depth) for depth in depths]

    def fit(self, train: DataFrame, roles: Roles) -> TreeModel:
        usable_df = roles.usable(train)
        if self.classes is not None:
            usable_df = usable_df.where(F.col(roles.label).isin(*self.classes))
        # Encoded data has many duplicate rows, so deduplicate once and use the counts as weights at every level.
        distinct_df = checkpoint(
            usable_df.groupBy(*roles.features, roles.label).agg(
                F.count("*").alias("_weight")
            )
        )
        class_counts = dict(
            collect_at_most(
                distinct_df.groupBy(roles.label).sum("_weight"), MAX_CLASSES, "classes"
            )
        )
        if not class_counts:
            raise FitError("there are no usable training rows")
        classes = ClassLabels(
            self.classes or sorted(class_counts), roles.label_type(train)
        )

        nodes = [Node([class_counts.get(label, 0) for label in classes.values])]
        if self.max_depth > 0 and roles.features:
            n_ranges = self.ranges or max(
                _MIN_RANGES, get_shuffle_partitions(train.sparkSession)
            )
            class_index = classes.position_of(F.col(roles.label))
            finder = SplitFinder(
                distinct_df,
                roles.features,
                class_index,
                "_weight",
                len(classes.values),
                n_ranges,
            )
            while nodes[-1].depth < self.max_depth and (
                children := _split_last_level(nodes, roles.features, finder)
            ):
                nodes += children
        return TreeModel(roles.features, classes, nodes)


def _split_last_level(
    nodes: Sequence[Node], features: Sequence[str], finder: SplitFinder
) -> list[Node]:
    """Assign the best splits to the deepest nodes in place, and return their children."""
    is_splittable = [
        node.depth == nodes[-1].depth and np.count_nonzero(node.counts) > 1
        for node in nodes
    ]
    if len(nodes) + 2 * sum(is_splittable) > MAX_NODES:
        raise SizeLimitError(f"the tree may outgrow {MAX_NODES} nodes; lower its depth")
    node_ids = literal_array(
        [
            position if can_split else None
            for position, can_split in enumerate(is_splittable)
        ],
        "int",
    )
    children = []
    for split in (
        finder.best_cuts(
            lambda point: node_ids[_build_leaf_lookup(nodes, features, point)]
        )
        if any(is_splittable)
        else ()
    ):
        node = nodes[split.node]
        node.feature, node.cut, node.left = (
            features[split.feature],
            split.value,
            len(nodes) + len(children),
        )
        children += [
            Node(counts, node.depth + 1)
            for counts in (split.left, np.subtract(node.counts, split.left).tolist())
        ]
    return children
