"""A feed-forward neural network, trained with MLlib and scored with column expressions."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.hashing import DEFAULT_SEED
from tablemill.functions.numeric import weighted_sum
from tablemill.models.base import ClassLabels, Learner, Model, Roles
from tablemill.models.mllib import to_mllib_examples
from tablemill.operators.preparation import build_state_table

_log = logging.getLogger(__name__)
from tablemill.sources.artifacts import Savable


@dataclass(frozen=True)
class Layer(Savable):
    """A fully connected layer, with one weight vector and one bias per node."""

    weights: Sequence[Sequence[float]]
    biases: Sequence[float]

    def sums(self, input_cols: Sequence[str]) -> list[Column]:
        return [
            weighted_sum(input_cols, weights, bias)
            for weights, bias in zip(self.weights, self.biases)
        ]


@dataclass(frozen=True)
class NetworkModel(Model):
    """A network with sigmoid hidden layers and a softmax output. ``confidence`` is the predicted class probability."""

    features: Sequence[str]
    classes: ClassLabels
    layers: Sequence[Layer]
    iterations: int = 0
    converged: bool = True

    def describe(self, spark: SparkSession) -> DataFrame:
        return build_state_table(
            spark,
            [
                ("fit", "iterations", self.iterations),
                ("fit", "converged", self.converged),
            ],
        )

    def predict(self, df: DataFrame) -> DataFrame:
        *hidden_layers, output_layer = self.layers
        input_cols, activation_cols = self.features, []
        for depth, layer in enumerate(hidden_layers):
            activations = {
                f"_node_{depth}_{i}": 1 / (1 + F.exp(-z))
                for i, z in enumerate(layer.sums(input_cols))
            }
            df, input_cols = df.withColumns(activations), list(activations)
            activation_cols += input_cols
        return self.classes.most_probable(
            df, output_layer.sums(input_cols), self.features
        ).drop(*activation_cols)


@dataclass(frozen=True)
class NeuralNetwork(Learner):
    """A multilayer perceptron trained with L-BFGS. Standardize the features first to avoid saturating the sigmoids.

    If ``classes`` is set, only those classes are learned, and an empty training set yields uniform probabilities.
    """

    hidden: Sequence[int] = (5,)
    max_iterations: int = 50
    seed: int = DEFAULT_SEED
    classes: Sequence[Any] | None = None

    def fit(self, train: DataFrame, roles: Roles) -> NetworkModel:
        usable_df = roles.usable(train)
        if self.classes is None:
            classes = ClassLabels.found_in(usable_df, roles)
        else:
            classes = ClassLabels(self.classes, roles.label_type(train))
            usable_df = usable_df.where(F.col(roles.label).isin(*self.classes))
            if usable_df.isEmpty():
                zero_layer = Layer(
                    [[0.0] * len(roles.features)] * len(self.classes),
                    [0.0] * len(self.classes),
                )
                return NetworkModel(roles.features, classes, [zero_layer])
        layer_sizes = [len(roles.features), *self.hidden, len(classes.values)]
        estimator = MultilayerPerceptronClassifier(
            featuresCol="_features",
            layers=layer_sizes,
            maxIter=self.max_iterations,
            seed=self.seed,
        )
        mllib_model = estimator.fit(to_mllib_examples(usable_df, roles, classes))
        iterations = mllib_model.summary().totalIterations
        converged = iterations < self.max_iterations
        _log.info(
            "network fit after %d iterations: converged=%s", iterations, converged
        )
        layers = unpack_layers(mllib_model.weights.toArray(), layer_sizes)
        return NetworkModel(roles.features, classes, layers, iterations, converged)


def unpack_layers(flat_weights: np.ndarray, layer_sizes: Sequence[int]) -> list[Layer]:
    """Split MLlib's flat weight vector into layers. Each layer stores its weights grouped by input, then its biases."""
    layers = []
    for n_inputs, n_nodes in itertools.pairwise(layer_sizes):
        weights, biases, flat_weights = np.split(
            flat_weights, [n_inputs * n_nodes, (n_inputs + 1) * n_nodes]
        )
        layers.append(
            Layer(weights.reshape(n_inputs, n_nodes).T.tolist(), biases.tolist())
        )
    return layers
