"""A small neural network per sample, trained and scored across the cluster."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import is_finite
from marketloom.models import perceptron
from marketloom.models.design import FEATURES, SPECIFICATIONS, feature_positions
from marketloom.operators.arrays import split_lists
from marketloom.session import task_count

Weights = Mapping[str, np.ndarray]

# Samples of similar length are padded alike and trained together, in stacks that fit a core's
# cache. A sample's padding depends only on its own length, so its result never depends on others.
_PADDING = 8
_STACK_ROWS = 3072

_FIT = "struct<weights: array<double>, initial_loss: double, final_loss: double>"


def stored_weights(table: DataFrame) -> Weights:
    """Each specification's weights from a `network_weights` table.

    Missing and non-finite weights are 0. Rows outside the networks' shape are dropped before
    collecting, so that at most a few thousand numbers are.
    """
    widest = max(count for _, count in perceptron.layer_shapes(len(FEATURES)))
    rows = (
        table.filter(
            F.col("specification").isin(list(SPECIFICATIONS)) & is_finite("weight")
        )
        .filter(f"layer_no BETWEEN 1 AND {len(perceptron.LAYER_UNITS)}")
        .filter(f"unit_no BETWEEN 1 AND {max(perceptron.LAYER_UNITS)}")
        .filter(f"input_no BETWEEN 0 AND {widest - 1}")
        .groupBy("specification", "layer_no", "unit_no", "input_no")
        .max("weight")
        .collect()
    )
    given = {tuple(place): weight for *place, weight in rows}
    return {
        name: np.array(
            [given.get((name, *place), 0.0) for place in _places(len(features))]
        )
        for name, features in SPECIFICATIONS.items()
    }


def random_weights(seed: int = 42) -> Weights:
    """Starting weights, uniform within plus or minus one over the root of a layer's inputs."""
    weights = {}
    for name, features in SPECIFICATIONS.items():
        generator = np.random.default_rng(seed)
        layers = [
            generator.uniform(-1, 1, units * count) / np.sqrt(count - 1)
            for units, count in perceptron.layer_shapes(len(features))
        ]
        weights[name] = np.concatenate(layers)
    return weights


def fit(samples: DataFrame, start: Weights, steps: int = perceptron.STEPS) -> DataFrame:
    """A row per sample and `specification` of `start`, with trained `weights` and the losses."""

    @F.arrow_udf(_FIT)
    def train(specification: pa.Array, z: pa.Array, returns: pa.Array) -> pa.Array:
        names = specification.to_pylist()
        targets = split_lists(returns)
        fits = list(zip(map(start.get, names), _inputs(names, z), targets, strict=True))
        weights = [None] * len(fits)
        losses = np.empty((2, len(fits)))
        for length, stack in _stacks([x.shape for _, x, _ in fits]):
            trained, losses[:, stack] = _train_together(
                [fits[i] for i in stack], length, steps
            )
            for index, row in zip(stack, trained, strict=True):
                weights[index] = row
        columns = [pa.array(weights, pa.list_(pa.float64())), *losses]
        return pa.StructArray.from_arrays(
            columns, ["weights", "initial_loss", "final_loss"]
        )

    kept = [name for name in samples.columns if name != "train"]
    return (
        _per_specification(samples, start)
        .repartition(task_count(samples.sparkSession))
        .withColumn("fit", train("specification", "train.z", "train.actual_return"))
        .select(*kept, "specification", "fit.*")
    )


def predict(fitted: DataFrame) -> DataFrame:
    """A row per fitted sample and test month, with `actual_return` and `prediction`."""

    @F.arrow_udf("array<double>")
    def score(specification: pa.Array, weights: pa.Array, z: pa.Array) -> pa.Array:
        return _score(specification.to_pylist(), split_lists(weights), z)

    scored = fitted.withColumn(
        "prediction", score("specification", "weights", "test.z")
    )
    return _month_rows(scored.drop("weights"), "test")


def forward(samples: DataFrame, weights: Weights) -> DataFrame:
    """Score every month of every sample with given weights, one network per specification."""

    @F.arrow_udf("array<double>")
    def score(specification: pa.Array, z: pa.Array) -> pa.Array:
        names = specification.to_pylist()
        return _score(names, [weights[name] for name in names], z)

    whole = samples.withColumn("months", F.concat("train", "test")).drop(
        "train", "test"
    )
    networks = _per_specification(whole, weights)
    scored = networks.withColumn("prediction", score("specification", "months.z"))
    return _month_rows(scored, "months")


def _places(features: int) -> Iterator[tuple[int, int, int]]:
    for layer, (units, count) in enumerate(perceptron.layer_shapes(features), start=1):
        yield from itertools.product([layer], range(1, units + 1), range(count))


def _per_specification(samples: DataFrame, weights: Weights) -> DataFrame:
    return samples.withColumn("specification", F.explode(F.lit(list(weights))))


def _month_rows(scored: DataFrame, months: str) -> DataFrame:
    kept = [name for name in scored.columns if name not in (months, "prediction")]
    entries = f"arrays_zip({months}.month_end, {months}.actual_return, prediction)"
    return scored.selectExpr(
        *kept, f"inline({entries}) AS (month_end, actual_return, prediction)"
    )


def _inputs(names: Sequence[str], z: pa.Array) -> list[np.ndarray]:
    """Each sample's months by the features of its specification."""
    used = {name: feature_positions(name) for name in set(names)}
    return [
        x[:, used[name]]
        for name, x in zip(names, split_lists(z, len(FEATURES)), strict=True)
    ]


def _stacks(shapes: Sequence[tuple[int, int]]) -> Iterator[tuple[int, list[int]]]:
    """The samples to train together, as their padded length and their positions."""
    alike = defaultdict(list)
    for index, (months, features) in enumerate(shapes):
        alike[math.ceil(months / _PADDING) * _PADDING, features].append(index)
    for (length, _), members in alike.items():
        size = max(_STACK_ROWS // length, 1)
        for first in range(0, len(members), size):
            yield length, members[first : first + size]


def _train_together(
    fits: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]], length: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """For (starting weights, features, targets): final weights, and the loss before and after."""
    starts, x, y = zip(*fits, strict=True)
    inputs = np.zeros((len(x), 1 + x[0].shape[1], length))
    targets = np.zeros((len(y), length))
    sizes = np.array([len(values) for values in y])
    for index, size in enumerate(sizes):
        inputs[index, :, :size], targets[index, :size] = (
            perceptron.as_inputs(x[index]),
            y[index],
        )
    adam = perceptron.Adam.start(np.array(starts))
    before = perceptron.squared_error(adam.weights, inputs, targets)
    for _ in range(steps):
        adam.advance(
            perceptron.error_gradient(adam.weights, inputs, targets) / sizes[:, None]
        )
    after = perceptron.squared_error(adam.weights, inputs, targets)
    return adam.weights, np.array([before, after]) / sizes


def _score(
    names: Sequence[str], weights: Sequence[np.ndarray], z: pa.Array
) -> pa.Array:
    predictions = [
        perceptron.outputs(own[None], perceptron.as_inputs(x))[0]
        for own, x in zip(weights, _inputs(names, z), strict=True)
    ]
    return pa.array(predictions, pa.list_(pa.float64()))
