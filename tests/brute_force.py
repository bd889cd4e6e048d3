"""The models written the slow and obvious way, one fit at a time, to check the jobs against."""

import numpy as np
import pandas as pd

from marketloom.models.design import TARGET


def split(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    cut = 4 * len(rows) // 5
    return rows[:cut], rows[cut:]


def histories(dataset: pd.DataFrame):
    return dataset.sort_values("month_end").groupby("symbol")


def splits(dataset: pd.DataFrame):
    for symbol, rows in histories(dataset):
        if len(rows) >= 2:
            yield symbol, *split(rows)


def folds(dataset: pd.DataFrame, step: int):
    for symbol, rows in histories(dataset):
        for fold, cut in enumerate(range(step, len(rows), step), start=1):
            yield symbol, fold, rows[:cut], rows[cut : cut + step]


def pooled_split(dataset: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    training_months, _ = split(sorted(set(dataset.month_end)))
    is_training = dataset.month_end.isin(training_months)
    return dataset[is_training], dataset[~is_training]


def standardize(train: pd.DataFrame, rows: pd.DataFrame, features) -> np.ndarray:
    known = train[list(features)].to_numpy()
    deviation = known.std(axis=0)
    centred = rows[list(features)].to_numpy() - known.mean(axis=0)
    return centred / np.where(deviation < 1e-9, 1, deviation)


def ridge_terms(train: pd.DataFrame, features, alpha: float = 1.0) -> np.ndarray:
    """Least squares on the rows plus one penalty row per feature."""
    design = np.column_stack([np.ones(len(train)), standardize(train, train, features)])
    penalty = np.sqrt(alpha) * np.eye(len(features) + 1)[1:]
    wanted = np.concatenate([train[TARGET], np.zeros(len(features))])
    return np.linalg.lstsq(np.vstack([design, penalty]), wanted)[0]


def ridge_forecast(train, rows, features, alpha: float = 1.0) -> np.ndarray:
    terms = ridge_terms(train, features, alpha)
    return terms[0] + standardize(train, rows, features) @ terms[1:]


def errors(rows: pd.DataFrame, predicted) -> tuple[float, float, float | None]:
    actual = rows[TARGET].to_numpy()
    miss = predicted - actual
    if len(actual) == 1:
        r2 = None
    elif len(set(actual)) == 1:
        r2 = float(not miss.any())
    else:
        r2 = 1 - (miss**2).sum() / ((actual - actual.mean()) ** 2).sum()
    return np.sqrt((miss**2).mean()), np.abs(miss).mean(), r2


def starting_network(data_dir: str, specification: str, features) -> list[np.ndarray]:
    """Three matrices with a row per unit and the bias in column 0."""
    layers = [np.zeros(shape) for shape in ((16, len(features) + 1), (8, 17), (1, 9))]
    for row in pd.read_parquet(f"{data_dir}/network_weights.parquet").itertuples():
        if row.specification == specification and row.layer_no <= 3:
            layer = layers[row.layer_no - 1]
            if row.input_no < layer.shape[1]:
                layer[row.unit_no - 1, row.input_no] = row.weight
    return layers


def network_pass(layers, x):
    first = np.maximum(x @ layers[0][:, 1:].T + layers[0][:, 0], 0)
    second = np.maximum(first @ layers[1][:, 1:].T + layers[1][:, 0], 0)
    return first, second, second @ layers[2][0, 1:] + layers[2][0, 0]


def network_forecast(layers, train, rows, features) -> np.ndarray:
    return network_pass(layers, standardize(train, rows, features))[-1]


def train_network(
    start, train: pd.DataFrame, features, steps: int = 500
) -> list[np.ndarray]:
    x = standardize(train, train, features)
    y = train[TARGET].to_numpy()
    layers = [layer.copy() for layer in start]
    m, v = [0, 0, 0], [0, 0, 0]
    for t in range(1, steps + 1):
        first, second, out = network_pass(layers, x)
        d3 = (2 * (out - y) / len(y))[:, None]
        d2 = d3 @ layers[2][:, 1:] * (second > 0)
        d1 = d2 @ layers[1][:, 1:] * (first > 0)
        for i, (delta, below) in enumerate([(d1, x), (d2, first), (d3, second)]):
            g = (
                np.column_stack([delta.sum(axis=0), delta.T @ below])
                + 0.0001 * layers[i]
            )
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g**2
            layers[i] -= (
                0.001 * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
            )
    return layers
