"""Truncated SVD of a matrix stored as a DataFrame of sparse row vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.operators.arrays import split_lists, sum_over_partitions

# Target number of values aggregated per pass; exceeded if the rank plus oversampling needs more.
_BLOCK_VALUES = 2**17
_OVERSAMPLING_COLUMNS = 5
_MAX_BASIS_BLOCKS = 10
_TOLERANCE = 1e-13


def compute_truncated_svd(
    rows: DataFrame, axis: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top `k` squared singular values and their right singular vectors as columns.

    Each row holds values (`readings`) at coordinates (`places`) on the sorted `axis`, which also
    indexes the returned vectors. Uses restarted block Lanczos: each pass multiplies a thin block
    by the Gram matrix without building it. A short axis fits in one block and takes one pass.
    """
    size = len(axis)
    width = min(size, max(k + _OVERSAMPLING_COLUMNS, _BLOCK_VALUES // size))
    basis = gram_products = np.empty((size, 0))
    block = np.random.default_rng(0).normal(size=(size, width))
    while True:
        block = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        gram_products = np.hstack([gram_products, _multiply_by_gram(rows, axis, block)])
        eigenvalues, eigenvectors = (
            part[..., ::-1] for part in np.linalg.eigh(basis.T @ gram_products)
        )
        top_vectors = eigenvectors[:, : _MAX_BASIS_BLOCKS * width]
        basis, gram_products = basis @ top_vectors, gram_products @ top_vectors
        block = gram_products[:, :width] - basis[:, :width] * eigenvalues[:width]
        max_residual = np.linalg.norm(block[:, :k], axis=0).max()
        if (
            len(eigenvalues) == size
            or max_residual <= _TOLERANCE * np.sqrt(size) * eigenvalues[0]
        ):
            return eigenvalues[:k], basis[:, :k]


def _multiply_by_gram(
    rows: DataFrame, axis: np.ndarray, block: np.ndarray
) -> np.ndarray:
    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(block.shape)
        for batch in batches:
            for coordinates, values in zip(
                *map(split_lists, batch.columns), strict=True
            ):
                indices = np.searchsorted(axis, coordinates)
                total[indices] += np.outer(values, values @ block[indices])
        return total

    return sum_over_partitions(
        rows.select("places", "readings"), multiply_partition, block.shape
    )
