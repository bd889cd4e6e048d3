"""Ridge regression per sample.

It minimizes the sum of squared errors plus alpha times the sum of squared coefficients. The
intercept is not penalized.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.errors import rmse
from marketloom.functions.text import quoted_list
from marketloom.models.design import FEATURES, SPECIFICATIONS, feature_indices
from marketloom.operators.arrays import split_lists, to_lists

ALPHA = 1.0

# The normal equations are built from rows of the form (1, features..., target).
GRAM_WIDTH = len(FEATURES) + 2

# Validation errors within this tolerance are tied. Ties are broken by the larger alpha.
_TIE_TOLERANCE = 1e-9


def solve(grams: np.ndarray, specification: str, alpha: float = ALPHA) -> np.ndarray:
    """Solve for the intercept and coefficients of each Gram matrix. Unused features get 0."""
    terms = np.array([0, *(index + 1 for index in feature_indices(specification))])
    penalty = np.diag(np.where(terms == 0, 0.0, alpha))
    lhs = grams[:, terms[:, None], terms] + penalty
    rhs = grams[:, terms, -1:]
    solutions = np.zeros((len(grams), GRAM_WIDTH - 1))
    solutions[:, terms] = np.linalg.solve(lhs, rhs)[..., 0]
    return solutions


def fit(samples: DataFrame, alphas: Sequence[float] = (ALPHA,)) -> DataFrame:
    """Return a row of fitted `intercept` and `coefficients` per sample, specification and alpha.

    All fits for a sample share one Gram matrix, so additional alphas are cheap.
    """
    param_grid = [(name, float(alpha)) for name in SPECIFICATIONS for alpha in alphas]

    @F.arrow_udf("array<array<double>>")
    def compute_solutions(z: pa.Array, returns: pa.Array) -> pa.Array:
        grams = np.empty((len(z), GRAM_WIDTH, GRAM_WIDTH))
        training_sets = zip(
            split_lists(z, len(FEATURES)), split_lists(returns), strict=True
        )
        for index, (x, y) in enumerate(training_sets):
            matrix = np.column_stack([np.ones(len(y)), x, y])
            grams[index] = matrix.T @ matrix
        return to_lists(
            np.stack([solve(grams, *params) for params in param_grid], axis=1)
        )

    param_structs = ", ".join(
        f"struct('{name}' AS specification, {alpha!r}D AS alpha)"
        for name, alpha in param_grid
    )
    passthrough_columns = [name for name in samples.columns if name != "train"]
    return (
        samples.select(
            *passthrough_columns,
            compute_solutions("train.z", "train.actual_return").alias("solutions"),
        )
        # A non-outer explode would add an empty-array filter that evaluates the UDF again.
        .selectExpr(
            *passthrough_columns, "posexplode_outer(solutions) AS (variant, terms)"
        )
        .withColumn("label", F.expr(f"array({param_structs})[variant]"))
        .selectExpr(
            *passthrough_columns,
            "label.*",
            "terms[0] AS intercept",
            f"slice(terms, 2, {len(FEATURES)}) AS coefficients",
        )
    )


def prediction() -> Column:
    """Build the prediction expression from the `intercept`, `coefficients` and `z` columns."""
    products = (f"coefficients[{i}] * z[{i}]" for i in range(len(FEATURES)))
    return F.expr(f"intercept + {' + '.join(products)}")


def predict(fitted_df: DataFrame) -> DataFrame:
    """Return one row per fitted sample and test month, with `actual_return` and `prediction`."""
    test_df = fitted_df.selectExpr("* EXCEPT (test)", "inline_outer(test)").dropna(
        subset="month_end"
    )
    return test_df.withColumn("prediction", prediction())


def coefficient_rows(fitted_df: DataFrame) -> DataFrame:
    """Unpivot per-symbol fits into rows for the intercept and each feature in the specification."""
    terms = f"array({quoted_list(['intercept', *FEATURES])})"
    values = "array_prepend(coefficients, intercept)"
    is_used = " OR ".join(
        f"(specification = '{name}' AND term IN ('intercept', {quoted_list(features)}))"
        for name, features in SPECIFICATIONS.items()
    )
    return fitted_df.selectExpr(
        "symbol",
        "specification",
        f"inline(arrays_zip({terms}, {values})) AS (term, coefficient)",
    ).filter(is_used)


def search_alpha(
    samples: DataFrame, powers: Sequence[int] = (-1, 0, 1, 2, 3)
) -> DataFrame:
    """Grid-search alpha over powers of ten on per-symbol samples and flag the best as `chosen`."""
    errors_df = (
        predict(fit(samples, [10.0**power for power in powers]))
        .groupBy(
            "symbol", "specification", F.expr("int(rint(log10(alpha))) AS alpha_power")
        )
        .agg(rmse().alias("validation_rmse"))
    )
    window = Window.partitionBy("symbol", "specification")
    is_best = (
        F.col("validation_rmse")
        <= F.min("validation_rmse").over(window) + _TIE_TOLERANCE
    )
    best_power = F.max(F.when(F.col("is_best"), F.col("alpha_power"))).over(window)
    return (
        errors_df.withColumn("is_best", is_best)
        .withColumn("chosen", F.col("alpha_power") == best_power)
        .drop("is_best")
    )
