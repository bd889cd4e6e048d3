"""Standardizing features by their mean and population standard deviation.

MLlib's scaler divides by the sample deviation, and cannot be fitted per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature whose standard deviation is below this is taken as constant, and is only centred.
FLAT = 1e-9


@dataclass(frozen=True)
class Scaling:
    """One center and scale per feature, for a whole table."""

    features: list[str]
    center: list[float]
    scale: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> Scaling:
        """Measure the features in one pass."""
        measures = [
            f"array(avg({name}), stddev_pop({name}), min({name}))" for name in features
        ]
        center, scale = [], []
        for mean, deviation, least in rows.selectExpr(*measures).first():
            # A constant's mean can be off in the last digit, which would keep its z from being 0.
            center.append(mean if deviation else least or 0.0)
            scale.append(deviation if deviation and deviation >= FLAT else 1.0)
        return cls(list(features), center, scale)

    def z_scores(self) -> list[Column]:
        """Each feature, centred and scaled."""
        entries = zip(self.features, self.center, self.scale, strict=True)
        return [
            F.expr(f"({name} - {center!r}D) / {scale!r}D")
            for name, center, scale in entries
        ]


def with_per_row_scaling(rows: DataFrame, vectors: str) -> DataFrame:
    """Add the `center` and `scale` arrays of the non-empty array of vectors that each row holds."""
    mean_of = f"aggregate({vectors}, 0D, (total, x) -> total + ({{}})) / size({vectors})".format
    # Averaging distances from the first vector makes a constant its own center, exactly.
    center = (
        f"transform({vectors}[0], (origin, i) -> origin + {mean_of('x[i] - origin')})"
    )
    deviation = f"transform(means, (mean, i) -> sqrt({mean_of('pow(x[i] - mean, 2)')}))"
    scale = f"transform({deviation}, spread -> IF(spread < {FLAT}, 1D, spread))"
    # Coming out of a generator, the arrays cannot be inlined into a caller's per-element lambda.
    return rows.selectExpr("*", f"{center} AS means").selectExpr(
        "* EXCEPT (means)", f"inline(array(struct(means AS center, {scale} AS scale)))"
    )
