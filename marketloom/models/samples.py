"""Samples: the unit of work for models that are fitted per asset.

A sample is a single row holding everything one fit needs: its scaling parameters and its
standardized `train` and `test` months as arrays. It has at most one entry per calendar month, so
row size stays bounded; more data only means more samples, which Spark distributes across the
cluster. The fitted model is added to the same row, so scoring needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.text import quoted_list
from marketloom.models.design import FEATURES, TARGET
from marketloom.operators.scaling import with_per_row_scaling

_MONTH_STRUCT_SQL = (
    f"struct(month_end, array({', '.join(FEATURES)}) AS x, {TARGET} AS actual_return)"
)
_FEATURE_NAMES = f"array({quoted_list(FEATURES)})"


def build_samples(
    df: DataFrame, keys: Sequence[str] = ("symbol",), min_train: int = 1
) -> DataFrame:
    """Build one sample per key from rows with a `split`, fitting scaling on training rows only."""
    split_sql = "filter(months, entry -> entry.split = '{0}').month AS {0}".format
    unscaled_df = (
        df.groupBy(*keys)
        .agg(
            F.expr("count_if(split = 'train') AS n_train"),
            F.expr("count_if(split = 'test') AS n_test"),
            F.expr("max(month_end) FILTER (WHERE split = 'train') AS train_end"),
            F.expr(f"avg({TARGET}) FILTER (WHERE split = 'train') AS train_mean"),
            F.expr(
                f"sort_array(collect_list(struct({_MONTH_STRUCT_SQL} AS month, split))) AS months"
            ),
        )
        .filter(f"n_train >= {max(min_train, 1)}")
        .selectExpr("* EXCEPT (months)", split_sql("train"), split_sql("test"))
        .selectExpr("*", "train.x AS known")
    )
    return (
        with_per_row_scaling(unscaled_df, "known")
        .withColumns(
            {
                "train": _standardize_features("train"),
                "test": _standardize_features("test"),
            }
        )
        .drop("known")
    )


def standardized_rows(samples: DataFrame) -> DataFrame:
    """Explode per-symbol samples into one row per month and feature, with scaling parameters."""
    scaling_columns = ("symbol", "center", "scale")
    return (
        samples.selectExpr(
            *scaling_columns,
            "stack(2, 'train', train, 'test', test) AS (split, months)",
        )
        .selectExpr(*scaling_columns, "split", "explode(months) AS month")
        .selectExpr(
            *scaling_columns,
            "split",
            "month.month_end",
            "posexplode(month.z) AS (i, z)",
        )
        .selectExpr(
            "symbol",
            "month_end",
            f"{_FEATURE_NAMES}[i] AS feature",
            "split",
            "center[i] AS center",
            "scale[i] AS scale",
            "z",
        )
    )


def select_model_columns(fitted_df: DataFrame) -> DataFrame:
    """Keep the model and scaling columns of fitted samples and add the `features` names."""
    return fitted_df.drop("train", "test", "n_test").withColumn(
        "features", F.expr(_FEATURE_NAMES)
    )


def build_scoring_samples(models: DataFrame, df: DataFrame) -> DataFrame:
    """Build fitted samples from saved per-symbol models, using `df` as the `test` months."""
    test_df = df.groupBy("symbol").agg(
        F.expr(f"collect_list({_MONTH_STRUCT_SQL}) AS test")
    )
    return models.join(test_df, "symbol").withColumn(
        "test", _standardize_features("test")
    )


def _standardize_features(months_column: str) -> Column:
    z_sql = "transform(m.x, (value, i) -> (value - center[i]) / scale[i]) AS z"
    month_struct = (
        f"struct(m.month_end AS month_end, m.actual_return AS actual_return, {z_sql})"
    )
    return F.expr(f"transform({months_column}, m -> {month_struct})")
