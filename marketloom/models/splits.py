"""Time-based train/test splits. Each adds a `split` column set to 'train' or 'test'.

Splits are never random, to avoid look-ahead bias: a model must not train on months later than
those it is tested on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.models.design import TARGET

# As a SQL literal this is an exact decimal, so its product with a row count floors correctly.
TRAIN_SHARE = 0.8


def split_by_time(dataset: DataFrame, train_fraction: float = TRAIN_SHARE) -> DataFrame:
    """Split each symbol chronologically, rounding the training size down. Also adds `row_no`."""
    return _with_row_numbers(dataset).withColumn(
        "split",
        F.expr(f"IF(row_no <= floor(n_rows * {train_fraction}), 'train', 'test')"),
    )


def split_for_validation(
    dataset: DataFrame, train_fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Split the training rows again, so that held-out test months never leak into tuning."""
    return split_by_time(
        split_by_time(dataset, train_fraction).filter("split = 'train'"), train_fraction
    )


def expanding_folds(dataset: DataFrame, step: int = 12) -> DataFrame:
    """Replicate rows per `fold`: fold k trains on k * `step` rows and tests on the next `step`."""
    last_fold = f"CAST((n_rows - 1) DIV {step} AS INT)"
    test_fold = f"CAST((row_no - 1) DIV {step} AS INT)"
    return (
        _with_row_numbers(dataset)
        .filter(f"n_rows > {step}")
        .selectExpr(
            "*", f"explode(sequence(greatest({test_fold}, 1), {last_fold})) AS fold"
        )
        .selectExpr("*", f"IF(fold = {test_fold}, 'test', 'train') AS split")
    )


def split_latest_month(features_df: DataFrame) -> DataFrame:
    """Use each symbol's latest row for scoring and all earlier rows with a target for training."""
    return (
        _with_row_numbers(features_df)
        .filter(f"row_no = n_rows OR {TARGET} IS NOT NULL")
        .selectExpr("*", "IF(row_no = n_rows, 'test', 'train') AS split")
    )


def split_by_calendar(
    dataset: DataFrame, train_fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Split all symbols at one cutoff, training on the earliest distinct months.

    Triggers a Spark job.
    """
    months_df = dataset.agg(F.sort_array(F.collect_set("month_end")).alias("months"))
    cutoff_index = f"int(floor(size(months) * {train_fraction}))"
    (first_test_month,) = months_df.selectExpr(f"get(months, {cutoff_index})").first()
    is_training = F.col("month_end") < first_test_month
    return dataset.withColumn("split", F.when(is_training, "train").otherwise("test"))


def _with_row_numbers(dataset: DataFrame) -> DataFrame:
    ordered_window = Window.partitionBy("symbol").orderBy("month_end")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return dataset.withColumns(
        {
            "row_no": F.row_number().over(ordered_window),
            "n_rows": F.count("*").over(full_window),
        }
    )
