"""Data quality checks on the curated layer that determine whether a refresh passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.universe import MODEL_SERIES


class QualityGateError(RuntimeError):
    """Raised when the curated tables fail a data quality check."""


def check_curated(
    market_facts: DataFrame,
    macro_facts: DataFrame,
    series_dimension: DataFrame,
    required_series: Sequence[str] = MODEL_SERIES,
) -> DataFrame:
    """Validate the curated tables and return one row for each of the four checks.

    Both fact tables must have non-null keys, prices must be positive, and the series dimension
    must contain the required series.
    """
    market_checks = _run_checks(
        market_facts,
        market_keys=(
            F.expr("date_key IS NULL OR asset_key IS NULL OR source IS NULL"),
            0,
        ),
        positive_prices=(F.expr("adjusted_close <= 0"), 0),
    )
    macro_checks = _run_checks(
        macro_facts,
        macro_keys=(F.expr("date_key IS NULL OR macro_series_key IS NULL"), 0),
    )
    series_checks = _run_checks(
        series_dimension,
        series_count=(
            F.col("series_id").isin(list(required_series)),
            len(required_series),
        ),
    )
    return market_checks.union(macro_checks).union(series_checks)


def require_checks_passed(report: DataFrame) -> None:
    """Raise `QualityGateError` if a `check_curated` report contains a failed check."""
    failures = [
        f"{check.check_name}: expected {check.expected}, found {check.observed}"
        for check in report.filter("NOT passed").collect()
    ]
    if failures:
        raise QualityGateError("; ".join(sorted(failures)))


def _run_checks(df: DataFrame, **checks: tuple[Column, int]) -> DataFrame:
    """Run all checks in a single scan. Each check is a (condition, expected row count) pair."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(condition).alias("observed"),
            F.lit(expected).cast("bigint").alias("expected"),
        )
        for name, (condition, expected) in checks.items()
    ]
    return (
        df.agg(F.array(*results).alias("results"))
        .selectExpr("inline(results)")
        .selectExpr("*", "observed = expected AS passed")
    )
