"""Checks for primary key, foreign key and not-null constraints, which Parquet does not enforce."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyAudit:
    """Row count and key constraint violation counts for a batch."""

    rows: int
    null_key_rows: int
    repeated_keys: int
    orphan_rows: int

    @property
    def passed(self) -> bool:
        """Whether the batch satisfies all key constraints."""
        return not (self.null_key_rows or self.repeated_keys or self.orphan_rows)


class ConstraintError(ValueError):
    """Raised when a batch violates a table constraint."""


def audit_keys(
    df: DataFrame, key: Sequence[str], dimensions: Mapping[str, DataFrame] | None = None
) -> KeyAudit:
    """Count primary key and foreign key violations in one pass.

    `dimensions` maps a key column to the dimension table in which that column is the unique key.
    """
    key_counts = df.groupBy(*key).agg(F.count("*").alias("n"))
    orphan_conditions = ["false"]
    for name, dim_df in (dimensions or {}).items():
        key_counts = key_counts.join(
            dim_df.selectExpr(name, f"true AS has_{name}"), name, "left"
        )
        orphan_conditions.append(f"has_{name} IS NULL")
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)
    counts = key_counts.selectExpr(
        "sum(n)",
        f"sum(n) FILTER (WHERE NOT ({key_not_null}))",
        f"count_if({key_not_null} AND n > 1)",
        f"sum(n) FILTER (WHERE {key_not_null} AND ({' OR '.join(orphan_conditions)}))",
    ).first()
    return KeyAudit(*[count or 0 for count in counts])


def require_audit_passed(audit: KeyAudit) -> None:
    """Raise `ConstraintError` if the audit found any key violations."""
    if not audit.passed:
        raise ConstraintError(f"the batch breaks its keys: {audit}")


def require_valid_keys(
    df: DataFrame, key: Sequence[str], dimensions: Mapping[str, DataFrame] | None = None
) -> None:
    """Raise `ConstraintError` if a key has nulls, is duplicated or is missing from a dimension."""
    require_audit_passed(audit_keys(df, key, dimensions))


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `ConstraintError` if any of the columns contains a null."""
    null_counts = df.selectExpr(
        *[f"count_if({name} IS NULL) AS {name}" for name in columns]
    ).first()
    if any(null_counts):
        raise ConstraintError(
            f"the batch has nulls in required columns: {null_counts.asDict()}"
        )


def report_absent(df: DataFrame, column: str, expected: Sequence[str]) -> list[str]:
    """Return the expected symbols or series that have no rows, logging a warning if any."""
    present = (
        df.filter(F.col(column).isin(list(expected)))
        .select(column)
        .distinct()
        .collect()
    )
    missing = [name for name in expected if (name,) not in present]
    if missing:
        log.warning("no data for %s: %s", column, ", ".join(missing))
    return missing
