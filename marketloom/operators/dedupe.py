"""Deduplicate rows by key and report the rejected rows."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.keys import DuplicateKeyFilter
from marketloom.session import using_settings

_CACHED_PLAN_AQE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the top row per key, ordered by the `precedence` columns descending, nulls last.

    Uses an aggregate rather than a window: partial aggregation reduces each key to one row per
    task before the shuffle, so even a heavily duplicated key causes no skew.
    """
    sort_key = F.struct(*precedence)
    other_columns = [name for name in rows.columns if name not in (*key, *precedence)]
    top_row = (
        F.max_by(F.struct(*precedence, *other_columns), sort_key)
        if other_columns
        else F.max(sort_key)
    )
    columns = [name if name in key else f"winner.{name}" for name in rows.columns]
    return rows.groupBy(*key).agg(top_row.alias("winner")).selectExpr(*columns)


class Deduplicator:
    """Deduplicate like `deduplicate_by_key`, and also expose the rejected rows.

    Rows with a unique key are kept without a shuffle. Duplicate keys are ranked with a window,
    except for the few hot keys, which are aggregated before the shuffle so that no task holds all
    of their rows. `key` and `precedence` must together cover all columns. When used as a context
    manager, it caches the ranking results.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], precedence: Sequence[str]):
        self._columns = columns = rows.columns
        self._complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
        duplicate_filter = DuplicateKeyFilter(rows, key)
        flagged_df = duplicate_filter.flag(rows, "contested")
        is_hot = duplicate_filter.is_hot
        is_unique = self._complete & ~F.col("contested")
        self._sole, candidates_df = (
            flagged_df.filter(condition).select(columns)
            for condition in (is_unique, ~is_unique)
        )

        window = Window.partitionBy(*key).orderBy(*map(F.desc_nulls_last, precedence))
        is_first = self._complete & (F.row_number().over(window) == 1)
        non_hot_df = candidates_df.filter(~is_hot).select(
            "*", F.lit(1).alias("copies"), is_first.alias("wins")
        )

        hot_df = candidates_df.filter(is_hot).groupBy(*columns).count()
        sort_key = F.struct(*precedence)
        max_per_key_df = hot_df.groupBy(*key).agg(F.max(sort_key).alias("winner"))
        hot_with_max_df = hot_df.join(F.broadcast(max_per_key_df), list(key), "left")
        is_max = sort_key.eqNullSafe(F.col("winner"))
        self._verdicts = non_hot_df.union(
            hot_with_max_df.select(*columns, "count", is_max)
        )

    def __enter__(self) -> Self:
        with using_settings(self._verdicts.sparkSession, _CACHED_PLAN_AQE_CONF):
            self._verdicts.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._verdicts.unpersist()

    def kept(self) -> DataFrame:
        """Return the highest-precedence row for each key that contains no nulls."""
        return self._sole.union(self._verdicts.filter("wins").select(self._columns))

    def set_aside(self) -> DataFrame:
        """Return the rows that have a null key column or were superseded, each with a `reason`.

        Identical rows are returned once, with their count in `copies`.
        """
        return (
            self._verdicts.filter("copies > int(wins)")
            .groupBy(self._columns)
            .agg(F.expr("sum(copies - int(wins)) AS copies"))
            .withColumn(
                "reason", F.when(self._complete, "superseded").otherwise("missing key")
            )
        )


def set_aside(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return only the rejected rows. See `Deduplicator.set_aside`."""
    return Deduplicator(rows, key, precedence).set_aside()
