"""Mix data sources using sampling weights that change during training.

A schedule lists a source's weights at evenly spaced points from the start (0) to the end (1) of
training, with linear interpolation in between. Its integral is the source's cumulative demand. The
total demand determines how much of the source is sampled, and a document's position is the point
at which cumulative demand reaches that document's midpoint.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.corpus import source_key, word_count
from marketloom.operators.keys import Lookup
from marketloom.operators.ranking import add_global_row_number
from marketloom.session import materialize, shuffle_partitions

# Cumulative trapezoidal integral at each schedule point, with unit spacing between points.
_CUMULATIVE_AREAS_SQL = """aggregate(
    sequence(1, size(weights) - 1), array(0D),
    (areas, k) -> concat(areas, array(areas[k - 1] + (weights[k - 1] + weights[k]) / 2)))"""


def cyclic_schedules(docs_df: DataFrame, cycle: Sequence[Sequence[float]]) -> DataFrame:
    """Assign `weights` from `cycle` to each `source` round-robin, by code point with nulls last."""
    sources_df = docs_df.select("source", source_key().alias("key")).distinct()
    schedules = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in cycle)
    )
    index = ((F.col("row_no") - 1) % len(cycle)).cast("int")
    return add_global_row_number(sources_df, ["key"]).select(
        "source", schedules[index].alias("weights")
    )


def assign_training_positions(
    docs_df: DataFrame,
    schedules_df: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row as a `doc` struct with its `size`, `source_size`, `target` and `positions`.

    `schedules_df` has one row per `source`, with two or more non-negative `weights`. Sources share
    `budget` times the corpus size, measured by `size` (default: word count). Each target is capped
    at `max_epochs` times the source size, and the excess is redistributed by weight. Each epoch
    reads a source in the same seeded order, sampling whole documents until the target is met to
    within half a document.

    A document gets one training position each time it is sampled. It gets none if its size is 0 or
    null, or if its source has no schedule or zero weight. A null source is treated like any other.
    Duplicate rows are separate documents, and the result is independent of partitioning. Empty
    input produces empty output.
    """
    # Strata are ranges of the seeded hash, so each source is processed by many tasks in parallel.
    stratum_bits = (4 * shuffle_partitions(docs_df.sparkSession)).bit_length()
    hashed_df = (
        docs_df.select(
            F.struct("*").alias("doc"),
            source_key().alias("key"),
            F.coalesce(word_count() if size is None else size, F.lit(0))
            .cast("long")
            .alias("size"),
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), "doc.doc_id", "size"))
        .withColumn("stratum", F.shiftright("lot", 64 - stratum_bits))
    )
    strata_df = materialize(
        hashed_df.groupBy("key", "stratum").agg(F.sum("size").alias("held"))
    )
    sources_df = _with_targets(strata_df, schedules_df, budget, max_epochs)
    offset = F.sum("held").over(Window.partitionBy("key").orderBy("stratum")) - F.col(
        "held"
    )
    lookup = Lookup(
        strata_df.withColumn("earlier", offset).drop("held").join(sources_df, "key")
    )

    tiebreakers = [
        f"doc.{name}" for name in ("doc_id", "text") if name in docs_df.columns
    ]
    window = Window.partitionBy("key", "stratum").orderBy("lot", *tiebreakers)
    cum_size = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoints = F.expr(f"""filter(
        transform(sequence(0, {math.ceil(max_epochs) - 1}),
                  epoch -> epoch * source_size + earlier + walked - size / 2),
        middle -> size > 0 AND middle <= target)""")
    positions = F.transform(
        midpoints, lambda mid: _inverse_demand_cdf(mid / F.col("target"))
    )
    return (
        lookup.join(hashed_df, ["key", "stratum"], "left")
        .withColumn("walked", cum_size)
        .select("doc", "size", "source_size", "target", positions.alias("positions"))
    )


def explode_in_training_order(df: DataFrame) -> DataFrame:
    """Explode to one row per sample (`epoch`, `position`, `size`, `doc`), sorted by position."""
    exploded_df = df.select(
        F.posexplode("positions").alias("epoch", "position"), "size", "doc"
    )
    return exploded_df.orderBy("position", "doc.source")


def _with_targets(
    strata_df: DataFrame, schedules_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return each source's `key`, `source_size`, `weights`, cumulative `areas` and `target`."""
    is_valid = F.expr(
        "size(weights) >= 2 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    error_msg = F.concat_ws(
        " ", F.lit("two or more weights from 0 up are needed for"), "source"
    )
    weights = F.when(is_valid, F.col("weights").cast("array<double>")).otherwise(
        F.raise_error(error_msg)
    )
    weights_df = schedules_df.select(
        source_key().alias("key"), weights.alias("weights")
    )
    sources_df = materialize(
        strata_df.groupBy("key")
        .agg(F.sum("held").alias("source_size"))
        .join(
            weights_df.withColumn("areas", F.expr(_CUMULATIVE_AREAS_SQL)), "key", "left"
        )
    )
    weight = F.expr("coalesce(element_at(areas, -1) / (size(areas) - 1), 0D)")
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: raise the allocation per unit weight until uncapped sources use up the budget.
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        new_level = sources_df.select(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_level is None or new_level <= level:
            return sources_df.withColumn("target", F.least(weight * level, cap))
        level = new_level


def _inverse_demand_cdf(quantile: Column) -> Column:
    """Find where a source's demand CDF reaches `quantile` by solving a quadratic in one interval."""
    weights, areas = F.col("weights"), F.col("areas")
    demand = quantile * F.element_at(areas, -1)
    interval = F.size(F.filter(areas, lambda area: area < demand)) - 1
    remaining = demand - areas[interval]
    w0 = weights[interval]
    w1 = weights[interval + 1]
    weight_at_position = F.sqrt(
        F.greatest(w0 * w0 + 2 * (w1 - w0) * remaining, F.lit(0.0))
    )
    return (interval + 2 * remaining / (w0 + weight_at_position)) / (
        F.size(weights) - 1
    )
