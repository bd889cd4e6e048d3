"""An as-of join that avoids shuffling the large side."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from marketloom.functions.dates import month_number
from marketloom.operators.keys import Lookup
from marketloom.operators.timeseries import pivot_entities


def join_as_of(
    rows: DataFrame, date: str, timelines: DataFrame, timeline_names: Sequence[str]
) -> DataFrame:
    """Add the value of each named timeline as of each row's date.

    `timelines` has one row per `timeline` and `since` date, with a non-null `value` that is
    effective until the next. It is compacted into a `Lookup` with one entry per month that has
    changes: a bitmask of the change days, and the states before and after those days. Counting the
    set bits up to a row's day gives its state index, and an outlier date adds only one entry.
    """
    changes_df = pivot_entities(timelines, "since", "timeline", "value", timeline_names)
    observation = Observation()
    monthly_lookup = Lookup(
        _build_monthly_states(changes_df).observe(
            observation, F.collect_set("lookup_month").alias("months")
        )
    )
    row_month = month_number(date)
    day = F.when(F.col("lookup_month") == row_month, F.day(date)).otherwise(31)
    changes_to_date = F.col("change_days").bitwiseAND(
        F.call_function("shiftleft", F.expr("2L"), day) - 1
    )
    state = F.col("states")[F.bit_count(changes_to_date)]
    return (
        rows.withColumn(
            "lookup_month", _as_of_month(sorted(observation.get["months"]), row_month)
        )
        .transform(lambda df: monthly_lookup.join(df, ["lookup_month"], "left"))
        .select(
            *rows.columns, *(state[name].alias(name) for name in changes_df.columns[1:])
        )
    )


def _build_monthly_states(changes_df: DataFrame) -> DataFrame:
    """Build each month's `change_days` bitmask and the `states` before and after each change."""
    timeline_names = changes_df.columns[1:]

    def build_state(get_value: Callable[[str], Column]) -> Column:
        return F.struct(*(get_value(name).alias(name) for name in timeline_names))

    month_window = Window.partitionBy("lookup_month").orderBy("since")
    forward_filled = build_state(
        lambda name: F.last(F.col("state")[name], True).over(month_window)
    )
    monthly_df = (
        changes_df.select("since", build_state(F.col).alias("state"))
        .withColumn("lookup_month", month_number("since"))
        .withColumn("state", forward_filled)
        .groupBy("lookup_month")
        .agg(
            F.expr("bit_or(shiftleft(1L, day(since))) AS change_days"),
            F.expr("sort_array(collect_list(struct(since, state))).state AS states"),
        )
    )
    # `lookup_month` is never null, so this window has a single partition. Only each month's
    # closing state goes through that one task.
    global_window = Window.partitionBy(F.isnull("lookup_month")).orderBy("lookup_month")
    preceding_window = global_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_state = build_state(
        lambda name: F.last(F.element_at("states", -1)[name], True).over(
            preceding_window
        )
    )
    opening_states_df = monthly_df.select("lookup_month", opening_state.alias("before"))
    filled_states = F.transform(
        "states",
        lambda state: build_state(
            lambda name: F.coalesce(state[name], F.col("before")[name])
        ),
    )
    return monthly_df.join(opening_states_df, "lookup_month").select(
        "lookup_month",
        "change_days",
        F.concat(F.array("before"), filled_states).alias("states"),
    )


def _as_of_month(months: Sequence[int], month: Column) -> Column:
    """Return the latest of the sorted `months` at or before `month`, or `month` if none exists."""
    if not months:
        return month
    gap_indices = [i for i in range(1, len(months)) if months[i] > months[i - 1] + 1]
    if not gap_indices:
        return F.least(month, F.lit(months[-1]))
    mid = gap_indices[len(gap_indices) // 2]
    earlier = _as_of_month(months[:mid], month)
    later = _as_of_month(months[mid:], month)
    return F.when(month < months[mid], earlier).otherwise(later)
