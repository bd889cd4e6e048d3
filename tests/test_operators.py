"""Test generic operators against brute-force references, covering hot keys and large-data paths."""

import datetime
import itertools
import random
import re
import statistics
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketloom.operators import as_of
from marketloom.operators.as_of import join_as_of
from marketloom.operators.components import find_connected_components
from marketloom.operators.constraints import (
    ConstraintError,
    KeyAudit,
    audit_keys,
    require_not_null,
    require_valid_keys,
)
from marketloom.operators.dedupe import Deduplicator, deduplicate_by_key, set_aside
from marketloom.operators.keys import Lookup, has_hot_key
from marketloom.operators.overlap import find_overlap_components
from marketloom.operators.ranking import exact_medians, add_global_row_number
from marketloom.operators.time_band import aggregate_band_join
from tests.support import assert_rows_equal, rows_of


def create_dataframe(spark, rows, column_names):
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), column_names.split())
    )


def find_component_roots(edges):
    """Return (node, root) for each non-root node, where root is its component's smallest node."""
    components = []
    for edge in edges:
        merged = set(edge).union(*[nodes for nodes in components if nodes & set(edge)])
        components = [nodes for nodes in components if not nodes & merged] + [merged]
    return [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span many partitions, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_deduplicated_and_rejected_rows_account_for_all_input(spark):
    df = create_dataframe(
        spark, [("a", 2)] * 3 + [("a", 1), ("a", None), (None, 9), ("b", None)], "k v"
    )
    assert_rows_equal(
        deduplicate_by_key(df.dropna(subset="k"), ["k"], ["v"]), [("a", 2), ("b", None)]
    )
    assert_rows_equal(
        set_aside(df, ["k"], ["v"]),
        [
            ("a", 2, 2, "superseded"),
            ("a", 1, 1, "superseded"),
            ("a", None, 1, "superseded"),
            (None, 9, 1, "missing key"),
        ],
    )


def test_deduplication_is_consistent_for_hot_and_regular_keys(spark):
    rng = random.Random(2)
    keys = [("hot", 1)] * 600 + [("hot", None)] * 300 + [(None, 7)] * 3
    keys += [("plain", rng.randrange(300)) for _ in range(900)]
    records = [
        (*key, rng.choice([None, 1, 2]), rng.choice([None, 1, 2])) for key in keys
    ]
    df = create_dataframe(spark, records, "k d v w").repartition(4)
    hot_keys_df = df.filter(has_hot_key(df, ["k", "d"])).select("k", "d").distinct()
    assert_rows_equal(hot_keys_df, [("hot", 1), ("hot", None)])

    sorted_records = sorted(records, key=lambda row: (row[2] or 0, row[3] or 0))
    expected_deduplicated = list(
        {row[:2]: row for row in sorted_records if None not in row[:2]}.values()
    )
    expected_rejected = [
        (*row, count, "missing key" if None in row[:2] else "superseded")
        for row, count in (Counter(records) - Counter(expected_deduplicated)).items()
    ]
    with Deduplicator(df, ["k", "d"], ["v", "w"]) as deduplicator:
        assert_rows_equal(deduplicator.kept(), expected_deduplicated)
        assert_rows_equal(deduplicator.set_aside(), expected_rejected)


def test_deduplication_does_not_shuffle_rows_with_unique_keys(spark):
    base_df = spark.range(0, 4000, numPartitions=4).selectExpr("id AS k", "1L AS v")
    duplicates_df = spark.range(0, 4000, 100, numPartitions=1).selectExpr(
        "id AS k", "2L AS v"
    )
    with Deduplicator(base_df.union(duplicates_df), ["k"], ["v"]) as deduplicator:
        deduplicated = (
            deduplicator.kept()
            .selectExpr("*", "spark_partition_id() AS part")
            .collect()
        )
        assert_rows_equal(
            deduplicator.set_aside(),
            [(k, 1, 1, "superseded") for k in range(0, 4000, 100)],
        )
    assert sorted(row[:2] for row in deduplicated) == [
        (k, 1 if k % 100 else 2) for k in range(4000)
    ]
    assert all(row.part == row.k // 1000 for row in deduplicated if row.v == 1)


def test_saturated_duplicate_key_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr("marketloom.operators.keys._FILTER_WORDS", 1)
    df = spark.range(900).selectExpr("id % 600 AS k", "id AS v")
    with Deduplicator(df, ["k"], ["v"]) as deduplicator:
        assert_rows_equal(deduplicator.kept(), [(v % 600, v) for v in range(300, 900)])
        assert_rows_equal(
            deduplicator.set_aside(), [(v, v, 1, "superseded") for v in range(300)]
        )


def test_deduplication_handles_empty_input(spark):
    with Deduplicator(
        create_dataframe(spark, [("a", 1)], "k v").limit(0), ["k"], ["v"]
    ) as deduplicator:
        assert deduplicator.kept().isEmpty() and deduplicator.set_aside().isEmpty()


def test_as_of_join_returns_latest_value_using_one_lookup_row_per_month(spark):
    rng = random.Random(1)
    start = datetime.date(2001, 1, 1)
    days = [start + datetime.timedelta(n) for n in range(900)]
    changes = [("a", day, n) for n, day in enumerate(days[50:130] + days[700:800:31])]
    changes += [("b", day, n) for n, day in enumerate(rng.sample(days[100:], 6))]
    changes.append(("b", datetime.date.max, -1))
    days += [datetime.date(1650, 1, 1), datetime.date(5000, 1, 1), datetime.date.max]

    def get_value_as_of(name, day):
        history = [
            (since, value)
            for timeline, since, value in changes
            if timeline == name and since <= day
        ]
        return max(history, default=[None])[-1]

    dates = create_dataframe(spark, zip(days), "day")
    timelines = create_dataframe(spark, changes, "timeline since value")
    joined = join_as_of(dates, "day", timelines, ["a", "b"])
    assert_rows_equal(
        joined,
        [(day, get_value_as_of("a", day), get_value_as_of("b", day)) for day in days],
    )
    lookup = joined._jdf.queryExecution().optimizedPlan().collectLeaves().last()
    assert lookup.rdd().count() == len({(day.year, day.month) for _, day, _ in changes})
    assert join_as_of(dates, "day", timelines.limit(0), ["a"]).dropna().isEmpty()


def test_as_of_join_partitions_date_windows_by_month(spark, monkeypatch, capsys):
    monkeypatch.setattr(as_of, "Lookup", lambda df: df.explain() or Lookup(df))
    days = [datetime.date(2001, month, 15) for month in (1, 2, 4)]
    timelines = create_dataframe(
        spark, zip("aba", days, (1, 2, 3)), "timeline since value"
    )
    joined = join_as_of(
        create_dataframe(spark, zip(days), "day"), "day", timelines, ["a", "b"]
    )
    assert_rows_equal(joined, list(zip(days, (1, 1, 3), (None, 2, 2))))
    plan = capsys.readouterr().out
    assert "SinglePartition, REPARTITION_BY_NUM" not in plan
    assert set(re.findall(r"windowspecdefinition\((\w+)#\d+, since#", plan)) == {
        "lookup_month"
    }


def test_constraints(spark):
    df = create_dataframe(
        spark, [(1, 1), (1, 1), (1, 1), (2, 1), (None, 1), (None, 1), (1, 2)], "a b"
    )
    parents = {"a": create_dataframe(spark, [(1,)], "a")}
    assert audit_keys(df, ["a", "b"], parents) == KeyAudit(7, 2, 1, 1)
    with pytest.raises(ConstraintError, match="orphan_rows=1"):
        require_valid_keys(df.dropna().distinct(), ["a", "b"], parents)
    with pytest.raises(ConstraintError, match="'a': 2"):
        require_not_null(df, ["a", "b"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    df = spark.range(600).selectExpr(
        "IF(id < 200, 0, nullif(id DIV 7, 30)) AS k", "id DIV 50 v"
    )
    lookup = spark.range(100).selectExpr("id DIV 2 AS k", "id AS w")
    assert rows_of(Lookup(lookup).join(df, ["k"], how)) == rows_of(
        df.join(lookup, "k", how)
    )


def test_salted_join_distributes_duplicates_across_partitions(
    spark, no_broadcasts, many_partitions
):
    duplicates_df = spark.range(0, 6400, numPartitions=32).selectExpr(
        "id DIV 6400 AS k"
    )
    joined = Lookup(spark.range(5).toDF("k")).join(duplicates_df, ["k"])
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 3200


def test_global_row_number_across_partitions(spark, many_partitions):
    values = random.Random(1).sample(range(-(10**15), 10**15), 500)
    numbered = add_global_row_number(
        create_dataframe(spark, [(v,) for v in values], "v").repartition(3), ["v"]
    )
    assert_rows_equal(
        numbered, [(value, n) for n, value in enumerate(sorted(values), start=1)]
    )


def test_medians_across_partitions(spark, many_partitions):
    rng = random.Random(2)
    groups = {
        f"size {n}": [rng.random() for _ in range(n)] for n in (*range(1, 20), 400, 401)
    }
    groups |= {"ties": [1.0] * 50 + [2.0] * 50, "hot value": [0.0] * 900 + [1.0, -1.0]}
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    medians = exact_medians(
        create_dataframe(spark, [*rows, ("only nulls", None)], "k v"), ["k"], "v"
    )
    assert_rows_equal(
        medians, [(name, statistics.median(values)) for name, values in groups.items()]
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [*itertools.pairwise(chain), *[(500, n) for n in range(400, 600)]]
    edges += [(701, 702), (702, 703), (703, 701), (702, 701)]
    assert_rows_equal(
        find_connected_components(create_dataframe(spark, edges, "a b").repartition(4)),
        find_component_roots(edges),
    )


def test_overlap_components_are_exact_with_high_frequency_tokens(spark):
    rng = random.Random(4)
    common_tokens = {-1, -2}
    token_sets = {f"copy {n}": set(range(100, 110)) for n in range(40)}
    token_sets |= {
        f"loner {n}": common_tokens | set(rng.sample(range(30), 4)) for n in range(60)
    }
    token_sets |= {
        "near miss": {100, 101, 102, 103, 0},
        "bridge": {*range(105, 110), *token_sets["loner 0"]},
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(token_sets, 2)
        if len(token_sets[a] & token_sets[b]) >= 5
    ]
    tokens_df = create_dataframe(
        spark, [(m, token) for m in token_sets for token in token_sets[m]], "name item"
    )
    assert_rows_equal(
        find_overlap_components(tokens_df, "name", ["item"], 5),
        find_component_roots(edges),
    )


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_band_join_aggregates_match_brute_force(spark, tile_rows):
    rng = random.Random(5)
    keys = ["hot"] * 600 + [f"key {n // 3}" for n in range(90)]
    rows = [
        (k, rng.random() < 0.5, rng.randrange(-40, 40), rng.randrange(-30, 60))
        for k in keys
    ]
    diffs_by_key = {}
    for (key, is_left, time, value), other in itertools.product(rows, rows):
        if is_left and other[:2] == (key, False) and abs(time - other[2]) <= 10:
            diffs_by_key.setdefault(key, []).append((abs(value - other[3]), abs(value)))
    expected = [
        (
            key,
            len(pairs),
            sum(4 * diff > magnitude for diff, magnitude in pairs),
            max(pairs)[0],
        )
        for key, pairs in diffs_by_key.items()
    ]
    df = create_dataframe(spark, rows, "k is_left time value")
    time_tolerance = datetime.timedelta(microseconds=10)
    assert_rows_equal(
        aggregate_band_join(df, ["k"], time_tolerance, 4, tile_rows), expected
    )
