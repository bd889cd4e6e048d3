"""Test curriculum targets against hand-computed values and training order against schedules."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketloom.llm import recipe
from marketloom.llm.curriculum import (
    cyclic_schedules,
    explode_in_training_order,
    assign_training_positions,
)
from marketloom.session import using_settings
from tests.llm.corpora import make_document, documents, table

SCHEDULES_SCHEMA = "source string, weights array<double>"


def make_uniform_documents(spark, **counts: int):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [make_document(n, "a b", source=name) for n, name in enumerate(sources)]
    )


def test_assigns_schedules_round_robin_in_code_point_order_nulls_last(odd_docs):
    schedules = cyclic_schedules(odd_docs, [(5, 5), (2, 2), (1, 1)])
    first_weights = {source: weights[0] for source, weights in schedules.collect()}
    assert first_weights == {
        "": 5,
        "Zines": 2,
        "books": 1,
        "web": 5,
        "école": 2,
        None: 1,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # 1,500 words are allocated 5:2:1. Capping source a at 200 pushes b over its own cap of 600.
    positions_df = recipe.assign_curriculum_positions(
        make_uniform_documents(spark, a=50, b=150, c=300)
    )
    totals = positions_df.groupBy("doc.source", "source_size", "target").agg(
        F.sum(F.col("size") * F.size("positions"))
    )
    assert sorted(map(tuple, totals.collect())) == [
        ("a", 100, 200.0, 200),
        ("b", 300, 600.0, 600),
        ("c", 600, 700.0, 700),
    ]


def test_source_mix_follows_schedules_throughout_training(spark):
    schedules = [
        ("fading", [2, 0]),
        ("rising", [0, 2]),
        ("late", [0, 0, 4]),
        ("off", [0, 0]),
    ]
    docs = make_uniform_documents(
        spark, fading=400, rising=400, late=400, off=5, unlisted=5
    )
    positions_df = assign_training_positions(
        docs, table(spark, schedules, SCHEDULES_SCHEMA)
    )
    samples = [
        (row.position, row.doc.source)
        for row in explode_in_training_order(positions_df).collect()
    ]
    assert samples == sorted(samples) and len(samples) == 1200
    for progress, expected in {
        0.25: {"fading": 175, "rising": 25},
        0.5: {"fading": 300, "rising": 100},
        0.75: {"fading": 375, "rising": 225, "late": 100},
    }.items():
        assert (
            Counter(source for position, source in samples if position <= progress)
            == expected
        )


def test_edge_case_mix_approximates_targets_regardless_of_partitioning(
    spark, odd_docs, odd_rows
):
    rows = recipe.assign_curriculum_positions(odd_docs).collect()
    assert Counter(tuple(row.doc) for row in rows) == Counter(
        map(tuple, odd_docs.collect())
    )
    by_source = defaultdict(list)
    for row in rows:
        assert row.size == len((row.doc.text or "").encode().split())
        assert len(row.positions) <= (2 if row.size else 0)
        by_source[row.doc.source].append(row)
    for group in by_source.values():
        sampled_words = sum(row.size * len(row.positions) for row in group)
        assert group[0].source_size == sum(row.size for row in group)
        assert (
            abs(sampled_words - group[0].target) <= max(row.size for row in group) / 2
        )
    total_target = sum(group[0].target for group in by_source.values())
    assert total_target == pytest.approx(1.5 * sum(row.size for row in rows))

    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_rows = recipe.assign_curriculum_positions(
            odd_docs.repartition(7)
        ).collect()
    assert sorted(map(str, repartitioned_rows)) == sorted(map(str, rows))


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="weights from 0 up are needed for a"):
        assign_training_positions(
            make_uniform_documents(spark, a=1),
            table(spark, [("a", [1, -1])], SCHEDULES_SCHEMA),
        )


def test_empty_input_returns_empty_mix(no_docs):
    assert (
        explode_in_training_order(recipe.assign_curriculum_positions(no_docs)).collect()
        == []
    )
