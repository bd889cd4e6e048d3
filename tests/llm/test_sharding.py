"""Tests for exact shard sizes and shuffle uniformity."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.llm.sharding import (
    sample_hypergeometric,
    communication_matrix_row,
    shuffle_into_shards,
    write_shards,
)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([2, 3, 4])
    trials = 20_000
    observed = Counter(
        tuple(sample_hypergeometric(rng, population, 4)) for _ in range(trials)
    )
    for outcome, count in observed.items():
        expected = (
            trials * math.prod(map(math.comb, population, outcome)) / math.comb(9, 4)
        )
        assert sum(outcome) == 4 and abs(count - expected) < 5 * math.sqrt(expected)


def test_separately_sampled_matrix_rows_match_marginals_for_a_trillion_records():
    source_sizes = np.array([4, 0, 1, 3, 2]) * 10**11
    target_sizes = np.array([5, 2, 3]) * 10**11
    matrix = np.array(
        [
            communication_matrix_row(source_sizes, target_sizes, n, seed=7)
            for n in range(5)
        ]
    )
    assert matrix.sum(axis=1).tolist() == source_sizes.tolist()
    assert matrix.sum(axis=0).tolist() == target_sizes.tolist()
    assert np.allclose(matrix, np.outer(source_sizes / 10**12, target_sizes), rtol=1e-4)


@pytest.mark.parametrize(
    ("shards", "from_files"), [(3, True), (16, False), (200, True)]
)
def test_all_rows_get_contiguous_slots_in_balanced_shards(odd_docs, shards, from_files):
    stale_df = odd_docs.withColumns({"shard": F.lit("old"), "slot": F.lit("old")})
    rows = shuffle_into_shards(stale_df, shards, from_files=from_files).collect()
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, odd_docs.collect()))
    base_size, remainder = divmod(len(rows), shards)
    expected = [
        (shard, slot)
        for shard in range(shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shuffle_is_uniform_and_reproducible_by_seed(spark):
    def get_shuffled_ids(seed: int) -> np.ndarray:
        sharded_df = shuffle_into_shards(
            spark.range(0, 20_000, 1, 5), 2, seed, from_files=True
        )
        return sharded_df.orderBy("shard", "slot").toArrow()["id"].to_numpy()

    ids = get_shuffled_ids(1)
    assert (ids == get_shuffled_ids(1)).all() and (
        ids != get_shuffled_ids(2)
    ).mean() > 0.99
    bin_counts, *_ = np.histogram2d(ids, np.arange(20_000), bins=20)
    assert 260 < ((bin_counts - 50) ** 2 / 50).sum() < 470
    assert abs((np.diff(ids) > 0).mean() - 0.5) < 0.01


def test_plan_has_single_exchange(spark):
    sharded_df = shuffle_into_shards(spark.range(100), 4, from_files=True)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_output_is_partitioned_by_shard(odd_docs, no_docs, tmp_path):
    stored_df = write_shards(shuffle_into_shards(odd_docs, 4), f"{tmp_path}/some")
    assert stored_df.count() == odd_docs.count()
    assert len(list(tmp_path.glob("some/shard=*"))) == 4
    assert (
        write_shards(shuffle_into_shards(no_docs, 4), f"{tmp_path}/none").collect()
        == []
    )
