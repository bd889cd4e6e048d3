"""Check that jobs with approximate results stay within their error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketloom.analytics import jobs as analytics
from marketloom.analytics.market import return_quantiles
from marketloom.operators import spectrum
from marketloom.operators.kmeans import assign_clusters
from marketloom.operators.neighbours import IvfConfig, nearest_by_cosine
from marketloom.quality import jobs as quality
from marketloom.quality import monitoring
from marketloom.sources.feeds import YAHOO
from tests.odd_rows import make_observation
from tests.support import assert_rows_equal, rows_of, run_sql_as_pandas, write_tables


def assert_quantiles(result: pd.DataFrame, returns: pd.DataFrame):
    months = (pd.to_datetime(returns.price_date) + pd.offsets.MonthEnd(0)).dt.date
    assert len(result) == 5 * months.nunique()
    for row in result.itertuples():
        values = returns.daily_return[months == row.month_end]
        min_rank = (values < row.estimate).sum() + 1
        max_rank = (values <= row.estimate).sum()
        tolerance = 0.002 * len(values) + 1
        assert row.n == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row.n * row.percentile / 100 <= max_rank + tolerance
        )


def test_return_quantiles(spark, data_dir):
    returns = (
        run_sql_as_pandas("daily_returns", data_dir).query("symbol != '^VIX'").dropna()
    )
    assert_quantiles(
        analytics.approx_return_quantiles(spark, data_dir).toPandas(), returns
    )


def test_return_quantiles_when_input_exceeds_sketch_capacity(spark):
    returns = spark.range(0, 300_000, numPartitions=7).selectExpr(
        "DATE '2020-01-15' AS price_date", "pow(sin(id), 3) AS daily_return"
    )
    assert_quantiles(return_quantiles(returns).toPandas(), returns.toPandas())


def test_raw_profile(spark, data_dir):
    raw = run_sql_as_pandas("raw_rows", data_dir).dropna(subset=["entity", "full_date"])
    groups = raw.groupby(["source", raw.full_date.map(lambda date: date.year)])
    profile = quality.approx_raw_profile(spark, data_dir).collect()
    assert len(profile) == len(groups)
    for source, year, row_count, entity_count, key_count in profile:
        rows = groups.get_group((source, year))[["entity", "full_date"]]
        assert row_count == len(rows)
        assert entity_count == pytest.approx(rows.entity.nunique(), rel=0.05, abs=2)
        assert key_count == pytest.approx(len(rows.drop_duplicates()), rel=0.05, abs=2)


def test_heavy_symbols(spark, data_dir):
    heavy_hitters = quality.approx_heavy_symbols(spark, data_dir).toPandas()
    for source, rows in run_sql_as_pandas("raw_prices", data_dir).groupby("source"):
        counts = rows.symbol.value_counts()
        actual = heavy_hitters[heavy_hitters.source == source]
        total = counts.sum()
        assert set(counts.index[counts >= 0.01 * total]) <= set(actual.symbol)
        for row in actual.itertuples():
            assert row.total_rows == total and counts[row.symbol] >= 0.005 * total
            assert abs(row.approx_rows - counts[row.symbol]) <= 0.005 * total


def test_approx_counts_when_input_exceeds_sketch_capacity(spark):
    raw = spark.range(0, 300_000, numPartitions=7).selectExpr(
        "CASE WHEN id < 100000 THEN 'HOT' WHEN id < 103000 THEN '' ELSE string(id) END AS symbol",
        "DATE '2020-01-15' AS price_date",
    )
    heavy_hitters = {
        row.symbol: row.approx_rows
        for row in monitoring.heavy_entities(YAHOO, raw).collect()
    }
    assert heavy_hitters == pytest.approx({"HOT": 100_000, "": 3000}, abs=1500)
    assert monitoring.yearly_profile(YAHOO, raw).first()[2:] == pytest.approx(
        [197_002] * 2, 0.05
    )


def test_asset_clusters(spark, data_dir):
    features = (
        run_sql_as_pandas("market_features", data_dir)
        .drop(columns=["month_end", "vix"])
        .dropna()
    )
    means = features.groupby("symbol").mean()[features.groupby("symbol").size() >= 12]
    result = analytics.asset_clusters(spark, data_dir).toPandas().sort_values("symbol")
    assert list(result.symbol) == list(means.index)
    np.testing.assert_allclose(
        result[["mean_return", "mean_volatility"]], means, atol=1e-12
    )
    assert list(result.cluster_no.unique()) == [1, 2, 3, 4, 5]

    points = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    labels = result.cluster_no - 1
    centers = np.array([points[labels == cluster].mean(axis=0) for cluster in range(5)])
    distances = np.linalg.norm(points[:, None] - centers, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95


def test_clustering_is_independent_of_partitioning(spark):
    points = spark.range(400).selectExpr(
        "id", "sin(id) AS x", "pow(cos(id * id), 3) AS y"
    )
    single_partition_df, multi_partition_df = (
        assign_clusters(points.repartition(n), ["x", "y"], 3) for n in (1, 5)
    )
    assert_rows_equal(multi_partition_df, rows_of(single_partition_df))


def test_fewer_distinct_points_than_clusters(spark):
    points = spark.range(9).selectExpr("double(id DIV 3) AS x", "0D AS y")
    result = assign_clusters(points, ["x", "y"], 5)
    assert result.agg(F.count_distinct("cluster"), F.max("distance")).first() == (
        3,
        0.0,
    )


def test_clustering_separates_points_one_ulp_apart(spark):
    points = spark.range(70).selectExpr(
        "0.1D + pmod(id, 4) * pow(2, -56) AS x", "0.3D AS y"
    )
    assert (
        assign_clusters(points, ["x", "y"], 5).select("cluster").distinct().count() == 4
    )


def assert_factors(spark, data_dir: str, changes: pd.DataFrame):
    wide = changes.pivot(
        index="month_end", columns="series_id", values="difference"
    ).astype(float)
    wide = wide.loc[:, (wide.count() >= 12) & (wide.std(ddof=0) >= 1e-9)].dropna(
        how="all"
    )
    standardized = ((wide - wide.mean()) / wide.std(ddof=0)).fillna(0)
    left_vectors, singular_values, _ = np.linalg.svd(standardized, full_matrices=False)
    expected = []
    for n in range(3):
        scores = left_vectors[:, n] * singular_values[n]
        scores *= np.sign(scores[np.abs(scores).argmax()])
        variance_ratio = singular_values[n] ** 2 / (singular_values**2).sum()
        expected += [
            (n + 1, *entry, variance_ratio)
            for entry in zip(wide.index, scores, strict=True)
        ]
    assert_rows_equal(analytics.macro_factors(spark, data_dir), expected, absolute=1e-8)


def test_macro_factors(spark, data_dir):
    assert_factors(spark, data_dir, run_sql_as_pandas("macro_changes", data_dir))


def test_macro_factors_with_outlier_dates(spark, tmp_path):
    rng = np.random.default_rng(5)
    dates = [f"{year}-{month:02}-01" for year in (2000, 2001) for month in range(1, 13)]
    rows = [
        make_observation(name, date, rng.normal()) for name in "ABC" for date in dates
    ]
    rows += [
        make_observation("A", "1650-01-01", 1),
        make_observation("B", "9999-01-01", 1),
    ]
    input_dir = write_tables(tmp_path, fred_observations=rows)
    assert_factors(
        spark,
        input_dir,
        analytics.macro_changes(spark, input_dir).toArrow().to_pandas(),
    )


def test_truncated_svd_converges_on_noise_with_minimum_block_size(spark, monkeypatch):
    monkeypatch.setattr(spectrum, "_BLOCK_VALUES", 0)
    matrix = np.random.default_rng(6).normal(size=(60, 150))
    table = pa.table({"places": [np.arange(150)] * 60, "readings": list(matrix)})
    df = spark.createDataFrame(table).coalesce(2)
    eigenvalues, vectors = spectrum.compute_truncated_svd(df, np.arange(150), 3)
    _, singular_values, right_vectors = np.linalg.svd(matrix)
    np.testing.assert_allclose(eigenvalues, singular_values[:3] ** 2)
    np.testing.assert_allclose(np.abs(vectors), np.abs(right_vectors[:3].T), atol=1e-9)


def assert_peers(result: pd.DataFrame, vectors: pd.DataFrame):
    """Assert that each symbol has five ranked peers (where available) with exact similarities.

    At least 90% of peers must score no more than 0.05 below the true top-k cosine cutoff.
    """
    normalized = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosines = normalized @ normalized.T
    k = min(5, len(vectors) - 1)
    within_tolerance = []
    assert len(result) == k * len(vectors)
    for symbol, peers in result.sort_values("rank_no").groupby("symbol"):
        similarities = cosines[symbol].drop(symbol)
        assert list(peers.rank_no) == list(range(1, k + 1)) and peers.peer.is_unique
        sort_keys = list(zip(-peers.similarity, peers.peer, strict=True))
        assert sort_keys == sorted(sort_keys)
        np.testing.assert_allclose(
            peers.similarity, similarities[peers.peer], atol=1e-9
        )
        within_tolerance += list(
            peers.similarity >= similarities.nlargest(k).min() - 0.05
        )
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def test_similar_assets(spark, data_dir):
    monthly = run_sql_as_pandas("monthly_returns", data_dir).query("symbol != '^VIX'")
    wide = monthly.pivot(index="month_end", columns="symbol", values="monthly_return")
    wide = wide.loc[:, (wide.count() >= 12) & (wide.std(ddof=0) >= 1e-9)]
    result = analytics.approx_similar_assets(spark, data_dir).toPandas()
    assert_peers(result, (wide - wide.mean()).fillna(0).T)


@pytest.mark.parametrize(("distinct", "copies"), [(1000, 500), (3, 0), (1, 0), (1, 40)])
def test_nearest_neighbours_with_random_and_duplicate_vectors(spark, distinct, copies):
    noise = np.random.default_rng(3).normal(size=(distinct, 60))
    vectors = pd.DataFrame(np.vstack([noise, noise[[0] * copies]])).rename(index=str)
    df = spark.createDataFrame(
        pa.table({"id": vectors.index, "vector": list(vectors.values)})
    )
    result = nearest_by_cosine(df, 5, IvfConfig(probes=10, rows=30, tile_rows=20))
    assert_peers(
        result.toDF("symbol", "peer", "similarity", "rank_no").toPandas(), vectors
    )


def test_nearest_neighbour_error_bound_holds_at_scale(spark):
    vectors = np.random.default_rng(4).normal(size=(40_000, 60))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pa.table(
        {"id": np.arange(len(vectors)).astype(str), "vector": list(vectors)}
    )
    result = (
        nearest_by_cosine(spark.createDataFrame(table), 5)
        .toPandas()
        .astype({"id": int})
    )
    assert len(result) == 5 * len(vectors)
    sampled = result[result.id < 300]
    fifth_best = np.sort(vectors[:300] @ vectors.T)[:, -6]
    assert (sampled.similarity >= fifth_best[sampled.id] - 0.05).mean() >= 0.95
