"""Relationships among symbols and series: renames, clusters, peers and common factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.keys import Lookup
from marketloom.operators.kmeans import assign_clusters
from marketloom.operators.neighbours import IvfConfig, nearest_by_cosine
from marketloom.operators.overlap import find_overlap_components
from marketloom.operators.scaling import FLAT, Scaling
from marketloom.operators.spectrum import compute_truncated_svd
from marketloom.schemas import DOUBLE, INT, struct
from marketloom.session import materialize, materialize_with_metric
from marketloom.sources.inputs import create_dataframe

MIN_MONTHS = 12

# Adjusted close is excluded because it depends on when the history was loaded.
_OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")

# Singular values below this fraction of the largest are treated as numerical noise.
_EPSILON = 1e-6

_FACTORS_SCHEMA = struct(
    component=INT, month_end=INT, score=DOUBLE, explained_share=DOUBLE
)


def group_renamed_symbols(bars: DataFrame, min_days: int = 5) -> DataFrame:
    """Find connected components of symbols that share identical bars on at least `min_days` days.

    These overlaps occur because vendors temporarily publish a renamed instrument under both
    symbols. Each group is labelled with its first symbol.
    """
    valid_bars = bars.filter(" AND ".join(f"{name} > 0" for name in _OHLCV_COLUMNS))
    key_cols = ["price_date", *_OHLCV_COLUMNS]
    components = find_overlap_components(
        materialize(valid_bars.select("symbol", *key_cols)),
        "symbol",
        key_cols,
        min_days,
    )
    non_root_symbols = components.toDF("symbol", "group_symbol")
    group_sizes = non_root_symbols.groupBy("group_symbol").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    labelled = (
        bars.select("symbol")
        .distinct()
        .join(non_root_symbols, "symbol", "left")
        .selectExpr("symbol", "coalesce(group_symbol, symbol) AS group_symbol")
    )
    joined = Lookup(group_sizes).join(labelled, ["group_symbol"], "left")
    return joined.selectExpr(
        "symbol", "group_symbol", "coalesce(group_size, 1) AS group_size"
    )


def risk_clusters(
    predictors: DataFrame, num_clusters: int = 5, tolerance: float = 0.0
) -> DataFrame:
    """Cluster assets by their standardized mean monthly return and volatility.

    Clusters are numbered in ascending order of their minimum symbol.
    """
    means = materialize(
        predictors.dropna(subset=["asset_return", "asset_volatility"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("months"),
            F.avg("asset_return").alias("mean_return"),
            F.avg("asset_volatility").alias("mean_volatility"),
        )
        .filter(F.col("months") >= MIN_MONTHS)
    )
    feature_cols = ["mean_return", "mean_volatility"]
    x, y = Scaling.fit(means, feature_cols).z_scores()
    points = means.withColumns({"x": x, "y": y})
    assignments = assign_clusters(points, ["x", "y"], num_clusters, tolerance)
    min_symbols = assignments.groupBy("cluster").agg(F.min("symbol").alias("symbol"))
    cluster_order = min_symbols.agg(
        F.expr("sort_array(collect_list(struct(symbol, cluster))).cluster")
    )
    cluster_no = F.array_position(cluster_order.scalar(), F.col("cluster")).cast("int")
    return assignments.select(
        "symbol", *feature_cols, cluster_no.alias("cluster_no"), "distance"
    )


def similar_assets(
    monthly: DataFrame, k: int = 5, ivf_config: IvfConfig | None = None
) -> DataFrame:
    """Find each symbol's `k` nearest neighbours by cosine similarity of demeaned monthly returns."""
    profiles = materialize(_monthly_profiles(monthly, "symbol", "monthly_return"))
    value_sql = "coalesce(get(readings, int(array_position(places, day)) - 1), 0D)"
    vectors = profiles.withColumn("axis", _month_axis(profiles).scalar()).selectExpr(
        "id", f"transform(axis, day -> {value_sql}) AS vector"
    )
    return nearest_by_cosine(vectors, k, ivf_config).selectExpr(
        "id AS symbol", "rank_no", "neighbour AS peer", "similarity"
    )


def common_factors(changes: DataFrame, num_components: int = 3) -> DataFrame:
    """Compute the leading principal components of all series' standardized monthly differences.

    Each component's sign is chosen so that its largest-magnitude score is positive.
    """
    # Standardized values have a mean square of one, so their count equals their sum of squares.
    profiles, sum_of_squares = materialize_with_metric(
        _monthly_profiles(changes, "series_id", "difference"), F.sum(F.size("readings"))
    )
    rows = []
    if sum_of_squares:
        (months,) = _month_axis(profiles).first()
        eigenvalues, vectors = compute_truncated_svd(
            profiles, np.array(months), num_components
        )
        for index in np.flatnonzero(eigenvalues >= _EPSILON**2 * eigenvalues[0]):
            scores = vectors[:, index] * np.sqrt(eigenvalues[index])
            is_max_abs = np.isclose(
                np.abs(scores), np.abs(scores).max(), rtol=1e-9, atol=0
            )
            scores *= np.sign(scores[is_max_abs][0])
            variance_ratio = eigenvalues[index] / sum_of_squares
            rows += [
                (index + 1, *entry, variance_ratio)
                for entry in zip(months, scores, strict=True)
            ]
    factors = create_dataframe(changes.sparkSession, rows, _FACTORS_SCHEMA)
    return factors.withColumn("month_end", F.date_from_unix_date("month_end"))


def _monthly_profiles(monthly: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Build a sparse vector of standardized monthly values for each entity `id`.

    `readings` holds the values and `places` holds their month ends as days since the Unix epoch.
    Entities with a short or constant history are excluded.
    """
    return (
        monthly.filter(F.isnotnull(value_col))
        .selectExpr(
            f"{id_col} AS id", "month_end", f"CAST({value_col} AS DOUBLE) AS reading"
        )
        .groupBy("id")
        .agg(
            F.expr(
                "collect_list(struct(unix_date(month_end) AS place, reading)) AS months"
            ),
            F.avg("reading").alias("center"),
            F.stddev_pop("reading").alias("scale"),
        )
        .filter(f"size(months) >= {MIN_MONTHS} AND scale >= {FLAT}")
        .selectExpr(
            "id",
            "months.place AS places",
            "transform(months.reading, reading -> (reading - center) / scale) AS readings",
        )
    )


def _month_axis(profiles: DataFrame) -> DataFrame:
    """Return a single row with the sorted, distinct month ends across all profiles."""
    months = profiles.selectExpr("explode(places) AS place").distinct()
    return months.selectExpr("sort_array(collect_list(place))")
