"""Entry points for the study. `data_dir` holds the input tables or is a refreshed warehouse.

Jobs that persist results write to `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Networks are initialised from `weights`: either the path to a weights table
(by default `network_weights` in `data_dir`) or "random" for seeded random weights.

If the volatility index or a model series is missing, no month has complete features. Jobs that
accept `strict` then fail if it is set, as it is on the command line, and otherwise warn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.analytics.vintages import point_in_time_predictors
from marketloom.functions.errors import mae, r2, rmse
from marketloom.models import network, perceptron, pooled, ridge, samples, splits
from marketloom.models.dataset import MissingInputError, StudyData
from marketloom.models.readiness import check_readiness
from marketloom.models.study import PREDICTION_COLUMNS, run_study
from marketloom.plans.refresh import refresh
from marketloom.plans.warehouse import Warehouse
from marketloom.reports import charts
from marketloom.schemas import NETWORK_WEIGHTS
from marketloom.session import materialize, output_folder
from marketloom.sources.inputs import input_path, create_dataframe
from marketloom.sources.tables import Table, publish

RANDOM_WEIGHTS = "random"

_FOLD_COLUMNS = ("fold", "train_end", "n_test")


def monthly_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the modelling dataset for all listed assets, warning if a required input is missing."""
    data = StudyData.read(spark, data_dir)
    features_df = publish(
        data.dataset(), f"{output_folder(spark, output_dir)}/monthly_features"
    )
    if features_df.isEmpty():
        data.report_absent()
    return features_df


def study_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each listed asset's count of usable months and the reasons others are excluded."""
    data = StudyData.read(spark, data_dir)
    missing = data.report_absent()
    report = publish(
        check_readiness(data, missing), f"{output_folder(spark, output_dir)}/readiness"
    )
    if missing and strict:
        raise MissingInputError(missing)
    return report


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each asset's first 80% of months to the training set and the rest to the test set."""
    split_df = splits.split_by_time(StudyData.read(spark, data_dir).dataset())
    return split_df.select("symbol", "month_end", "row_no", "split")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each asset's features using statistics from its training months only."""
    return samples.standardized_rows(_load_samples(spark, data_dir))


def ridge_fit(
    spark: SparkSession, data_dir: str, alpha: float = ridge.ALPHA
) -> DataFrame:
    """Fit ridge per asset and feature set, and return coefficients on the standardized scale."""
    return ridge.coefficient_rows(ridge.fit(_load_samples(spark, data_dir), [alpha]))


def ridge_predict(
    spark: SparkSession, data_dir: str, alpha: float = ridge.ALPHA
) -> DataFrame:
    """Score each asset's test months with its ridge models."""
    return ridge.predict(ridge.fit(_load_samples(spark, data_dir), [alpha])).select(
        *PREDICTION_COLUMNS
    )


def network_forward(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Score all months with the given network weights, without any training."""
    scored_df = network.forward(
        _load_samples(spark, data_dir), _load_weights(spark, data_dir, weights)
    )
    return scored_df.select("symbol", "specification", "month_end", "prediction")


def network_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: str | None = None,
) -> DataFrame:
    """Train and save a network per asset and feature set, and return their training losses."""
    fitted_df = network.fit(
        _load_samples(spark, data_dir), _load_weights(spark, data_dir, weights)
    )
    models_df = publish(
        samples.select_model_columns(fitted_df),
        f"{output_folder(spark, output_dir)}/networks",
    )
    return models_df.select(
        "symbol", "specification", "n_train", "initial_loss", "final_loss"
    )


def network_predict(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Score each asset's test months with its trained networks."""
    fitted_df = network.fit(
        _load_samples(spark, data_dir), _load_weights(spark, data_dir, weights)
    )
    return network.predict(fitted_df).select(*PREDICTION_COLUMNS)


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    train_share: float = splits.TRAIN_SHARE,
    alpha: float = ridge.ALPHA,
    weights: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the full study per asset, and export its metrics and test predictions as CSV.

    Both models and all three feature sets are fitted and scored on the same months. If a required
    input is missing, no rows are returned and existing exports are left unchanged.
    """
    data = StudyData.read(spark, data_dir)
    if symbols is not None:
        data = data.for_symbols(symbols)
    init_weights = _load_weights(spark, data_dir, weights)
    try:
        return run_study(
            data, init_weights, output_folder(spark, output_dir), train_share, alpha
        )
    except MissingInputError:
        if strict:
            raise
        return create_dataframe(spark, [], charts.STUDY_METRICS_SCHEMA)


def warehouse_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    weights: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Refresh a warehouse, run the study on its star schemas, and write the overview chart table.

    If `data_dir` is already a warehouse, the refresh is skipped. Failed quality checks do not stop
    the study. If a required input is missing, no rows are returned and existing results are left
    unchanged.
    """
    root = output_folder(spark, output_dir)
    init_weights = _load_weights(spark, data_dir, weights)
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.has("curated.fact_market"):
        warehouse = Warehouse(spark, warehouse_dir or f"{root}/warehouse")
        refresh(warehouse, data_dir)
    try:
        run_study(StudyData.read(spark, warehouse.root), init_weights, root)
    except MissingInputError:
        if strict:
            raise
        schemas = charts.STUDY_PREDICTIONS_SCHEMA, charts.STUDY_METRICS_SCHEMA
        return charts.overview_table(
            *(create_dataframe(spark, [], schema) for schema in schemas)
        )
    sort_cols = ["symbol", "position"]
    overview_df = charts.overview_table(*charts.read_study_files(spark, root))
    return publish(overview_df.orderBy(*sort_cols), f"{root}/overview").orderBy(
        *sort_cols
    )


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each asset's ridge penalty, using its last training months as a validation set."""
    split_df = splits.split_for_validation(StudyData.read(spark, data_dir).dataset())
    return ridge.search_alpha(samples.build_samples(split_df))


def rolling_origin_ridge(
    spark: SparkSession, data_dir: str, step: int = 12
) -> DataFrame:
    """Validate ridge on an expanding window against a baseline that predicts the training mean."""
    baseline = rmse(predicted="train_mean").alias("baseline_rmse")
    scored_df = ridge.predict(ridge.fit(_load_fold_samples(spark, data_dir, step)))
    return scored_df.groupBy("symbol", "specification", *_FOLD_COLUMNS).agg(
        rmse(), mae(), baseline
    )


def rolling_origin_network(
    spark: SparkSession,
    data_dir: str,
    specification: str = "Changes/Growth",
    step: int = 12,
    weights: str | None = None,
) -> DataFrame:
    """Validate the network on an expanding window, retraining it from scratch for every fold."""
    init_weights = {
        specification: _load_weights(spark, data_dir, weights)[specification]
    }
    scored_df = network.predict(
        network.fit(_load_fold_samples(spark, data_dir, step), init_weights)
    )
    return scored_df.groupBy("symbol", *_FOLD_COLUMNS).agg(rmse(), mae())


def realtime_ridge_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ridge study on point-in-time macro data, as available at each month end."""
    data = StudyData.read(spark, data_dir)
    dataset = data.dataset(point_in_time_predictors(data.observations))
    scored_df = ridge.predict(
        ridge.fit(samples.build_samples(splits.split_by_time(dataset)))
    )
    return scored_df.groupBy("symbol", "specification", "n_train", "n_test").agg(
        rmse(), mae(), r2()
    )


def next_month_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_train: int = 12,
) -> DataFrame:
    """Fit and save ridge models on each asset's history, then forecast its next-month return."""
    root = output_folder(spark, output_dir)
    split_df = materialize(
        splits.split_latest_month(StudyData.read(spark, data_dir).feature_rows())
    )
    fitted_df = ridge.fit(samples.build_samples(split_df, min_train=min_train))
    models_df = publish(samples.select_model_columns(fitted_df), f"{root}/ridge_models")
    scored_df = ridge.predict(
        samples.build_scoring_samples(models_df, split_df.filter("split = 'test'"))
    )
    forecasts = scored_df.select(
        "symbol", "specification", "month_end", "n_train", "prediction"
    )
    return publish(forecasts, f"{root}/forecasts")


def pooled_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save one ridge model per feature set across all assets, and score the test months."""
    dataset = pooled.build_pooled_dataset(StudyData.read(spark, data_dir).dataset())
    models_df = publish(
        pooled.fit_ridge(dataset), f"{output_folder(spark, output_dir)}/pooled_ridge"
    )
    return pooled.score_ridge(dataset, models_df)


def pooled_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    specification: str = "Changes/Growth",
    steps: int = perceptron.STEPS,
    weights: str | None = None,
) -> DataFrame:
    """Train one network across all assets, and return its training and test error history.

    The last checkpoint is the final model. Interrupted training resumes from its `output_dir`.
    """
    dataset = pooled.build_pooled_dataset(StudyData.read(spark, data_dir).dataset())
    init_weights = _load_weights(spark, data_dir, weights)[specification]
    checkpoint_path = f"{output_folder(spark, output_dir)}/pooled_network"
    checkpoints = Table(spark, checkpoint_path, pooled.NETWORK_STATES_SCHEMA)
    history_df = pooled.train_network(
        dataset, specification, init_weights, checkpoints, steps
    )
    return history_df.select(
        "step", "n_train", "n_test", "train_rmse", "test_rmse"
    ).orderBy("step")


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.build_samples(
        splits.split_by_time(StudyData.read(spark, data_dir).dataset())
    )


def _load_fold_samples(spark: SparkSession, data_dir: str, step: int) -> DataFrame:
    folds = splits.expanding_folds(StudyData.read(spark, data_dir).dataset(), step)
    return samples.build_samples(folds, ["symbol", "fold"])


def _load_weights(
    spark: SparkSession, data_dir: str, location: str | None
) -> network.Weights:
    if location == RANDOM_WEIGHTS:
        return network.random_weights()
    location = location or input_path(data_dir, "network_weights")
    return network.collect_weights(spark.read.schema(NETWORK_WEIGHTS).parquet(location))
