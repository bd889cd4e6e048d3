"""End-to-end study pipeline: runs both models on all feature sets, from prices to result files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.errors import mae, r2, rmse
from marketloom.models import network, ridge, samples, splits
from marketloom.models.dataset import MissingInputError, StudyData
from marketloom.models.design import NETWORK, RIDGE
from marketloom.reports.forecasts import pivot_predictions
from marketloom.session import run_in_parallel, materialize, materialize_with_count
from marketloom.sources.exports import export_csv

PREDICTION_COLUMNS = (
    "symbol",
    "specification",
    "month_end",
    "actual_return",
    "prediction",
)


def run_study(
    data: StudyData,
    initial_weights: network.Weights,
    output_dir: str,
    train_fraction: float = splits.TRAIN_SHARE,
    alpha: float = ridge.ALPHA,
) -> DataFrame:
    """Export `<root>/metrics` and `<root>/predictions` as CSV, and return the metrics.

    All fits of an asset share one split. If a required input is absent, earlier results stay.
    """
    split_df = splits.split_by_time(data.dataset(), train_fraction)
    samples_df, num_assets = materialize_with_count(samples.build_samples(split_df))
    if not num_assets and (missing_inputs := data.report_absent()):
        raise MissingInputError(missing_inputs)
    predictions_by_model = {
        RIDGE: ridge.predict(ridge.fit(samples_df, [alpha])),
        NETWORK: network.predict(network.fit(samples_df, initial_weights)),
    }
    ridge_df, network_df = (
        df.select(*PREDICTION_COLUMNS, "n_train", "n_test", F.lit(model).alias("model"))
        for model, df in predictions_by_model.items()
    )
    forecasts = materialize(ridge_df.union(network_df))
    grouped_by_fit = forecasts.groupBy(
        "symbol", "specification", "model", "n_train", "n_test"
    )
    metrics, _ = run_in_parallel(
        forecasts.sparkSession,
        lambda: export_csv(
            grouped_by_fit.agg(rmse(), mae(), r2()), f"{output_dir}/metrics"
        ),
        lambda: export_csv(
            pivot_predictions(forecasts, ["symbol"]), f"{output_dir}/predictions"
        ),
    )
    return metrics
