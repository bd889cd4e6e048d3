"""Test model jobs against brute-force references on assets with one, two, few and many months."""

import math

import numpy as np
import pytest

from marketloom import cli, schemas
from marketloom.models import jobs, network, perceptron, pooled, samples
from marketloom.models.dataset import MissingInputError, StudyData
from marketloom.models.design import FEATURES, NETWORK, RIDGE, SPECIFICATIONS, TARGET
from marketloom.reports import charts
from marketloom.reports import jobs as reports
from marketloom.sources.inputs import create_dataframe
from marketloom.sources.tables import Table
from marketloom.universe import MODEL_SERIES, RATE_SERIES
from tests import brute_force as brute
from tests.odd_rows import bar, make_observation
from tests.support import (
    assert_rows_equal,
    day,
    sort_rows,
    rows_of,
    same_row,
    run_sql_as_pandas,
    run_sql,
    write_tables,
)

GROWTH = "Changes/Growth"


def assert_training_results_close(actual, expected):
    """Assert that at least 80% of rows match to nine digits, and all rows to about three.

    Training starts to oscillate once a model overfits a small sample. After that, a last-bit
    change in the initial weights shifts even the brute-force reference by 1e-4.
    """
    actual_table = actual.toArrow()
    assert_rows_equal(actual_table, expected, rel=1e-2, absolute=1e-3)
    assert sum(map(same_row, rows_of(actual_table), sort_rows(expected))) >= 0.8 * len(
        expected
    )


@pytest.fixture(scope="module")
def dataset(data_dir):
    rows = run_sql_as_pandas("monthly_features", data_dir)
    assert {1, 2} < set(rows.symbol.value_counts())
    return rows


@pytest.fixture(scope="module")
def fits(dataset):
    """Return (symbol, specification, features, training rows, test rows) for each model to fit."""
    return [
        (symbol, spec, features, train, test)
        for symbol, train, test in brute.splits(dataset)
        for spec, features in SPECIFICATIONS.items()
    ]


@pytest.fixture(scope="module")
def starts(data_dir):
    return {
        spec: brute.initial_network(data_dir, spec, features)
        for spec, features in SPECIFICATIONS.items()
    }


@pytest.fixture(scope="module")
def networks(fits, starts):
    return {
        (symbol, spec): brute.train_network(starts[spec], train, features)
        for symbol, spec, features, train, _ in fits
    }


def make_monthly_prediction_rows(key, rows, predicted):
    return [
        (*key, *row)
        for row in zip(rows.month_end, rows[TARGET], predicted, strict=True)
    ]


def test_monthly_features_match_hand_computed_values(spark, tmp_path):
    closes = {"01-31": 100, "02-03": 110, "02-28": 99, "03-02": 99, "03-31": "108.9"}
    closes |= {"04-30": "54.45", "05-28": "54.45", "05-29": "59.895"}
    levels = {
        "2019-12-01": 100,
        "2020-01-01": 110,
        "2020-03-01": 121,
        "2020-05-01": 121,
    }
    input_dir = write_tables(
        tmp_path,
        yahoo_prices=[
            bar("SPY", f"2020-{date}", price) for date, price in closes.items()
        ]
        + [bar("^VIX", f"2020-{date}", 10 + n) for n, date in enumerate(closes)],
        fred_observations=[
            make_observation(s, *item) for s in MODEL_SERIES for item in levels.items()
        ],
        asset_listings=[(1, "SPY", None, None), (2, "^VIX", None, None)],
    )
    january_changes = [
        10.0 if name in RATE_SERIES else math.log(1.1) for name in MODEL_SERIES
    ]
    # April has one daily return and so no volatility, but still supplies March's target.
    assert_rows_equal(
        jobs.monthly_features(spark, input_dir),
        [
            (
                "SPY",
                day("2020-02-29"),
                -0.01,
                0.42**0.5,
                12.0,
                *[110.0] * 7,
                *january_changes,
                0.1,
            ),
            (
                "SPY",
                day("2020-03-31"),
                0.1,
                0.105**0.5,
                14.0,
                *[110.0] * 7,
                *[0.0] * 7,
                -0.5,
            ),
        ],
    )


def test_missing_inputs_are_logged(spark, tmp_path, caplog):
    observations = [
        make_observation(name, "2020-01-01", 1) for name in MODEL_SERIES[:-1]
    ]
    input_dir = write_tables(tmp_path, fred_observations=observations)
    assert jobs.monthly_features(spark, input_dir).isEmpty()
    assert "^VIX" in caplog.text and "M2SL" in caplog.text and "GS10" not in caplog.text


def test_ridge_fit(spark, data_dir, fits):
    expected = [
        (symbol, spec, *term)
        for symbol, spec, features, train, _ in fits
        for term in zip(
            ("intercept", *features), brute.ridge_terms(train, features), strict=True
        )
    ]
    assert_rows_equal(jobs.ridge_fit(spark, data_dir), expected)


def test_ridge_predict(spark, data_dir, fits):
    expected = []
    for symbol, spec, features, train, test in fits:
        expected += make_monthly_prediction_rows(
            (symbol, spec), test, brute.ridge_forecast(train, test, features)
        )
    assert_rows_equal(jobs.ridge_predict(spark, data_dir), expected)


def test_ridge_alpha_search(spark, data_dir, fits):
    expected = []
    for symbol, spec, features, train, _ in fits:
        inner_train, validation = brute.split(train)
        if len(inner_train):
            rmse = {
                n: brute.errors(
                    validation,
                    brute.ridge_forecast(inner_train, validation, features, 10**n),
                )[0]
                for n in range(-1, 4)
            }
            best = max(
                power for power in rmse if rmse[power] <= min(rmse.values()) + 1e-9
            )
            expected += [
                (symbol, spec, power, rmse[power], power == best) for power in rmse
            ]
    assert_rows_equal(jobs.ridge_alpha_search(spark, data_dir), expected)


def test_rolling_origin_ridge(spark, data_dir, dataset):
    expected = [
        (symbol, spec, fold, train.month_end.max(), len(test))
        + brute.errors(test, brute.ridge_forecast(train, test, features))[:2]
        + brute.errors(test, train[TARGET].mean())[:1]
        for symbol, fold, train, test in brute.folds(dataset, 5)
        for spec, features in SPECIFICATIONS.items()
    ]
    assert_rows_equal(jobs.rolling_origin_ridge(spark, data_dir, step=5), expected)


def test_next_month_forecast(spark, data_dir):
    expected = []
    for symbol, rows in brute.group_by_symbol(
        run_sql_as_pandas("feature_rows", data_dir)
    ):
        train, latest = rows[:-1].dropna(), rows[-1:]
        for spec, features in SPECIFICATIONS.items() if len(train) >= 12 else ():
            (forecast,) = brute.ridge_forecast(train, latest, features)
            expected.append(
                (symbol, spec, latest.month_end.item(), len(train), forecast)
            )
    assert expected
    assert_rows_equal(jobs.next_month_forecast(spark, data_dir), expected)


def test_realtime_ridge_study(spark, data_dir):
    point_in_time = run_sql_as_pandas("macro_as_known", data_dir)
    levels = point_in_time.pivot(
        index="month_end", columns="series_id", values="value"
    ).astype(float)
    macro = levels[[]].copy()
    for name in MODEL_SERIES:
        transformed = (
            levels[name]
            if name in RATE_SERIES
            else np.log(levels.where(levels > 0)[name])
        )
        macro[f"lag_level_{name.lower()}"] = levels[name]
        macro[f"lag_change_{name.lower()}"] = transformed.diff()
    rows = run_sql_as_pandas("market_features", data_dir).merge(macro.reset_index())
    rows[TARGET] = (
        rows.sort_values("month_end").groupby("symbol").asset_return.shift(-1)
    )
    rows = rows[
        rows.symbol.isin(run_sql_as_pandas("asset_dimension", data_dir).symbol)
    ].dropna()
    expected = [
        (symbol, spec, len(train), len(test))
        + brute.errors(test, brute.ridge_forecast(train, test, features))
        for symbol, train, test in brute.splits(rows)
        for spec, features in SPECIFICATIONS.items()
    ]
    assert_rows_equal(jobs.realtime_ridge_study(spark, data_dir), expected)


def test_pooled_ridge(spark, data_dir, dataset):
    train, test = brute.pooled_split(dataset)
    expected = [
        (
            spec,
            len(train),
            len(test),
            *brute.errors(test, brute.ridge_forecast(train, test, features)),
        )
        for spec, features in SPECIFICATIONS.items()
    ]
    assert_rows_equal(jobs.pooled_ridge(spark, data_dir), expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = network.random_weights()["Levels"][None]
    inputs = perceptron.as_inputs(rng.normal(size=(9, 10)))
    targets = rng.normal(size=(1, 9))
    loss_diffs = [
        perceptron.squared_error(weights + perturbation, inputs, targets)
        - perceptron.squared_error(weights - perturbation, inputs, targets)
        for perturbation in np.eye(weights.size) * 1e-6
    ]
    gradient = perceptron.error_gradient(weights, inputs, targets)
    np.testing.assert_allclose(gradient.T, np.array(loss_diffs) / 2e-6, atol=1e-6)


def test_missing_and_non_finite_weights_are_zero(spark):
    rows = [
        ("Levels", 1, 1, 0, math.nan),
        ("Levels", 1, 1, 1, math.inf),
        ("Levels", 3, 1, 8, 2.0),
    ]
    weights = network.collect_weights(
        create_dataframe(spark, rows, schemas.NETWORK_WEIGHTS)
    )
    assert weights["Levels"].tolist() == [0.0] * 320 + [2.0]
    assert weights["Combined"].tolist() == [0.0] * 433


def test_network_forward(spark, data_dir, fits, starts):
    expected = [
        (symbol, spec, *entry)
        for symbol, spec, features, train, test in fits
        for rows in (train, test)
        for entry in zip(
            rows.month_end,
            brute.network_forecast(starts[spec], train, rows, features),
            strict=True,
        )
    ]
    assert_rows_equal(jobs.network_forward(spark, data_dir), expected)


@pytest.fixture(scope="module")
def network_forecasts(fits, networks):
    expected = []
    for symbol, spec, features, train, test in fits:
        predicted = brute.network_forecast(
            networks[symbol, spec], train, test, features
        )
        expected += make_monthly_prediction_rows((symbol, spec), test, predicted)
    return expected


def test_network_predict(spark, data_dir, network_forecasts):
    assert_training_results_close(
        jobs.network_predict(spark, data_dir), network_forecasts
    )


def test_network_fit_saves_usable_models(
    spark, data_dir, tmp_path, fits, starts, networks, network_forecasts
):
    expected = [
        (symbol, spec, len(train))
        + tuple(
            brute.errors(train, brute.network_forecast(layers, train, train, features))[
                0
            ]
            ** 2
            for layers in (starts[spec], networks[symbol, spec])
        )
        for symbol, spec, features, train, _ in fits
    ]
    assert_training_results_close(
        jobs.network_fit(spark, data_dir, str(tmp_path)), expected
    )

    saved_models = spark.read.parquet(f"{tmp_path}/networks/data/*")
    rows, split = (
        run_sql(n, data_dir) for n in ("monthly_features", "chronological_split")
    )
    test = spark.createDataFrame(rows.join(split, ["symbol", "month_end"])).where(
        "split = 'test'"
    )
    scored = network.predict(samples.build_scoring_samples(saved_models, test))
    columns = ["symbol", "specification", "month_end", "actual_return", "prediction"]
    assert_training_results_close(scored.select(columns), network_forecasts)


def test_rolling_origin_network(spark, data_dir, dataset, starts):
    features, expected = SPECIFICATIONS[GROWTH], []
    for symbol, fold, train, test in brute.folds(dataset, 7):
        layers = brute.train_network(starts[GROWTH], train, features)
        errors = brute.errors(
            test, brute.network_forecast(layers, train, test, features)
        )
        expected.append((symbol, fold, train.month_end.max(), len(test), *errors[:2]))
    assert_training_results_close(
        jobs.rolling_origin_network(spark, data_dir, step=7), expected
    )


def test_compare_models_and_chart_tables(spark, data_dir, tmp_path, fits, networks):
    metrics, forecasts = [], {}
    for symbol, spec, features, train, test in fits:
        for model, predicted in (
            (RIDGE, brute.ridge_forecast(train, test, features)),
            (
                NETWORK,
                brute.network_forecast(networks[symbol, spec], train, test, features),
            ),
        ):
            errors = brute.errors(test, predicted)
            metrics.append((symbol, spec, model, len(train), len(test), *errors))
            for *key, prediction in make_monthly_prediction_rows(
                [symbol], test, predicted
            ):
                forecasts.setdefault(tuple(key), []).append(prediction)
    assert_training_results_close(
        jobs.compare_models(spark, data_dir, str(tmp_path)), metrics
    )

    exported, _ = charts.read_study_files(spark, str(tmp_path))
    assert_training_results_close(
        exported, [(*key, *predictions) for key, predictions in forecasts.items()]
    )
    comparison, results = charts.publish_study_charts(spark, str(tmp_path))
    assert_rows_equal(
        comparison.select("symbol", "specification", "ridge_rmse"),
        [(*row[:2], row[5]) for row in metrics if row[2] == RIDGE],
    )
    assert results.where("axis_min <= axis_max").count() == len(metrics)

    csv_paths = {"metrics_csv": f"{tmp_path}/metrics"}
    report = reports.feature_comparison_report(spark, data_dir, **csv_paths)
    assert_rows_equal(report, [(0, *row) for row in rows_of(comparison)])
    csv_paths["predictions_csv"] = f"{tmp_path}/predictions"
    report = reports.model_results_report(spark, data_dir, **csv_paths)
    assert_rows_equal(report, [(0, *row) for row in rows_of(results)])


def test_missing_inputs_are_reported_without_overwriting_results(
    spark, tmp_path, caplog
):
    observations = [
        make_observation(name, "2001-01-01", 1)
        for name in MODEL_SERIES
        if name != "GS10"
    ]
    input_dir = write_tables(
        tmp_path / "in",
        fred_observations=observations,
        asset_listings=[(1, "A", None, None)],
    )
    existing_output = tmp_path / "metrics" / "part-00000.csv"
    existing_output.parent.mkdir()
    existing_output.write_text("earlier")
    assert jobs.compare_models(
        spark, input_dir, str(tmp_path), weights="random"
    ).isEmpty()
    assert "GS10" in caplog.text and existing_output.read_text() == "earlier"
    with pytest.raises(MissingInputError, match=r"\^VIX, GS10"):
        jobs.compare_models(
            spark, input_dir, str(tmp_path), weights="random", strict=True
        )

    command = [
        "run",
        "study_readiness",
        "--data-dir",
        input_dir,
        "--output-dir",
        str(tmp_path),
    ]
    assert cli.main(command) == 1
    report = spark.read.parquet(f"{tmp_path}/readiness/data/*")
    assert_rows_equal(report, [("A", 0, 0, 0, 0, 0, 0, False, "^VIX,GS10")])


def test_missing_weights_file_raises(spark, data_dir, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.network_forward(spark, data_dir, weights=f"{tmp_path}/none.parquet")


def test_pooled_network(spark, data_dir, dataset, starts):
    train, test = brute.pooled_split(dataset)
    features, expected = SPECIFICATIONS[GROWTH], []
    for step in range(0, 501, 100):
        layers = brute.train_network(starts[GROWTH], train, features, step)
        errors = [
            brute.errors(rows, brute.network_forecast(layers, train, rows, features))[0]
            for rows in (train, test)
        ]
        expected.append((step, len(train), len(test), *errors))
    assert_rows_equal(jobs.pooled_network(spark, data_dir), expected)


def test_pooled_training_resumes_exactly_from_checkpoint(
    spark, data_dir, tmp_path, dataset, monkeypatch
):
    monkeypatch.setattr(pooled, "TASK_ROWS", 40)
    monkeypatch.setattr(pooled, "FAN_IN", 3)
    pooled_dataset = pooled.build_pooled_dataset(
        StudyData.read(spark, data_dir).dataset()
    )
    initial_weights = network.random_weights()[GROWTH]

    def train(checkpoint_dir, steps, weights=initial_weights):
        checkpoints = Table(
            spark, f"{tmp_path}/{checkpoint_dir}", pooled.NETWORK_STATES_SCHEMA
        )
        return pooled.train_network(
            pooled_dataset, GROWTH, weights, checkpoints, steps, save_every=5
        )

    uninterrupted = train("unbroken", 10)
    assert uninterrupted.first().center == pytest.approx(
        list(brute.pooled_split(dataset)[0][list(FEATURES)].mean())
    )
    assert train("stopped", 5).count() == 2
    assert rows_of(train("stopped", 10)) == rows_of(uninterrupted)
    assert train("stopped", 0, initial_weights / 2).first().weights == list(
        initial_weights / 2
    )


def test_compare_models_for_single_asset_with_custom_settings(spark, data_dir, dataset):
    rows = brute.group_by_symbol(dataset).get_group("SPY")
    train = rows[: len(rows) // 2]
    test = rows[len(rows) // 2 :]
    expected = [
        ("SPY", spec, RIDGE, len(train), len(test))
        + brute.errors(test, brute.ridge_forecast(train, test, features, alpha=30))
        for spec, features in SPECIFICATIONS.items()
    ]
    metrics = jobs.compare_models(
        spark, data_dir, symbols=["SPY"], train_share=0.5, alpha=30
    )
    assert_rows_equal(metrics.where(metrics.model == RIDGE), expected)


@pytest.mark.parametrize(
    "job", [jobs.compare_models, jobs.pooled_ridge, jobs.pooled_network]
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_batch_padding_is_bounded_and_does_not_affect_weights():
    shapes = [(months, 17) for months in range(1, 100)]
    for length, batch in network._training_batches(shapes):
        assert all(0 <= length - shapes[index][0] < 8 for index in batch)
    rng = np.random.default_rng(5)
    fits = [
        (
            network.random_weights()["Combined"],
            rng.normal(size=(35, 17)),
            rng.normal(size=35),
        )
    ]
    short_pad_weights, long_pad_weights = (
        network._train_batch(fits, length, steps=50)[0] for length in (40, 64)
    )
    np.testing.assert_allclose(short_pad_weights, long_pad_weights, rtol=0, atol=1e-12)
