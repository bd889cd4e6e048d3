"""Boundary-case tests for the jobs, with hand-computed expected results."""

import datetime
import math

import pytest

from marketloom import catalog
from marketloom.models.design import NETWORK, RIDGE
from tests.odd_rows import bar, make_observation
from tests.support import to_decimal, assert_rows_equal, parse_timestamp, write_tables


def january_date(day: int) -> datetime.date:
    return datetime.date(2001, 1, day)


def make_daily_prices(symbol: str, *prices) -> list[tuple]:
    """Build price rows for consecutive days from 1 January 2001. A None price skips that day."""
    return [
        bar(symbol, january_date(n), p)
        for n, p in enumerate(prices, start=1)
        if p is not None
    ]


def make_monthly_forecasts(model: str, *pairs: tuple, study: int = 1) -> list[tuple]:
    """Build forecast log rows for consecutive months from (actual, predicted) return pairs."""
    return [
        (
            study,
            "A",
            "Levels",
            model,
            datetime.date(2001, month, 28),
            *pair,
            parse_timestamp("2002-01-01"),
        )
        for month, pair in enumerate(pairs, start=1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: catalog.jobs()[job](
        spark, write_tables(tmp_path, **tables)
    )


def test_max_drawdown_uses_earliest_peak_and_trough(run):
    prices = (
        make_daily_prices("A", 8, 8, 4, 0, 4, 8, 16, 8)
        + make_daily_prices("UP", 1, 2)
        + make_daily_prices("DOWN", 4, 3)
    )
    assert_rows_equal(
        run("max_drawdown", yahoo_prices=prices),
        [
            ("A", -0.5, january_date(1), january_date(3), january_date(6)),
            ("UP", 0.0, None, None, None),
            ("DOWN", -0.25, january_date(1), january_date(2), None),
        ],
    )


def test_market_beta_requires_twenty_return_pairs(run):
    # Returns alternate between +1 and -0.5 for SPY, and between +3 and -0.75 for A.
    prices = make_daily_prices("SPY", *[1, 2] * 10, 1) + make_daily_prices(
        "A", *[1, 4] * 10, 1
    )
    prices += make_daily_prices("FLAT", *[3] * 21) + make_daily_prices(
        "SHORT", *[1, 4] * 10
    )
    assert_rows_equal(
        run("market_beta", yahoo_prices=prices),
        [
            ("SPY", 2001, 20, 1.0, 0.0, 1.0),
            ("A", 2001, 20, 2.5, 0.5, 1.0),
            ("FLAT", 2001, 20, 0.0, 0.0, None),
        ],
    )


def test_price_jump_stays_in_volatility_window_for_21_rows(run):
    result_df = run(
        "rolling_volatility", yahoo_prices=make_daily_prices("A", 1, *[2] * 22)
    )
    assert_rows_equal(
        result_df.filter("day(price_date) IN (1, 2, 3, 22, 23)").drop("symbol"),
        [
            (january_date(1), 0, None),
            (january_date(2), 1, None),
            (january_date(3), 2, math.sqrt(21 / 2)),
            (january_date(22), 21, 1.0),
            (january_date(23), 21, 0.0),
        ],
    )


def test_return_outliers_require_score_strictly_above_ten(run):
    # Six returns each of -0.5, 0 and +1, one more 0, and the final return: median 0, MAD 0.5.
    baseline = [*[1, 2, 2] * 6, 1, 1]
    prices = (
        make_daily_prices("A", *baseline, 7)
        + make_daily_prices("EDGE", *baseline, 6)
        + make_daily_prices("FEW", *baseline[1:], 99)
    )
    assert_rows_equal(
        run("return_outliers", yahoo_prices=prices),
        [("A", january_date(21), 6.0, 0.0, 12.0)],
    )


def test_stale_run_requires_five_equal_prices_ignoring_date_gaps(run):
    prices = make_daily_prices("A", 1, 1, 1, 1, 2, 2, None, 2, 2, 2, 1)
    result_df = run("stale_price_runs", yahoo_prices=prices, tiingo_prices=prices[:8])
    assert_rows_equal(
        result_df, [("yahoo", "A", january_date(5), january_date(10), 2, 5)]
    )


def test_adjustment_events_detect_splits_and_ignore_rounding(run):
    pairs = [(100, 50), (0, 50), (50, 50), (1000, "1000.9")]
    prices = [
        (
            "A",
            january_date(n),
            None,
            None,
            None,
            to_decimal(close),
            to_decimal(adjusted),
            1,
            None,
        )
        for n, (close, adjusted) in enumerate(pairs, start=1)
    ]
    result_df = run("adjustment_events", yahoo_prices=prices)
    assert_rows_equal(result_df, [("A", january_date(3), january_date(1), 1.0, 2.0)])


def test_price_gaps_count_only_asset_trading_days(run):
    prices = make_daily_prices("A", 1, None, None, None, 0) + make_daily_prices(
        "B", None, 1, None, 1
    )
    prices += make_daily_prices("^VIX", 1, None, 1)
    assert_rows_equal(
        run("price_gaps", yahoo_prices=prices),
        [
            ("A", january_date(2), january_date(4), 2),
            ("^VIX", january_date(2), january_date(2), 1),
        ],
    )


def test_macro_coverage_uses_first_listed_frequency(run):
    listings = [("Q", "Quarterly"), ("Y", "Annual"), ("W", "Weekly"), ("N", "Annual")]
    listings.append(("Q", "Annual"))
    dates = ["2000-12-31", "2001-01-01", "2001-10-01"]
    assert_rows_equal(
        run(
            "macro_coverage",
            series_listings=[
                (n, name, "", "", freq) for n, (name, freq) in enumerate(listings)
            ],
            fred_observations=[
                make_observation(name, date, 1) for name in "QYW" for date in dates
            ],
        ),
        [
            ("Q", "Quarterly", 5, 3, 2, False),
            ("Y", "Annual", 2, 2, 0, True),
            ("W", "Weekly", 11, 3, 8, False),
            ("N", "Annual", 0, 0, 0, False),
        ],
    )


def test_reverting_to_earlier_value_starts_new_vintage(run):
    releases = [(5, 2), (5, 3), (4, 4), (6, 4), (None, 5), (5, 6)]
    rows = [
        make_observation("S", "2001-01-01", value, f"2001-0{m}-01")
        for value, m in releases
    ]
    february, april, june = (
        parse_timestamp(f"2001-0{month}-01") for month in (2, 4, 6)
    )
    assert_rows_equal(
        run("macro_vintages", fred_observations=rows).drop(
            "series_id", "observation_date"
        ),
        [(1, 5, february, april), (2, 6, april, june), (3, 5, june, None)],
    )


def test_reverted_revision_is_not_counted(run):
    reverted = [("2001-01-11", 5), ("2001-02-11", 9), ("2001-03-11", 5)]
    revised_down = [("2001-01-29", 8), ("2001-04-01", 5)]
    rows = [
        make_observation("S", "2001-01-01", value, released_at)
        for released_at, value in reverted
    ]
    rows += [
        make_observation("S", "2001-02-01", value, released_at)
        for released_at, value in revised_down
    ]
    assert_rows_equal(
        run("macro_revisions", fred_observations=rows), [("S", 2, 1, -1.5, 1.5, 3.5)]
    )


def test_vendor_reconciliation_tolerance_is_inclusive(run):
    result_df = run(
        "vendor_reconciliation",
        yahoo_prices=make_daily_prices("A", 100, 100, 0, 1),
        tiingo_prices=make_daily_prices("A", "100.1", "100.100001", 0, None, 1),
    )
    assert_rows_equal(
        result_df.select("price_date", "difference", "status"),
        [
            (january_date(1), to_decimal("0.1"), "match"),
            (january_date(2), to_decimal("0.100001"), "mismatch"),
            (january_date(3), 0, "match"),
            (january_date(4), None, "only_yahoo"),
            (january_date(5), None, "only_tiingo"),
        ],
    )


def test_vendor_agreement_uses_common_days_only(run):
    yahoo = make_daily_prices("A", 10, 20, 0, 10)
    tiingo = make_daily_prices("A", 10, 5, 7, 11, 3)
    result_df = run("vendor_agreement", yahoo_prices=yahoo, tiingo_prices=tiingo)
    assert_rows_equal(result_df, [("A", 3, 0.1, 0.75, -1.0)])


def test_rollup_distinguishes_null_asset_type_from_subtotal(run):
    prices = [bar("A", "2001-03-31", 1), bar("A", "2001-04-01", 1, volume=None)]
    prices += make_daily_prices("UNLISTED", 1)
    assert_rows_equal(
        run("star_rollup", yahoo_prices=prices, asset_listings=[(1, "A", "", None)]),
        [
            ("yahoo", 3, None, 2001, 1, 1, 1, 100),
            ("yahoo", 3, None, 2001, 2, 1, 1, None),
            ("yahoo", 2, None, 2001, None, 2, 1, 100),
            ("yahoo", 1, None, None, None, 2, 1, 100),
            ("yahoo", 0, None, None, None, 2, 1, 100),
        ],
    )


def test_leaderboard_counts_tie_as_win_for_both_models(run):
    log = make_monthly_forecasts(
        RIDGE, (0.0, 1.0), (2.0, 1.0)
    ) + make_monthly_forecasts(NETWORK, (0.0, -1.0), (2.0, 3.0))
    log += make_monthly_forecasts(RIDGE, (0.0, 0.0), (2.0, 2.0), study=2)
    log += make_monthly_forecasts(NETWORK, (0.0, 3.0), study=2)
    assert_rows_equal(
        run("model_leaderboard", forecast_log=log),
        [("Levels", RIDGE, 2, 2, 0.5, 0.5, 1), ("Levels", NETWORK, 2, 1, 2.0, 0.0, 0)],
    )


def test_model_difference_test_pairs_forecasts_by_month(run):
    # The squared errors differ by 3 and by 9; ridge's third month has no matching network forecast.
    log = make_monthly_forecasts(RIDGE, (0.0, 1.0), (0.0, 0.0), (0.0, 5.0))
    log += make_monthly_forecasts(NETWORK, (0.0, 2.0), (0.0, 3.0))
    assert_rows_equal(
        run("model_difference_test", forecast_log=log),
        [(1, "A", "Levels", 2, 6.0, 2.0)],
    )


def test_backtest_holds_cash_on_zero_forecast_and_caps_loss_at_100_percent(run):
    log = make_monthly_forecasts(
        RIDGE, (1.0, 0.1), (-0.25, 0.1), (-0.5, 0.0), (1.0, 0.1)
    )
    log += make_monthly_forecasts(NETWORK, (-3.0, 0.1), (1.0, 0.1))
    assert_rows_equal(
        run("forecast_backtest", forecast_log=log).drop(
            "study_id", "symbol", "specification"
        ),
        [(RIDGE, 4, 3, 3, 2.0, 0.5, -0.25), (NETWORK, 2, 2, 1, -1.0, -1.0, -1.0)],
    )
