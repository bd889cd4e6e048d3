"""Tests for the most error-prone analytics rules, using small hand-computed examples."""

import pytest

from marketloom import cli
from marketloom.analytics import jobs
from marketloom.functions.text import column_names, quoted
from marketloom.models import splits
from tests.odd_rows import bar, make_observation
from tests.support import assert_rows_equal, day, write_tables


def test_daily_return_is_null_after_index_only_date(spark, tmp_path):
    prices = [
        bar("A", f"2020-01-{n:02d}", price)
        for n, price in [(1, 4), (3, 5), (6, 0), (9, 2)]
    ]
    data_dir = write_tables(
        tmp_path, yahoo_prices=[*prices, bar("^VIX", "2020-01-02", 9)]
    )
    returns_df = jobs.daily_returns(spark, data_dir).filter("symbol = 'A'")
    expected = [(4, None), (5, None), (0, -1.0), (2, None)]
    assert_rows_equal(returns_df.select("price", "daily_return"), expected)


def test_monthly_return_is_null_for_missing_month_and_next_month(spark, tmp_path):
    closes = {"01-30": 4, "01-31": None, "02-03": 5, "04-30": 6, "05-04": 3}
    prices = [bar("A", f"2020-{date}", price) for date, price in closes.items()]
    returns_df = jobs.monthly_returns(
        spark, write_tables(tmp_path, yahoo_prices=prices)
    )
    assert_rows_equal(
        returns_df.selectExpr("month(month_end)", "price", "monthly_return"),
        [(1, 4, None), (2, 5, 0.25), (3, None, None), (4, 6, None), (5, 3, -0.5)],
    )


def test_macro_observation_is_available_from_day_after_ingestion(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        yahoo_prices=[
            bar("A", date, 1) for date in ("2020-03-05", "2020-03-06", "2031-01-01")
        ],
        fred_observations=[
            make_observation("GS10", "2020-02-01", 2, "2020-03-05T00:00"),
            make_observation("GS10", "2020-01-01", 9, "2020-04-01"),
        ],
    )
    assert_rows_equal(
        jobs.prices_with_known_macro(spark, data_dir, ["GS10"]).select(
            "price_date", "gs10"
        ),
        [(day("2020-03-05"), None), (day("2020-03-06"), 2), (day("2031-01-01"), 2)],
    )


def test_train_split_size_rounds_down(spark):
    months_df = spark.sql(
        "SELECT n AS symbol, explode(sequence(1, n)) AS month_end FROM VALUES 1, 5, 318 AS t(n)"
    )
    counts_df = splits.split_by_time(months_df).groupBy("symbol", "split").count()
    assert_rows_equal(
        counts_df,
        [
            (1, "test", 1),
            (5, "train", 4),
            (5, "test", 1),
            (318, "train", 254),
            (318, "test", 64),
        ],
    )


def test_quoted_sql_literals_round_trip(spark):
    texts = ("it's", "back\\slash\\", "${spark.master}", "two\nlines", "%_", "")
    assert spark.range(1).selectExpr(*map(quoted, texts)).first() == texts


def test_column_name_collisions_are_rejected():
    assert column_names(["^VIX", "BRK.B", "^VIX"]) == {"vix": "^VIX", "brk_b": "BRK.B"}
    with pytest.raises(ValueError):
        column_names(["SPY", "spy"])


def test_job_accepts_cli_parameters(spark, tmp_path, capsys, caplog):
    data_dir = write_tables(
        tmp_path, fred_observations=[make_observation("O'X", "2020-01-01", 2)]
    )
    assert (
        cli.main(
            ["run", "pivot_macro", "--data-dir", data_dir, "--series", "O'X", "GONE"]
        )
        == 0
    )
    assert "|2020-01-01|2.000000|NULL|" in capsys.readouterr().out
    assert "no data for series_id: GONE" in caplog.text
