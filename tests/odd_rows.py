"""Edge-case input rows. All data, including the malformed response bodies, is synthetic."""

import datetime
import json
import random

from marketloom.schemas import YAHOO_BAR
from tests.support import to_decimal, day, parse_timestamp

NAN, INF = float("nan"), float("inf")

# Keys that differ only in case, whitespace or Unicode normalization form, plus two whose sort
# order differs between UTF-8 and UTF-16.
EDGE_CASE_SYMBOLS = [
    "spy",
    " SPY",
    "SPY ",
    "",
    chr(0xC9),
    "E" + chr(0x301),
    chr(0xFF21),
    chr(0x1F600),
]


def bar(symbol, date, price, ingested_at="2002-02-01", volume=100):
    """Build a raw price row with the same value in all five price columns."""
    date = day(date) if isinstance(date, str) else date
    return (
        symbol,
        date,
        *[to_decimal(price)] * 5,
        volume,
        ingested_at and parse_timestamp(ingested_at),
    )


def make_observation(series_id, date, value, ingested_at="2002-02-01"):
    """Build a raw macro observation row."""
    return (
        series_id,
        date and day(date),
        to_decimal(value),
        ingested_at and parse_timestamp(ingested_at),
    )


def make_fred_body(*observations):
    """Build a FRED JSON response body from (date, value) pairs."""
    return json.dumps(
        {
            "observations": [
                {"date": date, "value": value} for date, value in observations
            ]
        }
    )


def make_tiingo_body(*daily_prices):
    """Build a Tiingo JSON response body from (date, price) pairs."""
    price_fields = ("open", "high", "low", "close", "adjClose")
    return json.dumps(
        [
            {
                "date": f"{date}T00:00:00.000Z",
                **dict.fromkeys(price_fields, price),
                "volume": 100,
            }
            for date, price in daily_prices
        ]
    )


def make_three_year_prices() -> list[tuple]:
    """Build two price rows per month from 2001 to 2003 for each of the symbols A to E."""
    dates = [
        datetime.date(2001 + n // 12, n % 12 + 1, d)
        for n in range(36)
        for d in (10, 20)
    ]
    return [bar(symbol, date, 1) for symbol in "ABCDE" for date in dates]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows to append to each input table, keyed by table name."""
    rng = random.Random(7)
    symbols = ["NOISY", "SHORT", "FROZEN", "TWO", "THREE", "FOUR", "NEW", "EMPTIED"]
    symbols += EDGE_CASE_SYMBOLS[2:]
    return {
        "yahoo_prices": _make_duplicate_key_prices(rng)
        + _make_price_patterns(rng)
        + _make_renamed_symbol_prices(),
        "tiingo_prices": _make_duplicate_key_prices(rng) + _make_second_vendor_prices(),
        "fred_observations": _make_observations(rng),
        "yahoo_downloads": _make_downloads(),
        "tiingo_payloads": _make_tiingo_payloads(),
        "fred_payloads": _make_fred_payloads(),
        "asset_listings": [
            (
                n * (-1) ** n,
                symbol,
                rng.choice([None, 'A, "B"']),
                rng.choice([None, "ETF"]),
            )
            for n, symbol in enumerate(symbols * 2)
        ],
        "series_listings": [
            (
                n,
                series_id,
                "Name",
                "Category",
                rng.choice(["Annual", "Quarterly", "annual"]),
            )
            for n, series_id in enumerate(
                [*EDGE_CASE_SYMBOLS[1:], "UNSEEN", "FLAT"] * 2
            )
        ],
        "forecast_log": _make_forecasts(rng),
        "network_weights": [
            ("Levels", 4, 1, 0, 9.0),
            ("Levels", 1, 1, 11, 9.0),
            ("x", 1, 1, 1, 9.0),
        ],
    }


def _random_timestamp(rng):
    """Return a random edge-case timestamp or None.

    Values may tie, straddle midnight, or fall 12 or 120 hours apart across a DST transition.
    """
    hours = rng.choice([0, 0, 12, 12, 24, 144, 3000, 7200, -9000])
    offset = datetime.timedelta(hours=hours, microseconds=rng.choice([0, 0, 0, 1, -1]))
    return rng.choice([None, *[parse_timestamp("2001-04-01") + offset] * 9])


def _make_duplicate_key_prices(rng):
    """Build low-cardinality price rows to cover combinations of duplicates, ties and nulls."""
    dates = [None, *(day("2000-11-25") + datetime.timedelta(n * n) for n in range(20))]
    prices = [None, 0, -3, *[10, "10.01", "10.010001", 12, 20] * 3]
    return [
        (
            rng.choice([None, *EDGE_CASE_SYMBOLS]),
            rng.choice(dates),
            *[to_decimal(rng.choice(prices)) for _ in range(5)],
            rng.choice([None, -5, 0, 7, 2**63 - 1]),
            _random_timestamp(rng),
        )
        for _ in range(600)
    ]


def _make_price_patterns(rng):
    def make_history(symbol, num_days, price_fn):
        dates = (day("2000-01-01") + datetime.timedelta(n) for n in range(num_days))
        return [bar(symbol, date, price_fn(), f"{date}T22:00") for date in dates]

    def sample_price():
        return round(rng.uniform(95, 105), 2)

    return [
        *make_history(
            "NOISY", 800, lambda: rng.choice([None, 0, 900, *[sample_price()] * 100])
        ),
        *make_history("FROZEN", 500, lambda: 50),
        *make_history("SHORT", 1, sample_price),
        *make_history("TWO", 60, sample_price),
        *make_history("THREE", 90, sample_price),
        *make_history("FOUR", 120, sample_price),
        *make_history("EMPTIED", 3, sample_price) * 2,
        bar("HUGE", "2001-01-02", "999999999999.999999"),
        bar("HUGE", "2001-01-03", "-999999999999.999999"),
        bar("WITHDRAWN", "2001-01-02", 5, "2001-01-02"),
        bar("WITHDRAWN", "2001-04-02", 6, "2001-04-02"),
        bar("WITHDRAWN", "2001-01-02", None, "2002-03-01"),
    ]


def _make_renamed_symbol_prices():
    """Build a chain of symbol renames with five or more overlapping days, and a near miss with four."""
    renames = [
        ("R5", "R1", 5),
        ("R1", "R4", 5),
        ("R4", "R2", 5),
        ("R2", "R3", 4),
        ("R3", "R0", 6),
    ]
    return [
        bar(symbol, datetime.date(2001, month, n + 1), 7 + n)
        for month, (*symbols, overlap_days) in enumerate(renames, start=1)
        for symbol in symbols
        for n in range(overlap_days)
    ]


def _make_second_vendor_prices():
    return [
        bar("HUGE", "2001-01-02", "-999999999999.999999"),
        *[bar("FROZEN", f"2000-03-{n:02d}", 50 + n % 2) for n in range(1, 9)],
        bar("NEW", "2001-01-02", 1, "2001-01-02"),
        bar("NEW", "2001-01-03", 9, "2030-01-01"),
        bar("NEW", "2001-01-04", 9, None),
        bar("EMPTIED", "2001-01-04", 9),
    ]


def _make_observations(rng):
    dates = [
        None,
        *(f"{year}-0{month}-01" for year in (1997, 2000, 2001) for month in (1, 2, 8)),
    ]
    duplicate_key_rows = [
        (
            rng.choice([None, "fedfunds", *EDGE_CASE_SYMBOLS]),
            (date := rng.choice(dates)) and day(date),
            to_decimal(rng.choice([None, 0, -1, 2, 2, 3, "0.000001"])),
            _random_timestamp(rng),
        )
        for _ in range(500)
    ]
    return [
        *duplicate_key_rows,
        *[
            make_observation("FLAT", f"2000-{month:02d}-01", "1997922.264")
            for month in range(1, 13)
        ],
        make_observation("HUGE", "2001-12-31", "999999999999.999999", "2001-12-01"),
        make_observation("HUGE", "2001-12-31", "-999999999999.999999", "2002-01-01"),
        make_observation("WITHDRAWN", "2003-01-01", 1, "2001-01-01"),
        make_observation("WITHDRAWN", "2003-01-01", None, "2001-01-02"),
        make_observation("GS10", "2000-06-15", 5, "2001-06-30T23:59:59.999999"),
        make_observation("M2SL", "2001-05-31", 0, "2001-06-01"),
        make_observation(None, "1969-12-31", 1),
    ]


def _make_request_rows(*requests):
    return [
        (n, key, parse_timestamp(timestamp), *rest)
        for n, (key, timestamp, *rest) in enumerate(requests)
    ]


def _make_downloads():
    def make_yahoo_bar(timestamp, price=1.5, volume=10.9):
        values = (timestamp and parse_timestamp(timestamp), *[price] * 5, volume)
        return dict(zip(YAHOO_BAR.names, values, strict=True))

    prices = [None, NAN, INF, 1e12, 12.5078125, -12.5078125, 0.1 + 0.2]
    edge_case_bars = [
        make_yahoo_bar("2001-01-02T23:59:59", price, -10.9) for price in prices
    ]
    return _make_request_rows(
        ("EMPTIED", "2003-01-01", []),
        ("NEW", "2003-01-01", [make_yahoo_bar("2001-01-05")]),
        (
            "NEW",
            "2003-01-01",
            [
                make_yahoo_bar("1999-12-31T23:59:59"),
                make_yahoo_bar("2000-01-01"),
                *edge_case_bars,
            ],
        ),
        ("NEW", "2003-01-02", None),
        ("SHORT", "2003-01-01", [make_yahoo_bar("2001-01-02"), None]),
        ("SHORT", "2003-01-01", [make_yahoo_bar(None)]),
        *[
            ("SHORT", "2003-01-01", [make_yahoo_bar("1999-01-04", 1, v)])
            for v in (None, NAN, -INF, 2.0**63)
        ],
    )


def _make_tiingo_payloads():
    daily_prices = [
        ("1999-12-31", 1),
        ("2001-01-02", 1),
        ("2001-01-03", 2),
        ("2001-01-04", 3),
    ]
    return _make_request_rows(
        ("EMPTIED", "2003-01-01", 200, "[]"),
        (
            "NEW",
            "2003-01-01",
            200,
            make_tiingo_body(("2001-01-05", 8), ("2001-01-08", None)),
        ),
        (
            "NEW",
            "2003-01-01",
            200,
            make_tiingo_body(*daily_prices, ("2001-01-05", 5), ("2001-01-05", 4)),
        ),
        ("NEW", "2003-01-02", 503, make_tiingo_body(*daily_prices)),
        ("NEW", "2003-01-02", 200, make_tiingo_body(("2001-01-02", "1"))),
        ("FROZEN", "2003-01-02", 200, make_tiingo_body(("1999-02-30", 1))),
        ("FROZEN", "2003-01-02", None, None),
    )


def _make_fred_payloads():
    observations = [
        ("2000-01-01", "2"),
        ("2000-01-01", "3"),
        ("2000-02-01", None),
        (None, "1"),
    ]
    return _make_request_rows(
        ("", "2003-01-02", 200, make_fred_body()),
        ("", "2003-01-01", 200, make_fred_body(*observations)),
        ("spy", "2003-01-01", 200, make_fred_body(("2000-01-01", "7"))),
        ("spy", "2003-01-01", 200, make_fred_body(*observations, ("soon", "."))),
        ("FLAT", "2003-01-01", 200, make_fred_body(("2000-01-01", 2))),
        ("FLAT", "2003-01-01", 200, make_fred_body(*observations)[:-3]),
        ("FLAT", "2003-01-01", 200, None),
    )


def _make_forecasts(rng):
    values = [None, NAN, INF, -INF, *[0.0, 0.1, 0.1, -0.2, 0.3] * 4]
    names = ["", " padded ", 'a,"b"', "two\nlines", "back\\slash"]
    duplicate_key_rows = [
        (
            rng.choice([-1, -2]),
            rng.choice(names),
            rng.choice(["Levels", "levels", "Combined"]),
            rng.choice(["Ridge regression", "Neural network", 'Trees, "deep"']),
            day(rng.choice(["2001-01-31", "2001-02-28", "2001-03-31"])),
            rng.choice(values),
            rng.choice(values),
            parse_timestamp(rng.choice(["2002-01-01", "2002-01-02"])),
        )
        for _ in range(500)
    ]
    zero_error_rows = [
        (
            -3,
            "A",
            "Market only",
            model,
            day(month),
            0.1,
            0.1,
            parse_timestamp("2002-01-01"),
        )
        for model in ("Ridge regression", "Neural network")
        for month in ("2001-01-31", "2001-02-28", "2001-03-31")
    ]
    return duplicate_key_rows + zero_error_rows
