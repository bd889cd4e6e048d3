"""Tests for decoding vendor responses. All bodies, including the malformed ones, are synthetic."""

import json

from marketloom import schemas
from marketloom.plans.jobs import response_outcomes
from marketloom.sources.inputs import create_dataframe
from marketloom.sources.responses import decode_fred, decode_tiingo, decode_yahoo
from tests.odd_rows import INF, NAN, make_fred_body
from tests.support import to_decimal, day, run_sql_as_pandas, parse_timestamp

DAY = day("2001-03-01")

# Suffixes appended to a valid body that try to close or extend the JSON wrapper around it.
INJECTION_SUFFIXES = [
    ',"end of the response body"] <html>',
    "}} <html>",
    ',"more":null',
    '},"parts":{"":null',
    '},"other":{"":null',
]


def assert_decoded(spark, decode, schema, cases):
    """Check each case: a tuple of input columns followed by the expected rows or rejection reason."""
    payloads = [
        (n, "KEY", parse_timestamp("2002-01-01"), *case[:-1])
        for n, case in enumerate(cases)
    ]
    decoded = sorted(decode(create_dataframe(spark, payloads, schema)).collect())
    for case, response in zip(cases, decoded, strict=True):
        outcome = response.reason or [tuple(row) for row in response.rows]
        assert outcome == case[-1], str(case)[:200]


def test_decodes_fred_responses(spark):
    def make_response(value, date="2001-03-01"):
        return 200, make_fred_body((date, value))

    bad_numbers = [
        "",
        " 1",
        "1\n",
        "1e3",
        ".5",
        "5.",
        "1,2",
        "NaN",
        "١",
        "..",
        4.25,
        True,
        [],
    ]
    bad_numbers += ["999999999999.9999995", "1" * 60]
    bad_dates = [
        "2001-02-29",
        "2001-3-1",
        "2001-03-01 ",
        "2001-03-01\n",
        "0000-01-01",
        "",
    ]
    bad_dates += [20010301]
    body_with_extras = (
        ' \n{"x": [1], "observations": [{"value": "\\u0031", "date": null, "y": {}}]} '
    )
    cases = [
        (*make_response("4.25"), [(DAY, to_decimal("4.25"))]),
        (*make_response("+007"), [(DAY, to_decimal(7))]),
        (*make_response("-0.0000005"), [(DAY, to_decimal("-0.000001"))]),
        (*make_response("0.0000004" + "9" * 50), [(DAY, to_decimal(0))]),
        (
            *make_response("999999999999.9999994"),
            [(DAY, to_decimal("999999999999.999999"))],
        ),
        (*make_response(None, None), [(None, None)]),
        (*make_response(".", "not a date"), []),
        (200, make_fred_body(), []),
        (200, body_with_extras, [(None, 1)]),
        *[(*make_response(value), "invalid number") for value in bad_numbers],
        *[(*make_response("1", date), "invalid date") for date in bad_dates],
        (200, '{"observations": [{"value": "."}]}', "missing field"),
        (200, '{"observations": [{"date": null, "Value": "1"}]}', "missing field"),
        (200, '{"observations": [null]}', "element is not an object"),
        (200, '{"observations": [["2001-03-01", "1"]]}', "element is not an object"),
        (200, '{"observations": null}', "no array of rows"),
        (200, '{"observations": "[]"}', "no array of rows"),
        (200, f"[{make_fred_body()}]", "no array of rows"),
        (200, make_fred_body() + " x", "malformed JSON"),
        (200, make_fred_body() + "]", "malformed JSON"),
        (200, f"{make_fred_body()},{make_fred_body()}", "malformed JSON"),
        (200, "{'observations': []}", "malformed JSON"),
        (200, "", "malformed JSON"),
        *[
            (200, make_fred_body() + suffix, "malformed JSON")
            for suffix in INJECTION_SUFFIXES
        ],
        (200, '{"note": 1, "note": {"a": 1, "a": 2}, "observations": []}', []),
        (
            200,
            '{"observations": [{"date": null, "value": "1", "value": "2"}]}',
            [(None, 2)],
        ),
        (200, json.dumps({"note": "x" * 21_000_000, "observations": []}), []),
        (429, make_fred_body(), "HTTP status 429"),
        (None, make_fred_body(), "no response"),
        (200, None, "no response"),
    ]
    assert_decoded(spark, decode_fred, schemas.FRED_PAYLOADS, cases)


def test_decodes_tiingo_responses(spark):
    def make_response(date="2001-03-01T23:00:00-08:00", adjusted="5", volume="6"):
        prices = f'"open": 1, "high": 2, "low": 3, "close": 4, "adjClose": {adjusted}'
        return (
            200,
            f'[{{"date": {json.dumps(date)}, {prices}, "volume": {volume}, "split": "x"}}]',
        )

    def make_expected(adjusted=5, volume=6):
        return [(DAY, 1, 2, 3, 4, to_decimal(adjusted), volume)]

    cases = [
        (*make_response(), make_expected()),
        (*make_response("2001-03-01"), make_expected()),
        (*make_response(adjusted="null", volume="null"), make_expected(None, None)),
        (
            *make_response(adjusted="1.0000005000", volume="2.5"),
            make_expected("1.000001", 3),
        ),
        (
            *make_response(adjusted="-1.0000005", volume="-2.5"),
            make_expected("-1.000001", -3),
        ),
        (
            *make_response(adjusted="123456789012.1234564999"),
            make_expected("123456789012.123456"),
        ),
        (*make_response(adjusted="1.5e2", volume="1E3"), make_expected(150, 1000)),
        (*make_response(adjusted="5e-7"), make_expected("0.000001")),
        (*make_response(volume=2**63 - 1), make_expected(volume=2**63 - 1)),
        (*make_response("1999-12-31T23:59:59Z"), []),
        (200, "[]", []),
        *[
            (*make_response(adjusted=v), "invalid number")
            for v in ('"5"', "true", "[5]", "1e12", "1e999")
        ],
        (*make_response(volume=2**63), "invalid number"),
        (*make_response("1999-12-31", volume='""'), "invalid number"),
        *[
            (*make_response(v), "invalid date")
            for v in (None, "2001-02-30T00", "2001-3-1", 2001030100)
        ],
        (*make_response(adjusted="NaN"), "malformed JSON"),
        *[(200, "[]" + suffix, "malformed JSON") for suffix in INJECTION_SUFFIXES],
        (*make_response(volume='6, "split": 1, "split": 2'), make_expected()),
        (200, '[{"date": "2001-03-01"}]', "missing field"),
        (200, make_response()[1][1:-1], "no array of rows"),
    ]
    assert_decoded(spark, decode_tiingo, schemas.TIINGO_PAYLOADS, cases)


def test_decodes_yahoo_downloads(spark):
    def make_bars(time="2001-03-01T23:30", adjusted=5.0, volume=6.9):
        return [(time and parse_timestamp(time), 1.0, 2.0, 3.0, 4.0, adjusted, volume)]

    def make_expected(adjusted=5, volume=6):
        return [(DAY, 1, 2, 3, 4, to_decimal(adjusted), volume)]

    cases = [
        (make_bars(), make_expected()),
        (make_bars() * 2, make_expected() * 2),
        (make_bars(adjusted=-0.0078125, volume=-6.9), make_expected("-0.007813", -6)),
        (make_bars(volume=-(2.0**63)), make_expected(volume=-(2**63))),
        *[
            (make_bars(adjusted=price), make_expected(None))
            for price in (None, NAN, -INF, 1e12)
        ],
        (make_bars("1999-12-31T23:59:59"), []),
        ([], []),
        *[
            (make_bars(volume=volume), "invalid volume")
            for volume in (None, NAN, INF, 2.0**63)
        ],
        (make_bars() + make_bars(None), "missing time"),
        ([None], "missing time"),
        (None, "no response"),
    ]
    assert_decoded(spark, decode_yahoo, schemas.YAHOO_DOWNLOADS, cases)


def test_response_outcomes_reconcile_with_load_counts(spark, data_dir):
    outcomes = response_outcomes(spark, data_dir).toPandas()
    expected = run_sql_as_pandas("load_counts", data_dir).groupby("source")
    rejected = outcomes[outcomes.outcome != "good"]
    assert outcomes.groupby("source").responses.sum().equals(expected.requests.sum())
    assert rejected.groupby("source").responses.sum().equals(expected.rejected.sum())
    assert {"HTTP status 503", "malformed JSON", "invalid volume"} <= set(
        rejected.outcome
    )
