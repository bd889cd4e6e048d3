"""Decoders for landed vendor responses.

Each decoder returns one row per request and adds two columns, exactly one of which is null: `rows`,
the array of raw rows in a valid response, and `reason`, the rejection reason. A response is a full
history snapshot, so one invalid element rejects the whole response: a partial load would silently
delete existing rows.

A typed field cannot distinguish missing from null, or a number from a string. Required fields are
therefore parsed as VARIANT and inspected as JSON text: `4.25`, `"4.25"`, `null`, or a SQL null if
missing. For duplicate fields, the last value is used. All other fields are ignored.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marketloom.schemas import AMOUNT
from marketloom.universe import FIRST_PRICE_DATE

# FRED's placeholder for a period with no value.
MISSING_MARKER = "."

# Mappings from raw price column to vendor field name.
TIINGO_PRICES = {
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "adjusted_close": "adjClose",
}
YAHOO_PRICES = {**TIINGO_PRICES, "adjusted_close": "adj_close"}

# Validate formats explicitly, as a plain cast would also accept '2001-3-1', ' 1' or '1e3'.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER_PATTERN = "[+-]?[0-9]+(?:[.][0-9]+)?"

# Strict JSON, with no limit on the length of a value.
_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}',
    'columnNameOfCorruptRecord', 'unparsed')"""


def decode_fred(responses: DataFrame) -> DataFrame:
    """Decode FRED responses of the form `{"observations": [{"date": .., "value": ..}]}`.

    Both fields must be strings or null. Observations marked as missing are dropped.
    """
    has_value = f"""sent.value != '"{MISSING_MARKER}"'"""
    return _decode(
        _parse_body(responses, "observations", ["date", "value"]),
        row={
            "observation_date": f"""try_cast({_extract_json_string_sql("sent.date", _DATE_PATTERN, '"')} AS DATE)""",
            "value": _cast_amount_sql(
                _extract_json_string_sql("sent.value", _NUMBER_PATTERN, '"')
            ),
        },
        wanted=has_value,
        faults={
            "element is not an object": "sent IS NULL",
            "missing field": "sent.date IS NULL OR sent.value IS NULL",
            "invalid date": f"{has_value} AND {_parse_failed_sql('date', 'observation_date')}",
            "invalid number": f"{has_value} AND {_parse_failed_sql('value', 'value')}",
        },
    )


def decode_tiingo(
    responses: DataFrame, since: datetime.date = FIRST_PRICE_DATE
) -> DataFrame:
    """Decode Tiingo price responses, each a JSON array with one object per trading day.

    The date is taken from the timestamp without time zone conversion. Prices and volume must be
    JSON numbers or null, and are rounded half away from zero to their column's scale.
    """
    numeric_fields = {**TIINGO_PRICES, "volume": "volume"}
    fields = ["date", *numeric_fields.values()]
    return _decode(
        _parse_body(responses, None, fields),
        row={
            "price_date": f"try_cast({_extract_json_string_sql('sent.date', _DATE_PATTERN)} AS DATE)",
            **{
                column: _cast_amount_sql(f"sent.{field}")
                for column, field in TIINGO_PRICES.items()
            },
            "volume": "try_cast(try_cast(sent.volume AS DECIMAL(19, 0)) AS BIGINT)",
        },
        wanted=f"row.price_date >= DATE '{since.isoformat()}'",
        faults={
            "element is not an object": "sent IS NULL",
            "missing field": " OR ".join(f"sent.{field} IS NULL" for field in fields),
            "invalid date": "row.price_date IS NULL",
            "invalid number": " OR ".join(
                map(_parse_failed_sql, numeric_fields.values(), numeric_fields)
            ),
        },
    )


def decode_yahoo(
    downloads: DataFrame, since: datetime.date = FIRST_PRICE_DATE
) -> DataFrame:
    """Decode Yahoo downloads, each an array of price bars.

    Every bar requires a timestamp and a valid volume, which is truncated to an integer. A price
    that is not finite or overflows its column is loaded as null.
    """
    error_sql = "IF(bars IS NULL, 'no response', NULL) AS fault"
    return _decode(
        downloads.selectExpr("*", "bars AS elements", error_sql),
        row={
            "price_date": "date(sent.bar_time)",
            **{
                column: _cast_amount_sql(f"sent.{field}")
                for column, field in YAHOO_PRICES.items()
            },
            # The cast alone would accept exactly 2^63 and clamp it to the maximum bigint.
            "volume": "IF(sent.volume < pow(2, 63), try_cast(sent.volume AS BIGINT), NULL)",
        },
        wanted=f"row.price_date >= DATE '{since.isoformat()}'",
        faults={
            "missing time": "row.price_date IS NULL",
            "invalid volume": "row.volume IS NULL",
        },
    )


def _parse_body(
    responses: DataFrame, array_key: str | None, fields: Sequence[str]
) -> DataFrame:
    """Parse the JSON body into an `elements` array, with any response-level error in `fault`.

    The array is read from `array_key` if given, otherwise from the top level.
    """

    def parse_array_sql(dtype: str) -> str:
        if array_key:
            return f"{_strict_json_sql(f'struct<{array_key}: array<{dtype}>>')}[0].{array_key}"
        return f"{_strict_json_sql(f'array<{dtype}>')}[0]"

    objects_sql = parse_array_sql(
        f"struct<{', '.join(f'{field}: variant' for field in fields)}>"
    )
    to_json_sql = ", ".join(f"to_json(e.{field}) AS {field}" for field in fields)
    return (
        responses.selectExpr("*", "hex(xxhash64(body)) AS mark")
        .selectExpr("*", f"IF(http_status = 200, {objects_sql}, NULL) AS objects")
        .selectExpr(
            *responses.columns,
            f"transform(objects, e -> IF(e IS NULL, NULL, struct({to_json_sql}))) AS elements",
            f"""
            CASE WHEN objects IS NOT NULL THEN NULL
                 WHEN http_status != 200 THEN concat('HTTP status ', http_status)
                 WHEN http_status IS NULL OR body IS NULL THEN 'no response'
                 WHEN {_strict_json_sql("string")} IS NULL THEN 'malformed JSON'
                 WHEN {parse_array_sql("string")} IS NULL THEN 'no array of rows'
                 ELSE 'element is not an object'
            END AS fault""",
        )
    )


def _strict_json_sql(dtype: str) -> str:
    """Return SQL for an array whose first element is the parsed body.

    The result is null unless the body is exactly one JSON value of type `dtype`. The parser ignores
    trailing content, so the body is wrapped between two sentinel keys that must both be present.
    The sentinels are derived from the body's hash, so its content cannot spoof them.
    """
    wrapped_body = (
        """concat('{"parts":{"', mark, '":', body, ',"/', mark, '":null}}')"""
    )
    schema = f"parts map<string, {dtype}>, unparsed string"
    is_fully_parsed = (
        "w.unparsed IS NULL AND map_keys(w.parts) = array(mark, concat('/', mark))"
    )
    return f"""transform(
        array(from_json({wrapped_body}, '{schema}', {_JSON_OPTIONS})),
        w -> IF({is_fully_parsed}, map_values(w.parts), NULL))[0]"""


def _decode(
    parsed_df: DataFrame, row: Mapping[str, str], wanted: str, faults: Mapping[str, str]
) -> DataFrame:
    """Cast, validate and filter `elements`, replacing it and `fault` with `rows` and `reason`.

    `row` maps each raw column to a SQL expression over an element, aliased as `sent`. `wanted` is
    the row filter, and `faults` maps rejection reasons to their conditions. Both can reference
    `sent` and the resulting `row`.
    """
    columns = ", ".join(f"{expr} AS {name}" for name, expr in row.items())
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in faults.items()
    )
    return (
        parsed_df.selectExpr(
            "*", f"transform(elements, sent -> struct({columns})) AS typed"
        )
        .selectExpr(
            "* EXCEPT (elements, typed)",
            f"zip_with(elements, typed, (sent, row) -> CASE {cases} END) AS faults",
            f"zip_with(elements, typed, (sent, row) -> IF({wanted}, row, NULL)) AS kept",
        )
        .selectExpr(
            "* EXCEPT (fault, faults)", "coalesce(fault, array_min(faults)) AS reason"
        )
        .selectExpr(
            "* EXCEPT (kept)", "IF(reason IS NULL, array_compact(kept), NULL) AS rows"
        )
    )


def _extract_json_string_sql(
    json_text: str, pattern: str, followed_by: str = ""
) -> str:
    """Return SQL that extracts a JSON string's prefix matching `pattern`, or null if none."""
    return f"""nullif(regexp_extract({json_text}, '^"({pattern}){followed_by}'), '')"""


def _cast_amount_sql(expr: str) -> str:
    return f"try_cast({expr} AS {AMOUNT.simpleString()})"


def _parse_failed_sql(field: str, column: str) -> str:
    return f"(sent.{field} != 'null' AND row.{column} IS NULL)"
