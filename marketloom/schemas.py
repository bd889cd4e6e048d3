"""Explicit schemas for the input and warehouse tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(18, 6)


def struct(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType([*schema, *struct(**columns)])


PRICE_COLUMNS = ("open", "high", "low", "close", "adjusted_close")
BAR_COLUMNS = (*PRICE_COLUMNS, "volume")
_BAR_FIELDS = {**dict.fromkeys(PRICE_COLUMNS, AMOUNT), "volume": BIGINT}

# Landing layer: vendor responses, one row per request.
FRED_PAYLOADS = struct(
    request_id=BIGINT,
    series_id=TEXT,
    requested_at=TIMESTAMP_NTZ,
    http_status=INT,
    body=TEXT,
)
TIINGO_PAYLOADS = struct(
    request_id=BIGINT,
    symbol=TEXT,
    requested_at=TIMESTAMP_NTZ,
    http_status=INT,
    body=TEXT,
)
YAHOO_BAR = struct(
    bar_time=TIMESTAMP_NTZ,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    adj_close=DOUBLE,
    volume=DOUBLE,
)
YAHOO_DOWNLOADS = struct(
    request_id=BIGINT,
    symbol=TEXT,
    requested_at=TIMESTAMP_NTZ,
    bars=ArrayType(YAHOO_BAR),
)

# Manually maintained reference data for the dimension tables.
ASSET_LISTINGS = struct(
    listing_id=BIGINT, symbol=TEXT, asset_name=TEXT, asset_type=TEXT
)
SERIES_LISTINGS = struct(
    listing_id=BIGINT, series_id=TEXT, series_name=TEXT, category=TEXT, frequency=TEXT
)

# Raw and staging layers.
RAW_PRICES = struct(
    symbol=TEXT, price_date=DATE, **_BAR_FIELDS, ingested_at=TIMESTAMP_NTZ
)
RAW_OBSERVATIONS = struct(
    series_id=TEXT, observation_date=DATE, value=AMOUNT, ingested_at=TIMESTAMP_NTZ
)
STAGED_PRICES = struct(source=TEXT, symbol=TEXT, price_date=DATE, **_BAR_FIELDS)

# Curated layer: two star schemas that share the date dimension.
DIM_DATE = struct(
    date_key=INT, full_date=DATE, year=INT, month=INT, day=INT, quarter=INT
)
DIM_ASSET = struct(asset_key=INT, symbol=TEXT, asset_name=TEXT, asset_type=TEXT)
DIM_MACRO_SERIES = struct(
    macro_series_key=INT,
    series_id=TEXT,
    series_name=TEXT,
    category=TEXT,
    frequency=TEXT,
)
FACT_MARKET = struct(date_key=INT, asset_key=INT, source=TEXT, **_BAR_FIELDS)
FACT_MACRO = struct(date_key=INT, macro_series_key=INT, value=AMOUNT)

# Model inputs.
FORECAST_LOG = struct(
    study_id=BIGINT,
    symbol=TEXT,
    specification=TEXT,
    model=TEXT,
    month_end=DATE,
    actual_return=DOUBLE,
    prediction=DOUBLE,
    logged_at=TIMESTAMP_NTZ,
)
NETWORK_WEIGHTS = struct(
    specification=TEXT, layer_no=INT, unit_no=INT, input_no=INT, weight=DOUBLE
)

INPUTS = {
    "yahoo_downloads": YAHOO_DOWNLOADS,
    "tiingo_payloads": TIINGO_PAYLOADS,
    "fred_payloads": FRED_PAYLOADS,
    "yahoo_prices": RAW_PRICES,
    "tiingo_prices": RAW_PRICES,
    "fred_observations": RAW_OBSERVATIONS,
    "asset_listings": ASSET_LISTINGS,
    "series_listings": SERIES_LISTINGS,
    "forecast_log": FORECAST_LOG,
    "network_weights": NETWORK_WEIGHTS,
}
