"""Readers for input tables, each a Parquet file or directory at `<data_dir>/<table>.parquet`.

The data directory can also be a warehouse, in which case its raw tables are read as inputs and its
dimension tables as listings.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom import schemas, universe
from marketloom.sources.files import Folder
from marketloom.sources.tables import Table

_WAREHOUSE_INPUTS = {
    "yahoo_prices": ("raw/yahoo_prices", schemas.RAW_PRICES),
    "tiingo_prices": ("raw/tiingo_prices", schemas.RAW_PRICES),
    "fred_observations": ("raw/fred_observations", schemas.RAW_OBSERVATIONS),
    "asset_listings": ("curated/dim_asset", schemas.DIM_ASSET),
    "series_listings": ("curated/dim_macro_series", schemas.DIM_MACRO_SERIES),
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists as plain Parquet in the data directory."""
    return Folder(spark, input_path(data_dir, table)).exists()


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = schemas.INPUTS[table]
    if table in _WAREHOUSE_INPUTS and not has_input(spark, data_dir, table):
        relative_path, warehouse_schema = _WAREHOUSE_INPUTS[table]
        warehouse_table = Table(spark, f"{data_dir}/{relative_path}", warehouse_schema)
        if warehouse_table.exists():
            return warehouse_table.read().toDF(*schema.names)
    return spark.read.schema(schema).parquet(input_path(data_dir, table))


def create_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def starter_listings(spark: SparkSession, table: str) -> DataFrame:
    """Return the default `asset_listings` or `series_listings` for teams without their own."""
    entries = {
        "asset_listings": universe.STARTER_ASSETS,
        "series_listings": universe.STARTER_SERIES,
    }[table]
    rows = [(listing_id, *entry) for listing_id, entry in enumerate(entries, start=1)]
    return create_dataframe(spark, rows, schemas.INPUTS[table])


def read_listings(
    spark: SparkSession, data_dir: str, table: str, starter: bool
) -> DataFrame:
    """Read listings from the data directory, or return the defaults if `starter` is set."""
    return (
        starter_listings(spark, table)
        if starter
        else read_input(spark, data_dir, table)
    )


def deduplicate_listings(listings: DataFrame, key: str) -> DataFrame:
    """Deduplicate manually maintained listings by key, keeping the lowest `listing_id`."""
    value_columns = [
        name for name in listings.columns if name not in (key, "listing_id")
    ]
    earliest_entry = F.min(F.struct("listing_id", *value_columns)).alias("entry")
    return listings.groupBy(key).agg(earliest_entry).select(key, "entry.*")
