"""Read and write CSV exports with stable file paths for use by external tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.sources.files import Folder

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `<path>/part-<n>.csv`, overwriting any previous export, and read it back.

    At least one file is written, and every file has a header. Existing files are replaced only
    after all rows are staged; leftover part files are overwritten with just a header.
    """
    folder = Folder(df.sparkSession, path)
    stale_files = {
        name
        for name in folder.names()
        if name.startswith("part-") and name.endswith(".csv")
    }
    with folder.scratch() as staging_dir:
        df.write.csv(f"{folder.path}/{staging_dir}", **_WRITE_OPTIONS)
        for part_number, staged_file in enumerate(folder.names(staging_dir)):
            name = f"part-{part_number:05d}.csv"
            folder.move_over(f"{staging_dir}/{staged_file}", name)
            stale_files.discard(name)
    for name in stale_files:
        folder.write_text(name, ",".join(df.columns) + "\n")
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, *schemas: StructType) -> DataFrame:
    """Read a CSV file or directory with the schema matching its header, failing if none does."""
    schema = schemas[0]
    if len(schemas) > 1:
        header = spark.read.csv(path, header=True).columns
        schema = next(
            (candidate for candidate in schemas if candidate.names == header), schema
        )
    # An unquoted empty field is always null. A random `nullValue` that matches no real data
    # prevents quoted empty strings from being read as null too.
    return spark.read.csv(path, schema, nullValue=uuid.uuid4().hex, **_READ_OPTIONS)
