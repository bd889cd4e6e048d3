"""Expose stored tables as directories for the streaming file source.

A directory is streamed in place, regardless of its file count. A single file or a warehouse table
cannot be read in micro-batches, so it is copied into smaller files. Each copy has a manifest of its
source files, so later calls copy only new files. A job that starts on copies keeps using them.
"""

import math
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

from marketloom import schemas
from marketloom.sources.files import Folder
from marketloom.sources.inputs import input_path, read_input

_SOURCES_FILE = "_sources.json"


class ChangedInputError(RuntimeError):
    """Raised when a previously ingested file has been modified or deleted."""


def prepare_stream_source(
    spark: SparkSession, data_dir: str, table: str, root: str, num_splits: int
) -> tuple[str, int]:
    """Prepare a full input table for the job at `root` and return its directory and file count."""
    original = Folder(spark, input_path(data_dir, table))
    copies = Folder(spark, f"{root}/backfill")
    files = read_input(spark, data_dir, table).inputFiles()
    if original.exists() and not original.is_file() and not copies.exists(table):
        return original.path, len(files)

    pending_files = {
        file: _file_fingerprint(Folder(spark, file)) for file in map(unquote, files)
    }
    existing_copies = copies.names(table)
    for copy in existing_copies:
        for file, fingerprint in copies.read_json(
            f"{table}/{copy}/{_SOURCES_FILE}"
        ).items():
            if pending_files.pop(file, None) != fingerprint:
                raise ChangedInputError(
                    f"{file} has changed; start again in a new output folder"
                )
    if pending_files or not existing_copies:
        staging_dir = f"_{uuid.uuid4().hex}"
        if pending_files:
            df = spark.read.schema(schemas.INPUTS[table]).parquet(*pending_files)
            max_rows = math.ceil(df.count() / num_splits)
            df.write.option("maxRecordsPerFile", max_rows).parquet(
                f"{copies.path}/{staging_dir}"
            )
        copies.create_json(f"{staging_dir}/{_SOURCES_FILE}", pending_files)
        copies.move(staging_dir, f"{table}/{len(existing_copies):06d}")
    num_files = sum(
        len(copies.names(f"{table}/{copy}")) for copy in copies.names(table)
    )
    return f"{copies.path}/{table}", num_files


def _file_fingerprint(file: Folder) -> list[int]:
    return [file.size(), file.modified()]
