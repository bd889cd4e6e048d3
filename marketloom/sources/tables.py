"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so an interrupted job loses
the table. Here every write goes to a new folder and is committed by a small version file:

    <table>/data/<write id>/[cell=<partition>_<bucket>/]part-*
    <table>/versions/<number>.json

Readers see the latest version, and files are never deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.operators.keys import Lookup, broadcast_limit, distinct_values
from marketloom.sources.files import Folder
from marketloom.sources.layout import PartitionBucket, Layout, parse_cell_name

log = logging.getLogger(__name__)

Check = Callable[[DataFrame], Any]
Keys = DataFrame | Lookup
Folders = Mapping[str, PartitionBucket]

_BUCKET_PIECES = 4


class DeletePatch(NamedTuple):
    """An equality delete: rows in `folders` that match a key in the `keys` folder are deleted.

    `size` is the `Lookup.size` of those keys.
    """

    keys: str
    columns: list[str]
    size: int
    folders: list[str]


@dataclass(frozen=True)
class Version:
    """A table snapshot. `folders` maps each data folder to its partition and bucket metadata."""

    number: int
    folders: Folders = field(default_factory=dict)
    rows_written: int = 0
    written_by: str | None = None
    last_batch: int | None = None
    patches: tuple[DeletePatch, ...] = ()

    def includes(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has already been committed."""
        return None not in (batch_id, self.last_batch) and batch_id <= self.last_batch


class Table:
    """A versioned table with a declared schema, stored at `path`.

    A merge rewrites only the affected partitions and buckets of the `layout`. Each new version
    records `writer` as its author.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout | None = None,
        writer: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.path = path.rstrip("/")
        self._folder = Folder(spark, path)
        self._layout = layout or Layout()
        self._writer = writer

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.count("versions") > 0

    def create(self, existing_files: str | None = None) -> Table:
        """Create the table if it does not exist, registering any `existing_files` in place."""
        if not self.exists():
            external_folders = (
                [Folder(self.spark, existing_files)] if existing_files else []
            )
            self._publish(
                Version(
                    1,
                    {f.uri(): PartitionBucket(size=f.size()) for f in external_folders},
                )
            )
        return self

    def version(self) -> Version:
        """Return the latest version, or version 0 if the table does not exist."""
        number = self._folder.count("versions")
        if number == 0:
            return Version(0)
        # The file count equals the latest version number, unless old version files were deleted.
        exists = self._folder.exists
        if exists(_version_file(number + 1)) or not exists(_version_file(number)):
            number = int(self._folder.names("versions")[-1].removesuffix(".json"))
        manifest = self._folder.read_json(_version_file(number))
        folders = {
            folder: PartitionBucket(*meta)
            for folder, meta in manifest.pop("folders").items()
        }
        patches = tuple(DeletePatch(*patch) for patch in manifest.pop("patches", ()))
        return Version(folders=folders, patches=patches, **manifest)

    def locations(self) -> list[str]:
        """Return the current data folders for external readers. Raise if delete patches remain."""
        version = self.version()
        if version.patches:
            raise ValueError(
                f"{self.path} still holds replaced rows; use compact() or as_sql()"
            )
        return [self._locate(folder) for folder in version.folders]

    def unused_locations(self) -> list[str]:
        """List superseded and uncommitted folders, which can be deleted while the table is idle."""
        version, unused = self.version(), []
        used = {*version.folders, *(patch.keys for patch in version.patches)}
        for write_dir in (f"data/{name}" for name in self._folder.names("data")):
            if write_dir not in used:
                children = {
                    f"{write_dir}/{name}" for name in self._folder.names(write_dir)
                }
                unused += sorted(children - used) if children & used else [write_dir]
        return [self._locate(folder) for folder in unused]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._scan(version.folders, version.patches)

    def as_sql(self) -> str:
        """Return a SQL query over the current snapshot's Parquet files, for use in a view."""
        version = self.version()
        root = self._folder.uri()
        scans = []
        columns = ", ".join(self.schema.names)
        for folders, patches in _group_by_patches(version.folders, version.patches):
            managed_folders = [
                folder for folder in folders if folder.startswith("data/")
            ]
            paths = sorted(set(folders) - set(managed_folders))
            if managed_folders:
                paths.append(f"{root}/{{{','.join(managed_folders)}}}")
            joins = "".join(
                f" ANTI JOIN parquet.`{root}/{patch.keys}` USING ({', '.join(patch.columns)})"
                for patch in patches
            )
            scans += [
                f"SELECT {columns} FROM parquet.`{path}`{joins}" for path in paths
            ]
        return " UNION ALL ".join(scans) or self._no_rows()

    def read_partition(self, value: str) -> DataFrame:
        """Read one partition, pruning the others without listing their folders."""
        version = self.version()
        folders = version.folders
        matching = {
            folder: meta
            for folder, meta in folders.items()
            if meta.partition in (value, None)
        }
        return self._scan(matching, version.patches).filter(
            F.expr(self._layout.partition_by) == value
        )

    def read_around(self, keys: Keys) -> DataFrame:
        """Read all current rows from the folders that may contain `keys`."""
        version = self.version()
        return self._scan(self._folders_around(keys, version), version.patches)

    def replace(self, df: DataFrame, check: Check | None = None) -> Table:
        """Overwrite the table. If `check` raises on the staged rows, nothing is committed."""
        return self.prepare(df, check)()

    def prepare(self, df: DataFrame, check: Check | None = None) -> Callable[[], Table]:
        """Stage and validate an overwrite, and return a callable that commits it."""
        base = self.version()
        staged, row_count = self._draft(base, df, gather=not self._layout.on_merge)
        if check:
            check(self._scan(staged))
        return lambda: self._commit(base, staged, row_count)

    def append(self, df: DataFrame, batch_id: int | None = None) -> Table:
        """Append rows. The write is idempotent when a streaming `batch_id` is given."""
        base = self.version()
        if base.includes(batch_id):
            return self
        return self._write(base, base.folders, df, batch_id)

    def merge(
        self,
        keys: Keys,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> Table:
        """Rewrite the folders that may contain `keys` by applying `merge_fn` to their rows.

        Folders with pending delete patches are rewritten as well.
        """
        base = self.version()
        if base.includes(batch_id):
            return self
        patched = {
            name: base.folders[name] for patch in base.patches for name in patch.folders
        }
        affected = {**self._folders_around(keys, base), **patched}
        retained = {
            folder: meta
            for folder, meta in base.folders.items()
            if folder not in affected
        }
        return self._write(
            base, retained, merge_fn(self._scan(affected, base.patches)), batch_id
        )

    def replace_keys(self, keys: Lookup, df: DataFrame) -> Table:
        """Replace all existing rows for `keys` with `df`. Keys with no rows in `df` are deleted.

        Even a few scattered keys can hit every bucket, so this uses merge-on-read: only `df` and
        `keys` are written, and readers drop the superseded rows with an anti join. Once the
        layout's patch limit is reached or the accumulated keys are too large to broadcast, a
        single merge rewrites the data without those rows.
        """
        base, df = self.version(), df.select(self.schema.names)
        if not all(folder.startswith("data/") for folder in base.folders):
            # Copy external files once, so that the table no longer depends on them.
            return self.replace(keys.drop(self.read()).union(df))
        total_size = keys.size + sum(patch.size for patch in base.patches)
        if len(base.patches) >= self._layout.patches or total_size > broadcast_limit(
            self.spark
        ):
            return self.merge(
                keys, lambda existing_df: keys.drop(existing_df).union(df)
            )
        new_patches = []
        if keys.size and (affected := self._folders_around(keys, base)):
            new_patches.append(
                DeletePatch(
                    _new_folder(), keys.entries.columns, keys.size, list(affected)
                )
            )
            key_cols = [
                F.col(name).cast(self.schema[name].dataType)
                for name in keys.entries.columns
            ]
            keys.entries.select(key_cols).write.parquet(
                self._locate(new_patches[0].keys)
            )
        staged, row_count = self._draft(base, df, gather=False)
        return self._commit(
            base, {**base.folders, **staged}, row_count, added=new_patches
        )

    def insert_absent(self, df: DataFrame, key: str | list[str]) -> Table:
        """Insert rows whose key is not yet in the table. Existing rows are never updated."""
        base = self.version()
        new_df = df.join(self._scan(base.folders, base.patches), key, "left_anti")
        return self._write(base, base.folders, new_df)

    def compact(self) -> Table:
        """Rewrite the table in one piece, without replaced rows or the small files of appends."""
        return self.replace(self.read())

    def _locate(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _scan(self, folders: Folders, patches: Sequence[DeletePatch] = ()) -> DataFrame:
        if not folders:
            return self.spark.sql(self._no_rows())
        scans = (
            self._without_replaced(*group)
            for group in _group_by_patches(folders, patches)
        )
        return reduce(DataFrame.union, scans)

    def _without_replaced(
        self, folders: Sequence[str], patches: Sequence[DeletePatch]
    ) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*map(self._locate, folders))
        key_files = defaultdict(list)
        for patch in patches:
            key_files[tuple(patch.columns)].append(self._locate(patch.keys))
        for columns, paths in key_files.items():
            deleted_keys = (
                self.spark.read.schema(self.schema).parquet(*paths).select(*columns)
            )
            df = df.join(F.broadcast(deleted_keys), list(columns), "left_anti").select(
                df.columns
            )
        return df

    def _no_rows(self) -> str:
        nulls = [
            f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}"
            for c in self.schema
        ]
        return f"SELECT {', '.join(nulls)} WHERE false"

    def _folders_around(self, keys: Keys, version: Version) -> Folders:
        """Return the folders that may contain `keys`, pruning by partition and bucket."""
        bucket_counts = {
            meta.buckets
            for meta in version.folders.values()
            if meta.partition is not None
        }
        names = (
            distinct_values(keys, self._layout.cell_name(max(bucket_counts)))
            if bucket_counts
            else ()
        )
        # Every bucket count in use divides the largest, so modulo gives the bucket for each count.
        affected = {
            (partition, bucket % num_buckets, num_buckets)
            for partition, bucket in map(parse_cell_name, names)
            for num_buckets in bucket_counts
        }
        return {
            folder: meta
            for folder, meta in version.folders.items()
            if meta.partition is None
            or (meta.partition, meta.bucket, meta.buckets) in affected
        }

    def _write(
        self,
        base: Version,
        retained: Folders,
        df: DataFrame,
        batch_id: int | None = None,
    ) -> Table:
        staged, row_count = self._draft(base, df, gather=True)
        return self._commit(base, {**retained, **staged}, row_count, batch_id)

    def _commit(
        self,
        base: Version,
        folders: Folders,
        row_count: int,
        batch_id: int | None = None,
        added: Sequence[DeletePatch] = (),
    ) -> Table:
        if base.number == 0 or folders != base.folders or added:
            last_batch = base.last_batch if batch_id is None else batch_id
            patches = tuple(
                p for p in (*base.patches, *added) if folders.keys() & p.folders
            )
            self._publish(
                Version(
                    base.number + 1,
                    folders,
                    row_count,
                    self._writer,
                    last_batch,
                    patches,
                )
            )
        return self

    def _draft(self, base: Version, df: DataFrame, gather: bool) -> tuple[Folders, int]:
        layout, write_dir = self._layout, _new_folder()
        num_buckets = layout.buckets_for(base.folders.values()) if gather else 1
        partition_cols = ["cell"] if layout.partition_by or num_buckets > 1 else []
        df = df.selectExpr(
            *[
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.schema
            ],
        )
        if partition_cols:
            df = df.withColumn("cell", F.expr(layout.cell_name(num_buckets)))
        if partition_cols and gather:
            # Shuffle by partition and bucket to avoid small files. Rebalancing then splits
            # oversized shuffle partitions and coalesces small ones.
            num_salts = 1 if layout.partition_by else _BUCKET_PIECES
            salted_df = df.selectExpr("*", f"pmod(hash(*), {num_salts}) AS piece")
            df = salted_df.hint("rebalance", "cell", "piece").drop("piece")
        write_metrics = Observation()
        df = df.observe(write_metrics, F.count("*").alias("rows"))
        if layout.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *layout.sort_by)
        df.write.parquet(
            self._locate(write_dir),
            partitionBy=partition_cols,
            compression=layout.compression,
        )
        row_count = write_metrics.get["rows"]
        if not partition_cols:
            return (
                {write_dir: PartitionBucket(size=self._folder.size(write_dir))}
                if row_count
                else {}
            ), row_count
        partition_values = {
            f"{write_dir}/{name}": name.partition("=")[2]
            for name in self._folder.names(write_dir)
        }
        return {
            folder: PartitionBucket(
                *parse_cell_name(unquote(value)), num_buckets, self._folder.size(folder)
            )
            for folder, value in partition_values.items()
        }, row_count

    def _publish(self, version: Version) -> None:
        self._folder.create_json(_version_file(version.number), asdict(version))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the committed snapshot."""
    table = Table(df.sparkSession, path, df.schema).replace(df)
    log.info("stored %s as %s", path, ", ".join(table.locations()) or "an empty table")
    return table.read()


def _group_by_patches(
    folders: Folders, patches: Sequence[DeletePatch]
) -> list[tuple[list[str], list[DeletePatch]]]:
    """Group folders by the delete patches that apply to them."""
    groups = defaultdict(list)
    for folder in folders:
        groups[tuple(i for i, p in enumerate(patches) if folder in p.folders)].append(
            folder
        )
    return [(group, [patches[i] for i in indices]) for indices, group in groups.items()]


def _new_folder() -> str:
    return f"data/{uuid.uuid4().hex}"


def _version_file(number: int) -> str:
    return f"versions/{number:012d}.json"
