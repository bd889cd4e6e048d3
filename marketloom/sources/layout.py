"""Partitioning and bucketing of stored tables, to limit how many folders a merge rewrites."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple


class PartitionBucket(NamedTuple):
    """Metadata for a folder of one partition's rows whose hash modulo `buckets` is `bucket`.

    The defaults describe an unpartitioned folder, which may contain any row. `size` is in bytes.
    """

    partition: str | None = None
    bucket: int = 0
    buckets: int = 1
    size: int = 0


@dataclass(frozen=True)
class Layout:
    """Physical table layout, defined by the SQL expressions `partition_by` and `bucket_by`.

    A partition starts with `buckets` hash buckets. The count doubles whenever the average bucket
    exceeds `bucket_bytes`; an existing bucket is split the next time it is rewritten. With
    `on_merge`, a full load skips the shuffle and defers bucketing to the first merge. Files are
    sorted by `sort_by`, so that filters on those columns skip row groups. Up to `patches`
    consecutive key replacements are applied without rewriting files; see `Table.replace_keys`.
    """

    partition_by: str | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    buckets: int = 8
    bucket_bytes: int = 2**29
    on_merge: bool = False
    patches: int = 0
    compression: str | None = None

    @classmethod
    def monthly(cls, date_col: str, key_col: str, buckets: int | None = None) -> Layout:
        """Partition by month, so a daily load touches one partition regardless of history size."""
        return cls(
            f"year({date_col}) * 100 + month({date_col})",
            key_col,
            (key_col,),
            buckets or 1,
        )

    def cell_name(self, buckets: int) -> str:
        """Return the SQL expression for a row's `<partition>_<bucket>` name."""
        partition = f"string({self.partition_by})" if self.partition_by else "NULL"
        # Cast to string before hashing so equal numbers share a bucket regardless of type.
        bucket = (
            f"pmod(hash(string({self.bucket_by})), {buckets})" if buckets > 1 else "0"
        )
        return f"concat(coalesce({partition}, 'all'), '_', {bucket})"

    def buckets_for(self, existing: Collection[PartitionBucket]) -> int:
        """Return the bucket count for new writes, given the existing buckets and their sizes."""
        if not self.bucket_by:
            return 1
        current_count = max((b.buckets for b in existing), default=1)
        num_buckets = current_count if current_count > 1 else self.buckets
        size = sum(b.size for b in existing)
        num_partitions = len({b.partition for b in existing})
        while size > self.bucket_bytes * num_partitions * num_buckets:
            num_buckets *= 2
        return num_buckets


def parse_cell_name(name: str) -> tuple[str, int]:
    """Split a `Layout.cell_name` value into its partition and bucket."""
    partition, _, bucket = name.rpartition("_")
    return partition, int(bucket)
