"""Readers and writers: CSV feeds, object stores, Parquet snapshots and JDBC tables."""
from feedwash.sources.parquet import (
    read_partitioned_snapshot,
    refuse_overlap,
    write_parquet_snapshot,
    write_partitioned_snapshot,
)

__all__ = [
    "read_partitioned_snapshot",
    "refuse_overlap",
    "write_parquet_snapshot",
    "write_partitioned_snapshot",
]
