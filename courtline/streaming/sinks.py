"""Idempotent Parquet sinks for streaming micro-batches."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from courtline.operators.picks import exclude_existing_keys, last_per_key
from courtline.sources import files
from courtline.sources.schemas import LONG, extend_schema
from courtline.sources.scratch import staged
from courtline.sources.tables import MAX_PUSHED_KEYS, create_small_dataframe
from courtline.sources.versions import JobOutputs, VersionedFolder

_BATCH, _ATTEMPT = "batch_id", "written_at"


def _read_or_empty(folder: VersionedFolder, schema: StructType) -> DataFrame:
    return (
        create_small_dataframe(folder.spark, [], schema)
        if folder.find_current() is None
        else folder.read(schema)
    )


def filter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter a table to a batch's keys, so that cost scales with batch size rather than table size.

    Files are sorted by key, so pushing down a predicate on the first key column lets the scan skip
    files and pages. The predicate is an IN list, or a min/max range if there are too many values.
    """
    leading_col = col(key_cols[0])
    key_values = [
        value
        for (value,) in batch_df.select(leading_col)
        .distinct()
        .take(MAX_PUSHED_KEYS + 1)
    ]
    if len(key_values) <= MAX_PUSHED_KEYS:
        pruned_df = table_df.filter(leading_col.isin(key_values))
    else:
        pruned_df = table_df.filter(
            leading_col.between(
                *batch_df.agg(F.min(leading_col), F.max(leading_col)).first()
            )
        )
    return pruned_df.join(
        batch_df.select(*key_cols).distinct(), list(key_cols), "left_semi"
    )


@dataclass(frozen=True)
class InsertOnlyTable:
    """A table that keeps only the first row written for each key."""

    folder: VersionedFolder
    schema: StructType
    key: Sequence[str]

    def read(self) -> DataFrame:
        return _read_or_empty(self.folder, self.schema)

    def insert(self, df: DataFrame) -> None:
        """Append rows whose key is not already in the table. Keys in ``df`` must be unique."""
        df = df.select(*self.schema.names)
        if self.folder.find_current() is None:
            self.folder.replace(df.sortWithinPartitions(*self.key))
            return
        with staged(df, self.folder.spark) as batch_df:
            new_df = exclude_existing_keys(
                batch_df,
                filter_by_batch_keys(self.read(), batch_df, self.key),
                self.key,
            )
            self.folder.append(
                new_df.select(*self.schema.names).sortWithinPartitions(*self.key)
            )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that returns the row from the latest batch for each key.

    Each batch appends only changed rows, and periodic compaction drops superseded ones. A batch
    that depends on existing state reads the table as it was *before* that batch, so a retry starts
    from the same state as the first attempt and supersedes anything that attempt wrote.
    """

    folder: VersionedFolder
    schema: StructType
    key: Sequence[str]
    compact_every: int = 32

    def _newest(self, before: int | None, keys: DataFrame | None) -> DataFrame:
        versions_df = _read_or_empty(
            self.folder, extend_schema(self.schema, **{_BATCH: LONG, _ATTEMPT: LONG})
        )
        if before is not None:
            versions_df = versions_df.filter(col(_BATCH) < before)
        if keys is not None and self.folder.find_current():
            versions_df = filter_by_batch_keys(versions_df, keys, self.key)
        return last_per_key(versions_df, self.key, _BATCH, _ATTEMPT)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before a given batch or filtered to the keys in ``keys``."""
        return self._newest(before, keys).select(*self.schema.names)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch of rows. Keys in ``df`` must be unique."""
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.folder.replace(self._newest(batch_id, None).orderBy(*self.key))
        versioned_df = df.select(*self.schema.names).withColumns(
            {_BATCH: lit(batch_id).cast("long"), _ATTEMPT: lit(time.time_ns())}
        )
        self.folder.append(versioned_df.sortWithinPartitions(*self.key))


@dataclass(frozen=True)
class SnapshotTable:
    """A table that each batch reads and writes as a full snapshot, such as rows pending retry."""

    batches: JobOutputs
    schema: StructType

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was before a given batch."""
        if before is None:
            before = 1 + max(
                map(int, files.list_child_names(self.batches.spark, self.batches.root)),
                default=-1,
            )
        snapshots = (
            self.batches[str(batch_id)] for batch_id in reversed(range(before))
        )
        latest = next((folder for folder in snapshots if folder.find_current()), None)
        return (
            latest.read(self.schema)
            if latest
            else create_small_dataframe(self.batches.spark, [], self.schema)
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        self.batches[str(batch_id)].replace(df.select(*self.schema.names))
