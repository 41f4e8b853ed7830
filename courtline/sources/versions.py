"""Versioned job outputs that can be replaced without deleting data.

An in-place overwrite deletes the old files before the new ones exist, and cannot read the table
it replaces. Instead, jobs write the next ``version=N`` directory and then add a commit marker.
Readers use the latest committed version, so a job that fails mid-write leaves the previous one current.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtline.sources import files
from courtline.sources.scratch import new_scratch_path

VERSION = "version"
COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionedFolder:
    """A versioned output directory. Supports concurrent readers and one writer at a time."""

    spark: SparkSession
    root: str

    def numbers(self) -> list[int]:
        """List all version numbers, committed or not, newest first."""
        names = files.list_child_names(self.spark, self.root, f"{VERSION}=")
        return sorted((int(name.partition("=")[2]) for name in names), reverse=True)

    def path(self, version: int) -> str:
        return f"{self.root}/{VERSION}={version}"

    def find_current(self) -> str | None:
        """Return the path of the latest committed version, or ``None`` if there is none."""
        paths = map(self.path, self.numbers())
        return next(
            (
                path
                for path in paths
                if files.exists(self.spark, f"{path}/{COMMIT_MARKER}")
            ),
            None,
        )

    def current(self) -> str:
        """Return the path of the latest committed version, or raise ``FileNotFoundError``."""
        path = self.find_current()
        if path is None:
            raise FileNotFoundError(f"Nothing has been written to {self.root} yet.")
        return path

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield the path for the next version, and commit it if the block exits without an error."""
        path = self.path(max(self.numbers(), default=0) + 1)
        yield path
        files.create_marker(self.spark, f"{path}/{COMMIT_MARKER}")

    def read(self, schema: StructType) -> DataFrame:
        """Read a snapshot of the current version's Parquet files.

        Spark treats scans with the same path and options as identical, and may reuse one for
        the other. A unique option keeps reads from before and after an append distinct.
        """
        return (
            self.spark.read.schema(schema)
            .option("reading", uuid.uuid4().hex)
            .parquet(self.current())
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet to a new current version, and return the data read back from it."""
        with self.next_version() as path:
            df.write.parquet(path, compression=files.PARQUET_CODEC)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, df: DataFrame) -> None:
        """Append Parquet files to the current version, creating the first version if needed."""
        path = self.find_current()
        if path is None:
            self.replace(df)
        else:
            df.write.mode("append").parquet(path, compression=files.PARQUET_CODEC)


@dataclass(frozen=True)
class JobOutputs:
    """A job's output directory, with one versioned subdirectory per output."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> JobOutputs:
        """Use ``out_dir``, or a new scratch directory if it is ``None``."""
        return cls(spark, out_dir or new_scratch_path(spark, "outputs"))

    def __getitem__(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")
