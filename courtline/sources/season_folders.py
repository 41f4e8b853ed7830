"""A table partitioned by season, with support for overwriting individual partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from courtline.functions.names import safe_partition_name
from courtline.sources import files
from courtline.sources.versions import COMMIT_MARKER, VERSION, VersionedFolder

SEASON_PARTITION_COL = "season_folder"


@dataclass(frozen=True)
class SeasonPartitions:
    """Parquet files under ``season_folder=<season>/version=<N>``; a null season also has a partition.

    A single commit marker covers all seasons in a write, so they are committed atomically.
    """

    spark: SparkSession
    root: str
    schema: StructType

    def _seasons(self) -> list[VersionedFolder]:
        names = files.list_child_names(
            self.spark, self.root, f"{SEASON_PARTITION_COL}="
        )
        return [VersionedFolder(self.spark, f"{self.root}/{name}") for name in names]

    def _finished(self) -> set[int]:
        return set(
            map(int, files.list_child_names(self.spark, f"{self.root}/{COMMIT_MARKER}"))
        )

    def replace_seasons(self, df: DataFrame) -> None:
        """Overwrite the season partitions present in ``df``, in one pass and without a shuffle."""
        used_versions = self._finished().union(
            *(season.numbers() for season in self._seasons())
        )
        version = max(used_versions, default=0) + 1
        output_df = df.select(
            *self.schema.names,
            safe_partition_name(col("season")).alias(SEASON_PARTITION_COL),
            lit(version).alias(VERSION),
        )
        writer = output_df.write.mode("append").partitionBy(
            SEASON_PARTITION_COL, VERSION
        )
        writer.parquet(self.root, compression=files.PARQUET_CODEC)
        files.create_marker(self.spark, f"{self.root}/{COMMIT_MARKER}/{version}")

    def current_folders(self) -> dict[str, str]:
        """Map each season's partition value to the path of its latest committed version."""
        committed_versions = self._finished()
        season_versions = (
            (season, committed_versions.intersection(season.numbers()))
            for season in self._seasons()
        )
        return {
            season.root.rpartition("=")[2]: season.path(max(versions))
            for season, versions in season_versions
            if versions
        }

    def read(self) -> DataFrame:
        """Read all seasons. A filter on ``season`` skips other seasons' files using Parquet footer statistics."""
        paths = self.current_folders().values()
        if not paths:
            return (
                self.spark.range(0)
                .select(lit(None).cast(self.schema).alias("row"))
                .select("row.*")
            )
        return self.spark.read.schema(self.schema).parquet(*paths)
