"""Directory layout of a stored table, beyond its unpartitioned Parquet files.

- ``season_folder=<season>`` partitions, once the table has been partitioned. Later appends are still
  unpartitioned, so a single-season read includes them and only prunes the other seasons' partitions.
- ``_newer``, for tables with a ``season`` column: seasons that have since been overwritten individually.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from courtline.functions.names import safe_partition_name
from courtline.sources.schemas import SCHEMAS
from courtline.sources.season_folders import SEASON_PARTITION_COL, SeasonPartitions

# Partition value for rows with no matching stored game, which could belong to any season.
UNKNOWN_SEASON = "UNKNOWN"

SEASON_OVERWRITE_TABLES = ("player_season_averages",)


def get_season_overrides(spark: SparkSession, path: str, name: str) -> SeasonPartitions:
    return SeasonPartitions(spark, f"{path}/_newer", SCHEMAS[name])


def read_folder(spark: SparkSession, path: str, name: str, **options: str) -> DataFrame:
    """Read all current rows of the table or feed in ``path``, with its declared schema."""
    df = (
        spark.read.schema(SCHEMAS[name])
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )
    overrides = get_season_overrides(spark, path, name)
    if name in SEASON_OVERWRITE_TABLES and (
        overridden_seasons := overrides.current_folders()
    ):
        return df.filter(
            ~safe_partition_name(col("season")).isin(*overridden_seasons)
        ).unionByName(overrides.read())
    return df


def build_season_path_filter(season: str) -> Column:
    """Build a file path predicate for :func:`read_folder`, so Spark prunes other seasons' files without opening them."""
    partition_value = regexp_extract(
        "_metadata.file_path", f"/{SEASON_PARTITION_COL}=([^/]+)/[^/]+$", 1
    )
    return partition_value.isin("", UNKNOWN_SEASON, safe_partition_name(lit(season)))
