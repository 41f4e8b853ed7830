"""The table store: six Parquet tables with declared schemas, and a quarantine for rejected input."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, xxhash64

from courtline.session import map_concurrently
from courtline.sources.files import PARQUET_CODEC
from courtline.sources.layout import get_season_overrides, read_folder
from courtline.sources.schemas import LOADED_TABLES, STORED_TABLES
from courtline.sources.scratch import new_scratch_path
from courtline.sources.tables import read_table, create_small_dataframe
from courtline.sources.versions import JobOutputs, VersionedFolder

# Loads skip existing (game_id, player_id) keys, but one key can have a row for each team.
# Files become visible one at a time, so those rows must share a file for a partial append to be resumable.
_CLUSTERING_COLUMNS = {"player_game_stats": ("game_id", "player_id")}


class TableStore:
    """Manages the tables under a root directory, which any job can read as its ``data_dir``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._folders = JobOutputs(spark, root)

    def create_missing_tables(self, names: Iterable[str] = STORED_TABLES) -> list[str]:
        """Create each missing table as an empty table with its schema, and return the names created."""
        missing_tables = [
            name for name in names if self._folders[name].find_current() is None
        ]
        map_concurrently(
            self.spark,
            lambda name: self.replace(
                name, create_small_dataframe(self.spark, [], STORED_TABLES[name])
            ),
            missing_tables,
        )
        return missing_tables

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table; later writes are not visible in the returned DataFrame.

        The unique read option prevents Spark from reusing a scan made before an append.
        """
        return read_folder(
            self.spark, self._folders[name].current(), name, reading=uuid.uuid4().hex
        )

    def append(self, name: str, df: DataFrame) -> int:
        """Append ``df`` to a table and return the number of rows written. Columns outside the schema are dropped."""
        if name in _CLUSTERING_COLUMNS:
            # Hash the keys: with plain columns, Spark could drop this shuffle for a join's, then optimize that away.
            df = df.repartition(xxhash64(*_CLUSTERING_COLUMNS[name]))
        observation = Observation()
        self._folders[name].append(
            _cast_to_schema(name, df).observe(observation, count("*").alias("rows"))
        )
        return observation.get["rows"]

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from that same table."""
        return self._folders[name].replace(_cast_to_schema(name, df))

    def replace_in_folders(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Like :meth:`replace`, but partition the output by the extra column ``partition_col``."""
        with self._folders[name].next_version() as path:
            # Write an empty file to preserve the schema even if there are no rows.
            create_small_dataframe(self.spark, [], STORED_TABLES[name]).write.parquet(
                path
            )
            output_df = df.select(*STORED_TABLES[name].names, partition_col)
            output_df.write.mode("append").partitionBy(partition_col).parquet(
                path, compression=PARQUET_CODEC
            )

    def replace_seasons(self, name: str, df: DataFrame) -> None:
        """Overwrite only the seasons present in ``df``, for a table in ``SEASON_OVERWRITE_TABLES``."""
        get_season_overrides(
            self.spark, self._folders[name].current(), name
        ).replace_seasons(_cast_to_schema(name, df))

    def quarantine(self, *scope: str) -> VersionedFolder:
        """Return the directory for records rejected by the latest load of one feed, season and league."""
        return self._folders["/".join(("quarantine", *scope))]

    def describe(self) -> DataFrame:
        """List every column with the type found in the files, and its row and null counts."""
        return reduce(
            DataFrame.unionByName,
            map_concurrently(self.spark, self._describe_table, STORED_TABLES),
        )

    def _describe_table(self, name: str) -> DataFrame:
        file_schema = self.spark.read.parquet(
            self._folders[name].current(), recursiveFileLookup=True
        ).schema
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(ordinal).alias("column_number"),
                lit(field.dataType.simpleString()).alias("column_type"),
                count("*").alias("table_rows"),
                (count("*") - count(field.name)).alias("null_values"),
            )
            for ordinal, field in enumerate(file_schema, start=1)
        ]
        return (
            self.read(name)
            .agg(array(*column_stats).alias("columns"))
            .select(inline("columns"))
        )


def _cast_to_schema(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        [col(field.name).cast(field.dataType) for field in STORED_TABLES[name]]
    )


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, *names: str
) -> TableStore:
    """Open the store for a job that modifies the named tables.

    With a ``store_dir``, the job writes to that store. Otherwise it is a dry run against a
    scratch copy of those tables from ``data_dir``, which is left unchanged.
    """
    store = TableStore(spark, store_dir or new_scratch_path(spark, "store"))
    if store_dir is None:
        map_concurrently(
            spark,
            lambda name: store.replace(name, read_table(spark, data_dir, name)),
            names,
        )
    else:
        store.create_missing_tables()
    return store


def create_schema(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Set up a store, seed its empty tables from ``data_dir`` and describe every column.

    Table creation runs again after seeding, as it does at the start of every load, so the result
    reflects the state that a load would see.
    """
    store = TableStore(spark, store_dir or new_scratch_path(spark, "store"))
    created_tables = store.create_missing_tables()
    empty_tables = [
        name
        for name in LOADED_TABLES
        if name in created_tables or store.read(name).isEmpty()
    ]
    map_concurrently(
        spark,
        lambda name: store.replace(name, read_table(spark, data_dir, name)),
        empty_tables,
    )
    store.create_missing_tables()
    return store.describe()
