"""Intermediate tables written to the cluster's shared storage, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from courtline.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_ROWS_PER_FILE = 1_000_000
_RUN_FOLDER_NAME = f"courtline-{uuid.uuid4().hex}"
_own_run_folders: set[str] = set()
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_local_folder_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a per-process temporary directory.
    """
    sc = spark.sparkContext
    with _local_folder_lock:
        configured_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="courtline-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path."""
    run_dir = f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER_NAME}"
    _own_run_folders.add(run_dir)
    return f"{run_dir}/{label}-{uuid.uuid4().hex[:12]}"


def _write_and_read_back(
    rows: DataFrame, spark: SparkSession, folder: str
) -> DataFrame:
    rows.write.parquet(folder, compression=files.PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table.

    This truncates lineage like a checkpoint. Unlike a checkpoint, the table still supports
    column pruning, predicate pushdown and join planning based on its actual size.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    materialized_df = _write_and_read_back(rows, rows.sparkSession, path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def coalesce_for_write(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a narrow DataFrame of at most ``max_rows`` rows to avoid writing small files."""
    return rows.coalesce(
        max(
            max_rows // _ROWS_PER_FILE,
            rows.sparkSession.sparkContext.defaultParallelism,
        )
    )


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that will not be read again, such as those of earlier iterations."""
    for df in dfs:
        fs, hadoop_path = files.resolve_hadoop_path(
            df.sparkSession, _materialized_paths.pop(df)
        )
        fs.delete(hadoop_path, True)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect table-level aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block, for streams that run indefinitely.

    The table is read through ``spark``, because a stream's own session may have AQE disabled.
    """
    path = new_scratch_path(spark, "staged")
    try:
        yield _write_and_read_back(rows, spark, path)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def release_scratch(spark: SparkSession) -> None:
    """Delete the scratch directories created by this process. Consume all results first."""
    while _own_run_folders:
        fs, hadoop_path = files.resolve_hadoop_path(spark, _own_run_folders.pop())
        fs.delete(hadoop_path, True)
