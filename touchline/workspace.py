"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import get_filesystem_and_path, delete_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_open_stages: ContextVar[list[str] | None] = ContextVar("open_stages", default=None)
_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return spark_context.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target``, or a new path in the shared folder for a trial run without a target."""
    return target or generate_temp_path(spark, "output")


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table on shared storage and return a DataFrame that reads it.

    This truncates the lineage, avoiding recomputation on reuse or executor loss, and gives the optimizer
    accurate size statistics. The table is deleted when the application exits, or earlier by
    :func:`release_materialized` or :func:`short_lived_stages`.
    """
    spark = rows.sparkSession
    folder = generate_temp_path(spark, "stage")
    rows.write.partitionBy(*partition_by).parquet(folder)
    filesystem, path = get_filesystem_and_path(spark, folder)
    filesystem.deleteOnExit(path)
    if (scoped_folders := _open_stages.get()) is not None:
        scoped_folders.append(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _stage_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*materialized_dfs: DataFrame) -> None:
    """Delete the temporary tables backing these :func:`materialize` results. They must not be read afterwards."""
    for df in materialized_dfs:
        delete_folder(df.sparkSession, _stage_folders.pop(df))


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary tables that :func:`materialize` created within the block."""
    scoped_folders = []
    token = _open_stages.set(scoped_folders)
    try:
        yield
    finally:
        _open_stages.reset(token)
        for folder in scoped_folders:
            delete_folder(spark, folder)
