"""Intermediate results, kept as Parquet in the folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of executors and cuts the lineage of iterative jobs. Unlike an
RDD checkpoint it is compressed, lets later steps read single columns, and tells the planner its
true size instead of an estimate that grows with every join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shareshift.filesystem import StorageDirectory
from shareshift.session import preferring

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are no longer needed once the result has been written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_folder_by_table: WeakKeyDictionary[DataFrame, _ScratchFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    If none is configured, fall back to a temporary folder in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shareshift-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_folder(spark)}/shareshift/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads from it.

    The table exists until it is released, the enclosing :func:`scratch_scope` exits or the application ends.
    """
    spark = df.sparkSession
    folder = _ScratchFolder(spark)
    if (scoped_folders := _scope_folders.get()) is not None:
        scoped_folders.append(folder)
    with preferring(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _folder_by_table[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _folder_by_table.pop(df).remove()


def replace_materialized(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Materialize ``new_df``, then release ``old_df``, e.g. on each iteration of a loop."""
    materialized_df = materialize(new_df)
    release(old_df)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Streams need this for each micro-batch."""
    scoped_folders: list[_ScratchFolder] = []
    token = _scope_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


class _ScratchFolder(StorageDirectory):
    """A randomly named temporary folder created by this run. No other folders are ever cleaned up."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, resolve_output_folder(spark, "scratch"))
        self._files.mkdirs(self._locate(""))
        self._files.deleteOnExit(self._locate(""))

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._locate(""))
        self._files.delete(self._locate(""), True)
