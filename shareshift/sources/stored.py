"""Versioned Parquet tables that support overwrites and merges alongside concurrent readers.

Each write goes to a new numbered folder under the table path and becomes visible only once its
``_commit.json`` exists. Writes are therefore atomic: readers never see partial results, an
interrupted job can simply be rerun, and a job may read the table that it overwrites.
Versions from earlier runs are never deleted; :meth:`StoredTable.superseded` lists those a retention job may remove.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from shareshift.filesystem import StorageDirectory
from shareshift.operators.joins import join_lookup
from shareshift.session import preferring

FULL, CHANGES = "full", "changes"
VERSION_NAME_PATTERN = re.compile(rf"(\d{{10}})-({FULL}|{CHANGES})")
COMMIT_FILE = "_commit.json"
MAX_CHANGE_SETS = 8

# One open writer per partition avoids sorting and spilling. Beyond this limit, Spark sorts the remaining rows.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

ExtraRowsFn = Callable[[DataFrame], DataFrame]


class StoredTable:
    """A versioned, single-writer table. ``key`` is required only for merges.

    With ``keep_history=False``, e.g. in a long-running stream, this instance deletes the versions it
    wrote once two newer full versions exist. This gives readers a grace period of one version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        keep_history: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = StorageDirectory(spark, path)
        self.path = self._folder.path
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._keep_history = keep_history
        self._own_versions = set()

    def exists(self) -> bool:
        return bool(self._current())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        versions = self._current()
        if not versions:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        base_version, *change_sets = versions
        base_df = self._scan([base_version])
        if not change_sets:
            return base_df
        changes_df = self._scan(change_sets)
        key = self._layout(change_sets[-1])["key"]
        unchanged_df = join_lookup(
            base_df,
            changes_df.select(*key),
            key,
            base_df.columns,
            "left_anti",
            stored=True,
        )
        if len(change_sets) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*key).orderBy(desc("_version"))
            )
            changes_df = changes_df.withColumn("_age", version_rank).filter(
                col("_age") == 1
            )
        return unchanged_df.unionByName(
            changes_df.filter(~col("_deleted")).select(*base_df.columns)
        )

    def replace(self, df: DataFrame, further: ExtraRowsFn | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``further`` receives the written rows and returns extra rows of the same schema to add to the commit.
        """
        previous_versions = self._current()
        stored_df = self._write(
            df, self._next_number(), FULL, self.partition_by, further
        )
        if previous_versions and not self._keep_history:
            for version in [
                name for name in self._own_versions if name < previous_versions[0]
            ]:
                self._folder.remove_own(version)
                self._own_versions.remove(version)
        return stored_df

    def merge(self, changes_df: DataFrame, deleted: Column | None = None) -> DataFrame:
        """Upsert ``changes_df``, which must have one row per key, and delete keys where ``deleted`` is true.

        Each change replaces all existing rows for its key. Only the changes are written; they are
        periodically compacted into a full version to keep reads cheap. The merge is idempotent.
        Returns the upserted rows.
        """
        if not self.key:
            raise ValueError(f"the table at {self.path} needs a key to be merged into")
        deleted = lit(False) if deleted is None else deleted.eqNullSafe(True)
        current_versions = self._current()
        version_number = self._next_number()
        if not current_versions:
            return self.replace(changes_df.filter(~deleted))
        columns = StructType.fromJson(self._layout(current_versions[0])["schema"]).names
        metadata_cols = [
            deleted.alias("_deleted"),
            lit(version_number).alias("_version"),
        ]
        stored_df = self._write(
            changes_df.select(*columns, *metadata_cols), version_number, CHANGES
        )
        if len(current_versions) >= MAX_CHANGE_SETS:
            self.replace(self.read())
        return stored_df.filter(~col("_deleted")).select(*columns)

    def superseded(self) -> list[str]:
        """List the folders older than the latest full version, which new readers no longer use."""
        current_versions = self._current()
        return [
            f"{self.path}/{name}"
            for name in self._versions()
            if current_versions and name < current_versions[0]
        ]

    def _versions(self) -> list[str]:
        """List all version folders, oldest first, including uncommitted ones."""
        return [
            name
            for name in self._folder.names()
            if VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def _current(self) -> list[str]:
        """Return the latest committed full version and the committed change sets after it."""
        current_versions: list[str] = []
        for name in reversed(self._versions()):
            if self._folder.has(f"{name}/{COMMIT_FILE}"):
                current_versions.insert(0, name)
                if name.endswith(FULL):
                    return current_versions
        return []

    def _next_number(self) -> int:
        return (
            max(
                (int(VERSION_NAME_PATTERN.match(name)[1]) for name in self._versions()),
                default=0,
            )
            + 1
        )

    def _layout(self, version: str) -> dict:
        return json.loads(self._folder.read_text(f"{version}/{COMMIT_FILE}"))

    def _write(
        self,
        df: DataFrame,
        version_number: int,
        version_type: str,
        partition_by: Sequence[str] = (),
        further: ExtraRowsFn | None = None,
    ) -> DataFrame:
        version = f"{version_number:010d}-{version_type}"
        path = f"{self.path}/{version}"
        with preferring(
            df.sparkSession, CONCURRENT_WRITER_SETTINGS if partition_by else {}
        ):
            df.write.partitionBy(list(partition_by)).parquet(path)
            if further:
                written_df = (
                    self._spark.read.schema(df.schema).parquet(path).select(*df.columns)
                )
                further(written_df).write.mode("append").partitionBy(
                    list(partition_by)
                ).parquet(path)
        self._own_versions.add(version)
        commit_metadata = {"schema": df.schema.jsonValue(), "key": self.key}
        self._folder.create_text(
            f"{version}/{COMMIT_FILE}", json.dumps(commit_metadata)
        )
        return self._scan([version])

    def _scan(self, versions: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._layout(versions[0])["schema"])
        folders = [f"{self.path}/{version}" for version in versions]
        return self._spark.read.schema(schema).parquet(*folders).select(*schema.names)


def replace_concurrently(
    replacements: Mapping[StoredTable, DataFrame],
) -> list[DataFrame]:
    """Overwrite independent tables concurrently, so small writes don't leave the cluster idle."""
    with ThreadPoolExecutor(len(replacements)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(table.replace), df)
            for table, df in replacements.items()
        ]
    return [future.result() for future in futures]


def publish_tables(
    folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the named tables in ``folder`` and return the stored DataFrames by name."""
    replacements = {
        StoredTable(df.sparkSession, f"{folder}/{name}"): df
        for name, df in tables.items()
    }
    return dict(zip(tables, replace_concurrently(replacements)))
