"""Export the marts as Parquet so a front end can fetch state results and per-state county results."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha1

from shareshift.filesystem import StorageDirectory

STATE_DATASET, COUNTY_DATASET = DATASETS = ("state_trends", "county_trends")
MARKER_FILE = "_shareshift_export"
HISTORY_FOLDER = "_history"


def state_key(state: Column) -> Column:
    """Return a state's partition key: ``s`` followed by the SHA-1 of its name.

    The raw name is unsafe as a partition value: an empty string reads back as null, and some file
    systems are case-insensitive or trim spaces.
    """
    return concat(lit("s"), sha1(state))


class MartExport:
    """Two plain Parquet datasets under one folder; the counties are partitioned by ``state_key``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = StorageDirectory(spark, folder)

    def write(self, states_df: DataFrame, counties_df: DataFrame) -> None:
        """Overwrite the entire export, so states removed from the marts are also removed from it.

        Both datasets are staged and then swapped in, so a failed run leaves the previous export in
        place. The replaced export is kept under ``_history`` for rollback or a retention job. Raises
        ``FileExistsError`` if a dataset folder is non-empty and is not an export.
        """
        folder = self._folder
        for name in DATASETS:
            if StorageDirectory(
                self._spark, self._path(name)
            ).names() and not folder.has(f"{name}/{MARKER_FILE}"):
                raise FileExistsError(
                    f"{self._path(name)} holds files that are no export"
                )

        run_dir = f"{HISTORY_FOLDER}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        states_df.write.parquet(self._path(f"{run_dir}/{STATE_DATASET}"))
        self._write_by_state(counties_df, self._path(f"{run_dir}/{COUNTY_DATASET}"))
        for name in DATASETS:
            folder.create_text(f"{run_dir}/{name}/{MARKER_FILE}", "")
            if folder.has(name):
                folder.rename(name, f"{run_dir}/replaced_{name}")
            folder.rename(f"{run_dir}/{name}", name)

    def states(self) -> DataFrame:
        return self._spark.read.parquet(self._path(STATE_DATASET))

    def counties(self, state: str | None = None) -> DataFrame:
        """Read all counties, or only those of ``state`` using partition pruning."""
        df = self._spark.read.parquet(self._path(COUNTY_DATASET))
        if state is not None:
            df = df.filter(col("state_key") == state_key(lit(state)))
        return df.drop("state_key")

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def _write_by_state(self, counties_df: DataFrame, path: str) -> None:
        keyed_df = counties_df.withColumn("state_key", state_key(col("state")))
        # Rebalance to avoid small files while still splitting large states across tasks.
        keyed_df.hint("rebalance", "state_key").write.parquet(
            path, partitionBy="state_key"
        )
        if not any(
            name.startswith("state_key=")
            for name in StorageDirectory(self._spark, path).names()
        ):
            # No partitions were written, so add an empty file that readers can infer the schema from.
            keyed_df.limit(0).write.parquet(path, "append")
