"""Tests for stored tables, the mart export and scratch tables."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql.functions import col, raise_error

from shareshift.plans import marts
from shareshift.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
    replace_materialized,
)
from shareshift.sources.export import DATASETS, MartExport
from shareshift.sources.stored import MAX_CHANGE_SETS, StoredTable
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.making import append_to_tables, result
from tests.running import executed_plans


def make_state_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "state string, value int").coalesce(1)


def test_previous_snapshot_stays_readable_after_replace(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    assert not table.exists()
    snapshot_df = table.replace(make_state_value_df(spark, ("A", 1)))
    table.replace(table.read().withColumn("value", col("value") + 1))
    assert collect_sorted_rows(snapshot_df) == [("A", 1)]
    assert collect_sorted_rows(table.read()) == [("A", 2)]
    assert [Path(version_dir).name for version_dir in table.superseded()] == [
        "0000000001-full"
    ]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(make_state_value_df(spark, ("A", 1)))
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("value", raise_error("lost").cast("int")))
    assert collect_sorted_rows(table.read()) == [("A", 1)]
    assert collect_sorted_rows(table.replace(make_state_value_df(spark, ("B", 2)))) == [
        ("B", 2)
    ]


def test_merge_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    table, expected = StoredTable(spark, tmp_path, key=["state"]), {"KEPT": 0, None: 0}
    table.replace(make_state_value_df(spark, *expected.items()))
    for step in range(1, MAX_CHANGE_SETS + 3):
        changes = {
            None: step if step % 3 else -1,
            f"S{step % 4}": step,
            f"S{(step + 1) % 4}": -1,
        }
        table.merge(
            make_state_value_df(spark, *changes.items()), deleted=col("value") < 0
        )
        expected = {
            state: value for state, value in (expected | changes).items() if value >= 0
        }
        actual = collect_sorted_rows(StoredTable(spark, tmp_path).read())
        assert len(actual) == len(expected) and dict(actual) == expected
    assert len(table.superseded()) == MAX_CHANGE_SETS + 1


def test_writer_without_history_deletes_only_its_own_old_versions(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(make_state_value_df(spark, ("A", 1)))
    table = StoredTable(spark, tmp_path, keep_history=False)
    *_, previous_df, _ = [
        table.replace(make_state_value_df(spark, ("A", n))) for n in range(2, 6)
    ]
    assert [int(path.name[:10]) for path in sorted(tmp_path.iterdir())] == [1, 4, 5]
    assert collect_sorted_rows(previous_df) == [("A", 4)]


def test_partitioned_write_does_not_sort(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "nullif(int(id % 7), 0) AS year")
    with executed_plans(spark) as plans:
        stored_df = StoredTable(spark, tmp_path, partition_by=["year"]).replace(df)
    assert any("WriteFiles" in plan for plan in plans) and not any(
        re.search(r"\bSort\b", plan) for plan in plans
    )
    assert (
        collect_sorted_rows(stored_df) == collect_sorted_rows(df)
        and len(list(tmp_path.glob("*/year=*"))) == 7
    )


def test_raises_on_missing_table_or_merge_key(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()
    with pytest.raises(ValueError, match="needs a key"):
        StoredTable(spark, tmp_path).merge(make_state_value_df(spark))


def test_export_avoids_state_name_collisions_and_drops_stale_partitions(
    spark, tmp_path
):
    state_names = ["A", "a", "A ", "", "O'B/C%20=", "123", "É" * 400]
    df = make_state_value_df(spark, *((name, n) for n, name in enumerate(state_names)))
    export = MartExport(spark, str(tmp_path))
    export.write(df, df)
    assert (
        collect_sorted_rows(export.counties())
        == collect_sorted_rows(export.states())
        == collect_sorted_rows(df)
    )
    assert collect_sorted_rows(export.counties("A ")) == [("A ", 2)]
    assert "PartitionFilters: [isnotnull(state_key" in get_query_plan(
        export.counties("A ")
    )

    export.write(df.limit(0), df.where("value = 1"))
    assert collect_sorted_rows(export.counties()) == [("a", 1)]
    assert (
        collect_sorted_rows(export.counties("A"))
        == collect_sorted_rows(export.states())
        == []
    )


def test_parquet_readers_see_only_latest_export(spark, tmp_path):
    for run, state_names in enumerate([["GONE", "KEPT"], ["KEPT"], []]):
        returns = [
            result(year, state, "X", run, 4)
            for year in (2016, 2020)
            for state in state_names
        ]
        marts.export_marts(
            spark,
            append_to_tables(tmp_path / str(run), election_returns=returns),
            str(tmp_path / "out"),
        )
        expected = [(state, 25.0 * run) for state in state_names]
        for dataset in (tmp_path / "out" / name for name in DATASETS):
            assert (
                collect_sorted_rows(
                    spark.read.parquet(str(dataset)), "state", "dem_2020"
                )
                == expected
            )
            assert (
                sorted(
                    pd.read_parquet(dataset)[["state", "dem_2020"]].itertuples(
                        index=False
                    )
                )
                == expected
            )


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (unrelated_file := tmp_path / DATASETS[1] / "notes.txt").parent.mkdir()
    unrelated_file.write_text("not an export")
    with pytest.raises(FileExistsError):
        MartExport(spark, str(tmp_path)).write(
            make_state_value_df(spark), make_state_value_df(spark)
        )
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [unrelated_file]


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_only_scratch_tables_can_be_released(spark, small_data):
    old_file = get_first_input_file(old_df := materialize(spark.range(3)))
    assert (
        collect_sorted_rows(replace_materialized(old_df, old_df.where("id > 1")))
        == [(2,)]
        and not old_file.exists()
    )
    with pytest.raises(KeyError):
        release(spark.read.parquet(f"{small_data}/region_presets.parquet"))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert (
            scoped_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
