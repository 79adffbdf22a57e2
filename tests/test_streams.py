"""Test that streaming output matches batch output across input splits, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shareshift.jobs.county_mart import STATE_GROUP, StoredCountyMart
from shareshift.plans import marts_sql, revisions_sql, streams, streams_sql
from shareshift.session import STREAM_SETTINGS
from shareshift.sources.stored import StoredTable
from shareshift.sources.tables import stream_table
from shareshift.streaming import csv_staging, marts
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import (
    CSV_HEADER,
    append_to_tables,
    result,
    make_revision,
    generate_dirty_tables,
)

STREAMS = {
    streams.stream_csv_staging: ("return_files", streams_sql.STAGED_LINES),
    streams.stream_state_trends: ("election_returns", marts_sql.STATE_TRENDS),
    streams.stream_county_trends: ("election_returns", marts_sql.COUNTY_TRENDS),
    streams.stream_revision_upsert: (
        "return_revisions",
        revisions_sql.ACTIVE_REVISIONS,
    ),
    streams.stream_revision_activity: ("return_revisions", streams_sql.DAILY_ACTIVITY),
}

FEW_SHUFFLE_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}


@pytest.fixture(autouse=True)
def few_state_stores(set_conf):
    set_conf(FEW_SHUFFLE_PARTITIONS_CONF)


@pytest.fixture(scope="module")
def writes_until_stop():
    """Yield a mapping of output directory to the number of table writes before its job is interrupted."""
    remaining_writes = {}
    original_write = StoredTable._write

    def write_and_count(table, *args):
        write_result = original_write(table, *args)
        output_dir = str(Path(table.path).parent)
        remaining_writes[output_dir] = remaining_writes.get(output_dir, 0) - 1
        if remaining_writes[output_dir] == 0:
            raise InterruptedError
        return write_result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", write_and_count)
        yield remaining_writes


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_output_matches_batch_sql_after_each_restart(
    request, side_by_side, tmp_path, stream
):
    def check(session, stream):
        (table_name, sql), base_dir = STREAMS[stream], tmp_path / stream.__name__
        rows = generate_dirty_tables(seed=1)[table_name]
        for chunk in (rows[: len(rows) // 10], rows[len(rows) // 10 : -3], rows[-3:]):
            data_dir = append_to_tables(base_dir / "data", **{table_name: chunk})
            assert_matches_sql(
                stream(session, data_dir, str(base_dir / "out")), data_dir, sql
            )
        assert_matches_sql(
            stream(session, data_dir, str(base_dir / "out")), data_dir, sql
        )

    side_by_side.run(request, check, FEW_SHUFFLE_PARTITIONS_CONF)


@pytest.mark.parametrize(
    "stream, writes",
    [
        (streams.stream_state_trends, 1),
        (streams.stream_county_trends, 1),
        (streams.stream_county_trends, 2),
        (streams.stream_revision_upsert, 1),
        (streams.stream_revision_activity, 1),
    ],
)
def test_batch_replay_is_idempotent_after_post_write_failure(
    request, side_by_side, tmp_path, writes_until_stop, stream, writes
):
    def check(session, stream, writes):
        (table_name, sql), base_dir = (
            STREAMS[stream],
            tmp_path / f"{stream.__name__}-{writes}",
        )
        rows = generate_dirty_tables(seed=1)[table_name]
        output_dir = str(base_dir / "out")
        stream(
            session,
            append_to_tables(base_dir / "data", **{table_name: rows[:100]}),
            output_dir,
        )
        data_dir = append_to_tables(base_dir / "data", **{table_name: rows[100:]})
        writes_until_stop[output_dir] = writes
        with pytest.raises(StreamingQueryException):
            stream(session, data_dir, output_dir)
        assert_matches_sql(stream(session, data_dir, output_dir), data_dir, sql)

    side_by_side.run(request, check, FEW_SHUFFLE_PARTITIONS_CONF)


def test_total_row_excludes_channel_rows_of_other_counties_in_state(spark, tmp_path):
    def append_and_run(*rows):
        data_dir = append_to_tables(tmp_path / "data", election_returns=list(rows))
        return collect_sorted_rows(
            streams.stream_county_trends(spark, data_dir, str(tmp_path / "out")),
            "county_name",
        )

    assert (
        append_and_run(
            *(result(year, "A", "X", 1, 4, mode="MAIL") for year in (2016, 2020))
        )
        == []
    )
    assert append_and_run(result(2016, "A", "Y", 1, 4)) == [("X",)]
    assert append_and_run(result(2020, "A", "Y", 1, 4)) == [("Y",)]


def test_batch_reads_only_affected_state_partitions(spark, tmp_path):
    output_dir = tmp_path / "out"
    rows = [result(year, state, "X", 1, 4) for year in (2016, 2020) for state in "AB"]
    streams.stream_county_trends(
        spark,
        append_to_tables(tmp_path / "data", election_returns=rows),
        str(output_dir),
    )
    # Temporarily corrupt state B's files so that the next batch fails if it reads them.
    files = output_dir.glob(f"*/*/{STATE_GROUP}=*/*.parquet")
    backups = {
        file: file.read_bytes()
        for file in files
        if set(pq.read_table(file)["state"].to_pylist()) == {"B"}
    }
    assert {file.parents[2].name for file in backups} == {
        "county_tallies",
        "mart_county_trends",
    }
    for file in backups:
        file.write_bytes(b"unreadable")
    data_dir = append_to_tables(
        tmp_path / "data", election_returns=[result(2020, "A", "X", 1, 4)]
    )
    marts.maintain_county_mart(
        stream_table(spark, data_dir, "election_returns"), str(output_dir)
    ).awaitTermination()
    for file, content in backups.items():
        file.write_bytes(content)
    assert collect_sorted_rows(
        StoredCountyMart(spark, str(output_dir)).read(), "state", "dem_shift"
    ) == [("A", 25), ("B", 0)]


def test_only_newer_revision_restores_withdrawn_result(spark, tmp_path):
    def append_and_run(revision):
        data_dir = append_to_tables(tmp_path / "data", return_revisions=[revision])
        return collect_sorted_rows(
            streams.stream_revision_upsert(spark, data_dir, str(tmp_path / "out")),
            "revision_id",
        )

    row = result(2020, "A", None, 1, 4)
    assert append_and_run(make_revision(1, 500, row, withdrawn=True)) == []
    assert append_and_run(make_revision(2, 0, row)) == []
    assert append_and_run(make_revision(3, 500, row)) == [(3,)]


def test_csv_directory_is_staged_incrementally(spark, tmp_path):
    def write_and_stage(relative_path, votes):
        path = tmp_path / "in" / relative_path
        path.parent.mkdir(parents=True)
        path.write_text(f"{CSV_HEADER}\n2016,A,AA,X,N,DEMOCRAT,TOTAL,{votes},4\n")
        staged_df = streams.stream_csv_staging(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return collect_sorted_rows(staged_df, "file_name", "vote_share_pct")

    assert write_and_stage("monday/a b+.csv", 1) == [("a b+.csv", 25.0)]
    assert write_and_stage("tuesday/a b+.csv", 1) == [("a b+.csv", 25.0)]
    assert write_and_stage("friday/a b+.csv", 2) == [
        ("a b+.csv", 25.0),
        ("a b+.csv", 50.0),
    ]


def test_large_file_is_staged_exactly_once_by_multiple_tasks_after_failure(
    spark, set_conf, tmp_path, monkeypatch
):
    set_conf({"spark.sql.files.maxPartitionBytes": "30000"})
    csv_text = "\n".join(
        [
            CSV_HEADER,
            *(f"2016,A,AA,X{n},N,DEMOCRAT,TOTAL,{n},9999" for n in range(2, 5002)),
        ]
    )
    original_add_batch = csv_staging._add_batch

    def add_batch_then_fail(*args):
        original_add_batch(*args)
        raise InterruptedError

    def write_and_stage(subdir):
        (tmp_path / "in" / subdir).mkdir(parents=True)
        (tmp_path / "in" / subdir / "all {1}.csv").write_text(csv_text)
        return streams.stream_csv_staging(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(csv_staging, "_add_batch", add_batch_then_fail)
        write_and_stage("monday")
    assert collect_sorted_rows(
        write_and_stage("tuesday"), "line_no", "candidatevotes"
    ) == [(n, n) for n in range(2, 5002)]
    assert (
        len(
            list(
                (tmp_path / "out" / csv_staging.STAGED_LINES / "batch=0").glob(
                    "*.parquet"
                )
            )
        )
        > 3
    )


def test_unconfigured_session_uses_rocksdb_state_store(spark, tmp_path):
    session = spark.newSession()
    for key in STREAM_SETTINGS:
        session.conf.unset(key)
    data_dir = append_to_tables(
        tmp_path / "data", election_returns=[result(2016, "A", "X", 1, 4)]
    )
    query = marts.maintain_state_mart(
        stream_table(session, data_dir, "election_returns"), str(tmp_path / "out")
    )
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(session.conf.get(key, None) is None for key in STREAM_SETTINGS)


def test_running_stream_processes_files_in_separate_micro_batches(spark, tmp_path):
    rows = generate_dirty_tables(seed=1)["election_returns"]
    output_dir = str(tmp_path / "out")
    data_dir = append_to_tables(tmp_path / "data", election_returns=rows[:500])
    append_to_tables(tmp_path / "data", election_returns=rows[500:900])
    returns_df = stream_table(spark, data_dir, "election_returns", bytes_per_batch=1)
    query = marts.maintain_state_mart(returns_df, output_dir, interval="0 seconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2
    finally:
        query.stop()
    assert_matches_sql(
        marts.state_mart_table(spark, output_dir).read(),
        data_dir,
        marts_sql.STATE_TRENDS,
    )
