"""Tests for CSV ingestion. The malformed lines are synthetic test data."""

from __future__ import annotations

import bz2
import gzip
import re

import pytest

from shareshift.jobs.build import QUARANTINE_TABLE
from shareshift.operators import views
from shareshift.plans import ingest, marts
from shareshift.sources.deliveries import (
    CHUNK_LINES,
    read_folder_deliveries,
    read_deliveries,
    read_table_deliveries,
)
from shareshift.sources.returns_csv import (
    find_rejects,
    infer_column_types,
    load_returns,
)
from shareshift.sources.stored import StoredTable
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.making import CSV_HEADER, append_to_tables, make_delivery, make_df

VALID_LINE_2016 = "2016,A,AA,X,N,DEMOCRAT,TOTAL,1,4"
VALID_LINE_2020 = "2020,A,AA,X,N,DEMOCRAT,TOTAL,3,4"


def make_deliveries_df(spark, *contents):
    return read_table_deliveries(
        make_df(
            spark,
            "return_files",
            [make_delivery(file_id, text) for file_id, text in enumerate(contents, 1)],
        )
    )


def write(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def test_columns_resolve_by_name_and_only_na_token_is_null(spark):
    header = '\N{BOM}"TotalVotes",candidatevotes,mode,party,note,candidate,county_name,state_po,state,YEAR'
    line = '"7",-0,,"NA",x,"DOE, ""J"""," LAKE ",na,NA,NA'
    assert collect_sorted_rows(
        load_returns(make_deliveries_df(spark, f"{header}\r\n\r\n{line}")).drop(
            "file_name"
        )
    ) == [(1, 3, None, None, "na", " LAKE ", 'DOE, "J"', None, "", 0, 7)]


def test_every_line_is_either_loaded_or_rejected(spark):
    lines = [
        CSV_HEADER,
        VALID_LINE_2016,
        VALID_LINE_2016 + ",",
        "",
        VALID_LINE_2016 + '"',
        CSV_HEADER,
        VALID_LINE_2016[:-1],
        VALID_LINE_2016 + ".5",
        "1234567" + VALID_LINE_2016,
        VALID_LINE_2016,
    ]
    deliveries = make_deliveries_df(
        spark, "\n".join(lines), "", f"{CSV_HEADER},mode\n{VALID_LINE_2016},x"
    )
    assert collect_sorted_rows(load_returns(deliveries), "file_id", "line_no") == [
        (1, 2),
        (1, 10),
    ]
    assert collect_sorted_rows(find_rejects(deliveries).drop("file_name")) == [
        *((1, line_no, "bad_fields", lines[line_no - 1]) for line_no in (3, 5)),
        *((1, line_no, "bad_number", lines[line_no - 1]) for line_no in (6, 7, 8, 9)),
        (2, 0, "bad_header", None),
        (3, 0, "bad_header", None),
    ]


def test_type_inference_includes_last_line_of_multi_chunk_file(spark):
    n = 2 * CHUNK_LINES + 5
    assert collect_sorted_rows(
        infer_column_types(
            make_deliveries_df(spark, "A,b,c,d\n" + "1,2,3,NA\n" * n + '-4,2.5,,"NA"')
        )
    ) == [
        (1, 1, "A", "bigint", n + 1, 0),
        (1, 2, "b", "double", n + 1, 0),
        (1, 3, "c", "string", n + 1, 0),
        (1, 4, "d", "string", 0, n + 1),
    ]


@pytest.mark.parametrize(
    "task_bytes", [2**27, 20_000], ids=["one task per file", "in splits"]
)
def test_folder_and_table_sources_produce_same_results(
    spark, tmp_path, set_conf, task_bytes
):
    set_conf({"spark.sql.files.maxPartitionBytes": str(task_bytes)})
    lines = [
        f"2016,A,AA,É{n},N,DEMOCRAT,TOTAL,{n if n % 97 else 'x'},4" if n % 500 else ""
        for n in range(2600)
    ]
    large_csv = "\N{BOM}" + "\r\n".join([CSV_HEADER, *lines])
    small_csv = f"{CSV_HEADER}\n{VALID_LINE_2016}"
    files = {
        "a/big [1]+.csv": large_csv,
        "b/big [1]+.csv": large_csv,
        "c/big [1]+.csv": "\N{BOM}" + "\r\n".join([CSV_HEADER, *reversed(lines)]),
        "empty.csv": "",
        "lone header.csv": f"{CSV_HEADER}\r",
        "small.CSV": f"{small_csv}\n",
    }
    # Reuse the same file names with each trailing line ending. The last ending appears twice,
    # at different compression levels.
    for n, ending in enumerate(["", "\r", "\r\n", "\r\r\n", "\n\n", "\n", "\n"]):
        files |= {
            f"t{n}/r.csv": large_csv + ending,
            f"t{n}/r.csv.bz2": small_csv + ending,
            f"t{n}/r.csv.gz": small_csv + ending,
        }
    write(tmp_path, files | {"notes.txt": "no returns"})
    for path in [*tmp_path.glob("t*/*.gz"), *tmp_path.glob("t*/*.bz2")]:
        codec = gzip if path.suffix == ".gz" else bz2
        level = 9 if path.parent.name == "t6" else 1
        path.write_bytes(codec.compress(path.read_bytes(), level))

    folder_deliveries = read_folder_deliveries(spark, [str(tmp_path)])
    delivery_rows = [
        make_delivery(n, text, path.split("/")[-1])
        for n, (path, text) in enumerate(files.items(), 1)
    ]
    table_deliveries = read_table_deliveries(
        make_df(spark, "return_files", delivery_rows), task_bytes
    )
    assert collect_sorted_rows(load_returns(folder_deliveries)) == collect_sorted_rows(
        load_returns(table_deliveries)
    )
    assert collect_sorted_rows(
        infer_column_types(folder_deliveries)
    ) == collect_sorted_rows(infer_column_types(table_deliveries))
    rejects = collect_sorted_rows(find_rejects(folder_deliveries))
    assert rejects == collect_sorted_rows(find_rejects(table_deliveries))
    duplicate_files = [row[1] for row in rejects if row[3] == "repeated_file"]
    assert duplicate_files == ["big [1]+.csv", "r.csv", "r.csv.bz2", "r.csv.gz"]
    assert (12, "r.csv.gz", 2, "bad_number", f"{VALID_LINE_2016}\r") in rejects


def test_multi_partition_table_is_parsed_without_shuffle(spark, tmp_path):
    for file_id in range(spark.sparkContext.defaultParallelism):
        append_to_tables(
            tmp_path,
            return_files=[
                make_delivery(
                    file_id, f"{CSV_HEADER}\n{VALID_LINE_2016}", f"{file_id // 2}.csv"
                )
            ],
        )
    loaded_df = load_returns(read_deliveries(spark, str(tmp_path)))
    assert not re.search(
        r"\b(Sort|SortAggregate|Exchange|sha2)\b", get_query_plan(loaded_df)
    )


def test_single_partition_table_is_repartitioned_without_sort(spark, small_data):
    loaded_df = load_returns(read_deliveries(spark, small_data))
    assert not re.search(r"\b(Sort|SortAggregate|sha2)\b", get_query_plan(loaded_df))
    assert loaded_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_folder_without_csv_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.load_returns_csv(spark, write(tmp_path, {"notes.txt": "no returns"}))


def test_load_is_idempotent(spark, tmp_path):
    input_dir = write(
        tmp_path / "in", {"a.csv": f"{CSV_HEADER}\n{VALID_LINE_2016}\nbroken"}
    )
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        ingest.load_returns_csv(spark, input_dir, output_dir)
        ingest.csv_rejects(spark, input_dir, output_dir)
    assert collect_sorted_rows(
        marts.stage_returns(spark, output_dir), "year", "vote_share_pct"
    ) == [(2016, 25.0)]
    assert collect_sorted_rows(
        StoredTable(spark, f"{output_dir}/{QUARANTINE_TABLE}").read()
    ) == [(1, "a.csv", 3, "bad_fields", "broken")]


def test_interrupted_build_can_be_rerun(spark, tmp_path, monkeypatch):
    input_dir = write(
        tmp_path / "in",
        {
            "a.csv": f"{CSV_HEADER}\n{VALID_LINE_2016}",
            "b.csv": f"{CSV_HEADER}\n{VALID_LINE_2020}",
        },
    )
    output_dir = str(tmp_path / "out")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("shareshift.jobs.build.publish_tables", raise_interrupted)
        ingest.build_marts_from_csv(spark, input_dir, output_dir)
    assert StoredTable(spark, f"{output_dir}/{views.STAGED_VIEW}").exists()
    assert not StoredTable(spark, f"{output_dir}/{views.STATE_MART_VIEW}").exists()

    marts_df = ingest.build_marts_from_csv(spark, input_dir, output_dir)
    assert collect_sorted_rows(marts_df, "grain", "dem_shift") == [
        ("county", 50.0),
        ("state", 50.0),
    ]
    assert spark.table(views.STAGED_VIEW).count() == 2
