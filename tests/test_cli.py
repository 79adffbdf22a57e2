"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from shareshift.cli import discover_jobs, main
from tests.comparing import collect_sorted_rows
from tests.making import REP, append_to_tables, result


@pytest.fixture
def data(spark, tmp_path):
    rows = [
        result(year, state, "X", votes, 4, REP)
        for state in "AB"
        for year, votes in ((2020, 1), (2024, 3))
    ]
    return append_to_tables(tmp_path / "data", election_returns=rows)


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_run_saves_filtered_result(spark, data, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--years",
        "2020",
        "2024",
        "--focus",
        "rep",
        "--where",
        "state = 'B'",
        "--save",
        output_path,
    ]
    main(["run", "county_summary", data, *options])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [("B", 1, 1, 50.0)]


def test_state_option_filters_county_job(data, capsys):
    main(
        [
            "run",
            "county_summary",
            data,
            "--years",
            "2020",
            "2024",
            "--focus",
            "rep",
            "--state",
            "B",
        ]
    )
    assert "|B " in (stdout := capsys.readouterr().out) and "|A " not in stdout


def test_sql_command_can_query_views(data, capsys):
    main(["sql", data, "SELECT sum(vote_share_pct) AS total FROM stg_election"])
    assert "|200.0|" in capsys.readouterr().out


def test_output_dir_is_rejected_when_job_does_not_support_it(data):
    with pytest.raises(SystemExit):
        main(["run", "state_trends", data, "--output-dir", "unused"])
