"""Tests for merging revisions into stored tables, including replayed and out-of-order batches."""

from __future__ import annotations

import pytest

from shareshift.jobs.county_mart import StoredCountyMart
from shareshift.jobs.revised_returns import RevisedReturns
from shareshift.plans import revisions, revisions_sql
from shareshift.sources.stored import StoredTable
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import (
    append_to_tables,
    make_df,
    result,
    make_revision,
    generate_dirty_tables,
)


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    tables = generate_dirty_tables(seed=1)
    data_dir = append_to_tables(tmp_path / "data", **tables)
    newest_first = sorted(
        tables["return_revisions"], key=lambda row: row["issued_at"], reverse=True
    )
    target = RevisedReturns(spark, str(tmp_path / "out"))
    target.copy_if_missing(
        make_df(spark, "election_returns", tables["election_returns"])
    )
    for batch in (newest_first[:200], newest_first[200:], newest_first[100:300]):
        target.merge(make_df(spark, "return_revisions", batch))
    assert_matches_sql(target.read(), data_dir, revisions_sql.MERGED_RETURNS)


def test_merge_interrupted_between_writes_can_be_retried(spark, tmp_path, monkeypatch):
    row = result(2020, "A", "X", 1, 4)
    data_dir = append_to_tables(
        tmp_path / "data",
        election_returns=[row, row],
        return_revisions=[make_revision(7, 0, row | {"candidatevotes": 2})],
    )
    original_merge = StoredTable.merge

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "merge", merge_then_fail)
        revisions.merge_revisions(spark, data_dir, str(tmp_path / "out"))
    merged_df = revisions.merge_revisions(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(merged_df, "candidatevotes", "revision_id") == [(2, 7)]


def test_late_total_row_affects_unrevised_counties_in_same_state(spark, tmp_path):
    rows = [result(2016, state, county, 1, 4) for state in "AB" for county in "XY"]
    rows += [
        result(2020, state, county, 3, 4, mode="MAIL")
        for state in "AB"
        for county in "XY"
    ]
    returns = make_df(spark, "election_returns", rows)
    late_total = result(2020, "A", "X", 2, 4)
    revision_rows = [
        make_revision(1, 0, late_total),
        make_revision(2, 1, late_total, withdrawn=True),
    ]
    mart = StoredCountyMart(spark, str(tmp_path))
    mart.build(returns)
    original_rows = collect_sorted_rows(mart.read())

    def refresh(num_revisions):
        changes = mart.refresh(
            returns, make_df(spark, "return_revisions", revision_rows[:num_revisions])
        )
        return collect_sorted_rows(changes, "state", "county_name", "status")

    assert refresh(1) == [("A", "X", "changed"), ("A", "Y", "removed")]
    assert refresh(1) == []
    assert collect_sorted_rows(mart.read(), "state", "county_name", "dem_2020") == [
        ("A", "X", 50.0),
        ("B", "X", 100.0),
        ("B", "Y", 100.0),
    ]
    assert refresh(2) == [("A", "X", "changed"), ("A", "Y", "added")]
    assert collect_sorted_rows(mart.read()) == original_rows


def test_refreshes_skewed_county_without_broadcast(spark, as_if_large, tmp_path):
    rows = [
        result(year, "A", "HOT", 1, 4000, candidate=f"C{n}")
        for year in (2016, 2020)
        for n in range(1000)
    ]
    rows += [
        result(year, "A", county, 1, 4) for year in (2016, 2020) for county in "XY"
    ]
    revision_rows = [
        make_revision(1, 0, rows[1000] | {"candidatevotes": 1001}),
        make_revision(2, 0, rows[-1], withdrawn=True),
    ]
    mart = StoredCountyMart(spark, str(tmp_path))
    returns = make_df(spark, "election_returns", rows)
    mart.build(returns)
    changes = mart.refresh(returns, make_df(spark, "return_revisions", revision_rows))
    assert collect_sorted_rows(changes, "county_name", "status") == [
        ("HOT", "changed"),
        ("Y", "removed"),
    ]
    assert collect_sorted_rows(mart.read(), "county_name", "dem_2016", "dem_2020") == [
        ("HOT", 25, 50),
        ("X", 25, 25),
    ]
