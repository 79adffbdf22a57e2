"""Tests for the scans and row replacement involved in applying a release. All returns and CSV lines are synthetic."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql.functions import raise_error

from shareshift.jobs import build
from shareshift.plans import ingest, ingest_sql
from shareshift.sources.returns import get_loaded_returns_table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import CSV_HEADER, append_to_tables, make_delivery, make_df, result
from tests.running import executed_plans


def write_release_data(data_dir, existing_keys, release_keys) -> str:
    """Write one return per existing (year, state, county) key and one CSV line per release key, and return the data directory."""
    csv_keys = [
        ["NA" if value is None else value for value in key] for key in release_keys
    ]
    lines = [
        f"{year},{state},A,{county},N,DEMOCRAT,TOTAL,2,9"
        for year, state, county in csv_keys
    ]
    returns = [result(*key, 1, 9) for key in existing_keys]
    return append_to_tables(
        data_dir,
        election_returns=returns,
        return_files=[make_delivery(1, "\n".join([CSV_HEADER, *lines]))],
    )


def test_existing_table_is_scanned_once_when_release_keys_fit_broadcast_limit(
    spark, tmp_path, set_conf
):
    set_conf({"spark.shareshift.broadcastBytes": "4000"})
    existing_keys = list(
        product(range(2000, 2028, 4), ["A"], [f"COUNTY {n}" for n in range(40)])
    )
    data_dir = write_release_data(tmp_path, existing_keys, existing_keys[::2])
    with executed_plans(spark) as plans:
        updated_df = ingest.apply_release(spark, data_dir)
    assert (
        sum(
            bool(re.search(r"Location: .*election_returns\.parquet", plan))
            for plan in plans
        )
        == 1
    )
    assert_matches_sql(updated_df, data_dir, ingest_sql.RETURNS_AFTER_RELEASE)


@pytest.mark.parametrize(
    "limit", ["100000", "128", "-1"], ids=["broadcast", "key filter", "shuffled"]
)
def test_null_empty_and_duplicate_keys_replace_only_matching_rows(
    spark, tmp_path, set_conf, limit
):
    set_conf({"spark.shareshift.broadcastBytes": limit})
    existing_keys = list(product([2016, 2020, None], ["A", None], ["X", "Y", "", None]))
    release_keys = [
        (2020, "A", "X"),
        (None, "A", "X"),
        (2016, "A", "Y"),
        (None, None, None),
        (2020, None, ""),
    ]
    data_dir = write_release_data(
        tmp_path, existing_keys * 2, [*release_keys, *release_keys, (2024, "A", "NEW")]
    )
    assert_matches_sql(
        ingest.apply_release(spark, data_dir),
        data_dir,
        ingest_sql.RETURNS_AFTER_RELEASE,
    )


@pytest.mark.parametrize(
    "stored, covered", [([(2020, "A", "X")], []), ([], [(2020, "A", "X")])]
)
def test_handles_empty_release_or_table(spark, tmp_path, stored, covered):
    data_dir = write_release_data(tmp_path, stored, covered)
    assert_matches_sql(
        ingest.apply_release(spark, data_dir),
        data_dir,
        ingest_sql.RETURNS_AFTER_RELEASE,
    )


@pytest.fixture
def returns(spark):
    return make_df(
        spark,
        "election_returns",
        [result(2020, "A", "X", 1, 9), result(2020, "A", "Y", 3, 9)],
    )


@pytest.fixture
def release(spark):
    df = make_df(spark, "election_returns", [result(2020, "A", "X", 2**40, 9)])
    return df.selectExpr("*", "1L AS file_id", "2L AS line_no")


def test_release_rows_are_written_once_and_not_reread_in_full(
    spark, tmp_path, returns, release
):
    with executed_plans(spark) as plans:
        build.apply_release(returns, release, str(tmp_path))
    assert plans and not re.search("ReadSchema: .*line_no", "".join(plans))


@pytest.mark.parametrize("kind, widened", [("int", "bigint"), ("double", "double")])
def test_column_types_are_widened_to_fit_existing_and_new_rows(
    tmp_path, returns, release, kind, widened
):
    casts = {
        "year": returns.year.cast("bigint"),
        "candidatevotes": returns.candidatevotes.cast(kind),
    }
    updated_df = build.apply_release(
        returns.withColumns(casts), release, str(tmp_path)
    ).select(*casts, "file_id")
    assert [dtype for _, dtype in updated_df.dtypes] == ["bigint", widened, "bigint"]
    assert collect_sorted_rows(updated_df) == [(2020, 3, None), (2020, 2**40, 1)]


def test_failure_reading_existing_rows_publishes_nothing_and_can_be_retried(
    spark, tmp_path, returns, release
):
    failing_df = returns.withColumn("party", raise_error("unreadable").cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        build.apply_release(failing_df, release, str(tmp_path))
    assert not get_loaded_returns_table(spark, str(tmp_path)).exists()
    updated_df = build.apply_release(returns, release, str(tmp_path))
    assert collect_sorted_rows(updated_df, "county_name", "file_id") == [
        ("X", 1),
        ("Y", None),
    ]
