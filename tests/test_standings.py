"""Tests for partition sizing and dirty-data handling in candidate standings. All returns are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, when

from shareshift.operators import partitioning
from shareshift.plans import findings
from shareshift.plans.inputs import JobInputs
from tests.comparing import collect_sorted_rows
from tests.making import append_to_tables, result
from tests.running import executed_plans


def test_counties_are_shuffled_once_and_partitions_scale_with_input_size(
    spark, small_data, medium_data, set_conf
):
    expected = collect_sorted_rows(findings.candidate_standings(spark, medium_data))
    set_conf(
        {
            "spark.shareshift.inputBytesPerTask": "100000",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    partition_counts = []
    for data_dir in (small_data, medium_data):
        with executed_plans(spark) as plans:
            actual = collect_sorted_rows(findings.candidate_standings(spark, data_dir))
        shuffles = set(
            re.findall(
                r"hashpartitioning\(([^()]*county_name[^()]*), (\d+)\)", "".join(plans)
            )
        )
        assert len(shuffles) == 1
        partition_counts.append(int(shuffles.pop()[1]))
    assert partition_counts[1] >= 5 * partition_counts[0] and actual == expected


def test_input_split_size_applies_only_within_scope(spark, medium_data, set_conf):
    set_conf(
        {
            "spark.shareshift.inputBytesPerTask": "1000",
            "spark.sql.files.openCostInBytes": "1000",
        }
    )
    returns = JobInputs(spark, medium_data).returns
    with partitioning.input_split_scope(returns):
        scoped_partitions = returns.select("year").rdd.getNumPartitions()
    assert scoped_partitions > 2 * returns.select("year").rdd.getNumPartitions()


def test_preaggregates_only_hot_keys_including_null(spark):
    num_hot_rows = 3 * partitioning.HOT_KEY_ROWS
    df = spark.range(num_hot_rows + 2).select(
        when(col("id") >= num_hot_rows, "rare").alias("key"), lit(1).alias("votes")
    )
    assert collect_sorted_rows(
        partitioning.preaggregate_hot_keys(df, ["key"], "votes")
    ) == [("rare", 1), ("rare", 1), (None, num_hot_rows)]


@pytest.mark.parametrize(
    "hot_rows", [20, 100_000], ids=["a hot county", "no hot county"]
)
def test_handles_nulls_duplicates_and_ties(spark, tmp_path, monkeypatch, hot_rows):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", hot_rows)

    def make_row(county, candidate, votes, mode="TOTAL", year=2020, state="A"):
        return result(year, state, county, votes, 100, mode=mode, candidate=candidate)

    rows = [
        make_row("LARGE", "X", 2),
        make_row("LARGE", None, 3),
        make_row("LARGE", "X", 9, "MAIL"),
        make_row("LARGE", "Z", 9, ""),
    ] * 10
    rows += [
        make_row("TIED", "X", 2, "MAIL"),
        make_row("TIED", "X", 2, "MAIL"),
        make_row("TIED", "Y", 4, ""),
        make_row("", "Y", -1),
    ]
    rows += [
        make_row(None, "X", 7),
        make_row("TIED", "X", None),
        make_row("TIED", "X", 7, None),
    ]
    rows += [make_row("TIED", "X", 7, year=None), make_row("TIED", "X", 7, state=None)]
    standings = findings.candidate_standings(
        spark, append_to_tables(tmp_path, election_returns=rows)
    )
    assert collect_sorted_rows(
        standings, "candidate", "votes", "rank", "behind", "counties_won"
    ) == [
        ("X", 24, 2, 6, 0),
        ("Y", 3, 3, 27, 1),
        (None, 30, 1, 0, 1),
    ]


def test_empty_input_produces_empty_standings(spark, tmp_path):
    assert findings.candidate_standings(
        spark, append_to_tables(tmp_path, election_returns=[])
    ).isEmpty()
