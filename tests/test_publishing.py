"""Tests for the tables and views that the publishing jobs create, including their behavior on rerun."""

from __future__ import annotations

from shareshift.jobs import tested_marts
from shareshift.operators import views
from shareshift.plans import ingest, marts, marts_sql
from shareshift.sources.stored import StoredTable
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import DEM, CSV_HEADER, REP, append_to_tables, make_delivery, result
from tests.test_other_comparisons import OTHER, relabelled


def make_county_returns(
    county, dem_votes, rep_votes, state="A", **overrides
) -> list[dict]:
    party_votes = [(DEM, dem_votes), *([] if rep_votes is None else [(REP, rep_votes)])]
    return [
        result(year, state, county, votes, 10_000, party, **overrides)
        for year in (2016, 2020)
        for party, votes in party_votes
    ]


def test_invalid_rows_are_quarantined_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    rows = [
        *make_county_returns("", 5001, 5000),
        *make_county_returns("FULL", 5001, 5001),
        *make_county_returns("LOW", -1, None),
        *make_county_returns(None, 1, 1),
    ]
    rows += [
        *make_county_returns("SPLIT", 1, 1, "B"),
        *make_county_returns("SPLIT", 10_001, None, "B", state_po="ZZ"),
    ]
    output_dir = str(tmp_path / "out")
    validated_df = marts.publish_tested_marts(
        spark, append_to_tables(tmp_path / "first", election_returns=rows), output_dir
    )
    assert collect_sorted_rows(
        validated_df,
        "grain",
        "state_po",
        "county_name",
        *tested_marts.QUALITY_FLAGS,
        "status",
    ) == [
        ("county", "A", "", False, False, False, False, "published"),
        ("county", "A", "FULL", False, False, False, True, "quarantined"),
        ("county", "A", "LOW", False, False, True, False, "quarantined"),
        ("county", "A", None, True, False, False, False, "quarantined"),
        ("county", "B", "SPLIT", False, True, False, False, "quarantined"),
        ("county", "ZZ", "SPLIT", False, True, True, False, "quarantined"),
        ("state", "A", None, False, False, False, False, "published"),
        ("state", "B", None, False, True, False, False, "quarantined"),
        ("state", "ZZ", None, False, True, True, False, "quarantined"),
    ]
    assert collect_sorted_rows(
        spark.table(tested_marts.SOUND_STATES), "state", "turnout_change"
    ) == [("A", 0)]

    marts.publish_tested_marts(
        spark,
        append_to_tables(
            tmp_path / "second", election_returns=make_county_returns("FULL", 1, 1)
        ),
        output_dir,
    )
    assert collect_sorted_rows(
        StoredTable(spark, f"{output_dir}/{tested_marts.SOUND_COUNTIES}").read(),
        "county_name",
    ) == [("FULL",)]
    assert (
        StoredTable(spark, f"{output_dir}/{tested_marts.QUARANTINE}").read().isEmpty()
    )


def test_releases_are_cumulative_and_idempotent(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path / "data",
        election_returns=[
            *make_county_returns("X", 1000, 1),
            *make_county_returns(None, 1000, 1),
        ],
    )
    output_dir = str(tmp_path / "out")
    first, second, empty = (
        append_to_tables(
            tmp_path / f"release-{n}",
            return_files=[make_delivery(n, f"{CSV_HEADER}\n{line}")],
        )
        for n, line in enumerate(
            [
                "2020,A,A,X,N,DEMOCRAT,TOTAL,1,2",
                "2020,A,A,NA,N,DEMOCRAT,TOTAL,1,4",
                "bad",
            ]
        )
    )
    versions = [
        collect_sorted_rows(ingest.apply_release(spark, data_dir, release, output_dir))
        for release in (first, second, second, empty)
    ]
    assert (
        len(versions[0]) == 7
        and len(versions[1]) == 6
        and versions[1] == versions[2] == versions[3]
    )
    assert collect_sorted_rows(
        spark.table(views.COUNTY_MART_VIEW), "county_name", "dem_shift"
    ) == [("X", 40), (None, 15)]
    assert (
        ingest.release_diff(spark, output_dir, first).isEmpty()
        and not ingest.release_diff(spark, data_dir, first).isEmpty()
    )


def test_documented_marts_use_separate_view_names(spark, small_data):
    marts.publish_sql_views(spark, small_data)
    marts.documented_marts(spark, small_data)
    documented_sql = f"SELECT * EXCLUDE (grain, county_name) FROM ({marts_sql.DOCUMENTED_MARTS}) WHERE grain = 'state'"
    assert_matches_sql(
        spark.table(views.DOCUMENTED_MART_VIEWS[0]), small_data, documented_sql
    )
    assert_matches_sql(
        spark.table(views.STATE_MART_VIEW), small_data, marts_sql.STATE_TRENDS
    )


def test_deployed_views_are_visible_across_sessions_and_redeploy_preserves_unrelated_views(
    spark, small_data, untidy_data
):
    marts.deploy_catalog(spark, small_data, "deployed")
    spark.sql("CREATE VIEW deployed.neighbour AS SELECT 1 AS one")
    marts.deploy_catalog(spark, untidy_data, "deployed")
    new_session = spark.newSession()
    assert_matches_sql(
        new_session.table(f"deployed.{views.STAGED_VIEW}"),
        untidy_data,
        marts_sql.STAGED_RETURNS,
    )
    assert_matches_sql(
        new_session.table(f"deployed.{views.STATE_MART_VIEW}"),
        untidy_data,
        marts_sql.STATE_TRENDS,
    )
    assert_matches_sql(
        new_session.table(f"deployed.{views.COUNTY_MART_VIEW}"),
        untidy_data,
        marts_sql.COUNTY_TRENDS,
    )
    assert [
        table.tableType for table in new_session.catalog.listTables("deployed")
    ] == ["VIEW"] * 5


def test_deploys_views_over_catalog_table_with_custom_labels(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path,
        election_returns=list(map(relabelled, make_county_returns("X", 2500, 7500))),
    )
    spark.catalog.createTable(
        "relabelled_returns", f"{data_dir}/election_returns.parquet"
    )
    marts.deploy_catalog(spark, "table:default.relabelled_returns", "relabelled", OTHER)
    assert collect_sorted_rows(
        spark.table(f"relabelled.{views.STATE_MART_VIEW}"), "teal_2120", "red_2116"
    ) == [(25, 75)]
