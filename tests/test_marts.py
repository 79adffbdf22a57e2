"""Tests for the reconciliation rules, using a small CSV file with hand-computed expected results."""

from __future__ import annotations

import pytest

from shareshift import DEMOCRAT, REPUBLICAN, Comparison
from shareshift.operators import state_reports, views
from shareshift.operators.selection import filter_states, filter_reportable
from shareshift.operators.staging import stage
from shareshift.plans import counties, marts, states
from shareshift.sources.presets import build_us_region_presets
from tests.comparing import collect_sorted_rows
from tests.making import append_to_tables, make_df, result

# Synthetic data: each state exercises a few rules in isolation.
WORKED_EXAMPLE_CSV = """\
year,state,state_po,county_name,candidate,party,mode,candidatevotes,totalvotes
2016,CLEAN,CL,ALDER,DA,DEMOCRAT,TOTAL,400,1000
2016,CLEAN,CL,ALDER,RA,REPUBLICAN,TOTAL,550,1000
2016,CLEAN,CL,ALDER,OA,OTHER,TOTAL,50,1000
2016,CLEAN,CL,BIRCH,DA,DEMOCRAT,TOTAL,300,500
2016,CLEAN,CL,BIRCH,RA,REPUBLICAN,TOTAL,200,500
2020,CLEAN,CL,ALDER,DB,DEMOCRAT,TOTAL,600,1200
2020,CLEAN,CL,ALDER,RA,REPUBLICAN,TOTAL,540,1200
2020,CLEAN,CL,BIRCH,DB,DEMOCRAT,TOTAL,440,800
2020,CLEAN,CL,BIRCH,OA,OTHER,TOTAL,360,800
2020,CLEAN,CL,ALDER,DB,DEMOCRAT,ABSENTEE,250,1200
2012,CLEAN,CL,ALDER,DC,DEMOCRAT,TOTAL,900,1000
2020,CLEAN,CL,CEDAR,DB,DEMOCRAT,TOTAL,NA,300
2020,CLEAN,CL,DOGWOOD,DB,DEMOCRAT,TOTAL,0,0
2016,SPLIT,SP,ELM,DA,DEMOCRAT,TOTAL,450,1000
2016,SPLIT,SP,ELM,RA,REPUBLICAN,TOTAL,500,1000
2020,SPLIT,SP,ELM,DB,DEMOCRAT,ABSENTEE,400,9999
2020,SPLIT,SP,ELM,DB,DEMOCRAT,ELECTION DAY,225,9999
2020,SPLIT,SP,ELM,RA,REPUBLICAN,ELECTION DAY,600,9999
2020,SPLIT,SP,ELM,OA,OTHER,,25,9999
2020,SPLIT,SP,ELM,DB,DEMOCRAT,NA,77,9999
2016,NEVER,NR,FIR,DA,DEMOCRAT,ABSENTEE,10,10
2020,NEVER,NR,FIR,DB,DEMOCRAT,ABSENTEE,20,20
2016,OVERLAP,OV,GUM,DA,DEMOCRAT,TOTAL,40,100
2016,OVERLAP,OV,GUM,RA,REPUBLICAN,TOTAL,60,100
2016,OVERLAP,OV,GUM,DA,DEMOCRAT,ABSENTEE,14,100
2016,OVERLAP,OV,GUM,RA,REPUBLICAN,ABSENTEE,6,100
2020,OVERLAP,OV,GUM,DB,DEMOCRAT,ABSENTEE,55,110
2020,OVERLAP,OV,GUM,RA,REPUBLICAN,ABSENTEE,55,110
2016,PARTIAL,PT,HAZEL,DA,DEMOCRAT,TOTAL,1,3
2020,PARTIAL,PT,HAZEL,DB,DEMOCRAT,TOTAL,2,3
2016,PARTIAL,PT,IVY,DA,DEMOCRAT,TOTAL,49,97
2020,PARTIAL,PT,IVY,DB,DEMOCRAT,ABSENTEE,60,100
2016,TWIN,TW,JUNIPER,DA,DEMOCRAT,TOTAL,60,100
2016,TWIN,TW,JUNIPER,DA,DEMOCRAT,TOTAL,50,80
2020,TWIN,TW,JUNIPER,DB,DEMOCRAT,TOTAL,23,4000
2016,NONAME,NN,NA,DA,DEMOCRAT,TOTAL,5,10
2020,NONAME,NN,NA,DB,DEMOCRAT,TOTAL,5,10
2016,LOST,LO,NA,DA,DEMOCRAT,TOTAL,5,10
2020,LOST,LO,NA,DB,DEMOCRAT,ABSENTEE,8,8
"""


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("example") / "returns.csv"
    path.write_text(WORKED_EXAMPLE_CSV)
    return str(path)


def test_staging_drops_only_rows_without_usable_counts(spark, example):
    staged_df = marts.stage_returns(spark, example)
    assert staged_df.count() == 37
    assert collect_sorted_rows(
        staged_df.filter("totalvotes = 4000"), "vote_share_pct"
    ) == [(0.57,)]
    assert spark.table(views.STAGED_VIEW).count() == 37


def test_staging_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match="party, mode"):
        stage(make_df(spark, "election_returns", []).drop("mode", "party"))


def test_state_mart_values_and_sort_order(spark, example):
    assert [
        tuple(row)
        for row in marts.state_trends(spark, example).drop("state_po").collect()
    ] == [
        ("LOST", 50.0, 100.0, None, None, 50.0, None, -2),
        ("PARTIAL", 50.0, 66.67, None, None, 16.67, None, -97),
        ("CLEAN", 46.67, 52.0, 50.0, 45.0, 5.33, -5.0, 500),
        ("SPLIT", 45.0, 50.0, 50.0, 48.0, 5.0, -2.0, 250),
        ("NONAME", 50.0, 50.0, None, None, 0.0, None, 0),
        ("OVERLAP", 70.0, 50.0, 60.0, 50.0, -20.0, -10.0, 10),
        ("TWIN", 61.11, 0.57, None, None, -60.54, None, 3820),
    ]
    assert spark.table(views.STATE_MART_VIEW).count() == 7


def test_county_mart_values_and_sort_order(spark, example):
    assert [
        tuple(row)
        for row in marts.county_trends(spark, example).drop("state_po").collect()
    ] == [
        ("CLEAN", "ALDER", 40.0, 50.0, 55.0, 45.0, 10.0, -10.0),
        ("CLEAN", "BIRCH", 60.0, 55.0, 40.0, None, -5.0, None),
        ("NONAME", None, 50.0, 50.0, None, None, 0.0, None),
        ("OVERLAP", "GUM", 70.0, 50.0, 60.0, 50.0, -20.0, -10.0),
        ("PARTIAL", "HAZEL", 33.33, 66.67, None, None, 33.34, None),
        ("SPLIT", "ELM", 45.0, 50.0, 50.0, 48.0, 5.0, -2.0),
        ("TWIN", "JUNIPER", 110.0, 0.57, None, None, -109.43, None),
    ]
    assert spark.table(views.COUNTY_MART_VIEW).count() == 7


def test_fallback_states_exclude_state_with_no_totals_in_either_year(spark, example):
    assert collect_sorted_rows(marts.fallback_states(spark, example)) == [
        ("LOST", 2016),
        ("OVERLAP", 2016),
        ("SPLIT", 2016),
    ]


def test_overview_metrics_for_single_selection(spark, example):
    metrics_df = state_reports.with_labels(
        state_reports.compute_overview_metrics(marts.state_trends(spark, example))
    )
    labels = collect_sorted_rows(
        metrics_df, "avg_label", "gained_label", "top_label", "lo", "hi"
    )
    assert labels == [("-0.51%", "4 of 7", "LO +50.00%", -2, 102)]


def test_regions_default_to_us_presets(spark, example):
    labels = collect_sorted_rows(
        states.region_kpis(spark, example),
        "region",
        "avg_label",
        "gained_label",
        "top_label",
    )
    assert labels[:2] == [
        ("All States", "-0.51%", "4 of 7", "LO +50.00%"),
        ("Midwest", "N/A", "0 of 0", "N/A"),
    ]
    assert len(labels) == 6


def test_narratives_handle_few_counties_and_null_names(spark, example):
    summaries = dict(collect_sorted_rows(counties.state_narratives(spark, example)))
    assert summaries["CLEAN"].split("\n\n") == [
        "**Clean Analysis**",
        "Democrats gained vote share in 1 of 2 counties between 2016 and 2020, "
        "with an average shift of +2.50% across the state.",
        "The strongest gains came in Alder (+10.0%) and Birch (-5.0%).",
        "The smallest shifts occurred in Birch (-5.0%) and Alder (10.0%).",
    ]
    assert "came in Unknown (+0.0%)." in summaries["NONAME"]


def test_comparison_supports_custom_years_and_focus_party(spark, example):
    trends_df = marts.state_trends(spark, example, Comparison(2012, 2020)).filter(
        "state = 'CLEAN'"
    )
    assert collect_sorted_rows(trends_df, "dem_2012", "dem_2020", "dem_shift") == [
        (90.0, 52.0, -38.0)
    ]
    rep_comparison = Comparison(focus=REPUBLICAN, rival=DEMOCRAT)
    assert collect_sorted_rows(
        counties.county_summary(spark, example, rep_comparison)
    ) == [
        ("CLEAN", 1, 0, -10.0),
        ("OVERLAP", 1, 0, -10.0),
        ("SPLIT", 1, 0, -2.0),
    ]


@pytest.mark.parametrize("arguments", [{"target_year": 2016}, {"rival": DEMOCRAT}])
def test_comparison_rejects_identical_years_or_parties(arguments):
    with pytest.raises(ValueError):
        Comparison(**arguments)


def test_explicit_states_override_region_filter(spark):
    state_names = ["OHIO", "UTAH", "DELAWARE", "DISTRICT OF COLUMBIA", None]
    mart_df = filter_reportable(
        make_df(
            spark,
            "election_returns",
            [result(2020, name, "A", 1, 2) for name in state_names],
        )
    )
    presets_df = build_us_region_presets(spark)
    assert collect_sorted_rows(filter_states(mart_df), "state") == [
        ("DELAWARE",),
        ("OHIO",),
        ("UTAH",),
    ]
    assert collect_sorted_rows(filter_states(mart_df, presets_df, "West"), "state") == [
        ("UTAH",)
    ]
    assert collect_sorted_rows(
        filter_states(mart_df, presets_df, "West", ["OHIO"]), "state"
    ) == [("OHIO",)]
    assert (
        collect_sorted_rows(filter_states(mart_df, presets_df, "Atlantis"), "state")
        == []
    )


def test_views_are_not_materialized_and_can_be_republished(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path, election_returns=[result(2016, "A", "X", 1, 4)]
    )
    assert collect_sorted_rows(marts.publish_sql_views(spark, data_dir)) == [
        ("stg_election", "A", 1, 25.0, 25.0)
    ]
    append_to_tables(tmp_path, election_returns=[result(2020, "A", "X", 3, 4)])
    spark.catalog.refreshTable(views.RAW_VIEW)
    assert collect_sorted_rows(
        spark.sql("SELECT dem_shift FROM mart_county_trends")
    ) == [(50.0,)]
    assert marts.publish_sql_views(spark, data_dir).count() == 3
    assert spark.sql("SELECT * FROM election_data").count() == 2


def test_reads_returns_from_catalog_table(spark):
    rows = [result(2016, "OHIO", "X", 1, 4), result(2020, "OHIO", "X", 3, 4)]
    make_df(spark, "election_returns", rows).createOrReplaceTempView("named_returns")
    ranking_df = states.state_shift_ranking(spark, "table:named_returns")
    assert collect_sorted_rows(ranking_df, "region", "dem_shift") == [
        ("All States", 50.0),
        ("Midwest", 50.0),
    ]
