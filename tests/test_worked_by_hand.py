"""Test job output against hand-calculated results for three synthetic states.

AA has TOTAL rows in both elections, BB has only voting-channel rows, and CC has TOTAL rows in 2016 and channel rows in 2020.
"""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from shareshift.plans import (
    checks,
    counties,
    findings,
    ingest,
    marts,
    revisions,
    states,
)
from tests.comparing import collect_sorted_rows
from tests.making import (
    DEM,
    CSV_HEADER,
    REP,
    START_TIME,
    append_to_tables,
    make_delivery,
    result,
    make_revision,
)

DEM_NOMINEE = f"{DEM} NOMINEE"
REP_NOMINEE = f"{REP} NOMINEE"
COUNTY_FIPS = {"X": 1, "Y": 2, "GONE": 2, "M": 3, "Z": 1, "W": 1}

# Fields: year, state, county, mode, reported total, votes by party.
REPORTS = [
    (2012, "AA", "X", "TOTAL", 100, {DEM: 30, REP: 70}),
    (2016, "AA", "X", "TOTAL", 100, {DEM: 40, REP: 60}),
    (2020, "AA", "X", "TOTAL", 200, {DEM: 120, REP: 80}),
    (2020, "AA", "X", "MAIL", 200, {DEM: 50}),
    (2020, "AA", "X", "", 200, {DEM: 60}),
    (2020, "AA", "X", "EARLY", None, {DEM: 7}),
    (2020, "AA", "X", "EARLY", 0, {REP: 9}),
    (2016, "AA", "Y", "TOTAL", 100, {DEM: 60, REP: 30, "GREEN": 10}),
    (2020, "AA", "Y", "TOTAL", 100, {DEM: 50, REP: 50}),
    (2020, "AA", "Y", None, 100, {DEM: 5}),
    (2016, "AA", "M", "MAIL", 1, {DEM: 10, REP: 30}),
    (2020, "AA", "M", "MAIL", 1, {DEM: 30, REP: 70}),
    (2016, "AA", "GONE", "TOTAL", 5, {DEM: None}),
    (2016, "BB", "Z", "MAIL", 1, {DEM: 1, None: 2}),
    (2020, "BB", "Z", "MAIL", 1, {DEM: 2, REP: 1}),
    (2016, "CC", "W", "TOTAL", 100, {DEM: 10, REP: 70}),
    (2016, "CC", "W", "TOTAL", 100, {DEM: 10}),
    (2020, "CC", "W", "MAIL", 1, {DEM: 10, REP: 40}),
]
RELEASE_CSV = f"""{CSV_HEADER}
2016,AA,AA,Y,{DEM_NOMINEE},{DEM},TOTAL,NA,100
2016,AA,AA,Y,{REP_NOMINEE},{REP},TOTAL,30,100
2016,AA,AA,Y,NA,NA,TOTAL,1,100
2020,AA,AA,Y,rejected and so covering nothing
"""
REVISIONS = [
    make_revision(4, 9, result(2020, "CC", "W", 30, 50)),
    *[make_revision(3, 5, result(2020, "CC", "W", 25, 50))] * 2,
    make_revision(2, 5, result(2020, "CC", "W", None, None), withdrawn=True),
    make_revision(1, 0, result(2020, "CC", "W", 5, 50)),
    make_revision(5, 0, result(2016, "BB", "Z", 1, 3)),
]
SELECTIONS = [
    ("All States", []),
    ("West", []),
    ("West", ["CC", "CC", None, "aa"]),
    ("All States", ["BB"]),
    ("Gone", []),
]

X = ("AA", "AA", "X", 40, 60, 60, 40, 20, -20)
Y = ("AA", "AA", "Y", 60, 50, 30, 50, -10, 20)
W = ("CC", "CC", "W", 20, 20, 70, 80, 0, 10)
Z = ("BB", "BB", "Z", 33.33, 66.67, None, 33.33, 33.34, None)
AA = ("AA", "AA", 50, 56.67, 45, 43.33, 6.67, -1.67, 100)
# State shares sum the reported totals across a party's rows, so the duplicate row doubles the 2016 denominator.
CC = ("CC", "CC", 10, 20, 70, 80, 10, 10, -150)
THIRD = 100 / 3
AA_MEAN_SHARE = (110 / 240 + 200 / 400) * 50


def append_sum(*row):
    return (*row, row[-2] + row[-1])


# Expected rows, keyed by (job, SQL filter applied to its output).
EXPECTED = {
    (marts.county_history, "true"): [
        (2012, "AA", "X", "total", 30, 70, 100, 30, 70),
        (2016, "AA", "M", "channels", 10, 30, 40, 25, 75),
        (2016, "AA", "X", "total", 40, 60, 100, 40, 60),
        (2016, "AA", "Y", "total", 60, 30, 100, 60, 30),
        (2016, "BB", "Z", "channels", 1, None, 3, THIRD, None),
        (2016, "CC", "W", "total", 20, 70, 100, 20, 70),
        (2020, "AA", "M", "channels", 30, 70, 100, 30, 70),
        (2020, "AA", "X", "total", 120, 80, 200, 60, 40),
        (2020, "AA", "Y", "total", 50, 50, 100, 50, 50),
        (2020, "BB", "Z", "channels", 2, 1, 3, 2 * THIRD, THIRD),
        (2020, "CC", "W", "channels", 10, 40, 50, 20, 80),
    ],
    (marts.state_vote_shares, "true"): [
        (2016, "AA", "AA", DEM, "total", 100, 200, 50),
        (2016, "AA", "AA", REP, "total", 90, 200, 45),
        (2016, "CC", "CC", DEM, "total", 20, 200, 10),
        (2016, "CC", "CC", REP, "total", 70, 100, 70),
        (2020, "AA", "AA", DEM, "total", 170, 300, 56.67),
        (2020, "AA", "AA", REP, "total", 130, 300, 43.33),
        (2020, "CC", "CC", DEM, "channels", 10, 50, 20),
        (2020, "CC", "CC", REP, "channels", 40, 50, 80),
    ],
    (marts.state_trends_all_cycles, "true"): [
        (2012, 2016, "AA", "AA", 30, 50, 70, 45, 20, -25, 100),
        (2016, 2020, *AA),
        (2016, 2020, *CC),
    ],
    (marts.county_trends_all_cycles, "true"): [
        (2012, 2016, "AA", "AA", "X", 30, 40, 70, 60, 10, -10),
        *((2016, 2020, *county) for county in (X, Y, W)),
    ],
    (marts.documented_marts, "true"): [
        ("county", "AA", "AA", "M", 25, 30, 75, 70, 5, -5, 60),
        ("county", *X, 100),
        ("county", *Y, 0),
        ("county", *Z, 0),
        ("county", *W, -50),
        ("state", "AA", "AA", None, 45.83, 50, 50, 50, 4.17, 0, 160),
        ("state", "BB", "BB", None, *Z[3:], 0),
        ("state", "CC", "CC", None, *W[3:], -50),
    ],
    (states.select_states, "true"): [(1, *AA), (1, *CC), (2, *AA), (3, *CC)],
    (states.selection_kpi_cards, "true"): [
        (1, "2", "+8.34%", "2 of 2", "CC +10.00%"),
        (2, "1", "+6.67%", "1 of 1", "AA +6.67%"),
        (3, "1", "+10.00%", "1 of 1", "CC +10.00%"),
        (4, "0", "N/A", "0 of 0", "N/A"),
        (5, "0", "N/A", "0 of 0", "N/A"),
    ],
    (ingest.release_diff, "true"): [
        (2016, "AA", "Y", DEM_NOMINEE, DEM, "TOTAL", "changed", 60, None, 100, 100),
        (
            2016,
            "AA",
            "Y",
            "GREEN NOMINEE",
            "GREEN",
            "TOTAL",
            "removed",
            10,
            None,
            100,
            None,
        ),
        (2016, "AA", "Y", None, None, "TOTAL", "added", None, 1, None, 100),
    ],
    (ingest.apply_release, "county_name = 'Y'"): [
        (2016, "AA", "AA", "Y", DEM_NOMINEE, DEM, "TOTAL", None, 100, 1, 2),
        (2016, "AA", "AA", "Y", REP_NOMINEE, REP, "TOTAL", 30, 100, 1, 3),
        (2016, "AA", "AA", "Y", None, None, "TOTAL", 1, 100, 1, 4),
        (2020, "AA", "AA", "Y", DEM_NOMINEE, DEM, "TOTAL", 50, 100, None, None),
        (2020, "AA", "AA", "Y", DEM_NOMINEE, DEM, None, 5, 100, None, None),
        (2020, "AA", "AA", "Y", REP_NOMINEE, REP, "TOTAL", 50, 100, None, None),
    ],
    (revisions.revision_impact, "true"): [
        ("AA", "AA", 6.67, 6.67, 100, 100, "same"),
        ("BB", "BB", None, 33.34, None, 0, "added"),
        ("CC", "CC", 10, 50, -150, -150, "changed"),
    ],
    (findings.flipped_places, "true"): [("county", "AA", "AA", "X", -20, 20, DEM)],
    (findings.counter_trend_counties, "true"): [("AA", "AA", "Y", -10, 20, 6.67, 8.34)],
    (findings.county_turnout_change, "true"): [
        ("AA", "M", 40, 100, 60, 150, 2),
        ("AA", "X", 100, 200, 100, 100, 1),
        ("AA", "Y", 100, 100, 0, 0, 3),
        ("BB", "Z", 3, 3, 0, 0, 1),
        ("CC", "W", 100, 50, -50, -50, 1),
    ],
    (findings.county_turnout_regression, "true"): [
        ("AA", 3, 9 / 70, -40 / 7, math.sqrt(3 / 7)),
        ("BB", 1, None, None, None),
        ("CC", 1, None, None, None),
    ],
    (findings.county_shift_contributions, "true"): [
        append_sum("AA", "M", 5 / 24 * 5, (27.5 - AA_MEAN_SHARE) / 12),
        append_sum("AA", "X", 11 / 24 * 20, (50 - AA_MEAN_SHARE) / 12),
        append_sum("AA", "Y", 1 / 3 * -10, (55 - AA_MEAN_SHARE) / -6),
        ("BB", "Z", THIRD, 0, THIRD),
        ("CC", "W", 0, 0, 0),
    ],
    (findings.mobilization_persuasion_split, "true"): [
        ("AA", 3, 90, 55, 35),
        ("BB", 1, 1, 0, 1),
        ("CC", 1, -10, -10, 0),
    ],
    (findings.county_gain_streaks, "true"): [
        ("AA", "M", 1, 1, 1, 2020),
        ("AA", "X", 2, 2, 2, 2020),
        ("AA", "Y", 1, 0, 0, None),
        ("BB", "Z", 1, 1, 1, 2020),
        ("CC", "W", 1, 0, 0, None),
    ],
    (findings.party_shifts, "state = 'BB'"): [
        (2016, "BB", DEM, 1, THIRD, None),
        (2016, "BB", None, 2, 2 * THIRD, None),
        (2020, "BB", DEM, 2, 2 * THIRD, THIRD),
        (2020, "BB", REP, 1, THIRD, THIRD),
    ],
    (
        findings.candidate_standings,
        "state = 'AA' AND year = 2020 OR state = 'BB' AND year = 2016",
    ): [
        (2016, "BB", DEM_NOMINEE, 1, 2, 1, 0),
        (2016, "BB", None, 2, 1, 0, 1),
        (2020, "AA", DEM_NOMINEE, 200, 1, 0, 1),
        (2020, "AA", REP_NOMINEE, 200, 1, 0, 1),
    ],
    (findings.channel_party_shares, "state = 'AA' AND year = 2020"): [
        (2020, "AA", "", 60, 6000 / 210, 100, 0),
        (2020, "AA", "MAIL", 150, 15_000 / 210, 8000 / 150, 7000 / 150),
    ],
    (checks.reporting_mode_profile, "state != 'BB'"): [
        (2012, "AA", "total", 0, 1, 0, 0, 0),
        (2016, "AA", "both", 1, 2, 1, 0, 0),
        (2016, "CC", "total", 0, 1, 0, 0, 0),
        (2020, "AA", "both", 2, 1, 1, 1, 1),
        (2020, "CC", "channels", 1, 0, 1, 0, 0),
    ],
    (checks.naive_totals_comparison, "year = 2020"): [
        (2020, "AA", 400, 300, 510, 100, 110),
        (2020, "BB", 3, 0, 3, 3, 0),
        (2020, "CC", 50, 0, 50, 50, 0),
    ],
    (checks.total_vs_channel_check, "true"): [(2020, "AA", "X", DEM, 120, 110, 2, -10)],
    (checks.staging_drop_audit, "state = 'AA' AND year > 2012"): [
        (2016, "AA", "kept", 7, 240),
        (2016, "AA", "null_votes", 1, 0),
        (2020, "AA", "kept", 9, 515),
        (2020, "AA", "nonpositive_total", 1, 9),
        (2020, "AA", "null_total", 1, 7),
    ],
    (checks.duplicate_returns, "true"): [
        (2016, "CC", "W", DEM_NOMINEE, DEM, "TOTAL", 2, 1, 1, 10, 10)
    ],
    (checks.county_total_check, "true"): [(2016, "CC", "W", 90, 100, 100, -10)],
    (checks.county_coverage_gaps, "true"): [
        ("AA", "GONE", "year_missing"),
        ("AA", "M", "channels_ignored"),
        ("BB", "Z", "state_without_totals"),
    ],
    (checks.state_trends_audit, "true"): [
        ("AA", "AA", 6.67, 25 / 6, "differs"),
        ("BB", None, None, THIRD, "missing"),
        ("CC", "CC", 10, 0, "differs"),
    ],
    (checks.county_identity_conflicts, "true"): [
        ("AA", "GONE", 2, 1, 2, 2016, 2016),
        ("AA", "Y", 2, 1, 2, 2016, 2020),
    ],
    (checks.county_name_lineage, "state != 'CC'"): [
        ("AA", "GONE", "GONE", 2, 1),
        ("AA", "M", "M", 1, 1),
        ("AA", "X", "X", 1, 1),
        ("AA", "Y", "GONE", 2, 1),
        ("BB", "Z", "Z", 1, 1),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("worked"),
        election_returns=[
            result(
                year,
                state,
                county,
                votes,
                total,
                party,
                mode,
                county_fips=COUNTY_FIPS[county],
            )
            for year, state, county, mode, total, votes_by_party in REPORTS
            for party, votes in votes_by_party.items()
        ],
        return_files=[
            make_delivery(1, RELEASE_CSV, "release.csv"),
            make_delivery(2, RELEASE_CSV, "release.csv"),
        ],
        return_revisions=REVISIONS,
        dashboard_selections=[
            {
                "selection_id": n,
                "region": region,
                "picked_states": picked_states,
                "show_all": False,
            }
            for n, (region, picked_states) in enumerate(SELECTIONS, 1)
        ],
        region_presets=[{"region": "West", "state": state} for state in ("AA", "BB")],
    )


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case[0].__name__)
def test_job_output_matches_expected_rows(request, side_by_side, data, case):
    def check(spark, case):
        job, condition = case
        assert collect_sorted_rows(job(spark, data).filter(condition)) == [
            pytest.approx(row) for row in EXPECTED[case]
        ]

    side_by_side.run(request, check)


def test_versions_are_ordered_by_issue_time_then_revision_id(spark, data):
    def at_hour(n):
        return START_TIME + timedelta(hours=n)

    history_df = revisions.revision_history(spark, data)
    assert collect_sorted_rows(
        history_df, "revision_id", "version_no", "valid_from", "valid_to", "vote_change"
    ) == [
        (1, 1, at_hour(0), at_hour(5), None),
        (2, 2, at_hour(5), at_hour(5), None),
        (3, 3, at_hour(5), at_hour(9), None),
        (4, 4, at_hour(9), None, 5),
        (5, 1, at_hour(0), None, None),
    ]


@pytest.fixture(scope="module")
def tied_counties(tmp_path_factory) -> str:
    """Write tables where BIG has 22 zero-shift counties (one with a null name) and DUO has two with negative shifts."""
    votes_2020 = {("BIG", name): 50 for name in [*"ABCDEFGHIJKLMNOPQRSTa", None]}
    votes_2020 |= {
        ("DUO", "P"): 40,
        ("DUO", "Q"): 45,
        ("DISTRICT OF COLUMBIA", "D"): 90,
        (None, "N"): 90,
    }
    rows = [result(2016, *county_key, 50, 100) for county_key in votes_2020]
    rows += [
        result(2020, *county_key, votes, 100)
        for county_key, votes in votes_2020.items()
    ]
    drilldowns = [
        ("BIG", True),
        ("BIG", True),
        ("BIG", False),
        ("DUO", False),
        ("big", True),
        (None, True),
    ]
    selections = [
        {"selection_id": n, "drill_state": state, "show_all": show_all}
        for n, (state, show_all) in enumerate(drilldowns)
    ]
    return append_to_tables(
        tmp_path_factory.mktemp("tied"),
        election_returns=rows,
        dashboard_selections=selections,
    )


def test_bottom_movers_use_reverse_sort_order_of_top_movers(spark, tied_counties):
    assert collect_sorted_rows(
        counties.county_movers(spark, tied_counties),
        "state",
        "side",
        "rank",
        "county_name",
    ) == [
        *(
            ("BIG", "bottom", rank, name)
            for rank, name in enumerate([None, "a", "T"], 1)
        ),
        *(("BIG", "top", rank, name) for rank, name in enumerate("ABC", 1)),
        *(("DUO", "bottom", rank, name) for rank, name in enumerate("PQ", 1)),
        *(("DUO", "top", rank, name) for rank, name in enumerate("QP", 1)),
    ]


def test_county_extremes_exclude_middle_ranks_and_have_no_duplicates(
    spark, tied_counties
):
    assert collect_sorted_rows(
        counties.county_extremes(spark, tied_counties),
        "state",
        "position",
        "county_name",
    ) == [
        *(
            ("BIG", position, name)
            for position, name in enumerate([None, *"aTSRQPONM", *"JIHGFEDCBA"], 1)
        ),
        ("DUO", 1, "P"),
        ("DUO", 2, "Q"),
    ]


def test_bar_series_deduplicates_chart_requests(spark, tied_counties):
    series_df = counties.county_bar_series(spark, tied_counties)
    assert collect_sorted_rows(
        series_df, "state", "show_all", "position", "county_name"
    ) == [
        *(
            ("BIG", False, position, name)
            for position, name in enumerate([None, *"aTSRQPONMJIHGFEDCBA"], 1)
        ),
        *(
            ("BIG", True, position, name)
            for position, name in enumerate([None, *"aTSRQPONMLKJIHGFEDCBA"], 1)
        ),
        ("DUO", False, 1, "P"),
        ("DUO", False, 2, "Q"),
    ]


def test_tied_counties_share_national_rank_but_not_position(spark, tied_counties):
    ranking_df = counties.national_county_ranking(spark, tied_counties)
    assert collect_sorted_rows(
        ranking_df, "position", "county_name", "rank", "percentile"
    ) == [
        *(
            (position, name, 1, 100)
            for position, name in enumerate([*"ABCDEFGHIJKLMNOPQRSTa", None], 1)
        ),
        (23, "Q", 23, pytest.approx(200 / 24)),
        (24, "P", 24, pytest.approx(100 / 24)),
    ]


def test_lineage_tracks_renames_without_merging_distinct_counties(spark, tmp_path):
    coexisting_counties = [
        (year, name, fips)
        for year in (2016, 2020)
        for name, fips in (("ASH", 1), ("BAY", 2))
    ]
    county_records = [
        *coexisting_counties,
        (2000, "BAY", 1),
        (2016, "OLD", 3),
        (2020, "NEW", 3),
    ]
    rows = [
        result(year, "A", name, 60, 100, county_fips=fips)
        for year, name, fips in county_records
    ]
    mart_df = marts.county_trends_by_lineage(
        spark, append_to_tables(tmp_path, election_returns=rows)
    )
    assert collect_sorted_rows(mart_df, "county_name", "dem_2016", "dem_2020") == [
        ("ASH", 60, 60),
        ("BAY", 60, 60),
        ("NEW", 60, 60),
    ]
