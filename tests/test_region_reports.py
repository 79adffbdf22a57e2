"""Check the region reports against hand-computed results for synthetic states.

A and B tie in both shift and turnout, B has no rival-party rows, and c sorts last by code point. One
region contains only the tied states, one contains a single state, and one has no reporting states.
"""

from __future__ import annotations

import pytest

from shareshift.plans import states
from tests.comparing import collect_sorted_rows
from tests.making import REP, append_to_tables, result

ALL_STATES = "All States"
RETURNS = [
    result(2016, "A", "X", 400, 1000),
    result(2016, "A", "X", 600, 1000, REP),
    result(2020, "A", "X", 1000, 2000),
    result(2020, "A", "X", 1000, 2000, REP),
    result(2016, "B", "X", 500, 1000),
    result(2020, "B", "X", 1200, 2000),
    result(2016, "c", "X", 15, 3000),
    result(2020, "c", "X", 0, 1000),
    *(
        result(year, state, "X", 9, 10)
        for year in (2016, 2020)
        for state in ("DISTRICT OF COLUMBIA", None)
    ),
]
PRESETS = [
    ("Pair", "A"),
    ("Pair", "B"),
    ("Pair", "B"),
    ("Solo", "c"),
    ("Void", "C"),
    ("Void", "DISTRICT OF COLUMBIA"),
]

A = ("A", "A", 40, 50, 60, 50, 10, -10, 1000)
B = ("B", "B", 50, 60, None, None, 10, None, 1000)
C = ("c", "c", 0.5, 0, None, None, -0.5, None, -2000)
FORMATTED_ROW_A = (
    "A",
    "A",
    "10.0%",
    "-10.0%",
    "40.0%",
    "50.0%",
    "60.0%",
    "50.0%",
    "1,000",
)
FORMATTED_ROW_B = ("B", "B", "10.0%", None, "50.0%", "60.0%", None, None, "1,000")
FORMATTED_ROW_C = ("c", "c", "-0.5%", None, "0.5%", "0.0%", None, None, "-2,000")

EXPECTED = {
    states.region_members: [
        (ALL_STATES, *A),
        (ALL_STATES, *B),
        (ALL_STATES, *C),
        ("Pair", *A),
        ("Pair", *B),
        ("Solo", *C),
    ],
    states.state_shift_ranking: [
        (ALL_STATES, 1, "c", "c", -0.5),
        (ALL_STATES, 2, "A", "A", 10),
        (ALL_STATES, 3, "B", "B", 10),
        ("Pair", 1, "A", "A", 10),
        ("Pair", 2, "B", "B", 10),
        ("Solo", 1, "c", "c", -0.5),
    ],
    states.turnout_ranking: [
        (ALL_STATES, 1, "c", "c", -2000),
        (ALL_STATES, 2, "A", "A", 1000),
        (ALL_STATES, 3, "B", "B", 1000),
        ("Pair", 1, "A", "A", 1000),
        ("Pair", 2, "B", "B", 1000),
        ("Solo", 1, "c", "c", -2000),
    ],
    states.state_share_comparison: [
        (ALL_STATES, "A", "A", 40, 50, 10, -2, 62),
        (ALL_STATES, "B", "B", 50, 60, 10, -2, 62),
        (ALL_STATES, "c", "c", 0.5, 0, -0.5, -2, 62),
        ("Pair", "A", "A", 40, 50, 10, 38, 62),
        ("Pair", "B", "B", 50, 60, 10, 38, 62),
        ("Solo", "c", "c", 0.5, 0, -0.5, -2, 2),
    ],
    states.turnout_regression: [
        (ALL_STATES, 3, 0.0035, 6.5, 1),
        ("Pair", 2, None, None, None),
        ("Solo", 1, None, None, None),
    ],
    states.turnout_correlation: [
        (ALL_STATES, 3, 1, "positive"),
        ("Pair", 2, None, None),
        ("Solo", 1, None, None),
    ],
    states.state_report: [
        (ALL_STATES, 1, *FORMATTED_ROW_A),
        (ALL_STATES, 2, *FORMATTED_ROW_B),
        (ALL_STATES, 3, *FORMATTED_ROW_C),
        ("Pair", 1, *FORMATTED_ROW_A),
        ("Pair", 2, *FORMATTED_ROW_B),
        ("Solo", 1, *FORMATTED_ROW_C),
    ],
    states.available_states: [
        (picker, *entry)
        for picker in ("county_drill", "state_filter")
        for entry in enumerate("ABc", 1)
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    presets = [{"region": region, "state": state} for region, state in PRESETS]
    return append_to_tables(
        tmp_path_factory.mktemp("regions"),
        election_returns=RETURNS,
        region_presets=presets,
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_reports_handle_ties_nulls_and_small_regions(request, side_by_side, data, job):
    def check(spark, job):
        assert collect_sorted_rows(job(spark, data)) == [
            pytest.approx(row) for row in EXPECTED[job]
        ]

    side_by_side.run(request, check)
