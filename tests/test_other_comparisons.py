"""Jobs produce the same numbers for custom years, parties and labels when the input is relabelled to match."""

from __future__ import annotations

import pytest

from shareshift import Comparison, Party
from shareshift.plans import (
    checks,
    counties,
    estimates,
    findings,
    marts,
    revisions,
    states,
    streams,
)
from tests.comparing import collect_sorted_rows
from tests.making import DEM, REP, append_to_tables, generate_dirty_tables

OTHER = Comparison(
    2116,
    2120,
    Party("TEAL", "teal", "Teals", "Teal"),
    Party("O'RED", "red", "Reds", "Red"),
    "ALL'S",
)

JOBS = [
    marts.state_trends,
    marts.county_trends_all_cycles,
    marts.county_vote_shares,
    marts.results_rollup,
    states.state_overview,
    states.headline_findings,
    counties.county_deep_dive,
    counties.shift_outliers,
    checks.reporting_mode_profile,
    checks.state_trends_audit,
    findings.flipped_places,
    findings.county_shift_contributions,
    findings.party_shifts,
    revisions.refresh_county_trends,
    streams.stream_state_trends,
    estimates.county_shift_estimates,
    estimates.investment_priorities,
]


def relabelled(row: dict) -> dict:
    label_map = {
        DEM: OTHER.focus.label,
        REP: OTHER.rival.label,
        "TOTAL": OTHER.total_mode,
    }
    mapped_values = {
        column: label_map.get(row[column], row[column]) for column in ("party", "mode")
    }
    return row | mapped_values | {"year": row["year"] and row["year"] + 100}


@pytest.fixture(scope="module")
def other_data(tmp_path_factory) -> str:
    tables = generate_dirty_tables(seed=3)
    tables |= {
        name: list(map(relabelled, tables[name]))
        for name in ("election_returns", "return_revisions")
    }
    return append_to_tables(tmp_path_factory.mktemp("other"), **tables)


def collect_numeric_rows(df) -> list[tuple]:
    return collect_sorted_rows(
        df,
        *(
            name
            for name, dtype in df.dtypes
            if dtype in ("bigint", "double") or name == "state"
        ),
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_custom_comparison_matches_default_results(
    request, side_by_side, untidy_data, other_data, job
):
    def check(session, job):
        expected = [
            pytest.approx(row)
            for row in collect_numeric_rows(job(session, untidy_data))
        ]
        assert (
            collect_numeric_rows(job(session, other_data, comparison=OTHER))
            == expected
            != []
        )

    side_by_side.run(request, check)
