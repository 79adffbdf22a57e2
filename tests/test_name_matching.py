"""Tests for fuzzy matching of renamed counties. The misspellings are synthetic test data."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, floor, format_string, lit, when

from shareshift.models.name_matching import (
    candidate_pairs,
    match_renamed_counties,
    misspelled_pairs,
    find_single_year_names,
    respelled_pairs,
)
from shareshift.plans import checks
from shareshift.scratch import materialize
from tests.comparing import get_query_plan, collect_sorted_rows, query_duckdb_rows
from tests.making import make_df, result


def run_name_matching(
    spark, old_totals: dict, new_totals: dict, *extra_rows: dict
) -> dict:
    """Match 2016 county names to 2020 names, given a mapping of name to total votes for each year."""
    rows = [
        result(2016, "A", name, 1, total_votes)
        for name, total_votes in old_totals.items()
    ]
    rows += [
        result(2020, "A", name, 1, total_votes)
        for name, total_votes in new_totals.items()
    ]
    returns_df = make_df(spark, "election_returns", [*rows, *rows, *extra_rows]).drop(
        "county_fips"
    )
    return dict(
        collect_sorted_rows(
            match_renamed_counties(returns_df), "county_name", "matched_name"
        )
    )


def test_matches_supported_name_variations(spark):
    long_name = "".join(chr(65 + n * n % 23) for n in range(1500))
    renames = {
        "LAKEWOOD": " Lakewood ",
        "DE KALB": "DEKALB",
        "DOÑA ANA": "DONA ANA",
        "ST. MARY'S": "ST MARYS PARISH",
        "FAIRVIEW": "GREATER FAIRVIEW",
        "OAKDALE": "OAKDALE CENSUS AREA",
        "HILLSBORO": "HILSBORO COUNTY",
        "RIVERTON": "RIVRETON",
        "MAPLETON": "MAPLITON",
        "ASHFORD": "ASHFORRD",
        "HILLSBOROUGH": "HILSBOROGH",
        "CLEARVIEW": "CLEARVEIW CITY",
        "ELM": "ELN",
        "AU": "AU VILLAGE",
        long_name: long_name[:-3] + long_name[-2:],
    }
    unmatched = ["WARD 12", "NORTH PINE", "GONE", "?", ""]
    old_totals = dict.fromkeys([*renames, *unmatched, "STAYED", None], 100)
    new_totals = dict.fromkeys(
        [*renames.values(), "WARD 13", "SOUTH PINE", "!", "STAYED"], None
    )
    assert run_name_matching(
        spark, old_totals, new_totals, result(2020, "B", "GONE ", 1, 100)
    ) == renames | dict.fromkeys(unmatched)


def test_ambiguous_matches_are_resolved_by_spelling_then_vote_total(spark):
    old_totals = {
        "MILTON": 900,
        "MALTON": 100,
        "MOLTON": 5000,
        "ELM": 10,
        "Elm": 9000,
        "BARTON": 10,
    }
    new_totals = {
        "Milton": 100,
        "MULTON": 4000,
        "ELM ": 9500,
        " ELM": 12,
        "BURTON": 90_000,
    }
    expected = {
        "MILTON": "Milton",
        "MALTON": None,
        "MOLTON": "MULTON",
        "ELM": " ELM",
        "Elm": "ELM ",
    }
    assert run_name_matching(spark, old_totals, new_totals) == expected | {
        "BARTON": "BURTON"
    }


def test_vote_total_difference_never_excludes_a_match(spark):
    old_totals = {"Milton": 100, "MILTON": 90_000, "OAKDALE": 100, "FAIRVIEW": 5}
    new_totals = {"MILTEN": 100, "OAKDALE CITY": 1000, "FAIRVEIW CITY": 500_000}
    expected = {
        "Milton": "MILTEN",
        "MILTON": None,
        "OAKDALE": "OAKDALE CITY",
        "FAIRVIEW": "FAIRVEIW CITY",
    }
    assert run_name_matching(spark, old_totals, new_totals) == expected


def test_many_variants_of_one_name_do_not_cause_join_explosion(spark):
    rows = [
        result(2016 + n % 2 * 4, "A", "LAKE" + " " * (n // 2) + "." * (n % 2), 1, n)
        for n in range(1000)
    ]
    returns_df = make_df(spark, "election_returns", rows)
    assert respelled_pairs(find_single_year_names(returns_df)).count() <= 1500
    assert (
        len(
            {
                new_name
                for _, _, new_name in collect_sorted_rows(
                    match_renamed_counties(returns_df)
                )
            }
            - {None}
        )
        == 500
    )


def test_common_token_does_not_cause_join_explosion(spark):
    year = (2016 + col("id") % 2 * 4).cast("int")
    name = format_string(
        "WARD %d%s", floor(col("id") / 2), when(year == 2020, " DISTRICT").otherwise("")
    )
    returns_df = spark.range(20_000).select(year, lit("A"), name, lit(9))
    returns_df = returns_df.toDF("year", "state", "county_name", "totalvotes")
    names_df = find_single_year_names(returns_df)
    assert candidate_pairs(names_df).count() == 10_000
    assert (
        misspelled_pairs(names_df)
        .select("county_name", "matched_name")
        .distinct()
        .count()
        == 10_000
    )
    matches = collect_sorted_rows(match_renamed_counties(returns_df))
    assert len(matches) == 10_000 and all(
        new_name == f"{old_name} DISTRICT" for _, old_name, new_name in matches
    )


@pytest.mark.parametrize(
    "candidates", [respelled_pairs, candidate_pairs, misspelled_pairs]
)
def test_variants_are_not_broadcast_even_when_materialized_input_is_small(
    spark, candidates
):
    returns_df = make_df(
        spark,
        "election_returns",
        [result(2016, "A", "ELMWOOD", 1, 9), result(2020, "A", "Elmwood", 1, 9)],
    )
    pairs_df = candidates(materialize(find_single_year_names(returns_df)))
    assert {row[:3] for row in pairs_df.collect()} == {("A", "ELMWOOD", "Elmwood")}
    assert "Broadcast" not in get_query_plan(pairs_df)


def test_matches_agree_with_fips_codes(spark, medium_data):
    county_rows = query_duckdb_rows(
        medium_data,
        """SELECT state, county_name, max(year) = 2016 AS is_old, list(DISTINCT county_fips) AS codes
           FROM election_returns WHERE year IN (2016, 2020) AND state IS NOT NULL AND county_name IS NOT NULL
           GROUP BY ALL ORDER BY ALL""",
    )
    fips_by_county = {
        (row["state"], row["county_name"]): set(row["codes"]) - {None}
        for row in county_rows
    }
    new_name_fips = query_duckdb_rows(
        medium_data,
        """SELECT state, unnest(list(DISTINCT county_fips)) AS code FROM election_returns
           WHERE year IN (2016, 2020) AND county_name IS NOT NULL
           GROUP BY state, county_name HAVING min(year) = 2020""",
    )
    matches = collect_sorted_rows(checks.county_name_matching(spark, medium_data))
    assert [row[:2] for row in matches] == [
        (row["state"], row["county_name"]) for row in county_rows if row["is_old"]
    ]

    matchable_rows = [
        row
        for row in matches
        if any(
            {"state": row[0], "code": fips} in new_name_fips
            for fips in fips_by_county[row[:2]]
        )
    ]
    matched_pairs = [
        (state, old_name, new_name)
        for state, old_name, new_name in matches
        if new_name is not None
    ]
    true_positives = [
        pair
        for pair in matched_pairs
        if fips_by_county[pair[:2]] & fips_by_county[pair[::2]]
    ]
    assert len({pair[::2] for pair in matched_pairs}) == len(matched_pairs)
    assert len(true_positives) >= 0.9 * max(len(matchable_rows), len(matched_pairs)) > 0
