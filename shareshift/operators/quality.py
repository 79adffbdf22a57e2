"""Data quality checks for the raw returns and the marts built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.nulls import all_not_null
from shareshift.functions.numeric import percent, sum_where
from shareshift.operators import reconcile
from shareshift.operators.history import COUNTY_KEY, RESULT_KEY
from shareshift.operators.joins import join_lookup, join_salted
from shareshift.operators.staging import has_usable_counts
from shareshift.operators.trends import compare_counties
from shareshift.scratch import materialize

# Natural key of a row in the returns.
LINE_KEY = (*RESULT_KEY, "candidate", "party", "mode")

# Maximum rounding error between a mart's shift and the unrounded shift, plus a safety margin.
ROUNDING_TOLERANCE = 0.02


def audit_dropped_rows(returns: DataFrame) -> DataFrame:
    """Count rows and votes per election, state and staging outcome. Every input row is counted once."""
    outcome = (
        when(col("totalvotes").isNull(), "null_total")
        .when(col("totalvotes") <= 0, "nonpositive_total")
        .when(col("candidatevotes").isNull(), "null_votes")
        .otherwise("kept")
    )
    return returns.groupBy("year", "state", outcome.alias("outcome")).agg(
        count("*").alias("n_rows"), F.sum(zeroifnull("candidatevotes")).alias("votes")
    )


def find_duplicate_results(returns: DataFrame) -> DataFrame:
    """Find results with duplicate keys, and count their distinct versions and county FIPS codes.

    The first pass shuffles only a hash per row. The exact, far more expensive distinct counts then
    run on the few rows with a duplicate hash, and that aggregation also eliminates hash collisions.
    """
    hashed = returns.withColumn("line_hash", xxhash64(*LINE_KEY))
    duplicate_hashes = (
        hashed.groupBy("line_hash").count().filter(col("count") > 1).select("line_hash")
    )
    return (
        join_lookup(
            hashed,
            duplicate_hashes,
            ["line_hash"],
            ["county_fips", "candidatevotes", "totalvotes"],
            "left_semi",
        )
        .groupBy(*LINE_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(struct("candidatevotes", "totalvotes")).alias("n_versions"),
            count_distinct("county_fips").alias("n_codes"),
            F.min("candidatevotes").alias("min_votes"),
            F.max("candidatevotes").alias("max_votes"),
        )
        .filter(col("n_rows") > 1)
    )


def find_inconsistent_totals(
    staged: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Find counties whose reported total varies between rows or differs from the sum of candidate votes."""
    return (
        staged.filter(col("mode") == comparison.total_mode)
        .groupBy(*RESULT_KEY)
        .agg(
            F.sum("candidatevotes").alias("summed_votes"),
            F.min("totalvotes").alias("min_total"),
            F.max("totalvotes").alias("max_total"),
        )
        .withColumn("gap", col("summed_votes") - col("max_total"))
        .filter((col("gap") != 0) | (col("min_total") != col("max_total")))
    )


def count_reporting_counties(
    staged: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Return exact row counts and HyperLogLog county counts per election, by state and nationally.

    Each county belongs to one state, so the national estimate is the sum of the state estimates.
    """
    state_counts = (
        staged.filter(all_not_null(*RESULT_KEY))
        .groupBy("year", "state")
        .agg(
            count("*").alias("n_rows"),
            approx_count_distinct("county_name", relative_error).alias("n_counties"),
        )
    )
    scope = when(grouping("state") == 1, "nation").otherwise("state")
    return (
        state_counts.groupingSets([["year", "state"], ["year"]], "year", "state")
        .agg(
            scope.alias("scope"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_counties").alias("n_counties"),
        )
        .select("scope", "year", "state", "n_rows", "n_counties")
    )


def find_coverage_gaps(
    returns: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Find counties in either election that are missing from the county mart, with the first matching reason."""
    # Null the mode of unusable rows instead of dropping them: they add to no count, but the county stays visible.
    filtered = reconcile.filter_comparison_years(returns, comparison).filter(
        all_not_null("state")
    )
    masked = filtered.withColumn("mode", when(has_usable_counts(), col("mode")))
    tallies = materialize(
        reconcile.tally_votes(masked, reconcile.COUNTY_GRAIN, comparison)
    )

    totals = materialize(tallies.filter("has_total").select("state", "year").distinct())
    mart = compare_counties(
        tallies, reconcile.find_fallback_states(totals, comparison), comparison
    )
    has_focus = coalesce(
        *(f"{comparison.focus.prefix}_{basis}" for basis in reconcile.BASES)
    ).isNotNull()
    focus_year = when(has_focus, col("year"))
    missing_counties = (
        tallies.filter(col("county_name").isNotNull())
        .groupBy(*COUNTY_KEY)
        .agg(
            (F.min("year") == F.max("year")).alias("year_missing"),
            F.min(focus_year).eqNullSafe(F.max(focus_year)).alias("focus_missing"),
        )
        .join(mart, list(COUNTY_KEY), "left_anti")
    )
    total_years = totals.groupBy("state").agg(count("*").alias("total_years"))
    reason = (
        when(col("year_missing"), "year_missing")
        .when(col("focus_missing"), f"no_{comparison.focus.adjective.lower()}_row")
        .when(col("total_years").isNull(), "state_without_totals")
        .when(col("total_years") == 2, "channels_ignored")
        .otherwise("other")
    )
    return join_salted(
        missing_counties, total_years, ["state"], "county_name", "left"
    ).select(*COUNTY_KEY, reason.alias("reason"))


def audit_state_mart(
    states: DataFrame, history: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compare the state mart's shifts with shifts recomputed from county history, adding a ``status`` per state."""
    base_share, target_share = (
        percent(
            zeroifnull(sum_where(col("year") == year, comparison.focus.votes)),
            sum_where(col("year") == year, "total_votes"),
        )
        for year in comparison.years
    )
    recomputed_shifts = (
        reconcile.filter_comparison_years(history, comparison)
        .groupBy("state")
        .agg((target_share - base_share).alias("summed_shift"))
        .filter(col("summed_shift").isNotNull())
    )
    mart_shifts = states.filter(col("state").isNotNull()).select(
        "state", "state_po", col(comparison.shift).alias("mart_shift")
    )
    status = (
        when(col("mart_shift").isNull(), "missing")
        .when(col("summed_shift").isNull(), "unchecked")
        .when(
            F.abs(col("mart_shift") - col("summed_shift")) > ROUNDING_TOLERANCE,
            "differs",
        )
        .otherwise("agrees")
    )
    return mart_shifts.join(recomputed_shifts, "state", "full").withColumn(
        "status", status
    )


def diff_release(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Return the results that a release adds, removes or changes, within the counties and years it covers."""
    columns = [*LINE_KEY, "candidatevotes", "totalvotes"]
    new = materialize(release.select(*columns))
    old = join_lookup(
        stored.select(*columns),
        new.select(*RESULT_KEY).distinct(),
        RESULT_KEY,
        columns,
        "left_semi",
    )

    # Union both sides so that one aggregation replaces two aggregations and an outer join.
    is_new = col("is_new")
    side_conditions = {"old": ~is_new, "new": is_new}
    compared = (
        old.withColumn("is_new", lit(False))
        .unionByName(new.withColumn("is_new", lit(True)))
        .groupBy(*LINE_KEY)
        .agg(
            when(bool_and(is_new), "added")
            .when(~bool_or(is_new), "removed")
            .alias("change"),
            *(
                sum_where(condition, "candidatevotes").alias(f"{side}_votes")
                for side, condition in side_conditions.items()
            ),
            *(
                F.max(when(condition, col("totalvotes"))).alias(f"{side}_total")
                for side, condition in side_conditions.items()
            ),
        )
    )
    is_unchanged = col("old_votes").eqNullSafe(col("new_votes")) & col(
        "old_total"
    ).eqNullSafe(col("new_total"))
    return compared.withColumn(
        "change", coalesce("change", when(~is_unchanged, "changed"))
    ).filter(all_not_null("change"))
