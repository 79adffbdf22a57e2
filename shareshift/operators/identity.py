"""County entity resolution. The marts key counties by name, but names and FIPS codes don't map one-to-one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.nulls import all_not_null
from shareshift.operators.components import find_connected_components
from shareshift.operators.history import COUNTY_KEY, RESULT_KEY
from shareshift.operators.joins import join_lookup, join_null_safe
from shareshift.operators.reconcile import filter_comparison_years
from shareshift.operators.staging import has_usable_counts
from shareshift.schema import RETURN_TYPES
from shareshift.scratch import materialize

FIPS_KEY = ("state", "county_fips")
LINEAGE_KEY = ("state", "lineage_name")


def find_identity_conflicts(returns: DataFrame) -> DataFrame:
    """Return (name, FIPS code) pairs where the name has multiple codes or the code has multiple names.

    A placeholder name or code can cover much of a state, and a window would put that whole group
    in one task. Instead, the counts are aggregated and the few greater than one are joined back.
    """
    pairs = materialize(
        returns.filter(all_not_null(*COUNTY_KEY, "county_fips"))
        .groupBy(*COUNTY_KEY, "county_fips")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    duplicate_keys = materialize(
        pairs.groupingSets([COUNTY_KEY, FIPS_KEY], *COUNTY_KEY, "county_fips")
        .agg(count("*").alias("n"))
        .filter(col("n") > 1)
    )
    for count_col, key in (("n_codes", COUNTY_KEY), ("n_names", FIPS_KEY)):
        counts = duplicate_keys.filter(all_not_null(*key)).select(
            *key, col("n").alias(count_col)
        )
        pairs = join_lookup(
            pairs, counts, key, ["county_name", "county_fips"], "left", stored=True
        )
    return (
        pairs.filter(coalesce("n_codes", "n_names").isNotNull())
        .fillna(1, ["n_codes", "n_names"])
        .select(
            *COUNTY_KEY, "county_fips", "n_codes", "n_names", "first_year", "last_year"
        )
    )


def build_name_lineages(returns: DataFrame) -> DataFrame:
    """Map each county name to its lineage: the names in its state transitively linked by shared FIPS codes.

    The graph includes only names that share a code, each with one edge to the code's alphabetically first name.
    """
    pairs = materialize(
        returns.filter(all_not_null(*COUNTY_KEY))
        .select(*COUNTY_KEY, "county_fips")
        .distinct()
    )
    shared_codes = (
        pairs.filter(all_not_null("county_fips"))
        .groupBy(*FIPS_KEY)
        .agg(F.min("county_name").alias("parent"), count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    is_edge = col("county_name") != col("parent")
    pairs_with_parent = join_lookup(
        pairs, shared_codes, FIPS_KEY, ["county_name"], "left"
    )
    edges = pairs_with_parent.filter(is_edge).select(
        "state", col("county_name").alias("child"), "parent"
    )
    roots = find_connected_components(edges, ["state"]).toDF(*COUNTY_KEY, "root")

    # Count each code only under its alphabetically first name, so a lineage's distinct code count is a simple sum.
    owns_code = col("county_fips").isNotNull() & ~is_edge.eqNullSafe(True)
    names = pairs_with_parent.groupBy(*COUNTY_KEY).agg(
        count_if(owns_code).alias("own_codes")
    )
    names = materialize(
        join_null_safe(names, roots, COUNTY_KEY, "left").select(
            *COUNTY_KEY,
            coalesce("root", "county_name").alias("lineage_name"),
            "own_codes",
        )
    )
    multi_name_lineages = (
        names.groupBy(*LINEAGE_KEY)
        .agg(count("*").alias("n_names"), F.sum("own_codes").alias("n_codes"))
        .filter(col("n_names") > 1)
    )
    return join_lookup(
        names, multi_name_lineages, LINEAGE_KEY, ["county_name"], "left"
    ).select(
        *COUNTY_KEY,
        "lineage_name",
        coalesce("n_names", lit(1)).alias("n_names"),
        coalesce("n_codes", "own_codes").alias("n_codes"),
    )


def apply_lineage_names(
    returns: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Replace county names with their lineage name so that renamed counties still match across elections.

    Two names that both report in the same compared election are distinct counties, even if an
    incorrect FIPS code links them. All names in such a lineage are left unchanged.
    """
    linked_names = materialize(
        build_name_lineages(returns)
        .filter("n_names > 1")
        .select(*COUNTY_KEY, "lineage_name")
    )
    reporting_counties = (
        filter_comparison_years(returns, comparison)
        .filter(has_usable_counts())
        .select(*RESULT_KEY)
        .distinct()
    )
    names_per_year = (
        reporting_counties.join(linked_names, list(COUNTY_KEY))
        .groupBy(*LINEAGE_KEY, "year")
        .count()
    )
    name_mapping = linked_names.join(
        names_per_year.filter("count > 1"), list(LINEAGE_KEY), "left_anti"
    )
    joined = join_lookup(returns, name_mapping, COUNTY_KEY, list(RETURN_TYPES), "left")
    return joined.withColumn(
        "county_name", coalesce("lineage_name", "county_name")
    ).drop("lineage_name")
