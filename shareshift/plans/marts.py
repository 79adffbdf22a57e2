"""Jobs that build staging, the state and county marts, and their intermediate datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.shifts import name_sort_keys
from shareshift.jobs import catalog, tested_marts
from shareshift.operators import (
    documented,
    identity,
    movements,
    reconcile,
    trends,
    views,
)
from shareshift.operators.selection import filter_reportable
from shareshift.operators.staging import stage
from shareshift.plans.inputs import JobInputs
from shareshift.scratch import resolve_output_folder
from shareshift.sources.export import COUNTY_DATASET, STATE_DATASET, MartExport
from shareshift.sources.returns import resolve_table_identifier
from shareshift.sources.stored import publish_tables


def stage_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw rows with usable counts, plus their vote share, as ``stg_election``."""
    return views.publish_view(JobInputs(spark, data_dir).staged, views.STAGED_VIEW)


def state_trends(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Publish state share and turnout changes as ``mart_state_trends``; return them by descending shift."""
    mart = trends.state_trends(stage_returns(spark, data_dir), comparison)
    sort_keys = [desc(comparison.shift), *name_sort_keys(["state", "state_po"])]
    return views.publish_view(mart, views.STATE_MART_VIEW).orderBy(*sort_keys)


def county_trends(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """How each county's shares moved, by state and largest gain first; ``mart_county_trends``."""
    mart = trends.build_county_trends(stage_returns(spark, data_dir), comparison)
    sort_keys = [
        asc_nulls_last("state"),
        desc(comparison.shift),
        *name_sort_keys(["county_name", "state_po"]),
    ]
    return views.publish_view(mart, views.COUNTY_MART_VIEW).orderBy(*sort_keys)


def state_trends_all_cycles(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build the state mart for every pair of consecutive elections in a single scan."""
    return trends.state_trends(
        JobInputs(spark, data_dir).staged, comparison, all_cycles=True
    )


def county_trends_all_cycles(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build the county mart for every pair of consecutive elections in a single run."""
    return trends.build_county_trends(
        JobInputs(spark, data_dir).staged, comparison, all_cycles=True
    )


def county_trends_by_lineage(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build the county mart, matching renamed counties by FIPS code so that they are not dropped."""
    renamed_returns = identity.apply_lineage_names(
        JobInputs(spark, data_dir).returns, comparison
    )
    return trends.build_county_trends(stage(renamed_returns), comparison)


def documented_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Build both marts choosing totals or channels per county, which retains states that report only channels."""
    inputs = JobInputs(spark, data_dir, comparison)
    marts = documented.build_documented_trends(
        inputs.history,
        documented.get_most_frequent_postal_codes(inputs.returns),
        comparison,
    )
    published = publish_tables(
        resolve_output_folder(spark, "documented", output_dir),
        dict(zip(views.DOCUMENTED_MART_VIEWS, marts)),
    )
    return trends.union_marts(
        *(views.publish_view(df, name) for name, df in published.items())
    )


def publish_tested_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Publish the valid mart rows and quarantine those with invalid shares or missing or ambiguous location keys."""
    states, counties = trends.build_trend_marts(
        JobInputs(spark, data_dir).staged, comparison
    )
    validated = tested_marts.publish_validated_marts(
        states, counties, resolve_output_folder(spark, "tested", output_dir), comparison
    )
    return validated.drop("turnout_change")


def fallback_states(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return the states that fall back to summing channels because only one election has ``TOTAL`` rows."""
    totals = reconcile.select_total_rows(JobInputs(spark, data_dir).staged, comparison)
    return reconcile.find_fallback_states(totals, comparison).select(
        "state", "total_year"
    )


def state_vote_shares(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return the votes, denominators and shares that the state mart selects from, in long format."""
    return reconcile.compute_state_vote_shares(
        JobInputs(spark, data_dir).staged, comparison
    )


def county_vote_shares(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return the votes, denominators and shares that the county mart selects from, in long format."""
    return reconcile.compute_county_vote_shares(
        JobInputs(spark, data_dir).staged, comparison
    )


def county_history(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return each county's result per election, from its ``TOTAL`` rows if present, otherwise its channels."""
    return JobInputs(spark, data_dir, comparison).history


def results_rollup(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Roll up county results to state, region and national level for every election."""
    inputs = JobInputs(spark, data_dir, comparison)
    return movements.rollup(inputs.history, inputs.presets, comparison)


def publish_sql_views(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Publish the raw table, staging and both marts as views, and profile staging and the marts with SQL."""
    views.publish_views(JobInputs(spark, data_dir).returns, comparison)
    value_columns = {
        views.STAGED_VIEW: "vote_share_pct",
        views.STATE_MART_VIEW: comparison.shift,
        views.COUNTY_MART_VIEW: comparison.shift,
    }
    profile_queries = [f"""SELECT '{view}' AS view_name, state, count(*) AS n_rows,
                   min(`{column}`) AS min_value, max(`{column}`) AS max_value
            FROM {view} GROUP BY state""" for view, column in value_columns.items()]
    return spark.sql(" UNION ALL ".join(profile_queries))


def deploy_catalog(
    spark: SparkSession,
    source: str,
    schema: str = "election_marts",
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Deploy staging and both marts as persistent catalog views, and profile their columns from a new session."""
    catalog.deploy_views(
        spark, resolve_table_identifier(spark, source), schema, comparison
    )
    new_session = spark.newSession()
    new_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    # The profile has only one row per column, so collect it and recreate it in the caller's session.
    return spark.createDataFrame(catalog.profile_views(new_session, schema).toArrow())


def export_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT,
) -> DataFrame:
    """Export both marts for a front end, and return each dataset's row count and shift range per state."""
    export = MartExport(spark, resolve_output_folder(spark, "export", output_dir))
    export.write(
        *trends.build_trend_marts(
            filter_reportable(JobInputs(spark, data_dir).staged), comparison
        )
    )
    states, counties = (
        df.select(
            lit(name).alias("dataset"), "state", col(comparison.shift).alias("shift")
        )
        for name, df in (
            (STATE_DATASET, export.states()),
            (COUNTY_DATASET, export.counties()),
        )
    )
    return (
        states.union(counties)
        .groupBy("dataset", "state")
        .agg(
            count("*").alias("n_rows"),
            F.min("shift").alias("min_shift"),
            F.max("shift").alias("max_shift"),
        )
    )
