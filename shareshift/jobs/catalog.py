"""Deploy staging and both marts as catalog views that any session using the catalog can query.

Persistent views are stored as SQL text, so the logic of :mod:`shareshift.operators.reconcile` is
duplicated here in SQL. The views are not materialized and always reflect the current source data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, lit, posexplode, when

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.numeric import rounded_difference_sql, round2_sql
from shareshift.operators import views
from shareshift.operators.reconcile import COUNTY_GRAIN, STATE_GRAIN, Grain
from shareshift.operators.staging import ROW_SHARE_EXPR, USABLE_COUNTS_PREDICATE
from shareshift.schema import RETURN_TYPES

MODELS = (views.STAGED_VIEW, views.STATE_MART_VIEW, views.COUNTY_MART_VIEW)


def deploy_views(
    spark: SparkSession,
    source: Sequence[str],
    schema: str,
    comparison: Comparison = DEFAULT,
) -> None:
    """Create or replace the raw view and its three downstream views, leaving the rest of ``schema`` unchanged.

    ``source`` is the raw table's multipart identifier, such as ``("raw", "returns")`` or ``("parquet", path)``.
    """
    raw_view, staged_view = (
        _quote_identifier(*schema.split("."), view)
        for view in (views.RAW_VIEW, views.STAGED_VIEW)
    )
    definitions = {
        views.RAW_VIEW: f"SELECT * FROM {_quote_identifier(*source)}",
        views.STAGED_VIEW: f"""SELECT {", ".join(RETURN_TYPES)}, {round2_sql(ROW_SHARE_EXPR)} AS vote_share_pct
                          FROM {raw_view} WHERE {USABLE_COUNTS_PREDICATE}""",
        views.STATE_MART_VIEW: _build_mart_sql(staged_view, STATE_GRAIN, comparison),
        views.COUNTY_MART_VIEW: _build_mart_sql(staged_view, COUNTY_GRAIN, comparison),
    }
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(*schema.split('.'))}")
    for view, query in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(*schema.split('.'), view)} AS {query}"
        )


def profile_views(spark: SparkSession, schema: str) -> DataFrame:
    """Profile each model's columns as seen by ``spark``: position, data type, and row, null and distinct counts."""
    profiles = (
        _profile_view(spark.table(_quote_identifier(*schema.split("."), view)), view)
        for view in MODELS
    )
    return reduce(DataFrame.union, profiles)


def _profile_view(df: DataFrame, view: str) -> DataFrame:
    """Profile all columns in one scan. Values are pre-aggregated before the shuffle to avoid hot keys."""
    # Adding zero normalizes -0.0 so it casts to the same string as 0.0.
    string_cols = [
        (col(name) + 0.0 if dtype == "double" else col(name)).cast("string")
        for name, dtype in df.dtypes
    ]
    value_counts = (
        df.select(posexplode(array(*string_cols)).alias("index", "value"))
        .groupBy("index", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(len(string_cols), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    column_name, data_type = (
        lit(list(values))[col("index")] for values in zip(*df.dtypes)
    )
    metadata_cols = [
        (col("index") + 1).alias("column_no"),
        column_name.alias("column_name"),
        data_type.alias("data_type"),
    ]
    return (
        value_counts.union(zero_counts)
        .groupBy(lit(view).alias("view_name"), *metadata_cols)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(isnull("value"), col("count"))).alias("n_nulls"),
            count("value").alias("n_distinct"),
        )
    )


def _build_mart_sql(staged_view: str, grain: Grain, comparison: Comparison) -> str:
    (base, target), key_columns = comparison.years, ", ".join(grain.place)
    year_filter = f"year IN ({base}, {target})"
    is_total = f"mode = {_quote_literal(comparison.total_mode)}"
    shares = [
        f"max(share) FILTER (WHERE party = {_quote_literal(party.label)} AND year = {year}) AS {party.share_in(year)}"
        for party in comparison.parties
        for year in comparison.years
    ]
    shifts = [
        f"{rounded_difference_sql(p.share_in(target), p.share_in(base))} AS {p.shift}"
        for p in comparison.parties
    ]
    columns = [
        *grain.place,
        *comparison.shares,
        *shifts,
        *(["turnout_change"] if grain is STATE_GRAIN else []),
    ]
    return f"""
    WITH tallies AS (
      SELECT year, {key_columns}, party, {is_total} AS unified,
             sum(candidatevotes) AS votes, {grain.stated_total}(totalvotes) AS stated
      FROM {staged_view} WHERE {year_filter} AND mode IS NOT NULL GROUP BY ALL
    ), readings AS (
      SELECT *, if(unified, stated, sum(votes) OVER (PARTITION BY {", ".join(grain.area)}, year, unified)) AS whole
      FROM tallies
    ), fallback_states AS (
      SELECT state, min(year) = max(year) AS fallback FROM {staged_view} WHERE {year_filter} AND {is_total} GROUP BY state
    ), counted AS (
      SELECT *, {round2_sql("try_divide(votes * 100D, whole)")} AS share
      FROM readings LEFT JOIN fallback_states USING (state)
      WHERE party IN ({", ".join(_quote_literal(party.label) for party in comparison.parties)}) AND whole > 0
        AND (unified OR fallback AND {grain.area[0]} IS NOT NULL)
    ), places AS (
      SELECT {key_columns}, {", ".join(shares)},
             max(whole) FILTER (WHERE year = {target}) - max(whole) FILTER (WHERE year = {base}) AS turnout_change
      FROM counted GROUP BY {key_columns}
    )
    SELECT {", ".join(columns)} FROM places
    WHERE {" AND ".join(f"{share} IS NOT NULL" for share in comparison.focus_shares)}"""


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
