"""Handle corrected, late and withdrawn results.

The most recently issued revision takes precedence, so out-of-order and duplicate rows don't affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from shareshift.config import DEFAULT, Comparison
from shareshift.operators.joins import join_lookup, join_null_safe
from shareshift.operators.ordering import with_neighbours
from shareshift.operators.reconcile import STATE_GRAIN, filter_comparison_years
from shareshift.operators.staging import stage
from shareshift.operators.trends import state_trends
from shareshift.scratch import materialize

# Natural key of a result. The highest-cardinality column comes first, which makes sorting by the key cheap.
REVISION_KEY = (
    "county_name",
    "year",
    "county_fips",
    "state",
    "candidate",
    "party",
    "mode",
)
REVISED_VALUE_COLUMNS = ("state_po", "candidatevotes", "totalvotes")
RESULT_COLUMNS = (
    "year",
    "state",
    "county_fips",
    "county_name",
    "candidate",
    "party",
    "mode",
    *REVISED_VALUE_COLUMNS,
)
PRECEDENCE_COLUMNS = ("issued_at", "revision_id")

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
SAME = "same"
LATE_AFTER_HOURS = 24


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each result, including withdrawals. Supports batch and streaming input."""
    latest = F.max(struct(*PRECEDENCE_COLUMNS, "withdrawn", *REVISED_VALUE_COLUMNS))
    return (
        revisions.groupBy(*REVISION_KEY)
        .agg(latest.alias("winner"))
        .select(*REVISION_KEY, "winner.*")
    )


def to_revised_schema(returns: DataFrame) -> DataFrame:
    """Project the raw returns to the revised schema, with a null ``revision_id``."""
    return returns.select(
        *RESULT_COLUMNS, lit(None).cast("bigint").alias("revision_id")
    )


def apply_revisions(returns: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Upsert the latest revisions, replacing all rows of each revised result and deleting withdrawn results.

    ``latest_revisions`` is the materialized output of :func:`get_latest_revisions`.
    """
    revised_keys = latest_revisions.select(*REVISION_KEY)
    unrevised = join_lookup(
        to_revised_schema(returns),
        revised_keys,
        REVISION_KEY,
        REVISED_VALUE_COLUMNS,
        "left_anti",
        stored=True,
    )
    return unrevised.unionByName(
        latest_revisions.filter("NOT withdrawn").select(*unrevised.columns)
    )


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Return every version of each revised result with its validity period (SCD Type 2)."""
    columns = [
        "revision_id",
        *sorted(REVISION_KEY, key=RESULT_COLUMNS.index),
        "withdrawn",
        "candidatevotes",
    ]
    effective_votes = when(~col("withdrawn"), col("candidatevotes"))
    versions = revisions.select(
        *columns, "issued_at", effective_votes.alias("standing_votes")
    )
    order = [col(name) for name in PRECEDENCE_COLUMNS]
    return with_neighbours(
        versions, REVISION_KEY, order, ["issued_at", "standing_votes"]
    ).select(
        *columns,
        col("position").alias("version_no"),
        col("issued_at").alias("valid_from"),
        col("next.issued_at").alias("valid_to"),
        (col("standing_votes") - col("previous.standing_votes")).alias("vote_change"),
    )


def aggregate_daily_activity(distinct_revisions: DataFrame) -> DataFrame:
    """Count revisions, withdrawals and late arrivals per state and UTC issue date, in batch or streaming."""
    issued_micros = unix_micros("issued_at")
    received_micros = unix_micros("received_at")
    micros_per_hour = 3600 * 10**6
    day_start_micros = issued_micros - pmod(issued_micros, lit(24 * micros_per_hour))
    issued_day = date_from_unix_date(
        (day_start_micros / (24 * micros_per_hour)).cast("int")
    )
    return distinct_revisions.groupBy("state", issued_day.alias("issued_day")).agg(
        count("*").alias("n_revisions"),
        count_if("withdrawn").alias("n_withdrawn"),
        count_if(
            received_micros - issued_micros > LATE_AFTER_HOURS * micros_per_hour
        ).alias("n_late"),
        F.max("received_at").alias("last_received_at"),
    )


def compare_versions(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Diff two versions of a table on ``key``, returning the key, ``old`` and ``new`` structs and a ``status``."""
    values = struct(*(name for name in new.columns if name not in key))
    status = (
        when(col("old").isNull(), ADDED)
        .when(col("new").isNull(), REMOVED)
        .when(col("old") == col("new"), SAME)
        .otherwise(CHANGED)
    )
    joined = join_null_safe(
        old.select(*key, values.alias("old")),
        new.select(*key, values.alias("new")),
        key,
        "full",
    )
    return joined.withColumn("status", status)


def compute_state_impact(
    returns: DataFrame, revisions: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Compute each state's shift and turnout change before and after applying the revisions."""
    revised = apply_revisions(
        returns,
        materialize(
            get_latest_revisions(filter_comparison_years(revisions, comparison))
        ),
    )
    metrics = {"shift": comparison.shift, "turnout_change": "turnout_change"}
    old, new = (
        state_trends(stage(rows), comparison).select(
            *STATE_GRAIN.place, *metrics.values()
        )
        for rows in (returns, revised)
    )
    return compare_versions(old, new, STATE_GRAIN.place).select(
        *STATE_GRAIN.place,
        *(
            col(side)[column].alias(f"{side}_{name}")
            for name, column in metrics.items()
            for side in ("old", "new")
        ),
        "status",
    )
