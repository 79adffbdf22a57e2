"""Filter mart rows for reports by exclusion list, region preset or explicitly selected states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from shareshift.config import ALL_STATES, EXCLUDED_STATES
from shareshift.operators.joins import join_broadcast_or_salted, join_salted


def filter_reportable(
    mart: DataFrame, exclude: Sequence[str] = EXCLUDED_STATES
) -> DataFrame:
    """Keep the mart rows whose state is non-null and not excluded."""
    return mart.filter(col("state").isNotNull() & ~col("state").isin(list(exclude)))


def with_preset_list(states: DataFrame, presets: DataFrame) -> DataFrame:
    """Add ``regions``, the sorted and possibly empty list of presets that include the row's state."""
    regions_by_state = presets.groupBy("state").agg(
        sort_array(collect_set("region")).alias("regions")
    )
    return states.join(regions_by_state, "state", "left").withColumn(
        "regions", coalesce("regions", array())
    )


def explode_regions(states: DataFrame, presets: DataFrame) -> DataFrame:
    """Explode each state row into one row for the "All States" region and one per preset that includes it."""
    regions = explode(array_union(lit([ALL_STATES]), "regions"))
    return with_preset_list(states, presets).select(
        regions.alias("region"), *states.columns
    )


def list_regions(presets: DataFrame) -> DataFrame:
    """Return every selectable ``region``, whether or not it has results."""
    all_states_region = presets.sparkSession.range(1, numPartitions=1).select(
        lit(ALL_STATES)
    )
    return presets.select("region").union(all_states_region).distinct()


def filter_states(
    mart: DataFrame,
    presets: DataFrame | None = None,
    region: str = ALL_STATES,
    picked_states: Sequence[str] = (),
) -> DataFrame:
    """Filter the state or county mart to one selection. ``picked_states`` overrides ``region``."""
    if picked_states:
        return mart.filter(col("state").isin(list(picked_states)))
    if region == ALL_STATES:
        return mart
    if presets is None:
        raise ValueError(f"the region {region!r} needs a table of presets")
    region_states = presets.filter(col("region") == region).select("state")
    salt_column = "county_name" if "county_name" in mart.columns else "state_po"
    return join_salted(mart, region_states, ["state"], salt_column, "left_semi")


def resolve_selected_states(
    states: DataFrame,
    presets: DataFrame,
    selections: DataFrame,
    key: str = "selection_id",
) -> DataFrame:
    """Apply :func:`filter_states` logic to a table of selections, returning one row per ``key`` and state row.

    A selection specifies either a list of state names or one region name. Each state row is
    keyed by its own name and by its region names, so a single join handles both cases.
    """
    has_picked_states = size("picked_states") > 0
    requested_names = when(
        has_picked_states, array_distinct("picked_states")
    ).otherwise(array("region"))
    requests = selections.select(
        key, has_picked_states.alias("by_hand"), explode(requested_names).alias("name")
    )
    lookup_names = concat(array("state"), array_union(lit([ALL_STATES]), "regions"))
    state_lookup = (
        with_preset_list(states, presets)
        .select(*states.columns, posexplode(lookup_names).alias("index", "name"))
        .withColumn("by_hand", col("index") == 0)
    )
    selected = join_broadcast_or_salted(
        requests.filter(col("name").isNotNull()), state_lookup, ["by_hand", "name"], key
    )
    return selected.select(key, *states.columns)


def with_choice_key(selections: DataFrame) -> DataFrame:
    """Normalize each selection's region and state list, and add a ``choice`` hash shared by equivalent selections.

    Most users make the same selections, so reports are computed once per ``choice``.
    """
    canonical = selections.select(
        "selection_id",
        when(size("picked_states") == 0, col("region")).alias("region"),
        sort_array(array_distinct("picked_states")).alias("picked_states"),
    )
    return canonical.withColumn(
        "choice", sha2(to_json(struct("region", "picked_states")), 256)
    )
