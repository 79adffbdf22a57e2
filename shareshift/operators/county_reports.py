"""Metrics, rankings, chart series and narratives computed from the county mart for all states.

The data can be heavily skewed by state, so no function here shuffles all of a state's counties
into one task. Each one pre-aggregates, prunes to the top rows, or ranks across partitions.
Functions that join state metrics back to counties scan their input twice, so materialize it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    desc_nulls_first,
    format_string,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shareshift.config import DEFAULT, Comparison
from shareshift.functions import text
from shareshift.functions.numeric import percent
from shareshift.functions.shifts import (
    AXIS_PADDING,
    name_sort_keys,
    alias_columns,
    share_bounds,
    shift_aggregates,
    shift_rank_key,
)
from shareshift.operators.joins import join_broadcast_or_salted
from shareshift.operators.ordering import (
    BOTTOM,
    TOP,
    top_and_bottom_k_per_group,
    top_k_per_group,
    with_position,
    with_rank,
)
from shareshift.operators.reconcile import COUNTY_GRAIN

TIE_BREAK_COLUMNS = ("county_name", "state_po")
N_MOVERS = 3
N_EXTREMES = 10
SAMPLE_SIZE = 100

# Markdown templates for a state's summary and the caption above its charts.
NARRATIVE_TEMPLATE = "\n\n".join(
    [
        "**%s Analysis**",
        "%s gained vote share in %s counties between %d and %d, "
        "with an average shift of %s across the state.",
        "The strongest gains came in %s.",
        "The smallest shifts occurred in %s.",
    ]
)
CAPTION_TEMPLATE = "**%d counties in %s**"


def summarize_counties(
    counties: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return each state's county count, number of counties that gained, and unweighted mean shift."""
    return counties.groupBy("state").agg(*shift_aggregates("n_counties", comparison))


def compute_drilldown_metrics(
    counties: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Return the :func:`summarize_counties` metrics plus each state's top and bottom county and scatter plot bounds."""
    rank_key = shift_rank_key(comparison, TIE_BREAK_COLUMNS)
    return counties.groupBy("state").agg(
        *shift_aggregates("n_counties", comparison),
        min_by("county_name", rank_key).alias("top_county"),
        max_by("county_name", rank_key).alias("bottom_county"),
        *alias_columns(share_bounds(comparison)),
    )


def with_shift_position(
    counties: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Add each county's ``position`` within its state by descending shift, and the state's ``group_size``."""
    return with_position(
        counties,
        ["state"],
        [desc(comparison.shift), *name_sort_keys(TIE_BREAK_COLUMNS)],
    )


def build_county_table(
    ranked_counties: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build each state's county table from :func:`with_shift_position` output, with zero-based positions."""
    position = (col("position") - 1).alias("position")
    return ranked_counties.select(
        "state",
        position,
        "state_po",
        "county_name",
        *comparison.shifts,
        *comparison.shares,
    )


def build_full_bar_series(
    ranked_counties: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Build each state's full bar series from :func:`with_shift_position` output, lowest shift first."""
    position = (col("group_size") - col("position") + 1).alias("position")
    return ranked_counties.select(
        "state", position, "state_po", "county_name", comparison.shift
    )


def get_top_movers(
    counties: DataFrame, comparison: Comparison = DEFAULT, k: int = N_MOVERS
) -> DataFrame:
    """Return each state's top ``k`` and bottom ``k`` counties by shift. A county can appear in both."""
    movers = top_and_bottom_k_per_group(
        counties.select(*COUNTY_GRAIN.place, comparison.shift),
        ["state"],
        comparison.shift,
        TIE_BREAK_COLUMNS,
        k,
    )
    return movers.select(
        "state", "side", "rank", "state_po", "county_name", comparison.shift
    )


def build_extremes_bar_series(
    counties: DataFrame, comparison: Comparison = DEFAULT, k: int = N_EXTREMES
) -> DataFrame:
    """Build a deduplicated bar series of each state's top and bottom ``k`` counties, lowest shift first."""
    sort_keys = [
        asc(comparison.shift),
        *(desc_nulls_first(name) for name in TIE_BREAK_COLUMNS),
    ]
    position = dense_rank().over(Window.partitionBy("state").orderBy(*sort_keys))
    return (
        get_top_movers(counties, comparison, k)
        .select(
            "state",
            position.alias("position"),
            "state_po",
            "county_name",
            comparison.shift,
        )
        .distinct()
    )


def build_share_comparison(
    counties: DataFrame, comparison: Comparison = DEFAULT, padding: int = AXIS_PADDING
) -> DataFrame:
    """Build scatter points comparing shares in the two elections, with bounds for the no-change line."""
    points = counties.select(
        *COUNTY_GRAIN.place, *comparison.focus_shares, comparison.shift
    )
    bounds = points.groupBy("state").agg(
        *alias_columns(share_bounds(comparison, padding))
    )
    return join_broadcast_or_salted(points, bounds, ["state"], "county_name", "left")


def sample_counties(
    counties: DataFrame,
    comparison: Comparison = DEFAULT,
    k: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample ``k`` counties per state by taking those with the lowest name hashes.

    The sample is deterministic: it depends only on the names and the seed.
    """
    columns = ["state_po", "county_name", *comparison.focus_shares, comparison.shift]
    points = counties.select("state", *columns)
    sample_hash = xxhash64(lit(seed), *COUNTY_GRAIN.place)
    sampled = top_k_per_group(
        points, ["state"], [sample_hash, *name_sort_keys(TIE_BREAK_COLUMNS)], k
    )
    county_counts = points.groupBy("state").agg(count("*").alias("n_counties"))
    return sampled.join(county_counts, "state").select(
        "state", col("rank").alias("sample_no"), "n_counties", *columns
    )


def rank_counties_nationally(
    counties: DataFrame, comparison: Comparison = DEFAULT
) -> DataFrame:
    """Rank all counties by shift. ``percentile`` is the percentage of counties with an equal or lower shift."""
    county_shifts = counties.select(*COUNTY_GRAIN.place, comparison.shift)
    n_at_or_below = col("group_size") - col("rank") + 1
    return with_rank(
        county_shifts,
        [],
        comparison.shift,
        name_sort_keys(["state", *TIE_BREAK_COLUMNS]),
    ).select(
        *county_shifts.columns,
        "position",
        "rank",
        percent(n_at_or_below, col("group_size")).alias("percentile"),
    )


def build_narratives(
    counties: DataFrame, comparison: Comparison = DEFAULT, k: int = N_MOVERS
) -> DataFrame:
    """Build Markdown for each state: a ``summary`` of its gains and top and bottom movers, and a chart ``caption``."""
    mover_labels = (
        get_top_movers(counties, comparison, k)
        .groupBy("state")
        .agg(
            *(
                _collect_mover_labels(side, comparison).alias(side)
                for side in (TOP, BOTTOM)
            )
        )
    )
    state_name = text.title_case(col("state"))
    narrative = format_string(
        NARRATIVE_TEMPLATE,
        state_name,
        lit(comparison.focus.members),
        text.format_k_of_n(col("n_gained"), col("n_counties")),
        *(lit(year) for year in comparison.years),
        text.signed_percent(col("avg_shift")),
        text.prose_list(col(TOP)),
        text.prose_list(col(BOTTOM)),
    )
    caption = format_string(CAPTION_TEMPLATE, "n_counties", state_name)
    state_metrics = summarize_counties(counties, comparison).join(mover_labels, "state")
    return state_metrics.select(
        "state", narrative.alias("summary"), caption.alias("caption")
    )


def _collect_mover_labels(side: str, comparison: Comparison) -> Column:
    """Aggregate one side of :func:`get_top_movers` into labels such as ``Lake (+2.5%)``, sorted by rank."""
    label = format_string(
        "%s (%s)",
        text.coalesce_unknown(text.title_case(col("county_name"))),
        text.short_percent(col(comparison.shift), signed=side == TOP),
    )
    ranked_label = when(col("side") == side, struct("rank", label.alias("entry")))
    return sort_array(collect_list(ranked_label))["entry"]
