"""Distribution statistics for county shifts: quantiles and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from shareshift.config import DEFAULT, Comparison
from shareshift.functions.numeric import to_hundredths
from shareshift.operators.joins import join_broadcast_or_salted
from shareshift.operators.reconcile import COUNTY_GRAIN

DEFAULT_PERCENTILES = (5, 25, 50, 75, 95)


def compute_shift_quantiles(
    counties: DataFrame,
    comparison: Comparison = DEFAULT,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate shift quantiles per state and nationally, using mergeable sketches.

    Each quantile is an actual county's shift, with a rank error of at most ``n / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = counties.rollup("state").agg(
        when(grouping("state") == 1, "nation").otherwise("state").alias("scope"),
        count("*").alias("n"),
        percentile_approx(comparison.shift, fractions, accuracy).alias("shifts"),
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "shifts")).alias(
        "percent", "shift"
    )
    return aggregated.select("scope", "state", "n", quantiles).select(
        "scope", "state", "percent", "n", "shift"
    )


def find_shift_outliers(
    counties: DataFrame,
    comparison: Comparison = DEFAULT,
    mad_threshold: int = 5,
    min_counties: int = 5,
) -> DataFrame:
    """Find counties more than ``mad_threshold`` median absolute deviations (MAD) from their state's median shift.

    Shifts have two decimals, so both medians are computed exactly from a histogram of hundredths,
    whose size depends on the range of the shifts and not on the number of counties. ``counties`` is
    read twice.
    """
    shifts = counties.select(*COUNTY_GRAIN.place, comparison.shift)
    shift_hundredths = to_hundredths(col(comparison.shift))
    histogram = (
        shifts.groupBy("state", shift_hundredths.alias("value"))
        .agg(count("*").alias("weight"))
        .withColumn("n", F.sum("weight").over(Window.partitionBy("state")))
        .filter(col("n") >= min_counties)
    )
    deviations = _with_lower_median(histogram, "value", "median").withColumn(
        "deviation", F.abs(col("value") - col("median"))
    )
    state_stats = _with_lower_median(deviations, "deviation", "typical").select(
        "state", "median", "typical"
    )
    return (
        join_broadcast_or_salted(
            shifts, state_stats.distinct(), ["state"], "county_name"
        )
        .filter(
            F.abs(shift_hundredths - col("median")) > mad_threshold * col("typical")
        )
        .select(
            *shifts.columns,
            (col("median") / 100.0).alias("median_shift"),
            (col("typical") / 100.0).alias("typical_deviation"),
        )
    )


def _with_lower_median(
    histogram: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Add each state's weighted lower median: the smallest value whose cumulative weight reaches half the total."""
    state_window = Window.partitionBy("state")
    reaches_half_weight = F.sum("weight").over(
        state_window.orderBy(value_column)
    ) * 2 >= col("n")
    upper_half = histogram.withColumn(
        output_column, when(reaches_half_weight, col(value_column))
    )
    return upper_half.withColumn(output_column, F.min(output_column).over(state_window))
