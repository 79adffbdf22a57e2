"""Huber regression for all states at once, implemented as iterative aggregations.

Each pass evaluates a few candidate lines per state and keeps the best. The candidate steps range
from iteratively reweighted least squares (IRLS), which always reduces the loss, to Newton's method,
which is exact once the outliers are identified. Points are only aggregated, never collected, and a
state is skipped once it has converged, typically after three or four passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exists,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    signum,
    struct,
    transform,
    when,
    xxhash64,
)

from shareshift.functions.regression import LineFit
from shareshift.functions.shifts import alias_columns
from shareshift.operators.joins import join_salted
from shareshift.scratch import materialize

# Scale of the outliers' IRLS weights in each candidate step's Hessian; 0 gives a Newton step.
DAMPING_FACTORS = (1.0, 0.2, 0.03, 0.003, 1e-5)

# A fit has converged when no step is predicted to reduce the loss by more than this fraction.
RELATIVE_TOLERANCE = 1e-7
ABSOLUTE_TOLERANCE = 1e-12


def fit_huber_lines(
    points: DataFrame,
    threshold: float = 2.0,
    min_points: int = 5,
    max_passes: int = 200,
) -> DataFrame:
    """Fit a Huber regression of ``y`` on ``x`` per state, returning the coefficients and ``loss``.

    The loss is half the squared residual up to ``threshold`` and linear beyond it, which limits
    the influence of outlier counties.
    """
    points = materialize(
        points.select("state", xxhash64("county_name").alias("county"), "x", "y")
    )
    candidates = _initial_candidates(points, min_points)
    converged_fits = []
    next_lines = _next_candidates()
    converged = _has_converged()
    for _ in range(max_passes):
        best = _select_best_lines(points, candidates, threshold)
        fits = materialize(
            best.withColumn("lines", next_lines).withColumn("converged", converged)
        )
        converged_fits.append(fits.filter("converged"))
        candidates = fits.filter("not converged").select(
            "state", "centre", col("loss").alias("last_loss"), "lines"
        )
        if candidates.isEmpty():
            intercept = col("level") - col("slope") * col("centre")
            return reduce(DataFrame.union, converged_fits).select(
                "state", "n", "slope", intercept.alias("intercept"), "loss"
            )
    raise RuntimeError(f"the robust fit did not converge in {max_passes} passes")


def _line_struct(level: Column, slope: Column) -> Column:
    """Represent a line by its slope and its value at the state's ``centre``, for numerical stability."""
    return struct(level.alias("level"), slope.alias("slope"))


def _initial_candidates(points: DataFrame, min_points: int) -> DataFrame:
    """Return the least-squares line, plus a flat line at the median in case outliers distort it."""
    slope = LineFit("x", "y").slope
    lines = array(
        _line_struct(avg("y"), slope),
        _line_struct(percentile_approx("y", 0.5, 100), lit(0.0)),
    )
    can_fit = (count("*") >= min_points) & slope.isNotNull()
    return (
        points.groupBy("state")
        .agg(avg("x").alias("centre"), when(can_fit, lines).alias("lines"))
        .filter(col("lines").isNotNull())
        .withColumn("last_loss", lit(float("inf")))
    )


def _select_best_lines(
    points: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return each state's best candidate with its loss, negative gradient (``pull0``, ``pull1``) and Hessian terms."""
    x = col("x")
    residual = col("error")
    clipped_residual = col("pull")
    is_inlier = F.abs(residual) <= threshold
    weights = {
        "inner": is_inlier.cast("double"),
        "outer": when(is_inlier, 0.0).otherwise(threshold / F.abs(residual)),
    }
    aggregates = {
        "n": count("*"),
        "loss": F.sum(clipped_residual * (residual - clipped_residual / 2)),
        "pull0": F.sum(clipped_residual),
        "pull1": F.sum(clipped_residual * x),
    }
    for name, weight in weights.items():
        aggregates |= {
            f"{name}0": F.sum(weight),
            f"{name}1": F.sum(weight * x),
            f"{name}2": F.sum(weight * x * x),
        }
    line_columns = ["centre", "last_loss", "level", "slope"]
    return (
        join_salted(points, candidates, ["state"], "county")
        .select("*", posexplode("lines").alias("candidate", "line"))
        .select("*", "line.*")
        .withColumn("x", x - col("centre"))
        .withColumn("error", col("y") - col("level") - col("slope") * x)
        .withColumn(
            "pull", when(is_inlier, residual).otherwise(signum(residual) * threshold)
        )
        .groupBy("state", "candidate", *line_columns)
        .agg(*alias_columns(aggregates))
        .groupBy("state")
        .agg(min_by(struct(*line_columns, *aggregates), "loss").alias("best"))
        .select("state", "best.*")
    )


def _next_candidates() -> Column:
    """Build the next candidate lines by solving the two normal equations for each damping factor."""

    def apply_step(damping: Column) -> Column:
        h0, h1, h2 = (
            col(f"inner{power}") + damping * col(f"outer{power}") for power in range(3)
        )
        g0, g1 = col("pull0"), col("pull1")
        determinant = when(h0 * h2 > h1 * h1, h0 * h2 - h1 * h1)
        return _line_struct(
            col("level") + (h2 * g0 - h1 * g1) / determinant,
            col("slope") + (h0 * g1 - h1 * g0) / determinant,
        )

    return F.filter(
        transform(lit(list(DAMPING_FACTORS)), apply_step),
        lambda line: line["slope"].isNotNull(),
    )


def _has_converged() -> Column:
    def exceeds_tolerance(line: Column) -> Column:
        predicted_decrease = (line["level"] - col("level")) * col("pull0") + (
            line["slope"] - col("slope")
        ) * col("pull1")
        return (
            predicted_decrease > RELATIVE_TOLERANCE * col("loss") + ABSOLUTE_TOLERANCE
        )

    return ~exists("lines", exceeds_tolerance) | (col("loss") >= col("last_loss"))
