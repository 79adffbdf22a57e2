"""Forecasts for counties that have not reported yet, trained on those that have.

A county's next shift is predicted from its earlier shifts, its base-year level, its size, the vote
share of other parties, and its state. Data errors are common in election returns, so implausibly
large changes are treated as errors that will revert, and a second fit downweights outliers.

Features come from the base year and earlier. A held-out county's later result is only returned
alongside its forecast, for evaluation. ``held_out`` may be any condition on ``state`` and
``county_name``; by default about one county in five is held out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from shareshift.config import CYCLE_YEARS, DEFAULT, Comparison
from shareshift.operators.history import (
    COUNTY_KEY,
    build_county_panel,
    get_year_columns,
)
from shareshift.operators.joins import join_salted
from shareshift.scratch import materialize

NUM_PRIOR_ELECTIONS = 4

# By default a county is held out if its base-year vote total is a multiple of this.
HOLDOUT_MODULUS = 5

# In percentage points: the largest change and the largest other-party share treated as valid,
# and the residual above which a county is downweighted.
MAX_PLAUSIBLE_CHANGE = 15.0
MAX_PLAUSIBLE_OTHER_SHARE = 20.0
TYPICAL_ERROR = 3.0

# Each state effect is shrunk toward zero as if the state had this many extra counties with zero residual.
STATE_PRIOR_COUNTIES = 5

# L2 penalties, divided by the number of training counties, that keep coefficients finite on small or separable data.
RIDGE_PENALTY = 10.0
LOGISTIC_PENALTY = 0.1


def estimate_shifts(
    history: DataFrame, comparison: Comparison = DEFAULT, held_out: Column | None = None
) -> DataFrame:
    """Return the ``predicted_shift`` and ``actual_shift`` of each held-out county."""
    years = _election_years(comparison)
    shares = [
        when(share.between(0, 100), share)
        for share in get_year_columns(comparison.focus.share, years)
    ]
    *_, previous, base, target = shares
    panel = _build_panel(history, comparison).filter(
        previous.isNotNull() & base.isNotNull() & target.isNotNull()
    )
    counties = _build_examples(panel, shares, comparison, held_out)
    return (
        _with_predicted_change(counties, counties.filter("not held_out").count())
        .filter("held_out")
        .select(
            *COUNTY_KEY,
            col("move").alias("actual_shift"),
            _round_forecast("predicted").alias("predicted_shift"),
        )
    )


def flip_probabilities(
    history: DataFrame, comparison: Comparison = DEFAULT, held_out: Column | None = None
) -> DataFrame:
    """Return the ``probability`` that each held-out county's leading party changes, and whether it ``flipped``.

    The margin is forecast in the same way as a vote share. A logistic regression then maps how far
    the forecast margin crosses zero to a probability.
    """
    years = _election_years(comparison)
    focus_shares, rival_shares = (
        get_year_columns(party.share, years) for party in comparison.parties
    )
    half_margins = [
        _clip((focus - rival) / 2, 50.0)
        for focus, rival in zip(focus_shares, rival_shares)
    ]
    base_sign, target_sign = (signum(margin) for margin in half_margins[-2:])
    panel = _build_panel(history, comparison).filter(base_sign * target_sign != 0)
    counties = _build_examples(
        panel,
        half_margins,
        comparison,
        held_out,
        (base_sign != target_sign).alias("flipped"),
    )

    n_train, n_flips = (
        counties.filter("not held_out").agg(count("*"), count_if("flipped")).first()
    )
    if n_flips in (0, n_train):
        scored = counties.withColumn(
            "probability", try_divide(lit(n_flips), lit(n_train))
        )
    else:
        flip_margin = -signum("level") * (col("level") + col("predicted"))
        # The inverse hyperbolic sine models the heavy tails caused by data errors.
        forecast = _with_predicted_change(counties, n_train).withColumn(
            "features", array(asinh(flip_margin / TYPICAL_ERROR))
        )
        forecast = materialize(
            forecast.select(*COUNTY_KEY, "held_out", "flipped", "features")
        )
        estimator = LogisticRegression(
            regParam=LOGISTIC_PENALTY / n_train, family="binomial"
        )
        model = estimator.fit(
            _select_training_rows(forecast, col("flipped").cast("double"))
        )
        scored = forecast.withColumn(
            "probability", 1 / (1 + exp(-_linear_score(model)))
        )
    return scored.filter("held_out").select(
        *COUNTY_KEY, "flipped", _round_forecast("probability").alias("probability")
    )


def _election_years(comparison: Comparison) -> list[int]:
    first_year = comparison.base_year - NUM_PRIOR_ELECTIONS * CYCLE_YEARS
    return [*range(first_year, comparison.base_year, CYCLE_YEARS), *comparison.years]


def _build_panel(history: DataFrame, comparison: Comparison) -> DataFrame:
    columns = [*(party.share for party in comparison.parties), "total_votes"]
    return build_county_panel(history, _election_years(comparison), columns)


def _build_examples(
    panel: DataFrame,
    series: Sequence[Column],
    comparison: Comparison,
    held_out: Column | None,
    *extra_cols: Column,
) -> DataFrame:
    """Build one example per county: the base-year ``level`` of ``series``, its last ``move`` and the ``features``."""
    names = [f"value_{index}" for index in range(len(series))]
    *past_values, target = (col(name) for name in names)
    total_votes = col(f"total_votes_{comparison.base_year}")
    if held_out is None:
        held_out = total_votes % HOLDOUT_MODULUS == 0
    focus_share, rival_share = (
        col(f"{party.share}_{comparison.base_year}") for party in comparison.parties
    )
    return materialize(
        panel.withColumns(dict(zip(names, series))).select(
            *COUNTY_KEY,
            held_out.alias("held_out"),
            past_values[-1].alias("level"),
            (target - past_values[-1]).alias("move"),
            _build_features(
                past_values, 100 - focus_share - rival_share, total_votes
            ).alias("features"),
            *extra_cols,
        )
    )


def _build_features(
    past_values: Sequence[Column], other_share: Column, total_votes: Column
) -> Column:
    *prior_values, level = past_values
    features = [level, log(total_votes)]
    for start, end in zip(past_values, past_values[1:]):
        change = when(F.abs(end - start) <= MAX_PLAUSIBLE_CHANGE, end - start)
        features += [change, change.isNull()]

    # Measure how far the base year deviates, in the same direction, from both of the two preceding results.
    latest_first = prior_values[::-1]
    lag1_diff = level - coalesce(*latest_first)
    lag2_diff = level - coalesce(*latest_first[1:], latest_first[0])
    deviation = when(
        lag1_diff * lag2_diff > 0,
        signum(lag1_diff) * least(F.abs(lag1_diff), F.abs(lag2_diff)),
    )
    valid_other_share = when(
        other_share.between(0, MAX_PLAUSIBLE_OTHER_SHARE), other_share
    )
    features += [
        valid_other_share,
        valid_other_share.isNull(),
        when(F.abs(deviation) > MAX_PLAUSIBLE_CHANGE, deviation),
        when(valid_other_share.isNull(), deviation),
    ]
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def _with_predicted_change(counties: DataFrame, n_train: int) -> DataFrame:
    """Add ``predicted``: the output of a reweighted ridge regression plus a shrunken state effect."""
    if n_train == 0:
        return counties.withColumn("predicted", lit(None).cast("double"))
    estimator = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY / n_train, weightCol="weight"
    )
    initial_model = estimator.fit(_select_training_rows(counties, col("move")))
    weight = TYPICAL_ERROR / greatest(
        F.abs(col("move") - _linear_score(initial_model)), lit(TYPICAL_ERROR)
    )
    reweighted_model = estimator.fit(
        _select_training_rows(counties, col("move"), weight)
    )

    predictions = counties.withColumn("predicted", _linear_score(reweighted_model))
    residual = _clip(col("move") - col("predicted"), 2 * TYPICAL_ERROR)
    effect = F.sum(residual) / (count("*") + STATE_PRIOR_COUNTIES)
    state_effects = (
        predictions.filter("not held_out")
        .groupBy("state")
        .agg(effect.alias("state_effect"))
    )
    return join_salted(
        predictions, state_effects, ["state"], "county_name", "left"
    ).withColumn("predicted", col("predicted") + zeroifnull("state_effect"))


def _select_training_rows(
    counties: DataFrame, label: Column, weight: Column | float = 1.0
) -> DataFrame:
    return counties.filter("not held_out").select(
        array_to_vector("features").alias("features"),
        label.alias("label"),
        lit(weight).alias("weight"),
    )


def _linear_score(model) -> Column:
    """Convert a fitted linear model to a column expression over the ``features`` array."""
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _round_forecast(col_name: str) -> Column:
    """Round to six decimals so that reruns agree despite nondeterministic floating-point summation order."""
    return F.round(col_name, 6)


def _clip(value: Column, limit: float) -> Column:
    return when(F.abs(value) > limit, signum(value) * limit).otherwise(value)
