"""Estimate vote transfer rates between two elections by constrained ecological regression.

Spark aggregates each state's counties into sixteen sufficient statistics for its least-squares
problem. The nine rates are then solved exactly from those, regardless of the number of counties.
"""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, pandas_udf, struct

from shareshift.config import DEFAULT, Comparison
from shareshift.operators.history import build_complete_panel

OTHER = "OTHER"
N_BLOCS = 3

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def estimate_transfer_rates(
    history: DataFrame, comparison: Comparison = DEFAULT, min_counties: int = 10
) -> DataFrame:
    """Estimate, per state and ``from_party``, the fraction of base-year support that went to each party.

    Each row's rates are non-negative and sum to 1. Together they minimise ``loss``, the squared
    error of the predicted vote fractions over the state's counties.
    """
    state_stats = _aggregate_state_statistics(history, comparison).where(
        col("n_counties") >= min_counties
    )
    fit_udf = pandas_udf(_fit_state_batch, "rates array<double>, loss double")
    fits = state_stats.withColumn("fit", fit_udf("gram", "cross", "change"))
    targets = [*(party.prefix for party in comparison.parties), OTHER.lower()]
    rate_structs = [
        struct(
            lit(source).alias("from_party"),
            *(
                col("fit.rates")[N_BLOCS * i + j].alias(f"to_{name}")
                for j, name in enumerate(targets)
            ),
        )
        for i, source in enumerate(
            [*(party.label for party in comparison.parties), OTHER]
        )
    ]
    return fits.select(
        "state", "n_counties", "fit.loss", inline(array(*rate_structs))
    ).select(
        "state", "from_party", "n_counties", *(f"to_{name}" for name in targets), "loss"
    )


def fit_transition_matrix(
    gram: np.ndarray, cross: np.ndarray, change: float
) -> tuple[np.ndarray, float]:
    """Return the least-squares row-stochastic matrix ``T`` for ``Y ~ X T``, and its loss.

    With ``D = Y - X``: ``gram`` is ``X'X``, ``cross`` is ``X'D`` and ``change`` is ``|D|^2``.
    Working relative to the identity avoids catastrophic cancellation when the loss is near zero.
    Each row of the optimum has some support (set of non-zero rates), so all 343 combinations are
    solved without the non-negativity constraint and the best feasible solution is returned.
    """
    identity, n_params = np.eye(N_BLOCS), N_BLOCS**2
    row_supports = [row for row in product((1.0, 0.0), repeat=N_BLOCS) if any(row)]
    support = np.array(list(product(row_supports, repeat=N_BLOCS)))
    uniform_rates = support / support.sum(axis=2, keepdims=True)
    # Project onto the directions that preserve each row's sum and zero entries.
    row_projection = support[..., None] * (identity - uniform_rates[:, :, None, :])
    projection = np.einsum("cijl,ik->cijkl", row_projection, identity).reshape(
        -1, n_params, n_params
    )

    hessian = projection @ np.kron(gram, identity) @ projection
    neg_gradient = projection @ (cross - gram @ (uniform_rates - identity)).reshape(
        -1, n_params, 1
    )
    step = (
        projection @ np.linalg.pinv(hessian, rcond=1e-14, hermitian=True) @ neg_gradient
    )
    # Clipping and renormalizing makes every candidate feasible and leaves the optimum unchanged.
    rates = np.clip(uniform_rates + step.reshape(uniform_rates.shape), 0.0, None)
    rates /= rates.sum(axis=2, keepdims=True)
    offset = rates - identity
    losses = change + np.sum(offset * (gram @ offset - 2 * cross), axis=(1, 2))
    best_idx = np.nanargmin(losses)
    return rates[best_idx], max(float(losses[best_idx]), 0.0)


def _fit_state_batch(
    gram: pd.Series, cross: pd.Series, change: pd.Series
) -> pd.DataFrame:
    shape = (N_BLOCS, N_BLOCS)
    fits = [
        fit_transition_matrix(g.reshape(shape), c.reshape(shape), d)
        for g, c, d in zip(gram, cross, change)
    ]
    return pd.DataFrame(
        [(rates.ravel(), loss) for rates, loss in fits], columns=["rates", "loss"]
    )


def _aggregate_state_statistics(
    history: DataFrame, comparison: Comparison
) -> DataFrame:
    vote_columns = [party.votes for party in comparison.parties]
    focus, rival = (col(name) for name in vote_columns)
    valid_history = history.where(
        (focus >= 0) & (rival >= 0) & (focus + rival <= col("total_votes"))
    )

    def get_vote_fractions(year: int) -> list[Column]:
        focus_votes, rival_votes, total = (
            col(f"{name}_{year}") for name in (*vote_columns, "total_votes")
        )
        return [
            focus_votes / total,
            rival_votes / total,
            (total - focus_votes - rival_votes) / total,
        ]

    before, after = (get_vote_fractions(year) for year in comparison.years)
    deltas = [new - old for old, new in zip(before, after)]
    return (
        build_complete_panel(
            valid_history, comparison.years, [*vote_columns, "total_votes"]
        )
        .groupBy("state")
        .agg(
            count("*").alias("n_counties"),
            array(*(F.sum(a * b) for a, b in product(before, before))).alias("gram"),
            array(*(F.sum(a * b) for a, b in product(before, deltas))).alias("cross"),
            F.sum(sum(delta * delta for delta in deltas)).alias("change"),
        )
    )
