"""Tests that validate models against brute-force results, ground truth or held-out counties."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from shareshift.models import forecasts, peers
from shareshift.models.cells import KDTreePartitioner
from shareshift.models.peers import find_nearest_counties
from shareshift.models.robust_line import fit_huber_lines
from shareshift.models.trajectories import cluster_trajectories
from shareshift.models.transfers import fit_transition_matrix
from shareshift.plans import estimates
from shareshift.plans.findings_sql import COUNTY_PAIRS, GROWTH_POINTS
from shareshift.plans.inputs import JobInputs
from shareshift.plans.marts_sql import COUNTY_HISTORY
from tests.comparing import collect_sorted_rows, query_duckdb
from tests.making import REP, append_to_tables, result

COUNTY_KEY = ["state", "county_name"]


def query_share_records(data_dir, years) -> pd.DataFrame:
    return query_duckdb(
        data_dir,
        f"""SELECT state, county_name, list(dem_share ORDER BY year) AS shares,
                   min(total_votes) FILTER (year = 2016) AS votes_2016
            FROM ({COUNTY_HISTORY}) WHERE dem_share BETWEEN 0 AND 100 AND year IN {tuple(years)}
            GROUP BY ALL HAVING count(*) = {len(years)} ORDER BY ALL""",
    ).to_pandas()


def make_synthetic_records(points: np.ndarray) -> pd.DataFrame:
    names = [f"{n:06}" for n in range(len(points))]
    return pd.DataFrame({"state": "A", "county_name": names, "shares": points.tolist()})


def assert_exact_neighbours(neighbours_df, records: pd.DataFrame) -> None:
    points = np.stack(records["shares"])
    county_index = {
        county: n
        for n, county in enumerate(zip(records["state"], records["county_name"]))
    }
    k = min(5, len(points) - 1)
    rows = collect_sorted_rows(neighbours_df)
    assert [row[:3] for row in rows] == [
        (*county, rank + 1) for county in county_index for rank in range(k)
    ]
    for n, point in enumerate(points):
        county_rows = rows[n * k : (n + 1) * k]
        neighbour_indices = [county_index[row[3:5]] for row in county_rows]
        distances = np.linalg.norm(points - point, axis=1)
        assert len({n, *neighbour_indices}) == k + 1
        assert [row[5] for row in county_rows] == pytest.approx(
            distances[neighbour_indices]
        )
        assert [row[5] for row in county_rows] == pytest.approx(
            np.sort(distances)[1 : k + 1]
        )


def test_knn_matches_brute_force(spark, any_data):
    records = query_share_records(any_data, range(2000, 2017, 4))
    assert_exact_neighbours(estimates.similar_counties(spark, any_data), records)


def test_knn_handles_duplicates_ties_and_outliers_across_cells(spark):
    rng = np.random.default_rng(1)
    point_sets = [
        np.full((500, 5), 50.0),
        rng.integers(48, 52, (500, 5)),
        rng.normal(50, 0.01, (300, 5)),
        rng.uniform(0, 100, (200, 5)),
    ]
    records = make_synthetic_records(np.vstack(point_sets))
    assert_exact_neighbours(
        find_nearest_counties(spark.createDataFrame(records), counties_per_cell=60),
        records,
    )


def test_oversized_cells_from_small_sample_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(peers, "LEVELS_PER_PASS", 2)
    monkeypatch.setattr(peers, "SAMPLE_PER_CELL", 4)
    records = make_synthetic_records(np.random.default_rng(4).lognormal(size=(1000, 5)))
    points_df = spark.createDataFrame(records).withColumn("lot", xxhash64(*COUNTY_KEY))
    points_pdf = points_df.toPandas()
    partitioner = peers.build_bounded_cells(points_df, 100)
    assert (
        np.bincount(
            partitioner.locate(
                np.stack(points_pdf["shares"]), points_pdf["lot"].to_numpy()
            )
        ).max()
        <= 100
    )
    assert_exact_neighbours(
        find_nearest_counties(points_df.drop("lot"), counties_per_cell=100), records
    )


def test_large_radius_query_returns_all_cells_in_bounded_memory():
    points = np.random.default_rng(5).uniform(size=(2048, 5))
    partitioner = KDTreePartitioner(points, np.arange(len(points)), 10)
    hit_counts = np.zeros((len(points), 2**10), dtype=int)
    tracemalloc.start()
    try:
        for batch in partitioner.within(points, np.full(len(points), 10.0)):
            assert tracemalloc.get_traced_memory()[1] < 32 * 2**20
            np.add.at(hit_counts, batch, 1)
    finally:
        tracemalloc.stop()
    assert (hit_counts == 1).all()


def test_knn_when_cell_and_query_points_span_multiple_arrow_batches(spark, set_conf):
    records = make_synthetic_records(np.random.default_rng(6).standard_cauchy((400, 5)))
    counties_df = spark.createDataFrame(records)
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert_exact_neighbours(
        find_nearest_counties(counties_df, counties_per_cell=100), records
    )


@pytest.mark.parametrize("n", [1, 3])
def test_knn_with_fewer_than_k_counties(spark, n):
    records = make_synthetic_records(np.arange(5.0 * n).reshape(n, 5))
    assert_exact_neighbours(
        find_nearest_counties(spark.createDataFrame(records)), records
    )


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 2, abs_residuals**2 / 2, 2 * abs_residuals - 2
    ).sum()


def assert_minimal_huber_loss(fits, points: pd.DataFrame) -> None:
    groups = {
        state: rows
        for state, rows in points.groupby("state")
        if len(rows) >= 5 and rows.x.nunique() > 1
    }
    fits = collect_sorted_rows(fits)
    assert [fit[:2] for fit in fits] == [
        (state, len(rows)) for state, rows in groups.items()
    ]
    for state, _, slope, intercept, loss in fits:
        x = groups[state].x.to_numpy()
        y = groups[state].y.to_numpy()
        residuals = y - intercept - slope * x
        assert loss == pytest.approx(huber_loss(residuals), abs=1e-9)
        # Iteratively reweighted least squares never increases the loss and converges only at the minimum.
        design = np.column_stack([np.ones(len(x)), (x - x.mean()) / x.std()])
        for _ in range(500):
            weights = np.sqrt(2 / np.maximum(np.abs(residuals), 2))
            residuals = (
                y - design @ np.linalg.lstsq(design * weights[:, None], y * weights)[0]
            )
        assert loss <= huber_loss(residuals) * (1 + 1e-5) + 1e-9


def test_robust_regression_minimizes_huber_loss(spark, any_data):
    points = query_duckdb(any_data, GROWTH_POINTS).to_pandas()
    assert_minimal_huber_loss(
        estimates.robust_turnout_regression(spark, any_data), points
    )


def test_robust_regression_handles_heavy_tailed_and_degenerate_data(spark):
    rng = np.random.default_rng(2)
    groups = {f"wild {n}": rng.standard_cauchy((2, 5 + n)) * 30 for n in range(8)}
    groups |= {
        "exact": [np.arange(6.0), 3 - 2 * np.arange(6.0)],
        "one x": [np.full(6, 0.1), np.arange(6.0)],
        "two x": [
            np.array([0.0, 0, 0, 0, 0, 1e6]),
            np.array([-90.0, -50, 50, 90, 99, 0]),
        ],
        "too few": [np.arange(4.0), np.arange(4.0)],
    }
    points = pd.concat(
        pd.DataFrame({"state": state, "x": x, "y": y})
        for state, (x, y) in groups.items()
    )
    points["county_name"] = points.index.astype(str)
    assert_minimal_huber_loss(fit_huber_lines(spark.createDataFrame(points)), points)


def assert_optimal_rates(
    rates: np.ndarray, loss: float, base_shares: np.ndarray, target_shares: np.ndarray
) -> None:
    residuals = base_shares @ rates - target_shares
    assert (rates >= 0).all() and rates.sum(axis=1) == pytest.approx(1)
    assert loss == pytest.approx((residuals**2).sum(), abs=1e-10)
    # The loss is convex, so its tangent plane gives an upper bound on the optimality gap.
    gradient = 2 * base_shares.T @ residuals
    assert (gradient * rates).sum() - gradient.min(axis=1).sum() <= 1e-4 * loss + 1e-9


def test_transfer_rates_are_optimal(spark, any_data):
    valid_counts_predicate = " AND ".join(
        f"dem_{year} >= 0 AND rep_{year} >= 0 AND dem_{year} + rep_{year} <= votes_{year}"
        for year in (2016, 2020)
    )
    pairs = query_duckdb(
        any_data, f"FROM ({COUNTY_PAIRS}) WHERE {valid_counts_predicate}"
    ).to_pandas()
    fits = (
        estimates.vote_transfer_rates(spark, any_data)
        .toPandas()
        .set_index(["state", "from_party"])
    )
    groups = {state: rows for state, rows in pairs.groupby("state") if len(rows) >= 10}
    assert len(fits) == 3 * len(groups) > 0
    for state, rows in groups.items():
        major_party_shares = (
            rows[[f"dem_{y}", f"rep_{y}"]].to_numpy() / rows[[f"votes_{y}"]].to_numpy()
            for y in (2016, 2020)
        )
        base_shares, target_shares = (
            np.column_stack([shares, 1 - shares.sum(axis=1)])
            for shares in major_party_shares
        )
        fit = fits.loc[state].loc[["DEMOCRAT", "REPUBLICAN", "OTHER"]]
        assert set(fit.n_counties) == {len(rows)}
        assert_optimal_rates(
            fit[["to_dem", "to_rep", "to_other"]].to_numpy(),
            fit.loss.iloc[0],
            base_shares,
            target_shares,
        )


@pytest.mark.parametrize("shape", ["varied", "no others", "all alike", "tiny others"])
@pytest.mark.parametrize("noise", [0.0, 0.3, 1.0])
def test_transfer_rates_are_optimal_for_degenerate_data(shape, noise):
    rng = np.random.default_rng(3)
    base_shares = rng.dirichlet([3, 3, 1], 40)
    base_shares = {
        "varied": base_shares,
        "no others": base_shares * [1, 1, 0],
        "all alike": base_shares[[0] * 40],
        "tiny others": base_shares * [1, 1, 1e-4],
    }[shape]
    base_shares = base_shares / base_shares.sum(axis=1, keepdims=True)
    true_rates = np.array([[0.9, 0.1, 0.0], [0.0, 1.0, 0.0], [0.5, 0.2, 0.3]])
    target_shares = (1 - noise) * base_shares @ true_rates + noise * rng.dirichlet(
        [1, 1, 1], 40
    )
    deltas = target_shares - base_shares
    assert_optimal_rates(
        *fit_transition_matrix(
            base_shares.T @ base_shares, base_shares.T @ deltas, (deltas**2).sum()
        ),
        base_shares,
        target_shares,
    )


def squared_distances(trajectories: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [trajectories[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((trajectories[:, None] - centroids) ** 2).sum(axis=2)


def test_cluster_inertia_is_close_to_best_local_kmeans_run(spark, any_data):
    records = query_share_records(any_data, range(2000, 2025, 4))
    assignments = collect_sorted_rows(
        estimates.county_trajectory_clusters(spark, any_data)
    )
    shares = np.stack(records["shares"])
    labels = np.array([row[3] for row in assignments])
    assert [row[:2] for row in assignments] == list(
        zip(records["state"], records["county_name"])
    )
    assert [row[2] for row in assignments] == pytest.approx(shares.mean(axis=1))
    assert set(labels) == set(range(5))

    trajectories = shares - shares.mean(axis=1, keepdims=True)
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(20):
        distances = (
            (trajectories[:, None] - rng.choice(trajectories, 5, replace=False)) ** 2
        ).sum(axis=2)
        for _ in range(30):
            distances = squared_distances(trajectories, distances.argmin(axis=1))
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    distances = squared_distances(trajectories, labels)
    assert distances[np.arange(len(trajectories)), labels].sum() <= 1.1 * best_inertia
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95


def test_clustering_recovers_rare_clusters_regardless_of_row_order(spark):
    rng = np.random.default_rng(4)
    true_labels = np.repeat(np.arange(5), [30_000, 9000, 900, 20, 3])
    trajectories = rng.uniform(20, 80, (5, 7))[true_labels] + rng.normal(
        0, 0.02, (len(true_labels), 7)
    )
    records_df = spark.createDataFrame(
        make_synthetic_records(trajectories + rng.uniform(-9, 9, (len(true_labels), 1)))
    )
    assignments = collect_sorted_rows(cluster_trajectories(records_df, 7))
    assert (
        len({(label, row[3]) for label, row in zip(true_labels, assignments)})
        == len({row[3] for row in assignments})
        == 5
    )
    assert assignments == collect_sorted_rows(
        cluster_trajectories(records_df.repartition(3, "shares"), 7)
    )


def test_equal_trajectories_share_a_cluster(spark):
    records = make_synthetic_records(
        np.array([[10.0, 20.0], [50.0, 60.0], [30.0, 30.0]])
    )
    first, second, third = (
        row[3]
        for row in collect_sorted_rows(
            cluster_trajectories(spark.createDataFrame(records), 2)
        )
    )
    assert first == second != third


def test_shift_estimates_outperform_median_baseline(spark, medium_data):
    records = query_share_records(medium_data, (2012, 2016, 2020))
    shifts = np.diff(np.stack(records["shares"]))[:, 1]
    held_out = records["votes_2016"] % 5 == 0
    predictions = collect_sorted_rows(
        estimates.county_shift_estimates(spark, medium_data)
    )
    assert [row[2] for row in predictions] == pytest.approx(shifts[held_out])
    mae = np.mean([abs(row[2] - row[3]) for row in predictions])
    assert mae <= 0.85 * np.abs(shifts[held_out] - np.median(shifts[~held_out])).mean()


def test_flip_probabilities_outperform_base_rate(spark, medium_data):
    pairs = query_duckdb(
        medium_data,
        f"""SELECT votes_2016 % 5 = 0 AS held_out, (dem_2016 > rep_2016) <> (dem_2020 > rep_2020) AS flipped
            FROM ({COUNTY_PAIRS}) WHERE dem_2016 <> rep_2016 AND dem_2020 <> rep_2020
            ORDER BY state, county_name""",
    ).to_pandas()
    flipped = pairs.flipped[pairs.held_out]
    base_rate = pairs.flipped[~pairs.held_out].mean()
    predictions = collect_sorted_rows(estimates.county_flip_model(spark, medium_data))
    assert [row[2] for row in predictions] == list(flipped)
    assert (
        np.mean([(row[3] - row[2]) ** 2 for row in predictions])
        <= 0.6 * ((flipped - base_rate) ** 2).mean()
    )


@pytest.mark.parametrize(
    "model", [forecasts.estimate_shifts, forecasts.flip_probabilities]
)
def test_held_out_outcomes_do_not_leak_into_forecasts(spark, untidy_data, model):
    history_df = JobInputs(spark, untidy_data).history
    held_out_df = history_df.where("year = 2016 AND total_votes % 5 = 0").select(
        *COUNTY_KEY, lit(True).alias("held")
    )
    is_held_out_outcome = (
        col("held") & (col("year") > 2016) & col("dem_share").between(0, 100)
    )
    halved_shares = {
        name: when(is_held_out_outcome, col(name) / 2).otherwise(col(name))
        for name in ("dem_share", "rep_share")
    }
    baseline = collect_sorted_rows(model(history_df))
    perturbed = collect_sorted_rows(
        model(
            history_df.join(held_out_df, COUNTY_KEY, "left").withColumns(halved_shares)
        )
    )
    assert len(baseline) > 10 and np.isfinite([row[3] for row in baseline]).all()
    assert [row[3] for row in perturbed] == pytest.approx(
        [row[3] for row in baseline], abs=1e-9
    )


def test_forecasts_with_zero_or_one_training_county(spark, tmp_path):
    def make_county_rows(state, total_votes):
        dem_votes_by_year = {2012: 30, 2016: 40, 2020: 50}
        return [
            row
            for year, dem_votes in dem_votes_by_year.items()
            for row in (
                result(year, state, "X", dem_votes, total_votes),
                result(year, state, "X", 45, total_votes, REP),
            )
        ]

    data_dir = append_to_tables(
        tmp_path, election_returns=make_county_rows("HELD", 100)
    )
    assert collect_sorted_rows(estimates.county_shift_estimates(spark, data_dir)) == [
        ("HELD", "X", 10.0, None)
    ]
    assert collect_sorted_rows(estimates.county_flip_model(spark, data_dir)) == [
        ("HELD", "X", True, None)
    ]
    append_to_tables(tmp_path, election_returns=make_county_rows("TRAIN", 128))
    assert collect_sorted_rows(estimates.county_shift_estimates(spark, data_dir)) == [
        ("HELD", "X", 10.0, pytest.approx(7.8125))
    ]
    assert collect_sorted_rows(estimates.county_flip_model(spark, data_dir)) == [
        ("HELD", "X", True, 1.0)
    ]


def test_priorities_favour_persuadable_and_mobilizable_votes_in_close_states(
    spark, tmp_path
):
    # (Democratic votes, total votes) for each year; the remaining votes are Republican.
    votes_by_county = {
        ("CLOSE", "SWINGING"): [(400, 1000), (500, 1000)],
        ("CLOSE", "STAYED HOME"): [(800, 1000), (400, 500)],
        ("CLOSE", "STEADY"): [(400, 1000), (600, 1500)],
        ("SAFE", "SWINGING"): [(700, 1000), (800, 1000)],
        ("SAFE", "FAULTY"): [(700, 1000), (8000, 1000)],
    }
    rows = [
        row
        for (state, county), counts in votes_by_county.items()
        for year, (dem_votes, total_votes) in zip((2016, 2020), counts)
        for row in (
            result(year, state, county, dem_votes, total_votes),
            result(year, state, county, total_votes - dem_votes, total_votes, REP),
        )
    ]
    presets = [
        {"region": region, "state": "CLOSE"} for region in ("West", "Swing States")
    ]
    ranked_df = estimates.investment_priorities(
        spark, append_to_tables(tmp_path, election_returns=rows, region_presets=presets)
    )
    assert collect_sorted_rows(
        ranked_df,
        "level",
        "rank",
        *COUNTY_KEY,
        "regions",
        "persuadable_votes",
        "mobilizable_votes",
    ) == [
        ("county", 1, "CLOSE", "STAYED HOME", "Swing States, West", 0, 300),
        ("county", 2, "CLOSE", "SWINGING", "Swing States, West", 200, 0),
        ("county", 3, "SAFE", "SWINGING", "", 200, 0),
        ("county", 4, "CLOSE", "STEADY", "Swing States, West", 0, 0),
        ("state", 1, "CLOSE", None, "Swing States, West", 200, 300),
        ("state", 2, "SAFE", None, "", 200, 0),
    ]


def test_state_priority_score_is_sum_of_county_scores(spark, any_data):
    ranked_pdf = (
        estimates.investment_priorities(spark, any_data).toPandas().sort_values("rank")
    )
    counties, states = (rows for _, rows in ranked_pdf.groupby("level"))
    for rows in (counties, states):
        assert (
            list(rows["rank"]) == list(range(1, len(rows) + 1))
            and rows.score.is_monotonic_decreasing
        )
    assert counties.groupby("state").score.sum().to_dict() == pytest.approx(
        dict(zip(states.state, states.score))
    )
