"""Test the member models against brute-force references, holdout outcomes and sparse histories."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_matches_sql, run_duckdb_query, to_sorted_rows
from tests.rows import BOB, make_source_df, member, sale
from tillwise.models import demand, quarters, repeat_buying, similarity, sql
from tillwise.plans.transactions import read_ledger
from tillwise.reports.sql import MEMBER_SCORES_SQL

CUTOFF = quarters.BACKTEST_CUTOFF
AS_OF = date(2025, 6, 30)


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_lookalikes_approximate_exact_nearest_neighbours(spark, any_dir):
    spend = run_duckdb_query(any_dir, sql.SPEND_PROFILES_SQL)
    profiles = (
        spend.to_pandas()
        .pivot(index="gid", columns="merchant_name", values="spend")
        .fillna(0)
    )
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    fifth_best = np.array(
        [np.partition(unit_vectors @ row, -6)[-6] for row in unit_vectors]
    )

    result_pdf = (
        similarity.run_lookalike_members(spark, any_dir)
        .toPandas()
        .sort_values(["gid", "neighbour_rank"])
    )
    member_idx, neighbour_idx = (
        profiles.index.get_indexer(result_pdf[name])
        for name in ("gid", "neighbour_gid")
    )
    assert result_pdf.neighbour_rank.tolist() == [1, 2, 3, 4, 5] * len(profiles)
    assert (member_idx != neighbour_idx).all() and not result_pdf.duplicated(
        ["gid", "neighbour_gid"]
    ).any()
    assert np.allclose(
        result_pdf.similarity,
        (unit_vectors[member_idx] * unit_vectors[neighbour_idx]).sum(axis=1),
        rtol=0,
        atol=1e-9,
    )
    assert (np.diff(result_pdf.similarity.to_numpy().reshape(-1, 5)) <= 0).all()
    assert (result_pdf.similarity >= fifth_best[member_idx] - 0.01).mean() >= 0.97


def test_clusters_are_compact_and_stable(spark, data_dir):
    result_df = similarity.run_member_clusters(spark, data_dir)
    rfm_sql = f"SELECT gid, recency, frequency, monetary FROM ({MEMBER_SCORES_SQL})"
    assert_matches_sql(result_df.drop("cluster_id"), data_dir, rfm_sql)
    result_pdf = result_df.toPandas()
    points = np.column_stack(
        [
            result_pdf.recency,
            np.log1p(result_pdf.frequency),
            np.log1p(result_pdf.monetary),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result_pdf.cluster_id) == set(range(5))
    centroids = np.array(
        [points[result_pdf.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == result_pdf.cluster_id
    ).mean() >= 0.97
    assert ((points - centroids[result_pdf.cluster_id]) ** 2).sum() <= 0.25 * (
        points**2
    ).sum()


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_few_distinct_points_each_get_a_cluster(spark, distinct):
    rfm_df = spark.range(distinct * 700).selectExpr(
        "string(id) AS gid",
        f"int(least(id, {distinct} - 1)) AS recency",
        "0L AS frequency",
        "7L AS monetary",
    )
    pairs = set(
        to_sorted_rows(
            similarity.cluster_members(rfm_df).select("recency", "cluster_id")
        )
    )
    assert len(pairs) == len({cluster for _, cluster in pairs}) == distinct


def test_recommendations_are_new_active_merchants_and_beat_random_baseline(
    spark, any_dir, awkward_dir
):
    candidates = run_duckdb_query(any_dir, sql.CANDIDATE_OFFERS_SQL).to_pandas()
    result_pdf = (
        similarity.run_merchant_recommendations(spark, any_dir)
        .toPandas()
        .sort_values(["gid", "offer_rank"])
    )
    member_stats = candidates.groupby("gid").hit.agg(["size", "mean"])
    offer_counts = member_stats["size"].clip(upper=3)
    assert result_pdf.offer_rank.tolist() == [
        rank for count in offer_counts for rank in range(1, count + 1)
    ]
    assert (
        result_pdf.groupby("gid").score.is_monotonic_decreasing.all()
        and np.isfinite(result_pdf.score).all()
    )
    matched_pdf = result_pdf.merge(candidates, validate="1:1")
    assert (
        len(matched_pdf) == len(result_pdf)
        and (matched_pdf.hit == matched_pdf.bought_later).all()
    )
    if any_dir != awkward_dir:
        assert (
            result_pdf.bought_later.sum()
            >= 2 * (offer_counts * member_stats["mean"]).sum()
        )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_lapse_probabilities_beat_recency_and_constant_baselines(spark, data_dir):
    result_df = quarters.run_lapse_prediction(spark, data_dir)
    assert_matches_sql(
        result_df.drop("lapse_probability"), data_dir, sql.OBSERVED_LAPSES_SQL
    )
    pdf = result_df.toPandas()
    assert pdf.lapse_probability.between(0, 1).all()
    assert compute_roc_auc(pdf.lapse_probability, pdf.lapsed) >= compute_roc_auc(
        pdf.recency, pdf.lapsed
    )
    assert ((pdf.lapse_probability - pdf.lapsed) ** 2).mean() <= 0.45 * pdf.lapsed.var(
        ddof=0
    )


def test_predicted_spend_beats_previous_quarter_baseline(spark, data_dir):
    result_df = quarters.run_next_quarter_spend(spark, data_dir)
    assert_matches_sql(
        result_df.drop("predicted_amount"), data_dir, sql.OBSERVED_SPEND_SQL
    )
    previous, actual, predicted = result_df.drop("gid").toPandas().to_numpy(float).T
    assert (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() <= np.abs(previous - actual).mean()


def test_demand_forecast_beats_previous_week_baseline(spark, data_dir):
    result_df = demand.run_category_demand_forecast(spark, data_dir)
    assert_matches_sql(
        result_df.drop("forecast_count"), data_dir, sql.OBSERVED_DEMAND_SQL
    )
    actual, baseline, forecast = (
        result_df.select(result_df.columns[2:]).toPandas().to_numpy(float).T
    )
    assert (forecast >= 0).all()
    assert np.abs(forecast - actual).sum() <= 0.9 * np.abs(baseline - actual).sum()


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [
        (quarters.predict_lapses, ["lapsed"]),
        (quarters.predict_spend, ["actual_amount"]),
        (similarity.recommend_merchants, ["bought_later"]),
        (demand.forecast_demand, ["actual_count"]),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, sample_dir, model, outcomes
):
    ledger_df = read_ledger(spark, sample_dir)
    history_df = ledger_df.where(col("transaction_date") <= lit(CUTOFF))
    actual, expected = (
        to_sorted_rows(model(df, CUTOFF).drop(*outcomes))
        for df in (ledger_df, history_df)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-6
    )


SPARSE_HISTORIES = {
    "no rows": [],
    "nothing to learn from": [
        sale(on="2025-03-31"),
        sale(BOB, on="2025-04-01"),
        sale(member(3), on=None),
    ],
    "everyone lapsed": [sale(on="2020-01-01"), sale(BOB, on="2020-01-01", number=None)],
    "nobody lapsed": [sale(on="2024-12-31"), sale(on="2025-01-01")],
}


@pytest.mark.parametrize("rows", SPARSE_HISTORIES.values(), ids=SPARSE_HISTORIES)
@pytest.mark.parametrize(
    "model",
    [
        quarters.predict_lapses,
        quarters.predict_spend,
        repeat_buying.score_alive,
        demand.forecast_demand,
    ],
)
def test_sparse_histories_yield_finite_non_negative_predictions(spark, model, rows):
    predictions = to_sorted_rows(model(make_source_df(spark, "ledger", rows), CUTOFF))
    assert bool(predictions) == bool(rows)
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in predictions)


def reference_log_likelihood(
    histories: list[tuple], r: float, alpha: float, a: float, b: float
) -> float:
    total = 0.0
    for x, t_x, age in histories:
        gamma_term = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
        beta_term = (
            math.lgamma(a + b)
            + math.lgamma(b + x)
            - math.lgamma(b)
            - math.lgamma(a + b + x)
        )
        dropout_term = (
            math.log(a / (b + x - 1)) - (r + x) * math.log(alpha + t_x)
            if x
            else -math.inf
        )
        total += (
            gamma_term
            + beta_term
            + np.logaddexp(-(r + x) * math.log(alpha + age), dropout_term)
        )
    return total / len(histories)


def test_repeat_buying_fit_maximises_likelihood_and_probabilities_match_formula(
    spark, any_dir
):
    result_df = repeat_buying.run_member_alive_model(spark, any_dir)
    assert_matches_sql(
        result_df.select(result_df.columns[:4]), any_dir, sql.PURCHASE_HISTORIES_SQL
    )
    rows = to_sorted_rows(result_df)
    ((r, alpha, a, b),) = {row[4:8] for row in rows}
    histories = [row[1:4] for row in rows]
    fitted_log_likelihood = reference_log_likelihood(histories, r, alpha, a, b)
    rng = np.random.default_rng(0)
    for noise_scale in np.repeat([0.03, 0.3, 2], 12):
        perturbed_params = np.array([r, alpha, a, b]) * np.exp(
            rng.normal(0, noise_scale, 4)
        )
        assert (
            reference_log_likelihood(histories, *perturbed_params)
            <= fitted_log_likelihood + 1e-4
        )
    for (x, t_x, age), row in zip(histories, rows):
        log_odds = (
            math.log(a / (b + x - 1))
            + (r + x) * math.log((alpha + age) / (alpha + t_x))
            if x
            else -math.inf
        )
        assert row[8] == pytest.approx(math.exp(-np.logaddexp(0, log_odds)), abs=1e-9)


def test_repeat_buying_fit_recovers_parameters_from_simulated_data(spark):
    true_params = repeat_buying.Parameters(0.4, 25.0, 0.9, 2.5)
    rng = np.random.default_rng(1)
    histories = []
    for age in rng.integers(300, 900, 20_000).tolist():
        repeats = min(rng.geometric(rng.beta(true_params.a, true_params.b)), 500)
        days = rng.exponential(
            1 / rng.gamma(true_params.r, 1 / true_params.alpha), repeats
        ).cumsum()
        histories.append(
            (int((days <= age).sum()), round(days[days <= age].max(initial=0)), age)
        )
    fitted_params = repeat_buying.fit(
        spark.createDataFrame(histories, ["repeat_days", "last_offset", "age_days"])
    )
    assert fitted_params == pytest.approx(true_params, rel=0.15)


def test_alive_probability_is_zero_without_overflow_for_long_inactive_daily_shopper(
    spark,
):
    inactive_df = spark.range(1).selectExpr(
        "100000L AS repeat_days", "100000 AS last_offset", "900000 AS age_days"
    )
    assert (
        inactive_df.select(
            repeat_buying.alive_probability(repeat_buying.INITIAL_PARAMETERS)
        ).first()[0]
        == 0
    )


def test_fit_warns_on_non_convergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(repeat_buying, "MAX_STEPS", 1)
    with pytest.warns(RuntimeWarning, match="did not converge"):
        repeat_buying.run_member_alive_model(spark, sample_dir)
