"""Estimate the probability that a member is still active with the BG/NBD model (Fader, Hardie and Lee, 2005).

Each member has a gamma(r, alpha) distributed daily purchase rate and a beta(a, b) distributed probability of
churning after each repeat purchase. The four parameters are fitted by maximum likelihood over all members.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from datetime import date
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, log, when

from tillwise.functions.dates import is_on_or_before, days_until
from tillwise.functions.numbers import logistic
from tillwise.parameters import LEDGER_CLOSE
from tillwise.plans.transactions import read_ledger
from tillwise.sources.scratch import checkpointed

MAX_STEPS = 60
# The fit has converged when the next step's predicted gain in mean log-likelihood is below this threshold.
TOLERANCE = 1e-5

_PROBE_STEP_SIZE = 0.01
_LOG_LIMIT = 16.0


class Parameters(NamedTuple):
    """BG/NBD parameters: gamma(r, alpha) for the daily purchase rate and beta(a, b) for the churn probability."""

    r: float
    alpha: float
    a: float
    b: float


INITIAL_PARAMETERS = Parameters(r=1.0, alpha=10.0, a=1.0, b=5.0)


def build_purchase_histories(transactions: DataFrame, as_of: date) -> DataFrame:
    """Count each member's repeat purchase days, and the days from their first purchase to the last and to ``as_of``."""
    purchase_date = col("transaction_date")
    purchase_days = (
        transactions.where(is_on_or_before(as_of))
        .select("gid", purchase_date)
        .distinct()
    )
    return purchase_days.groupBy("gid").agg(
        (count("*") - 1).alias("repeat_days"),
        datediff(F.max(purchase_date), F.min(purchase_date)).alias("last_offset"),
        days_until(as_of, F.min(purchase_date)).alias("age_days"),
    )


def compute_mean_log_likelihoods(
    history_counts: DataFrame, candidates: np.ndarray
) -> np.ndarray:
    """Compute the mean log-likelihood per member for each row of parameters in one pass over ``history_counts``."""
    r, alpha, a, b = candidates.T[:, :, None]

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        member_count, sums = 0, np.zeros(len(candidates))
        for batch in batches:
            x, t_x, age, weight = (
                batch[["repeat_days", "last_offset", "age_days", "count"]].to_numpy().T
            )
            # The gamma and beta function ratios reduce to products over the repeat purchases.
            j = np.arange(x.max())
            log_products = np.pad(
                np.log((r + j) * (b + j) / (a + b + j)).cumsum(axis=1), ((0, 0), (1, 0))
            )
            log_alive = -(r + x) * np.log1p(age / alpha)
            log_churned = np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log1p(
                t_x / alpha
            )
            log_marginal = np.where(
                x > 0, np.logaddexp(log_alive, log_churned), log_alive
            )
            sums += (log_products[:, x] - x * np.log(alpha) + log_marginal) @ weight
            member_count += weight.sum()
        yield pd.DataFrame({"members": [member_count], "sums": [sums]})

    partial_sums = history_counts.mapInPandas(
        compute_partial_sums, "members bigint, sums array<double>"
    ).collect()
    total = sum((np.array(row.sums) for row in partial_sums), np.zeros(len(candidates)))
    return total / max(1, sum(row.members for row in partial_sums))


def _maximise(
    objective: Callable[[np.ndarray], np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Maximise ``objective`` with a trust-region Newton method, calling it once per iteration.

    The gradient and Hessian are estimated by fitting a quadratic to points sampled around the current one.
    """
    n_dims = len(start)
    pairs = list(combinations_with_replacement(range(n_dims), 2))
    directions = (
        np.array([np.isin(range(n_dims), pair) for pair in pairs]) * _PROBE_STEP_SIZE
    )
    offsets = np.vstack([np.zeros(n_dims), directions, -directions])
    design_matrix = np.hstack(
        [
            offsets,
            np.einsum("pi,pj->pij", offsets, offsets).reshape(len(offsets), -1) / 2,
        ]
    )

    best = start
    best_value = -np.inf
    trial = start
    step = np.zeros(n_dims)
    radius = 2.0
    for _ in range(MAX_STEPS):
        values = objective(trial + offsets)
        if values[0] > best_value:
            best, best_value = trial, values[0]
            gradient, hessian = np.split(
                np.linalg.lstsq(design_matrix, values - values[0])[0], [n_dims]
            )
            eigenvalues, eigenvectors = np.linalg.eigh(hessian.reshape(n_dims, n_dims))
            step = eigenvectors @ (
                eigenvectors.T @ gradient / np.abs(eigenvalues).clip(min=1e-6)
            )
            radius = min(2.0, radius * 2)
        else:
            radius = min(radius, np.linalg.norm(step)) / 4
        clipped_step = step * radius / max(radius, np.linalg.norm(step))
        trial = (best + clipped_step).clip(-_LOG_LIMIT, _LOG_LIMIT)
        if gradient @ (trial - best) < TOLERANCE:
            return best
    warnings.warn(
        f"the repeat-buying model did not converge in {MAX_STEPS} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return best


def fit(histories: DataFrame) -> Parameters:
    """Fit the parameters by maximum likelihood. If the fit does not converge, warn and return the best found.

    Identical histories are pre-aggregated, so the number of rows in each pass is bounded by the date range.
    """
    counts = checkpointed(
        histories.groupBy("repeat_days", "last_offset", "age_days").count()
    )
    log_params = _maximise(
        lambda points: compute_mean_log_likelihoods(counts, np.exp(points)),
        np.log(INITIAL_PARAMETERS),
    )
    return Parameters(*np.exp(log_params).tolist())


def alive_probability(model: Parameters) -> Column:
    """Compute P(alive) from the log-odds of churn, which avoids overflow for daily shoppers."""
    x = col("repeat_days")
    log_age_ratio = log(
        (model.alpha + col("age_days")) / (model.alpha + col("last_offset"))
    )
    log_odds = log(model.a / (model.b + (x - 1))) + (model.r + x) * log_age_ratio
    return when(x == 0, 1.0).otherwise(logistic(-log_odds))


def score_alive(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return each member's purchase history with the fitted parameters and their probability of being active."""
    histories = checkpointed(build_purchase_histories(transactions, as_of))
    model = fit(histories)
    param_columns = {
        f"param_{name}": lit(value) for name, value in model._asdict().items()
    }
    return histories.withColumns(
        {**param_columns, "alive_probability": alive_probability(model)}
    )


def run_member_alive_model(
    spark: SparkSession, data_dir: str, as_of: date = LEDGER_CLOSE.as_of
) -> DataFrame:
    """Score members to distinguish churned customers from infrequent buyers."""
    return score_alive(read_ledger(spark, data_dir), as_of)
