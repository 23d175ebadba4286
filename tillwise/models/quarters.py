"""Predict each member's lapse (churn) probability and spend for the next quarter.

Models are trained on member features as of one quarter before the cutoff, whose labels are known by the
cutoff, and applied to features as of the cutoff. Later rows only supply the actual outcome that is
returned alongside the prediction.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tillwise.functions.numbers import logistic, money_total
from tillwise.plans.transactions import read_ledger
from tillwise.sources.scratch import checkpointed

# One quarter before the ledger's end date, so that predictions can be backtested.
BACKTEST_CUTOFF = date(2025, 3, 31)

QUARTER_DAYS = 91
# Smoothing added to every member's observed span, so that one purchase yesterday does not imply one per day.
PRIOR_DAYS = 30


def quarter_end(cutoff: date, offset: int) -> Column:
    """Return the last day of the three-month period that ends ``offset`` periods after ``cutoff``."""
    return expr(f"add_months(DATE '{cutoff}' + 1, {3 * offset}) - 1")


def in_quarter(cutoff: date, offset: int) -> Column:
    """Check whether a transaction is in the quarter at ``offset``: 0 ends on ``cutoff``, and 1 follows it."""
    day = col("transaction_date")
    return (day > quarter_end(cutoff, offset - 1)) & (
        day <= quarter_end(cutoff, offset)
    )


def _quarter_features(cutoff: date, offset: int) -> Column:
    """Aggregate a member's features as of the end of a quarter, with labels from the next quarter."""
    age_days = datediff(quarter_end(cutoff, offset), "transaction_date")
    observed_age = when(age_days >= 0, age_days)
    in_previous, in_current, in_next = (
        in_quarter(cutoff, offset + step) for step in (-1, 0, 1)
    )
    return struct(
        F.min(observed_age).alias("recency"),
        F.max(observed_age).alias("tenure"),
        count(observed_age).alias("purchases"),
        count_if(observed_age < 30).alias("month_purchases"),
        count_if(in_current).alias("quarter_purchases"),
        count_if(in_previous).alias("earlier_purchases"),
        money_total(where=age_days >= 0).alias("lifetime_amount"),
        money_total(where=in_current).alias("previous_amount"),
        money_total(where=in_next).alias("actual_amount"),
        (~bool_or(in_next)).alias("lapsed"),
    )


def build_member_features(
    transactions: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Build the training and scoring feature sets in a single pass over the transactions."""
    members = checkpointed(
        transactions.filter(col("transaction_date") <= quarter_end(cutoff, 1))
        .groupBy("gid")
        .agg(
            _quarter_features(cutoff, -1).alias("earlier"),
            _quarter_features(cutoff, 0).alias("current"),
        )
    )
    training, scoring = (
        members.select("gid", f"{period}.*").filter("purchases > 0")
        for period in ("earlier", "current")
    )
    return training, scoring


def _purchase_rate() -> Column:
    """Return the smoothed purchases per day between a member's first and last purchase."""
    return col("purchases") / (col("tenure") - col("recency") + PRIOR_DAYS)


def _expected_missed_purchases() -> Column:
    """Return the number of purchases expected since a member's last one, given their purchase rate."""
    return _purchase_rate() * col("recency")


def _linear_predictor(
    features: Sequence[Column], coefficients: Iterable[float]
) -> Column:
    """Express a fitted linear model as a column expression, which unlike ``transform`` stays in Spark codegen."""
    return sum(
        feature * float(weight)
        for feature, weight in zip(features, coefficients, strict=True)
    )


def predict_lapses(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Predict each member's probability of making no purchase next quarter, using logistic regression.

    The probability defaults to 0.5 when there is no training data.
    """
    training, scoring = build_member_features(transactions, cutoff)
    count_cols = (
        "recency",
        "tenure",
        "purchases",
        "month_purchases",
        "quarter_purchases",
        "earlier_purchases",
    )
    missed = _expected_missed_purchases()
    features = [
        *map(log1p, count_cols),
        log(_purchase_rate()),
        log1p(missed),
        least(missed, lit(10)),
    ]
    log_odds = lit(0.0)
    if not training.isEmpty():
        examples = training.select(
            array_to_vector(array(*features)), col("lapsed").cast("double")
        )
        estimator = LogisticRegression(
            family="binomial", regParam=0.001, maxIter=30, tol=1e-4
        )
        model = estimator.fit(examples.toDF("features", "label"))
        log_odds = (
            _linear_predictor(features, model.coefficients.toArray()) + model.intercept
        )
    return scoring.select(
        "gid", "recency", "lapsed", logistic(log_odds).alias("lapse_probability")
    )


def predict_spend(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Predict each member's next-quarter spend by linear regression on their long-term and recent spend.

    Every feature is proportional to a member's spend and there is no intercept, so one model fits both
    occasional shoppers and the house card. Sample weights compensate for errors growing with spend. With
    no training data, the estimate falls back to the long-term run rate.
    """
    training, scoring = build_member_features(transactions, cutoff)
    # Falls from near 1 to near 0 around three missed purchases.
    p_active = logistic(3 - _expected_missed_purchases())
    # Rises from 0 towards 1 as the last quarter's purchases become a reliable sample.
    reliability = col("quarter_purchases") / (col("quarter_purchases") + 20)
    run_rate = (
        p_active * col("lifetime_amount") * QUARTER_DAYS / (col("tenure") + PRIOR_DAYS)
    )
    recent_spend = p_active * col("previous_amount")
    features = [
        run_rate * (1 - reliability),
        run_rate * reliability,
        recent_spend * reliability,
    ]
    estimate = run_rate
    if not training.filter("actual_amount > 0").isEmpty():
        examples = training.select(
            array_to_vector(array(*features)).alias("features"),
            col("actual_amount").cast("double").alias("label"),
            (1 / (1 + F.abs(run_rate))).alias("weight"),
        )
        model = LinearRegression(
            fitIntercept=False, weightCol="weight", solver="normal"
        ).fit(examples)
        estimate = _linear_predictor(features, model.coefficients.toArray())
    predicted = greatest(estimate, lit(0.0)).alias("predicted_amount")
    return scoring.select("gid", "previous_amount", "actual_amount", predicted)


def run_lapse_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict which members will make no purchase next quarter, alongside the actual outcome."""
    return predict_lapses(read_ledger(spark, data_dir), cutoff)


def run_next_quarter_spend(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict every member's spend next quarter, alongside the actual spend."""
    return predict_spend(read_ledger(spark, data_dir), cutoff)
