"""Forecast daily transaction counts per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    first,
    lead,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from tillwise.plans.transactions import read_ledger

# One month before the ledger's end date, so that the forecast can be backtested.
FORECAST_CUTOFF = date(2025, 5, 31)

# Half-lives in days of the exponential weights for the level and the weekly seasonality.
LEVEL_HALF_LIFE = 14
PATTERN_HALF_LIFE = 180


def build_daily_counts(
    transactions: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Count transactions per category and ``day`` (offset from ``cutoff``), filling missing days with zero.

    A category's series runs from its first sale through the horizon. Categories that start after the
    cutoff have no training data and are excluded.
    """
    daily_counts = (
        transactions.select(
            "merchant_category",
            datediff("transaction_date", lit(cutoff)).alias("sale_day"),
        )
        .filter(col("sale_day") <= horizon)
        .groupBy("merchant_category", "sale_day")
        .count()
    )
    category_window = Window.partitionBy("merchant_category").orderBy("sale_day")
    day_ranges = daily_counts.withColumns(
        {
            "first_day": first("sale_day").over(category_window),
            "quiet_until": lead("sale_day", 1, horizon + 1).over(category_window) - 1,
        }
    )
    return (
        day_ranges.filter("first_day <= 0")
        .withColumn("day", explode(sequence("sale_day", "quiet_until")))
        .selectExpr(
            "merchant_category", "day", "if(day = sale_day, count, 0) AS actual_count"
        )
    )


def forecast_demand(
    transactions: DataFrame, cutoff: date, horizon: int = 30
) -> DataFrame:
    """Return forecast and actual counts for each of the ``horizon`` days after ``cutoff``.

    The model is a level times a weekday factor, both exponentially weighted over the days up to the
    cutoff. ``baseline_count`` is a seasonal naive baseline that repeats the last week.
    """
    day, count = col("day"), col("actual_count")
    by_category = Window.partitionBy("merchant_category")
    by_weekday = Window.partitionBy("merchant_category", pmod(day, lit(7)))
    seasonal_weight, level_weight = (
        when(day <= 0, F.pow(2, day / half_life))
        for half_life in (PATTERN_HALF_LIFE, LEVEL_HALF_LIFE)
    )

    category_mean, weekday_mean = (
        try_divide(
            F.sum(seasonal_weight * count).over(w), F.sum(seasonal_weight).over(w)
        )
        for w in (by_category, by_weekday)
    )
    series = build_daily_counts(transactions, cutoff, horizon).withColumn(
        "usual", coalesce(weekday_mean, category_mean)
    )
    level = try_divide(
        F.sum(level_weight * count).over(by_category),
        F.sum(level_weight * col("usual")).over(by_category),
    )
    return series.select(
        "merchant_category",
        date_add(lit(cutoff), day).alias("forecast_date"),
        count,
        F.sum(when(day.between(-6, 0), count).otherwise(0))
        .over(by_weekday)
        .alias("baseline_count"),
        (coalesce(level, lit(0.0)) * col("usual")).alias("forecast_count"),
    ).filter(col("forecast_date") > lit(cutoff))


def run_category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_CUTOFF,
    horizon: int = 30,
) -> DataFrame:
    """Forecast a month of daily transactions per category, alongside the actual counts."""
    return forecast_demand(read_ledger(spark, data_dir), cutoff, horizon)
