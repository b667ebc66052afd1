"""Daily invoice volume forecasts per store."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import sale_date
from tillflow.storage.scratch import materialize

HALF_LIFE_DAYS = 42


def compute_daily_demand(invoices: DataFrame) -> DataFrame:
    """Count distinct invoice numbers as ``demand`` per store and ``sale_date``."""
    dated_invoices = invoices.withColumn("sale_date", sale_date())
    return dated_invoices.groupBy("StoreID", "sale_date").agg(
        F.expr("count(DISTINCT InvoiceNumber) AS demand")
    )


def forecast_demand(
    invoices: DataFrame,
    stores: DataFrame,
    first_day: date,
    weeks: int = 7,
    days: int = 7,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` demand per store and day, starting at ``first_day``.

    The model is trained on the preceding ``weeks``. Daily demand for a single store is too noisy
    to fit, so weekly seasonality and trend are estimated for the whole chain, then scaled by each
    store's share of chain demand. The share is exponentially weighted towards recent days.
    """
    training_days = 7 * weeks
    training_start = first_day - timedelta(days=training_days)
    demand = materialize(
        compute_daily_demand(invoices)
        .select(
            "StoreID",
            F.datediff("sale_date", F.lit(training_start)).alias("day"),
            "demand",
        )
        .filter(f"day >= 0 AND day < {training_days + days}")
    )
    history = demand.filter(f"day < {training_days}")
    chain_demand = dict(history.groupBy("day").sum("demand").collect())
    chain_forecast = _forecast_chain_demand(
        np.array([chain_demand.get(day, 0) for day in range(training_days)]), days
    )
    weights = 2 ** (np.arange(training_days) / HALF_LIFE_DAYS)
    chain_total = float(weights @ chain_forecast[:training_days])
    store_total = F.sum(F.col("demand") * F.lit(weights.tolist())[F.col("day")])
    shares = history.groupBy("StoreID").agg(
        F.try_divide(store_total, F.lit(chain_total)).alias("share")
    )
    horizon_sql = (
        f"explode(sequence({training_days}, {training_days + days - 1})) AS day"
    )
    return (
        stores.join(shares, "StoreID", "left")
        .selectExpr("StoreID", "nvl(share, 0) AS share", horizon_sql)
        .join(demand, ["StoreID", "day"], "left")
        .select(
            "StoreID",
            F.date_add(F.lit(training_start), "day").alias("sale_date"),
            F.expr("nvl(demand, 0) AS actual"),
            (F.col("share") * F.lit(chain_forecast.tolist())[F.col("day")]).alias(
                "forecast"
            ),
        )
    )


def _forecast_chain_demand(daily_demand: np.ndarray, days_ahead: int) -> np.ndarray:
    """Return fitted and forecast chain demand as weekly trend times day-of-week seasonality."""
    by_week = daily_demand.reshape(-1, 7).astype(float)
    seasonality = by_week.sum(axis=0) / max(by_week.sum(), 1.0)
    trend = np.polyfit(
        np.arange(len(by_week)), by_week.sum(axis=1), min(1, len(by_week) - 1)
    )
    day_index = np.arange(len(daily_demand) + days_ahead)
    return (
        np.maximum(np.polyval(trend, day_index // 7), 0.0) * seasonality[day_index % 7]
    )
