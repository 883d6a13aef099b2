"""Short-range forecast of daily delivered revenue with gradient-boosted trees.

The heavy part is the daily aggregate over all sales lines, which is
distributed. The daily series itself is one row per calendar day of the
data's span (bounded by the calendar, not by the data volume) and is
zero-filled from a generated date sequence. The model uses the day index,
weekday (Monday = 0), month and quarter; trees cannot extrapolate the day
index, so the trend beyond the last day is flat and the calendar pattern
carries the forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.sales import delivered_sales
from mercato.session import checkpointed

CALENDAR_FEATURES = ("day_index", "weekday", "month", "quarter")


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per purchase day, every day from the first to the last day with lines, 0 where none."""
    sales = delivered_sales(orders.select("order_id", "order_status", "order_purchase_timestamp"),
                            items.select("order_id", "price"))
    per_day = (sales.filter(F.col("order_purchase_timestamp").isNotNull())
               .groupBy(F.to_date("order_purchase_timestamp").alias("day"))
               .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("revenue")))
    span = per_day.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = span.select(F.explode(F.sequence("_first", "_last")).alias("day"), "_first")
    return (days.join(per_day, "day", "left")
            .select("day", F.datediff("day", "_first").alias("day_index"),
                    F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")))


def _calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "weekday": ((F.dayofweek("day") + 5) % 7).cast("double"),
        "month": F.month("day").cast("double"),
        "quarter": F.quarter("day").cast("double"),
        "day_index": F.col("day_index").cast("double"),
    })


def fit_forecast(daily: DataFrame, rounds: int = 60, depth: int = 4, step: float = 0.15, seed: int = 42) -> PipelineModel:
    """Fit the calendar model to a daily series."""
    known = _calendar(daily).persist()
    try:
        return Pipeline(stages=[
            VectorAssembler(inputCols=list(CALENDAR_FEATURES), outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="revenue", maxIter=rounds, maxDepth=depth,
                         stepSize=step, seed=seed),
        ]).fit(known)
    finally:
        known.unpersist()


def sales_forecast(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """Fit on the daily series and predict the ``horizon`` days after its last day; no rows for an empty series."""
    daily = checkpointed(daily)
    if daily.isEmpty():
        return daily.select("day", F.col("revenue").alias("forecast"))
    model = fit_forecast(daily)
    last = daily.agg(F.max("day").alias("_last"), F.max("day_index").alias("_idx"))
    future = last.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"), "_last", "_idx").select(
        F.date_add("_last", F.col("_k")).alias("day"), (F.col("_idx") + F.col("_k")).alias("day_index"))
    return (model.transform(_calendar(future))
            .select("day", F.col("prediction").alias("forecast")).orderBy("day"))


def sales_forecast_backtest(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast the last ``horizon`` known days from the days before them, beside their actual revenue.

    ``mean_abs_error`` is the mean absolute difference over all these days. A
    series without earlier days gives no rows.
    """
    daily = checkpointed(daily)
    last = daily.agg(F.max("day_index")).first()[0]
    if last is None or last < horizon:
        return daily.limit(0).select("day", F.col("revenue").alias("actual"), F.col("revenue").alias("forecast"),
                                     F.col("revenue").alias("mean_abs_error"))
    known = F.col("day_index") <= last - horizon
    tested = fit_forecast(daily.where(known)).transform(_calendar(daily.where(~known)))
    error = F.avg(F.abs(F.col("prediction") - F.col("revenue"))).over(Window.partitionBy())  # over ``horizon`` rows
    return tested.select("day", F.col("revenue").alias("actual"), F.col("prediction").alias("forecast"),
                         error.alias("mean_abs_error")).orderBy("day")
