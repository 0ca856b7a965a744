"""Forecast the number of usage records per service and day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    dayofweek,
    lit,
    when,
    zeroifnull,
)

from dialstar.business import BUSINESS_DATE
from dialstar.functions.amounts import safe_divide
from dialstar.functions.dates import day_of
from dialstar.operators.periods import Period, find_activity_start_date
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store

HORIZON_DAYS = 14
# By default, backtest on the end of the last complete month, where actuals are available.
BACKTEST_START = BUSINESS_DATE.replace(day=1) - timedelta(days=HORIZON_DAYS)

_HALF_LIFE_DAYS = 42


def forecast_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = BACKTEST_START,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily record counts per service from prior usage and return them with actuals.

    Error metrics per service are written to ``forecast_errors``.
    """
    staging = Staging(spark, data_dir)
    store = Store(spark, output_dir)
    horizon = Period(first_day, first_day + timedelta(days=days - 1))
    store.replace(
        "traffic_forecast", forecast_records(staging.usage, staging.services, horizon)
    )
    forecast = store.read("traffic_forecast")
    store.publish("forecast_errors", forecast_errors(forecast))
    return forecast


def forecast_records(
    usage: DataFrame, services: DataFrame, horizon: Period
) -> DataFrame:
    """Forecast records as mean network traffic for the weekday times the service's share.

    Both factors are exponentially weighted means over the full history. Weekly seasonality is
    estimated network-wide to reduce noise in the forecasts for low-volume services.
    """
    usage_date = col("usage_date")
    dated_usage = usage.withColumn("usage_date", day_of("usage_start"))
    daily_counts = materialize(dated_usage.groupBy("service_id", usage_date).count())
    history_start = find_activity_start_date(
        daily_counts.filter(usage_date < horizon.first), "usage_date", "count"
    )
    full_period = Period(history_start or horizon.first, horizon.last)
    service_days = (
        services.select("service_id", full_period.each_day().alias("usage_date"))
        .join(daily_counts, ["service_id", "usage_date"], "left")
        .withColumn("records", zeroifnull("count"))
        .withColumn("network", F.sum("records").over(Window.partitionBy(usage_date)))
    )
    service_window = Window.partitionBy("service_id")
    weekday_window = Window.partitionBy("service_id", dayofweek(usage_date))
    is_history = usage_date < horizon.first
    decay = F.pow(0.5, datediff(lit(horizon.first), usage_date) / _HALF_LIFE_DAYS)

    weight = col("weight")
    service_sum = F.sum(weight * col("records"))
    network_sum = F.sum(weight * col("network"))
    share = safe_divide(
        service_sum.over(service_window), network_sum.over(service_window)
    )
    weekday_mean = safe_divide(
        network_sum.over(weekday_window), F.sum(weight).over(weekday_window)
    )
    overall_mean = safe_divide(
        network_sum.over(service_window), F.sum(weight).over(service_window)
    )
    forecast = service_days.withColumn("weight", when(is_history, decay)).select(
        "service_id",
        usage_date,
        F.round(zeroifnull(share * coalesce(weekday_mean, overall_mean)), 6).alias(
            "forecast_records"
        ),
        col("records").alias("actual_records"),
    )
    return forecast.filter(usage_date >= horizon.first)


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute mean absolute error and total absolute error over actuals (WAPE) per service."""
    abs_error = F.abs(col("forecast_records") - col("actual_records"))
    return forecast.groupBy("service_id").agg(
        F.sum("actual_records").alias("actual_records"),
        F.sum("forecast_records").alias("forecast_records"),
        avg(abs_error).alias("mean_absolute_error"),
        safe_divide(F.sum(abs_error), F.sum("actual_records")).alias("relative_error"),
    )
