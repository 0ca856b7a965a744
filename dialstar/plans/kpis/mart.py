"""Build and publish the KPI mart tables used by dashboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from dialstar.business import BUSINESS_DATE
from dialstar.operators.periods import Period
from dialstar.plans.kpis import network_usage, revenue, subscriber_base
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.full_load import open_or_load_warehouse
from dialstar.plans.warehouse.star import Star, StoredStar
from dialstar.session import run_concurrently
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store


def refresh_kpi_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mart_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Publish the six KPI tables from a single warehouse snapshot and return the scorecard."""
    star = StoredStar(open_or_load_warehouse(spark, data_dir, warehouse_dir))
    mart = Store(spark, mart_dir)
    period = subscriber_base.reporting_period(as_of)
    publish_kpis(mart, star, Staging(spark, data_dir).customers, period)
    return scorecard(mart)


def publish_kpis(mart: Store, star: Star, customers: DataFrame, period: Period) -> None:
    """Replace all six KPI tables atomically. A failed refresh keeps the previous versions."""
    subscribers = materialize(subscriber_base.active_subscribers(customers, period))

    def write_revenue() -> None:
        mart.replace("revenue_by_product_region", revenue.product_region_revenue(star))
        # This aggregate counts every fact exactly once, so reuse it to avoid rescanning the facts.
        product_revenue = mart.read("revenue_by_product_region")
        mart.replace(
            "monthly_arpu", revenue.revenue_per_subscriber(product_revenue, subscribers)
        )

    def write_usage() -> None:
        mart.replace(
            "minutes_of_use", network_usage.monthly_minutes(star.usage, subscribers)
        )
        mart.replace(
            "data_usage", network_usage.monthly_megabytes(star.usage, subscribers)
        )

    def write_subscribers() -> None:
        mart.replace(
            "monthly_churn_rate", subscriber_base.churn_by_month(customers, period)
        )
        mart.replace("new_subscribers", subscriber_base.activations(customers))

    run_concurrently(mart.spark, [write_revenue, write_usage, write_subscribers])
    mart.commit()


def scorecard(mart: Store) -> DataFrame:
    """Return the headline KPIs from a published mart, one row per month."""
    monthly_activations = (
        mart.read("new_subscribers")
        .groupBy("month")
        .agg(F.sum("new_subscribers").alias("new_subscribers"))
    )
    return (
        mart.read("monthly_arpu")
        .join(mart.read("monthly_churn_rate"), "month")
        .join(
            mart.read("minutes_of_use").select("month", "minutes_per_subscriber"),
            "month",
        )
        .join(
            mart.read("data_usage").select("month", "megabytes_per_subscriber"), "month"
        )
        .join(monthly_activations, "month", "left")
        .select(
            "month",
            "active_subscribers",
            zeroifnull("new_subscribers").alias("new_subscribers"),
            "churned",
            "churn_rate",
            "revenue",
            "arpu",
            "minutes_per_subscriber",
            "megabytes_per_subscriber",
        )
    )
