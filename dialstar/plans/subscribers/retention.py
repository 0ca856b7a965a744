"""Retention and survival analysis. Pre-aggregating customers by date keeps later steps small."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    lit,
    product,
    when,
)

from dialstar.business import BUSINESS_DATE
from dialstar.functions.amounts import safe_divide
from dialstar.functions.dates import previous_month_end, month_start
from dialstar.operators.periods import explode_months
from dialstar.plans.staging.cleanse import Staging


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute retention for each monthly activation cohort at the end of each complete month."""
    return retention_by_cohort(
        Staging(spark, data_dir).customers, previous_month_end(as_of)
    )


def subscriber_survival(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability by customer type and tenure."""
    return survival_curves(Staging(spark, data_dir).customers, as_of)


def retention_by_cohort(customers: DataFrame, end_date: date) -> DataFrame:
    """Return one row per cohort and month since activation, through the month of ``end_date``."""
    cohort_counts = customers.groupBy(
        month_start("activation_date").alias("cohort_month"),
        month_start("deactivation_date").alias("left_in"),
    ).agg(count("*").alias("customers"))
    is_retained = col("left_in").isNull() | (col("left_in") > col("month"))
    return (
        explode_months(cohort_counts, col("cohort_month"), lit(end_date))
        .groupBy("cohort_month", col("month_number").alias("months_since"))
        .agg(
            F.sum("customers").alias("cohort_size"),
            F.sum(when(is_retained, col("customers")).otherwise(0)).alias("retained"),
        )
        .withColumn("retention_rate", safe_divide("retained", "cohort_size"))
    )


def with_tenure(customers: DataFrame, as_of: date) -> DataFrame:
    """Add ``has_left`` and ``tenure_days`` as of a date, dropping rows with negative tenure."""
    end_date = least("deactivation_date", lit(as_of))
    observed = customers.withColumns(
        {
            "has_left": coalesce(col("deactivation_date") <= as_of, lit(False)),
            "tenure_days": datediff(end_date, "activation_date"),
        }
    )
    return observed.filter(col("tenure_days") >= 0)


def survival_curves(customers: DataFrame, as_of: date) -> DataFrame:
    """Return one row per customer type and tenure at which churn occurred.

    Active customers are right-censored: they count as at risk up to their current tenure.
    """
    counts = (
        with_tenure(customers, as_of)
        .groupBy("customer_type", "tenure_days")
        .agg(count("*").alias("customers"), count_if("has_left").alias("churned"))
    )
    type_window = Window.partitionBy("customer_type")
    at_risk = F.sum("customers").over(type_window.orderBy(desc("tenure_days")))
    survival = product(1 - safe_divide("churned", "at_risk")).over(
        type_window.orderBy("tenure_days")
    )
    return (
        counts.select(
            "customer_type", "tenure_days", at_risk.alias("at_risk"), "churned"
        )
        .filter(col("churned") > 0)
        .withColumn("survival", survival)
    )
