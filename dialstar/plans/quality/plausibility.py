"""Business rule checks for implausible values that schema constraints do not catch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr

from dialstar.operators.constraints import count_violations
from dialstar.operators.latest import latest_per_key
from dialstar.operators.stacking import with_labels, union_by_name
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.schemas import STG_BILLING, STG_CDR, STG_CUSTOMER

MAX_CONNECTION_HOURS = 24
MAX_DELAY_DAYS = 365
# Per-record limit for any unit: about two years of call minutes or a terabyte of data.
MAX_QUANTITY = 1_000_000


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business rule violations in the latest customer, invoice and usage record per id."""
    staging = Staging(spark, data_dir)
    usage = staging.without_overruled(STG_CDR, staging.read(STG_CDR))
    checks = (
        (STG_CUSTOMER, staging.customers, customer_violation_conditions()),
        (STG_BILLING, staging.invoices, invoice_violation_conditions()),
        (
            STG_CDR,
            latest_per_key(usage, [STG_CDR.id], "load_date"),
            usage_violation_conditions(),
        ),
    )
    return union_by_name(
        with_labels(count_violations(df, conditions, "rule"), table_name=table.name)
        for table, df, conditions in checks
    )


def customer_violation_conditions() -> dict[str, Column]:
    """Return named violation conditions for cleansed customers. Filter by one to list its rows."""
    return {
        "number_not_digits": ~col("msisdn").rlike(r"\A[0-9]+\z"),
        "left_before_joining": col("deactivation_date") < col("activation_date"),
    }


def invoice_violation_conditions() -> dict[str, Column]:
    """Return named violation conditions for cleansed invoices."""
    amount_paid = col("amount_paid")
    payment_date = col("payment_date")
    issue_date = col("invoice_issued_date")
    return {
        "total_not_positive": col("total_charge") <= 0,
        "overpaid": (amount_paid > 0) & (amount_paid > col("total_charge")),
        "payment_without_date": (amount_paid > 0) & payment_date.isNull(),
        "date_without_payment": (amount_paid <= 0) & payment_date.isNotNull(),
        "paid_before_issue": payment_date < issue_date,
        "not_issued_on_time": datediff(issue_date, "billing_period_end") != 1,
    }


def usage_violation_conditions() -> dict[str, Column]:
    """Return named violation conditions for usage records, which must include ``load_date``."""
    duration = col("usage_end") - col("usage_start")
    delay = col("load_date") - col("usage_start")
    return {
        "starts_after_load": col("usage_start") > col("load_date"),
        "starts_long_before_load": delay > expr(f"INTERVAL {MAX_DELAY_DAYS} DAYS"),
        "ends_before_start": col("usage_end") < col("usage_start"),
        "open_too_long": duration > expr(f"INTERVAL {MAX_CONNECTION_HOURS} HOURS"),
        "quantity_not_positive": col("quantity") <= 0,
        "quantity_too_large": col("quantity") > MAX_QUANTITY,
        "negative_charge": col("charge") < 0,
    }
