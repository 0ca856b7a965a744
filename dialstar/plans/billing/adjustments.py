"""Debits and credits for usage that arrives, or is corrected, after its month was invoiced."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, struct, when

from dialstar.functions.amounts import INVOICE_TOTAL, total
from dialstar.functions.columns import explode_rows
from dialstar.functions.dates import day_of, month_start
from dialstar.operators.latest import latest_per_key
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.schemas import STG_CDR
from dialstar.sources.store import Store

ADJUSTMENTS = "usage_adjustments"
POSTINGS = "adjustment_postings"

_CUSTOMER_MONTH_KEY = ["customer_id", "month"]


def late_usage_adjustments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the invoiced months whose usage has changed since the invoice was issued.

    The differences overwrite the ``usage_adjustments`` table; negative amounts are credits. Only
    amounts not posted by earlier runs are appended to ``adjustment_postings``, so nothing is
    charged or credited twice.
    """
    staging = Staging(spark, data_dir, verify=True)
    store = Store(spark, output_dir)
    records = staging.without_overruled(STG_CDR, staging.read(STG_CDR))
    store.replace(ADJUSTMENTS, find_usage_differences(staging.invoices, records))

    amounts_due = store.read(ADJUSTMENTS).select(
        *_CUSTOMER_MONTH_KEY, col("adjustment").alias("amount")
    )
    if POSTINGS in store:
        amounts_due = amounts_due.union(
            store.read(POSTINGS).select(*_CUSTOMER_MONTH_KEY, -col("amount"))
        )
    unposted = amounts_due.groupBy(*_CUSTOMER_MONTH_KEY).agg(
        total("amount", INVOICE_TOTAL).alias("amount")
    )
    run_id = lit(store.version + 1)
    store.append(
        POSTINGS, unposted.filter(col("amount") != 0).withColumn("run", run_id)
    )
    store.commit()
    return store.read(ADJUSTMENTS)


def find_usage_differences(invoices: DataFrame, staged_records: DataFrame) -> DataFrame:
    """Return the customer-months whose usage charges changed after their first invoice date."""
    first_invoice = F.min(struct("invoice_issued_date", "billing_id"))
    invoiced_months = invoices.groupBy(
        "customer_id", month_start("billing_period_start").alias("month")
    ).agg(
        first_invoice["billing_id"].alias("billing_id"),
        first_invoice["invoice_issued_date"].alias("invoice_issued_date"),
    )
    delta_at_issue = when(col("day") <= col("invoice_issued_date"), col("change"))
    adjustment = (col("usage_now") - col("usage_at_issue")).cast(INVOICE_TOTAL)
    return (
        invoiced_months.join(_daily_charge_deltas(staged_records), _CUSTOMER_MONTH_KEY)
        .groupBy(*invoiced_months.columns)
        .agg(
            total(delta_at_issue, INVOICE_TOTAL).alias("usage_at_issue"),
            total("change", INVOICE_TOTAL).alias("usage_now"),
        )
        .withColumn("adjustment", adjustment)
        .filter(col("adjustment") != 0)
    )


def _daily_charge_deltas(staged_records: DataFrame) -> DataFrame:
    """Compute the net change in charges per customer-month and load day.

    Each record version adds its charge on its load day and reverses it on the day it is superseded.
    """
    with_load_day = staged_records.withColumn("loaded", day_of("load_date"))
    daily_versions = latest_per_key(with_load_day, ["cdr_id", "loaded"], "load_date")
    superseded_date = lead("loaded").over(
        Window.partitionBy("cdr_id").orderBy("loaded")
    )
    deltas = explode_rows(
        {"day": col("loaded"), "change": col("charge")},
        {"day": col("superseded"), "change": -col("charge")},
    )
    return (
        daily_versions.withColumn("superseded", superseded_date)
        .select("customer_id", month_start("usage_start").alias("month"), deltas)
        .filter(col("day").isNotNull())
        .groupBy(*_CUSTOMER_MONTH_KEY, "day")
        .agg(F.sum("change").alias("change"))
    )
