"""The monthly billing run."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dialstar.business import BUSINESS_DATE
from dialstar.functions.amounts import INVOICE_TOTAL, cast_or_zero, total
from dialstar.functions.dates import month_start
from dialstar.operators.ordering import number_rows
from dialstar.operators.skew import lookup_join
from dialstar.plans.billing.periods import (
    MAX_BILLED_MONTHS,
    find_assignments_exceeding_max_months,
    expand_periods,
    postpaid_assignments,
)
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store

log = logging.getLogger(__name__)

BILLING = "billing"
BILLING_ADJUSTMENTS = "billing_adjustments"
BEYOND_TERM = "assignments_beyond_term"
_INVOICE_KEY = ["billing_period_start", "cust_prod_id"]
_CUSTOMER_MONTH_KEY = ["customer_id", "billing_period_start"]
_LAST_ID_KEY = "billing.last_id"


def postpaid_billing_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    max_months: int = MAX_BILLED_MONTHS,
) -> DataFrame:
    """Invoice every postpaid assignment for each month not yet billed, and return all invoices.

    An invoice is the monthly fee plus the customer's recorded usage. Only new invoices are appended
    to the ``billing`` table, with consecutive ids, so reruns are idempotent. Usage that arrives
    after its month was billed is appended to ``billing_adjustments``. No assignment is billed for
    more than ``max_months``; those that last longer are listed in ``assignments_beyond_term``.
    """
    staging = Staging(spark, data_dir, verify=True)
    store = Store(spark, output_dir)
    postpaid = postpaid_assignments(staging.assignments, staging.products)
    customers = staging.customers.select("customer_id")
    billable = materialize(
        lookup_join(postpaid, customers, ["customer_id"], ["cust_prod_id"], "left_semi")
    )
    periods = expand_periods(billable, as_of, max_months)
    charges = monthly_usage_charges(staging.usage)
    if BILLING in store:
        periods = periods.join(store.read(BILLING), _INVOICE_KEY, "left_anti")
        periods = materialize(periods)
        charges = materialize(_unbilled_charges(store, charges))
        _post_late_charges(store, charges, periods, as_of)

    last_id = store.properties.get(_LAST_ID_KEY, 0)
    new_invoices = generate_invoices(periods, charges)
    numbered_invoices = number_rows(
        new_invoices, _INVOICE_KEY, "billing_id", last_id + 1
    )
    store.properties[_LAST_ID_KEY] = (
        last_id + store.append(BILLING, numbered_invoices).rows
    )
    if beyond_term_count := store.replace(
        BEYOND_TERM, find_assignments_exceeding_max_months(billable, as_of, max_months)
    ).rows:
        log.warning(
            "%d assignments are no longer billed after %d months.",
            beyond_term_count,
            max_months,
        )
    store.commit()
    return store.read(BILLING).drop("billing_id")


def monthly_usage_charges(usage: DataFrame) -> DataFrame:
    """Compute ``usage_charge`` per customer and billing month, casting to cents after summing."""
    month = month_start("usage_start").alias("billing_period_start")
    return usage.groupBy("customer_id", month).agg(
        total("charge", INVOICE_TOTAL).alias("usage_charge")
    )


def generate_invoices(periods: DataFrame, charges: DataFrame) -> DataFrame:
    """Generate one invoice per period, billing a customer's usage to their lowest assignment id."""
    primary_assignments = periods.groupBy(*_CUSTOMER_MONTH_KEY).agg(
        F.min("cust_prod_id").alias("cust_prod_id")
    )
    allocated_charges = primary_assignments.join(charges, _CUSTOMER_MONTH_KEY).drop(
        "customer_id"
    )
    usage_charge = cast_or_zero("usage_charge", INVOICE_TOTAL)
    return periods.join(allocated_charges, _INVOICE_KEY, "left").select(
        "cust_prod_id",
        "customer_id",
        "billing_period_start",
        "billing_period_end",
        "invoice_issued_date",
        "monthly_fee",
        usage_charge.alias("usage_charge"),
        (col("monthly_fee") + usage_charge).cast(INVOICE_TOTAL).alias("total_charge"),
    )


def _unbilled_charges(store: Store, charges: DataFrame) -> DataFrame:
    """Return each customer-month's charges net of earlier invoices and adjustments."""
    for table in (BILLING, BILLING_ADJUSTMENTS):
        if table in store:
            billed_offsets = store.read(table).select(
                *_CUSTOMER_MONTH_KEY, -col("usage_charge")
            )
            charges = charges.union(billed_offsets)
    balance = total("usage_charge", INVOICE_TOTAL).alias("usage_charge")
    return (
        charges.groupBy(*_CUSTOMER_MONTH_KEY)
        .agg(balance)
        .filter(col("usage_charge") != 0)
    )


def _post_late_charges(
    store: Store, charges: DataFrame, periods: DataFrame, as_of: date
) -> None:
    """Post charges as adjustments for already billed months that get no new invoice in this run."""
    billed_months, pending_months = (
        df.select(*_CUSTOMER_MONTH_KEY).distinct()
        for df in (store.read(BILLING), periods)
    )
    late_charges = charges.join(billed_months, _CUSTOMER_MONTH_KEY, "left_semi")
    adjustments = late_charges.join(pending_months, _CUSTOMER_MONTH_KEY, "left_anti")
    store.append(BILLING_ADJUSTMENTS, adjustments.withColumn("posted_on", lit(as_of)))
