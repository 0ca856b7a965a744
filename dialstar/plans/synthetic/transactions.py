"""Synthetic invoices and usage records."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    when,
)

from dialstar.business import BUSINESS_DATE, MEGABYTES, MESSAGES, MINUTES
from dialstar.functions.amounts import INVOICE_AMOUNT, QUANTITY, rated_charge
from dialstar.functions.draws import DEFAULT_SEED, SeededRandom
from dialstar.functions.telecom import is_active_on, is_roaming
from dialstar.operators.ordering import number_and_count_rows, number_rows
from dialstar.operators.skew import broadcast_if_small
from dialstar.plans.billing.periods import (
    MAX_BILLED_MONTHS,
    expand_periods,
    postpaid_assignments,
)
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.synthetic.customers import consecutive_ids
from dialstar.sources.schemas import SRC_BILLING, SRC_CDR, SRC_CUSTOMER
from dialstar.sources.store import Store

# Invoices: extra charge on top of the fee, weights (out of 10) for the share paid, payment delay.
EXTRA_CHARGE_RANGE = (10, 199)
PAID_SHARE_WEIGHTS = {Decimal("0.0"): 1, Decimal("0.8"): 1, Decimal("1.0"): 8}
PAYMENT_DELAY_DAYS = (0, 14)

# Usage: record count, lookback period, duration, quantity, and percentage of the unit price.
RECORDS_PER_CUSTOMER = 10
USAGE_DAYS = 90
DURATION_SECONDS = (0, 7199)
MAX_QUANTITY = {MINUTES: 120, MEGABYTES: 500, MESSAGES: 1}
PRICE_PERCENT = (80, 120)

_SECONDS_PER_DAY = 24 * 60 * 60


def generate_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    seed: int = DEFAULT_SEED,
    max_months: int = MAX_BILLED_MONTHS,
) -> DataFrame:
    """Write a synthetic invoice and payment for every billing period of a postpaid product."""
    staging = Staging(spark, data_dir)
    invoices = synthetic_invoices(
        staging.assignments, staging.products, as_of, seed, max_months
    )
    return (
        Store(spark, output_dir).publish(SRC_BILLING.name, invoices).drop("billing_id")
    )


def generate_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int | None = None,
    as_of: date = BUSINESS_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write ``size`` rated usage records for active customers, defaulting to ten per customer."""
    staging = Staging(spark, data_dir)
    customers = staging.read(SRC_CUSTOMER)
    if size is None:
        size = RECORDS_PER_CUSTOMER * customers.count()
    usage = synthetic_usage(customers, staging.services, size, as_of, seed)
    return Store(spark, output_dir).publish(SRC_CDR.name, usage)


def synthetic_invoices(
    assignments: DataFrame,
    products: DataFrame,
    as_of: date,
    seed: int,
    max_months: int = MAX_BILLED_MONTHS,
) -> DataFrame:
    """Generate invoices with ids in order of issue.

    A single random value determines both the amount paid and whether there is a payment date.
    """
    key_cols = ["billing_period_start", "cust_prod_id"]
    rng = SeededRandom(seed, *key_cols)
    charge = (col("monthly_fee") + rng.integer("added", *EXTRA_CHARGE_RANGE)).cast(
        INVOICE_AMOUNT
    )
    paid_share = rng.weighted("paid", PAID_SHARE_WEIGHTS)
    delay = rng.integer("delay", *PAYMENT_DELAY_DAYS).cast("int")
    periods = expand_periods(
        postpaid_assignments(assignments, products), as_of, max_months
    )
    invoices = periods.select(
        "cust_prod_id",
        "customer_id",
        "billing_period_start",
        "billing_period_end",
        "invoice_issued_date",
        charge.alias("total_charge"),
        (charge * paid_share).cast(INVOICE_AMOUNT).alias("amount_paid"),
        when(paid_share > 0, date_add("invoice_issued_date", delay)).alias(
            "payment_date"
        ),
    )
    return number_rows(invoices, key_cols, "billing_id")


def synthetic_usage(
    customers: DataFrame, services: DataFrame, size: int, as_of: date, seed: int
) -> DataFrame:
    """Generate records 1 to ``size``, each for a random active customer and domestic service.

    No record starts before its customer's activation. The result is empty if there are no
    eligible customers or services.
    """
    rng = SeededRandom(seed, "cdr_id")
    unit = col("unit_of_measure")
    active = customers.filter(is_active_on(as_of) & (col("activation_date") < as_of))
    domestic = services.filter(unit.isin(*MAX_QUANTITY) & ~is_roaming())
    records = consecutive_ids(customers.sparkSession, size, "cdr_id")
    records = _with_random_row(
        records, active.select("customer_id", "activation_date"), rng
    )
    records = _with_random_row(records, domestic, rng)

    min_date = greatest("activation_date", lit(as_of - timedelta(days=USAGE_DAYS)))
    offset = rng.integer(
        "start", 0, datediff(lit(as_of), min_date) * _SECONDS_PER_DAY - 1
    )
    second = expr("INTERVAL 1 SECOND")
    start = min_date.cast("timestamp_ntz") + offset * second
    max_quantity = coalesce(
        *(when(unit == name, limit) for name, limit in MAX_QUANTITY.items())
    )
    quantity = rng.integer("quantity", 1, max_quantity).cast(QUANTITY)
    price_factor = rng.integer("price", *PRICE_PERCENT).cast("decimal(3,0)") * Decimal(
        "0.01"
    )
    return records.select(
        "cdr_id",
        "customer_id",
        "service_id",
        start.alias("usage_start"),
        (start + rng.integer("duration", *DURATION_SECONDS) * second).alias(
            "usage_end"
        ),
        quantity.alias("quantity"),
        rated_charge(quantity, "unit_price", price_factor).alias("charge"),
    )


def _with_random_row(
    df: DataFrame, candidates: DataFrame, rng: SeededRandom
) -> DataFrame:
    """Join each row to one random candidate, using a random row number as the join key."""
    numbered, count = number_and_count_rows(candidates, candidates.columns[:1], "_pick")
    random_index = rng.integer(candidates.columns[0], 1, max(count, 1))
    return (
        df.withColumn("_pick", random_index)
        .join(broadcast_if_small(numbered), "_pick")
        .drop("_pick")
    )
