"""Monthly billing periods for product assignments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, date_sub, last_day, least, lit

from dialstar.business import BUSINESS_DATE, POSTPAID
from dialstar.functions.dates import next_month_start, month_index, month_start
from dialstar.operators.periods import explode_months
from dialstar.operators.sizing import estimate_num_partitions
from dialstar.operators.skew import broadcast_if_small
from dialstar.plans.staging.cleanse import Staging

# Maximum number of months billed for a single assignment.
MAX_BILLED_MONTHS = 100

# Typical number of billed months per assignment, used to size partitions.
_USUAL_MONTHS = 16


def billing_periods(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUSINESS_DATE,
    max_months: int = MAX_BILLED_MONTHS,
) -> DataFrame:
    """Expand every product assignment into its monthly billing periods, numbered from 0."""
    return expand_periods(Staging(spark, data_dir).assignments, as_of, max_months)


def expand_periods(
    assignments: DataFrame, as_of: date, max_months: int = MAX_BILLED_MONTHS
) -> DataFrame:
    """Return one row per assignment and month that starts before both ``as_of`` and its end date.

    Partial months count as full months, and the invoice is dated the day after the month ends.
    Large inputs are repartitioned first, since a downstream step may hold all of a partition's
    periods in memory.
    """
    if (num_partitions := estimate_num_partitions(assignments, _USUAL_MONTHS)) > 1:
        assignments = assignments.repartition(num_partitions, "cust_prod_id")
    inclusive_end = date_sub(least("end_date", lit(as_of)), 1)
    capped_end = least(inclusive_end, add_months("start_date", max_months - 1))
    excluded_cols = ("cust_prod_id", "start_date", "end_date")
    return explode_months(assignments, col("start_date"), capped_end).select(
        "cust_prod_id",
        col("month_number").alias("period_number"),
        *(name for name in assignments.columns if name not in excluded_cols),
        col("month").alias("billing_period_start"),
        last_day("month").alias("billing_period_end"),
        next_month_start("month").alias("invoice_issued_date"),
    )


def find_assignments_exceeding_max_months(
    assignments: DataFrame, as_of: date, max_months: int
) -> DataFrame:
    """Return the assignments that exceed ``max_months``, with the months left unbilled."""
    inclusive_end = date_sub(least("end_date", lit(as_of)), 1)
    excess_months = (
        month_index(inclusive_end) - month_index("start_date") + 1 - max_months
    )
    return assignments.filter(excess_months > 0).select(
        "cust_prod_id",
        "customer_id",
        add_months(month_start("start_date"), max_months).alias("first_unbilled_month"),
        excess_months.alias("unbilled_months"),
    )


def postpaid_assignments(assignments: DataFrame, products: DataFrame) -> DataFrame:
    """Return the assignments of postpaid products, with each product's ``monthly_fee``."""
    fees = products.filter(col("product_type") == POSTPAID).select(
        "product_id", "monthly_fee"
    )
    return assignments.join(broadcast_if_small(fees), "product_id")
