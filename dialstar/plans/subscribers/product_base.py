"""Subscriber counts by product and monthly recurring fee movements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit, when, zeroifnull

from dialstar.business import BUSINESS_DATE
from dialstar.functions.amounts import FEE, INVOICE_TOTAL, total
from dialstar.functions.columns import first_matching_label, explode_rows
from dialstar.functions.dates import next_month_start
from dialstar.operators.periods import Period, explode_months
from dialstar.operators.skew import broadcast_if_small
from dialstar.operators.stacking import union_by_name
from dialstar.operators.timelines import (
    VALID_FROM,
    VALID_TO,
    to_month_end_ranges,
    merge_intervals,
)
from dialstar.plans.kpis.subscriber_base import reporting_period
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.dimensions import product_holdings

MOVEMENTS = ("gained", "upgraded", "downgraded", "lost")


def daily_subscriber_base(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Count subscribers per product and day. A customer with several products counts under each."""
    staging = Staging(spark, data_dir)
    return holders_by_day(
        staging.assignments, staging.products, reporting_period(as_of)
    )


def recurring_fee_movement(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Break down monthly changes in recurring fees into gains, upgrades, downgrades and losses."""
    staging = Staging(spark, data_dir)
    holdings = product_holdings(staging.assignments)
    return fee_movements(holdings, staging.products, reporting_period(as_of))


def holders_by_day(
    assignments: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Count daily subscribers as a running sum of deltas, to avoid exploding assignments by day."""
    intervals = merge_intervals(
        assignments, ["customer_id", "product_id"], "start_date", "end_date"
    )
    deltas = explode_rows(
        {"day": col(VALID_FROM), "change": 1},
        {"day": date_add(VALID_TO, 1), "change": -1},
    )
    changes = (
        intervals.select("product_id", deltas)
        .groupBy("product_id", greatest("day", lit(period.first)).alias("cal_date"))
        .agg(F.sum("change").alias("change"))
    )
    date_spine = products.select("product_id", period.each_day().alias("cal_date"))
    running_window = Window.partitionBy("product_id").orderBy("cal_date")
    return date_spine.join(changes, ["product_id", "cal_date"], "left").select(
        "cal_date",
        "product_id",
        F.sum(zeroifnull("change")).over(running_window).alias("subscribers"),
    )


def fee_movements(
    holdings: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return one row per month with opening fees, the four signed movements and closing fees."""
    fees = broadcast_if_small(products.select("product_id", "monthly_fee"))
    changes = _fee_changes(holdings.join(fees, "product_id"))
    opening = col("opening")
    closing = col("closing")
    movement = first_matching_label(
        gained=opening == 0,
        lost=closing == 0,
        upgraded=closing > opening,
        otherwise="downgraded",
    )
    monthly = changes.groupBy(
        col("month").alias("moved_in"), movement.alias("movement")
    ).agg(F.sum(closing - opening).alias("amount"))
    # Carry each movement forward into the balance of every later month.
    first_month = greatest("moved_in", period.first_month)
    carried_forward = explode_months(monthly, first_month, period.last_month)
    amount = col("amount")
    is_new = col("moved_in") == col("month")
    measures = {
        "opening_fees": when(~is_new, amount),
        **{
            name: when(is_new & (col("movement") == name), amount) for name in MOVEMENTS
        },
        "closing_fees": amount,
    }
    return (
        union_by_name([carried_forward, period.months(holdings.sparkSession)])
        .groupBy("month")
        .agg(
            *(
                total(measure, INVOICE_TOTAL).alias(name)
                for name, measure in measures.items()
            )
        )
    )


def _fee_changes(priced_holdings: DataFrame) -> DataFrame:
    """Return customers' ``opening`` and ``closing`` fees for months when a holding starts or ends.

    A holding sets the closing fee of its first month and the opening fee of the month after
    its last.
    """
    fee = col("monthly_fee")
    zero_fee = lit(0).cast(FEE)
    boundaries = explode_rows(
        {"month": col("first_month"), "opening": zero_fee, "closing": fee},
        {"month": next_month_start("last_month"), "opening": fee, "closing": zero_fee},
    )
    return (
        to_month_end_ranges(priced_holdings)
        .select("customer_id", boundaries)
        .groupBy("customer_id", "month")
        .agg(
            total("opening", FEE).alias("opening"),
            total("closing", FEE).alias("closing"),
        )
    )
