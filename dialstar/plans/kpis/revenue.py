"""Revenue KPIs: trends, ARPU, and breakdowns by product and region.

Revenue is the sum of invoiced amounts and prepaid usage charges. Other usage is excluded because
the invoices already include it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from dialstar.business import BUSINESS_DATE, PREPAID
from dialstar.functions.amounts import REVENUE_TOTAL, safe_divide, total
from dialstar.functions.columns import first_matching_label
from dialstar.functions.dates import fiscal_periods, month_index, month_start
from dialstar.operators.skew import broadcast_if_small
from dialstar.operators.stacking import union_by_name
from dialstar.operators.timelines import point_in_time_join
from dialstar.plans.kpis.subscriber_base import active_subscribers, reporting_period
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.star import Star, open_star


def monthly_arpu(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Report the average revenue per active subscriber for every month."""
    staging = Staging(spark, data_dir)
    subscribers = active_subscribers(staging.customers, reporting_period(as_of))
    return revenue_per_subscriber(
        revenue_facts(open_star(staging, warehouse_dir)), subscribers
    )


def revenue_by_product_region(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report monthly revenue by product and region as of the date it was earned."""
    return product_region_revenue(open_star(Staging(spark, data_dir), warehouse_dir))


def fiscal_revenue_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report revenue and paying customers by fiscal month, quarter and year, and in total."""
    return roll_up_by_fiscal_period(
        revenue_facts(open_star(Staging(spark, data_dir), warehouse_dir))
    )


def revenue_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report month-over-month and year-over-year growth and fiscal YTD revenue by region."""
    return regional_growth(
        revenue_facts(open_star(Staging(spark, data_dir), warehouse_dir))
    )


def revenue_facts(star: Star, with_products: bool = False) -> DataFrame:
    """Union billing and prepaid usage facts, with month, customer, region and customer type.

    Each row has either ``billed_revenue`` or ``prepaid_revenue``. ``with_products`` adds the
    ``product_id`` as of the fact date, which requires an extra point-in-time join for usage.
    """
    prepaid_usage = star.usage.filter(col("customer_type") == PREPAID)
    common_cols = ["customer_id", "region", "customer_type"]
    if with_products:
        prepaid_usage = point_in_time_join(
            prepaid_usage, [star.holdings], "customer_id", "usage_date"
        )
        common_cols.append("product_id")

    def select_revenue(
        facts: DataFrame, date_col: str, amount_col: str, alias: str
    ) -> DataFrame:
        return facts.select(
            month_start(date_col).alias("month"),
            *common_cols,
            col(amount_col).alias(alias)
        )

    return union_by_name(
        [
            select_revenue(
                star.billing, "invoice_issued_date", "total_charge", "billed_revenue"
            ),
            select_revenue(
                prepaid_usage, "usage_date", "total_revenue", "prepaid_revenue"
            ),
        ]
    )


def revenue_sums() -> list[Column]:
    """Return aggregates for ``billed_revenue``, ``prepaid_revenue`` and their sum, ``revenue``."""
    billed = total("billed_revenue", REVENUE_TOTAL)
    prepaid = total("prepaid_revenue", REVENUE_TOTAL)
    combined = (billed + prepaid).cast(REVENUE_TOTAL)
    return [
        billed.alias("billed_revenue"),
        prepaid.alias("prepaid_revenue"),
        combined.alias("revenue"),
    ]


def revenue_per_subscriber(revenue: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compute revenue and ``arpu`` per month in ``subscribers``; null ARPU if none are active."""
    monthly = revenue.groupBy("month").agg(*revenue_sums())
    all_months = monthly.join(subscribers, "month", "right").fillna(0)
    return all_months.withColumn("arpu", safe_divide("revenue", "active_subscribers"))


def product_region_revenue(star: Star) -> DataFrame:
    """Sum revenue by month, product and region. Usage with no holding gets a null product."""
    group_cols = ["month", "product_id", "region"]
    totals = (
        revenue_facts(star, with_products=True)
        .groupBy(*group_cols)
        .agg(*revenue_sums())
    )
    product_codes = broadcast_if_small(
        star.products.select("product_id", "product_code")
    )
    return totals.join(product_codes, "product_id", "left").select(
        *group_cols, "product_code", "billed_revenue", "prepaid_revenue", "revenue"
    )


def roll_up_by_fiscal_period(revenue: DataFrame) -> DataFrame:
    """Roll up totals to each fiscal ``level``, pre-aggregating facts by customer and month."""
    period_cols = ["fiscal_year", "fiscal_quarter", "fiscal_month"]
    customer_months = revenue.groupBy("customer_id", "month").agg(*revenue_sums())
    totals = (
        customer_months.withColumns(fiscal_periods("month"))
        .rollup(*period_cols)
        .agg(*revenue_sums(), count_distinct("customer_id").alias("customers"))
    )
    has_year, has_quarter, has_month = (
        col(col_name).isNotNull() for col_name in period_cols
    )
    level = first_matching_label(
        month=has_month, quarter=has_quarter, year=has_year, otherwise="total"
    )
    return totals.filter(col("customers") > 0).select(level.alias("level"), "*")


def regional_growth(revenue: DataFrame) -> DataFrame:
    """Compute growth by region and month; null if the comparison month has no revenue."""
    monthly = revenue.groupBy("region", "month").agg(*revenue_sums())
    region_window = Window.partitionBy("region").orderBy(month_index("month"))

    def growth_rate(lag: int) -> Column:
        prev_revenue = F.max("revenue").over(region_window.rangeBetween(-lag, -lag))
        return safe_divide(col("revenue") - prev_revenue, prev_revenue)

    fiscal_year_window = Window.partitionBy(
        "region", fiscal_periods("month")["fiscal_year"]
    )
    ytd_revenue = F.sum("revenue").over(fiscal_year_window.orderBy("month"))
    return monthly.select(
        "region",
        "month",
        "revenue",
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
        ytd_revenue.cast(REVENUE_TOTAL).alias("fiscal_ytd_revenue"),
    )
