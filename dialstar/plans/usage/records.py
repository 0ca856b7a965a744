"""Rating, point-in-time enrichment and daily aggregation of usage records."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from dialstar.functions.amounts import rated_charge
from dialstar.functions.columns import any_of, first_matching_label
from dialstar.functions.dates import day_of
from dialstar.operators.skew import broadcast_if_small
from dialstar.operators.timelines import point_in_time_join
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse import dimensions
from dialstar.plans.warehouse.placement import daily_totals
from dialstar.sources.schemas import STG_CUSTOMER

# Tolerance bounds for a charge, as multiples of the list price.
LOW_FACTOR = Decimal("0.80")
HIGH_FACTOR = Decimal("1.20")


def rate_usage(
    spark: SparkSession,
    data_dir: str,
    low_factor: Decimal = LOW_FACTOR,
    high_factor: Decimal = HIGH_FACTOR,
) -> DataFrame:
    """Rate each record from the price list and check that its charge is within tolerance."""
    staging = Staging(spark, data_dir)
    return rate_records(staging.usage, staging.services, low_factor, high_factor)


def usage_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to its customer version and product assignment as of its start date."""
    staging = Staging(spark, data_dir)
    versions = dimensions.customer_versions(staging.read(STG_CUSTOMER))
    return enrich_usage_records(staging.usage, versions, staging.assignments)


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by customer, service and day, including totals that a load would reject."""
    return daily_totals(Staging(spark, data_dir).usage)


def rate_records(
    usage: DataFrame, services: DataFrame, low_factor: Decimal, high_factor: Decimal
) -> DataFrame:
    """Compute list, low and high charges and a verdict: unrated, uncharged, under, over or ok."""
    factors = {
        "list_charge": Decimal(1),
        "low_charge": low_factor,
        "high_charge": high_factor,
    }
    prices = broadcast_if_small(services.select("service_id", "unit_price"))
    rated = usage.join(prices, "service_id", "left").select(
        "cdr_id",
        "charge",
        *(
            rated_charge("quantity", "unit_price", factor).alias(name)
            for name, factor in factors.items()
        ),
    )
    # For a negative quantity the "low" charge is the greater of the two.
    charge = col("charge")
    bound_cols = ("low_charge", "high_charge")
    verdict = first_matching_label(
        unrated=any_of(col(name).isNull() for name in factors),
        uncharged=charge.isNull(),
        under=charge < least(*bound_cols),
        over=charge > greatest(*bound_cols),
        otherwise="ok",
    )
    return rated.withColumn("verdict", verdict)


def enrich_usage_records(
    usage: DataFrame, versions: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return one row per record with customer version and assignment columns, null if unmatched."""
    records = usage.select(
        "cdr_id", "customer_id", day_of("usage_start").alias("usage_date")
    )
    timelines = [
        dimensions.version_timeline(versions),
        dimensions.product_holdings(assignments),
    ]
    return point_in_time_join(
        records, timelines, "customer_id", "usage_date", "cdr_id"
    ).select(
        *records.columns,
        "effective_from",
        "region",
        "customer_type",
        "cust_prod_id",
        "product_id",
    )
