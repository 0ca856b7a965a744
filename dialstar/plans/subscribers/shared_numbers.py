"""Customers who may be one person, because phone numbers link them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, trim, zeroifnull

from dialstar.operators.components import connected_components
from dialstar.operators.skew import lookup_join
from dialstar.sources.inputs import Inputs
from dialstar.sources.schemas import STG_CUSTOMER
from dialstar.sources.scratch import materialize


def shared_number_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked, directly or transitively, by a current or past phone number."""
    return group_by_shared_numbers(Inputs(spark, data_dir).read(STG_CUSTOMER))


def group_by_shared_numbers(extracts: DataFrame) -> DataFrame:
    """Return each customer's group id (its lowest customer id), group size and phone number count.

    Customers who share a number are linked only to the lowest id among them, so a placeholder
    number on a third of all customers produces one edge per customer rather than one per pair.
    """
    customer_numbers = extracts.select("customer_id", trim("msisdn").alias("msisdn"))
    customer_numbers = customer_numbers.filter(col("msisdn") != "").distinct()
    numbers = customer_numbers.groupBy("msisdn").agg(
        F.min("customer_id").alias("first_holder"), count("*").alias("holders")
    )
    edges = lookup_join(
        customer_numbers,
        numbers.filter(col("holders") > 1),
        ["msisdn"],
        ["customer_id"],
    )
    components = connected_components(edges, "customer_id", "first_holder")

    # Attribute each number to its lowest customer id so that it is counted only once.
    number_counts = numbers.groupBy(col("first_holder").alias("customer_id")).count()
    members = materialize(
        extracts.select("customer_id")
        .distinct()
        .join(number_counts, "customer_id", "left")
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .withColumn("component", coalesce("component", "customer_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        zeroifnull(F.sum("count")).alias("group_numbers"),
    )
    grouped = lookup_join(members, groups, ["component"], ["customer_id"])
    return grouped.select("customer_id", "group_id", "group_size", "group_numbers")
