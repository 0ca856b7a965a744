"""Cleansed views that deduplicate each append-only staged table to the latest row per id."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from dialstar.functions.amounts import CHARGE, INVOICE_AMOUNT, cast_or_zero
from dialstar.functions.telecom import payment_status
from dialstar.operators.latest import latest_per_key, sifted_latest
from dialstar.plans.staging.rulings import apply_tie_breaks
from dialstar.sources import schemas
from dialstar.sources.inputs import Inputs
from dialstar.sources.schemas import Table

CUSTOMER_TEXT_COLUMNS = ("msisdn", "customer_name", "region", "customer_type")
METADATA_COLUMNS = ("last_updated", "load_date", "source_system")


def get_latest_records(
    staged_df: DataFrame, table: Table, sift: bool = False
) -> DataFrame:
    """Return the most recently loaded row for each id, without the metadata columns."""
    deduplicate = sifted_latest if sift else latest_per_key
    return deduplicate(staged_df, [table.id], "load_date").drop(*METADATA_COLUMNS)


def trim_customers(customers: DataFrame) -> DataFrame:
    """Trim spaces from customer text columns. Tabs, case and Unicode form are unchanged."""
    return customers.withColumns({name: trim(name) for name in CUSTOMER_TEXT_COLUMNS})


def with_payment_status(invoices: DataFrame) -> DataFrame:
    """Fill null ``amount_paid`` with 0 and add ``payment_status``."""
    filled_df = invoices.withColumn(
        "amount_paid", cast_or_zero("amount_paid", INVOICE_AMOUNT)
    )
    return filled_df.withColumn("payment_status", payment_status())


class Staging(Inputs):
    """Reader for the tables in a staging directory and their cleansed views."""

    @cached_property
    def customers(self) -> DataFrame:
        return trim_customers(self.present(schemas.STG_CUSTOMER))

    @cached_property
    def customer_extracts(self) -> DataFrame:
        return self.without_overruled(
            schemas.STG_CUSTOMER, self.read(schemas.STG_CUSTOMER)
        )

    @cached_property
    def assignments(self) -> DataFrame:
        return self.present(schemas.STG_CUSTOMER_PRODUCT)

    @cached_property
    def invoices(self) -> DataFrame:
        return with_payment_status(self.present(schemas.STG_BILLING))

    @cached_property
    def usage(self) -> DataFrame:
        return self.present(schemas.STG_CDR)

    @cached_property
    def products(self) -> DataFrame:
        return self.present(schemas.STG_PRODUCT)

    @cached_property
    def services(self) -> DataFrame:
        return self.present(schemas.STG_SERVICE)

    def present(self, table: Table, sift: bool = False) -> DataFrame:
        """Return each id's latest row. ``sift`` runs an eager job to shuffle only duplicate ids."""
        df = self.without_overruled(table, self.read(table))
        return get_latest_records(df, table, sift) if table.is_append_only else df

    def without_overruled(self, table: Table, df: DataFrame) -> DataFrame:
        """Drop staged rows that lost a tie-break to another row with the same id and load."""
        return apply_tie_breaks(self._store, table, df)


def cleanse_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each staged customer, with text columns trimmed."""
    return Staging(spark, data_dir).customers


def cleanse_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per product assignment, flagged as current if it has no end date."""
    assignments = Staging(spark, data_dir).assignments
    return assignments.withColumn("is_current_flag", col("end_date").isNull())


def cleanse_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each invoice, with its status: Paid, Partial or Unpaid."""
    return Staging(spark, data_dir).invoices


def cleanse_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each usage record, with its charge (0 if null) as revenue."""
    usage = Staging(spark, data_dir).usage
    return usage.withColumn("revenue", cast_or_zero("charge", CHARGE)).drop("charge")
