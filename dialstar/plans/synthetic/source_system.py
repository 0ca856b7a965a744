"""A complete synthetic source system for building the warehouse end to end."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from dialstar.business import (
    BUSINESS_DATE,
    MEGABYTES,
    MESSAGES,
    MINUTES,
    POSTPAID,
    PREPAID,
)
from dialstar.functions.draws import DEFAULT_SEED
from dialstar.plans.synthetic.customers import (
    random_switch_day,
    synthetic_assignments,
    synthetic_customers,
)
from dialstar.plans.synthetic.transactions import (
    RECORDS_PER_CUSTOMER,
    synthetic_invoices,
    synthetic_usage,
)
from dialstar.sources import schemas
from dialstar.sources.inputs import Inputs
from dialstar.sources.literals import literal_table
from dialstar.sources.schemas import Table
from dialstar.sources.store import Store

# Seed data. Products are (id, code, name, type, monthly fee); services (id, name, unit, unit price).
SEED_PRODUCTS = (
    (1, "PRE_BASIC", "Prepaid Basic", PREPAID, Decimal("0.00")),
    (2, "PRE_PLUS", "Prepaid Plus", PREPAID, Decimal("0.00")),
    (3, "POST_MINI", "Postpaid Mini", POSTPAID, Decimal("50.00")),
    (4, "POST_PRO", "Postpaid Pro", POSTPAID, Decimal("120.00")),
)
SEED_SERVICES = (
    (1, "Voice", MINUTES, Decimal("0.25")),
    (2, "Data", MEGABYTES, Decimal("0.05")),
    (3, "SMS", MESSAGES, Decimal("0.10")),
    (4, "International Roaming", MINUTES, Decimal("1.50")),
)


def generate_source_system(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int | None = None,
    records_per_customer: int = RECORDS_PER_CUSTOMER,
    switch_percent: int = 20,
    as_of: date = BUSINESS_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write all six source tables, consistent with each other, and return their row counts.

    Generates ``size`` customers, defaulting to the row count of the real source. About
    ``switch_percent`` percent of them switch to a second assignment.
    """
    if size is None:
        size = Inputs(spark, data_dir).read(schemas.SRC_CUSTOMER).count()
    store, row_counts = Store(spark, output_dir), []

    def write(table: Table, df: DataFrame) -> DataFrame:
        row_counts.append(
            (table.name, store.replace(table.name, table.conform(df)).rows)
        )
        return store.read(table.name)

    def write_catalog(table: Table, rows: tuple) -> DataFrame:
        return write(table, literal_table(spark, rows, table.schema))

    products = write_catalog(schemas.SRC_PRODUCT, SEED_PRODUCTS)
    services = write_catalog(schemas.SRC_SERVICE, SEED_SERVICES)
    customers = write(
        schemas.SRC_CUSTOMER, synthetic_customers(spark, size, as_of, seed)
    )
    switch_day = random_switch_day(switch_percent, as_of, seed)
    assignments = write(
        schemas.SRC_CUSTOMER_PRODUCT,
        synthetic_assignments(customers, products, seed, switch_day),
    )
    write(schemas.SRC_BILLING, synthetic_invoices(assignments, products, as_of, seed))
    num_records = size * records_per_customer
    write(
        schemas.SRC_CDR, synthetic_usage(customers, services, num_records, as_of, seed)
    )
    store.commit()
    return literal_table(spark, row_counts, "table_name string, rows_written bigint")
