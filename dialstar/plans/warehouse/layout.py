"""Keys and partitioning for row-level upserts into the large star tables and their rejects."""

from dialstar.functions.dates import date_from_key, month_start
from dialstar.operators.upserts import (
    KeyedTable,
    PartitionSpec,
    partition_by_id_range,
    partition_by_month,
)
from dialstar.sources.schemas import (
    DIM_CUSTOMER,
    DIM_CUSTOMER_PRODUCT,
    DIM_PRODUCT,
    DIM_SERVICE,
    FACT_BILLING,
    FACT_USAGE,
    Table,
)

_PARTITION_SPECS = {
    DIM_PRODUCT: partition_by_id_range("product_id"),
    DIM_SERVICE: partition_by_id_range("service_id"),
    DIM_CUSTOMER: partition_by_id_range("customer_id"),
    DIM_CUSTOMER_PRODUCT: partition_by_id_range("cust_prod_id"),
    FACT_BILLING: PartitionSpec("month", lambda: month_start(date_from_key("date_sk"))),
    FACT_USAGE: PartitionSpec("usage_date", lambda: date_from_key("date_sk")),
}

_REJECT_KEYS = {
    DIM_CUSTOMER_PRODUCT: ("source_id",),
    FACT_BILLING: ("source_id",),
    FACT_USAGE: ("customer_id", "service_id", "event_date"),
}


def get_keyed_table(table: Table) -> KeyedTable:
    """Return the upsert target for a star table, keyed by its natural key."""
    return KeyedTable(table.name, table.natural_key, _PARTITION_SPECS[table])


def get_rejects_table(table: Table) -> KeyedTable:
    """Return the table that stores the rows rejected when loading ``table``."""
    key_cols = _REJECT_KEYS[table]
    partition_spec = (
        partition_by_month("event_date")
        if "event_date" in key_cols
        else partition_by_id_range("source_id")
    )
    return KeyedTable(f"{table.name}_rejects", key_cols, partition_spec)
