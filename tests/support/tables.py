"""Builders for small input tables. All names, numbers and amounts are synthetic test data."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from dialstar.sources.literals import literal_table
from dialstar.sources.schemas import CDR_EXPORT, SRC_CUSTOMER, STAGED_TABLES, Table

INPUT_TABLES = (*STAGED_TABLES, SRC_CUSTOMER, CDR_EXPORT)
FIRST_LOAD = "2025-01-01 02:00"

_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def customer(customer_id: int, **changes) -> dict:
    return (
        _add_load_metadata(
            customer_id=customer_id,
            msisdn=f"555{customer_id:06d}",
            customer_name=f"Name {customer_id}",
            region="North",
            customer_type="Postpaid",
            activation_date="2024-01-01",
            deactivation_date=None,
            last_updated="2024-12-31 12:00",
        )
        | changes
    )


def product(product_id: int, **changes) -> dict:
    return (
        _add_load_metadata(
            product_id=product_id,
            product_code=f"P{product_id}",
            product_name=f"Plan {product_id}",
            product_type="Postpaid",
            monthly_fee="10.00",
        )
        | changes
    )


def service(service_id: int, name: str, unit: str, price: str = "0.5") -> dict:
    return dict(
        service_id=service_id, service_name=name, unit_of_measure=unit, unit_price=price
    )


def assignment(
    cust_prod_id: int, customer_id: int, start: str, end=None, **changes
) -> dict:
    return (
        _add_load_metadata(
            cust_prod_id=cust_prod_id,
            customer_id=customer_id,
            product_id=1,
            start_date=start,
            end_date=end,
            last_updated=None,
        )
        | changes
    )


def invoice(billing_id: int, customer_id: int, issued_date: str, **changes) -> dict:
    return (
        _add_load_metadata(
            billing_id=billing_id,
            customer_id=customer_id,
            billing_period_start="2024-12-01",
            billing_period_end="2024-12-31",
            total_charge="100.00",
            amount_paid="100.00",
            payment_date=None,
            invoice_issued_date=issued_date,
        )
        | changes
    )


def record(cdr_id: int, customer_id: int, start: str | datetime, **changes) -> dict:
    return (
        _add_load_metadata(
            cdr_id=cdr_id,
            customer_id=customer_id,
            service_id=1,
            usage_start=start,
            usage_end=start,
            quantity="2",
            charge="1",
        )
        | changes
    )


def usage_line(
    line_id: int, cdr_id: int, customer_id: int, usage_date: str, charge="1"
) -> dict:
    timestamps = f"{usage_date} 12:00:00|{usage_date} 12:02:00"
    line_text = f"{cdr_id}|{customer_id}|1|{timestamps}|2|{charge}"
    return dict(
        line_id=line_id, file_name="usage", line_text=line_text, received_at=FIRST_LOAD
    )


SERVICES = (
    service(1, "Calls", "MIN"),
    service(2, "Internet", "MB", "0.0325"),
    service(3, "ROAMING calls", "MIN", "1.85"),
    service(4, "Texts", "MSG", "0"),
)


def write_inputs(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all input tables. If omitted, products and services use defaults; others are empty."""
    rows = {"stg_product": [product(1), product(2)], "stg_service": SERVICES} | rows
    for table in INPUT_TABLES:
        write_file(folder / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(folder)


def write_file(path: Path, table: Table, rows: Sequence[dict]) -> None:
    """Write rows to a Parquet file. Dates, timestamps and decimals may be passed as strings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    parsed = [
        {f.name: _parse_value(row[f.name], f.type) for f in table.fields}
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(parsed, to_arrow_schema(table.schema)), path)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples. Dates, timestamps and decimals may be passed as strings."""
    fields = StructType.fromDDL(schema)
    parsed = [
        [_parse_value(value, f.dataType) for value, f in zip(row, fields)]
        for row in rows
    ]
    return literal_table(spark, parsed, fields)


def _add_load_metadata(**values) -> dict:
    return values | {"load_date": FIRST_LOAD, "source_system": "test"}


def _parse_value(value: object, data_type: DataType) -> object:
    parse = _PARSERS.get(type(data_type))
    return parse(value) if parse and isinstance(value, str) else value
