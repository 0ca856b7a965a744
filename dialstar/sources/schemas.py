"""Table definitions for the source, staging and warehouse layers.

Parquet does not enforce constraints, so these definitions drive the data quality checks instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dialstar.business import POSTPAID, PREPAID
from dialstar.functions.amounts import (
    CHARGE,
    DAILY_REVENUE,
    FEE,
    INVOICE_AMOUNT,
    QUANTITY,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``references`` declares a foreign key to a table's ID."""

    name: str
    type: DataType
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    references: "Table | None" = None
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is its ID. A surrogate ID maps to ``natural_key``."""

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def is_append_only(self) -> bool:
        """Whether the table accumulates rows across loads rather than holding one snapshot."""
        return "load_date" in self.columns

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns. Defaults fill missing columns but never replace nulls.

        Raises :class:`SchemaError` on a type mismatch or a missing column with no default.
        """
        actual_types = {field.name: field.dataType for field in df.schema}
        selected_cols, errors = [], []
        for field in self.fields:
            if actual_types.get(field.name) == field.type:
                selected_cols.append(field.name)
            elif field.name in actual_types:
                actual = actual_types[field.name].simpleString()
                expected = field.type.simpleString()
                errors.append(f"{field.name} is {actual}, not {expected}")
            elif field.default is not None:
                selected_cols.append(
                    lit(field.default).cast(field.type).alias(field.name)
                )
            else:
                errors.append(f"{field.name} is missing")
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.select(*selected_cols)

    def convert(self, df: DataFrame) -> DataFrame:
        """Rename and cast the columns of an external export to match the declared schema.

        Name matching ignores case and underscores, so ``CustomerID`` maps to ``customer_id``.
        """
        source_names = {_normalize_column_name(name): name for name in df.columns}
        matched_fields = [
            field
            for field in self.fields
            if _normalize_column_name(field.name) in source_names
        ]
        casts = [
            df[source_names[_normalize_column_name(f.name)]].cast(f.type).alias(f.name)
            for f in matched_fields
        ]
        return self.conform(df.select(*casts))


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


# Staging is append-only: an ID can recur in later loads, and its latest row is its current state.

AUDIT_FIELDS = (Field("load_date", TIME), Field("source_system", TEXT))

STG_CUSTOMER = Table(
    "stg_customer",
    (
        Field("customer_id", ID),
        Field("msisdn", TEXT, max_length=15, unique=True),
        Field("customer_name", TEXT, max_length=100),
        Field("region", TEXT, max_length=50),
        Field("customer_type", TEXT, max_length=10, allowed=(PREPAID, POSTPAID)),
        Field("activation_date", DATE),
        Field("deactivation_date", DATE, required=False),
        Field("last_updated", TIME, required=False),
        *AUDIT_FIELDS,
    ),
)
STG_PRODUCT = Table(
    "stg_product",
    (
        Field("product_id", ID),
        Field("product_code", TEXT, max_length=10, unique=True),
        Field("product_name", TEXT, max_length=100),
        Field("product_type", TEXT, max_length=10, allowed=(PREPAID, POSTPAID)),
        Field("monthly_fee", FEE, default=0),
        *AUDIT_FIELDS,
    ),
)
STG_SERVICE = Table(
    "stg_service",
    (
        Field("service_id", ID),
        Field("service_name", TEXT, max_length=50, unique=True),
        Field("unit_of_measure", TEXT, max_length=10),
        Field("unit_price", CHARGE),
    ),
)
STG_CUSTOMER_PRODUCT = Table(
    "stg_customer_product",
    (
        Field("cust_prod_id", ID),
        Field("customer_id", ID, references=STG_CUSTOMER),
        Field("product_id", ID, references=STG_PRODUCT),
        Field("start_date", DATE),
        Field("end_date", DATE, required=False),
        Field("last_updated", TIME, required=False),
        *AUDIT_FIELDS,
    ),
)
STG_BILLING = Table(
    "stg_billing",
    (
        Field("billing_id", ID),
        Field("customer_id", ID, references=STG_CUSTOMER),
        Field("billing_period_start", DATE),
        Field("billing_period_end", DATE),
        Field("total_charge", INVOICE_AMOUNT),
        Field("amount_paid", INVOICE_AMOUNT),
        Field("payment_date", DATE, required=False),
        Field("invoice_issued_date", DATE),
        *AUDIT_FIELDS,
    ),
)
STG_CDR = Table(
    "stg_cdr",
    (
        Field("cdr_id", ID),
        Field("customer_id", ID, references=STG_CUSTOMER),
        Field("service_id", ID, references=STG_SERVICE),
        Field("usage_start", TIME),
        Field("usage_end", TIME),
        Field("quantity", QUANTITY),
        Field("charge", CHARGE),
        *AUDIT_FIELDS,
    ),
)

STAGED_CATALOGS = (STG_PRODUCT, STG_SERVICE)
STAGED_FEEDS = (STG_CUSTOMER, STG_CUSTOMER_PRODUCT, STG_BILLING, STG_CDR)
STAGED_TABLES = STAGED_FEEDS + STAGED_CATALOGS


# Source tables have one row per ID and no audit columns.


def derive_source_table(staging_table: Table) -> Table:
    """Derive a source table definition from its staging table by dropping the audit columns."""
    fields = tuple(field for field in staging_table.fields if field not in AUDIT_FIELDS)
    return Table(staging_table.name.replace("stg_", "src_"), fields)


SRC_CUSTOMER = derive_source_table(STG_CUSTOMER)
SRC_PRODUCT = derive_source_table(STG_PRODUCT)
SRC_SERVICE = derive_source_table(STG_SERVICE)
SRC_CUSTOMER_PRODUCT = derive_source_table(STG_CUSTOMER_PRODUCT)
SRC_BILLING = derive_source_table(STG_BILLING)
SRC_CDR = derive_source_table(STG_CDR)

CDR_EXPORT = Table(
    "cdr_export",
    (
        Field("line_id", ID),
        Field("file_name", TEXT),
        Field("line_text", TEXT, required=False),
        Field("received_at", TIME),
    ),
)


# Star schema. Natural keys are stored alongside surrogate keys so rows can be traced to source.

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_sk", INT),
        Field("cal_date", DATE),
        Field("day", INT),
        Field("day_name", TEXT),
        Field("day_short_name", TEXT),
        Field("day_of_week", INT),
        Field("day_of_year", INT),
        Field("is_weekend", FLAG),
        Field("week_of_year", INT),
        Field("month", INT),
        Field("month_name", TEXT),
        Field("month_short_name", TEXT),
        Field("quarter", INT),
        Field("quarter_name", TEXT),
        Field("year", INT),
        Field("first_day_of_month", DATE),
        Field("last_day_of_month", DATE),
        Field("fiscal_month", INT),
        Field("fiscal_quarter", INT),
        Field("fiscal_year", INT),
    ),
    natural_key=("cal_date",),
)
DIM_PRODUCT = Table(
    "dim_product",
    (Field("product_sk", ID), *SRC_PRODUCT.fields),
    natural_key=("product_id",),
)
DIM_SERVICE = Table(
    "dim_service",
    (Field("service_sk", ID), *SRC_SERVICE.fields),
    natural_key=("service_id",),
)
DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("cust_sk", ID),
        Field("customer_id", ID),
        Field("msisdn", TEXT),
        Field("region", TEXT),
        Field("customer_type", TEXT),
        Field("effective_from", DATE),
        Field("effective_to", DATE),
        Field("is_current", FLAG),
    ),
    natural_key=("customer_id", "effective_from"),
)
DIM_CUSTOMER_PRODUCT = Table(
    "dim_customer_product",
    (
        Field("cust_prod_sk", ID),
        Field("cust_sk", ID, references=DIM_CUSTOMER),
        Field("product_sk", ID, references=DIM_PRODUCT),
        Field("cust_prod_id", ID),
        Field("customer_id", ID),
        Field("effective_from", DATE),
        Field("product_id", ID),
        Field("start_date_sk", INT, references=DIM_DATE),
        Field("end_date_sk", INT, references=DIM_DATE, required=False),
        Field("is_current", FLAG),
    ),
    natural_key=("cust_prod_id", "effective_from"),
)
FACT_BILLING = Table(
    "fact_billing",
    (
        Field("billing_sk", ID),
        Field("cust_sk", ID, references=DIM_CUSTOMER),
        Field("cust_prod_sk", ID, references=DIM_CUSTOMER_PRODUCT),
        Field("billing_id", ID),
        Field("customer_id", ID),
        Field("effective_from", DATE),
        Field("cust_prod_id", ID),
        Field("product_id", ID),
        Field("date_sk", INT, references=DIM_DATE),
        Field("total_charge", INVOICE_AMOUNT),
        Field("amount_paid", INVOICE_AMOUNT),
        Field("payment_status", TEXT),
    ),
    natural_key=("billing_id",),
)
FACT_USAGE = Table(
    "fact_usage",
    (
        Field("usage_sk", ID),
        Field("cust_sk", ID, references=DIM_CUSTOMER),
        Field("service_sk", ID, references=DIM_SERVICE),
        Field("customer_id", ID),
        Field("effective_from", DATE),
        Field("service_id", ID),
        Field("date_sk", INT, references=DIM_DATE),
        Field("total_quantity", QUANTITY),
        Field("total_revenue", DAILY_REVENUE),
    ),
    natural_key=("customer_id", "service_id", "date_sk"),
)

STAR_TABLES = (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SERVICE,
    DIM_CUSTOMER,
    DIM_CUSTOMER_PRODUCT,
    FACT_BILLING,
    FACT_USAGE,
)
