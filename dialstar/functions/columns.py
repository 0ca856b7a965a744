"""General helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def first_matching_label(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into one row per mapping of names to columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def integer_divide(dividend: ColumnLike, divisor: int) -> Column:
    """Perform integer division without losing precision on 64-bit values."""
    return call_function("div", to_column(dividend), lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
