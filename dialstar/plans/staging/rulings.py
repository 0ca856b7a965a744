"""Tie-breaking for staged rows that share an id and ``load_date`` but have different values.

A load normally contains one version of each id, but a usage file may restate a record, and a job
may append with the timestamp of an earlier load. Staging keeps every row, and a small tie-break
table records which one takes precedence: the last one appended.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from dialstar.functions.dates import wall_clock
from dialstar.operators.latest import latest_per_key
from dialstar.operators.skew import broadcast_if_small
from dialstar.operators.stacking import union_by_name
from dialstar.sources.inputs import Inputs
from dialstar.sources.schemas import Table
from dialstar.sources.store import Store


def record_tie_breaks(
    store: Store, table: Table, df: DataFrame, rank: Column | None = None
) -> None:
    """Record the winner wherever a new row conflicts with another of the same id and load date.

    New rows override previously committed rows. Among new rows, the highest ``rank`` wins.
    """
    row_struct = struct(*table.columns).alias("state")
    staging = Inputs(store.spark, store.root)
    rank = lit(0) if rank is None else rank
    precedence = struct(
        lit(store.version).alias("run"), rank.cast("long").alias("rank")
    )
    candidates = [df.select(row_struct, precedence.alias("precedence"))]
    if table in staging:
        load_range = df.agg(F.min("load_date"), F.max("load_date")).first()
        if load_range[0] is None:
            return
        in_load_range = col("load_date").between(*map(wall_clock, load_range))
        candidates.append(staging.read(table).filter(in_load_range).select(row_struct))
    by_key = union_by_name(candidates).groupBy(
        col("state")[table.id], col("state")["load_date"]
    )
    tie_breaks = by_key.agg(
        (F.min("state") != F.max("state")).alias("is_contested"),
        max_by("state", "precedence").alias("winner"),
        F.max("precedence").alias("precedence"),
    )
    store.append(
        _tie_break_table_name(table),
        tie_breaks.filter("is_contested").select("winner.*", "precedence"),
    )


def apply_tie_breaks(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Filter out rows superseded by a tie-break. Skips the join if no ties were ever recorded."""
    if not store.append_position(_tie_break_table_name(table)):
        return df
    key_cols = [table.id, "load_date"]
    row_struct = struct(*table.columns)
    latest = latest_per_key(
        store.read(_tie_break_table_name(table)), key_cols, "precedence"
    )
    winners = broadcast_if_small(latest.select(*key_cols, row_struct.alias("_winner")))
    should_keep = col("_winner").isNull() | (col("_winner") == row_struct)
    return df.join(winners, key_cols, "left").filter(should_keep).select(*df.columns)


def _tie_break_table_name(table: Table) -> str:
    return f"{table.name}_rulings"
