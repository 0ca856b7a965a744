"""Detection of duplicate rows that have the same values but different ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from dialstar.operators.skew import SALT_COL, NUM_SALTS_COL, SkewedKeys, lookup_join
from dialstar.sources.scratch import materialize


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Return all but the lowest-id row of each ``keys`` group, with that id in ``output_col``.

    Comparison is null-safe. The full table is shuffled once, with skewed keys salted. Only the
    duplicate candidates reach the second aggregation, which combines results across salts.
    """
    salted = SkewedKeys(df, keys, [id_col]).spread(df)
    min_id_per_salt = F.min(id_col).over(Window.partitionBy(*keys, SALT_COL))
    candidates = materialize(
        salted.withColumn("_first", min_id_per_salt)
        .filter((col(id_col) != col("_first")) | col(NUM_SALTS_COL).isNotNull())
        .drop(SALT_COL, NUM_SALTS_COL)
    ).withColumn("_values", struct(*keys))
    original_ids = candidates.groupBy("_values").agg(F.min("_first").alias(output_col))
    joined = lookup_join(candidates, original_ids, ["_values"], [id_col])
    return joined.filter(col(id_col) != col(output_col)).drop("_values", "_first")
