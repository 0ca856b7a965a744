"""Skew-aware lookup joins for data where a few keys account for most rows.

Adaptive query execution only splits a skewed partition if both join sides come directly from a
shuffle. A lookup that was just aggregated by the join key does not, so skewed keys are salted here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dialstar.operators.sizing import has_large_source, largest_source_bytes

SALT_COL = "_salt"
NUM_SALTS_COL = "_salts"

# Maximum estimated size at which a catalog or calendar table is broadcast.
CATALOG_BYTES = 8 << 20

# Only broadcast part of a large table to avoid shuffling one at least this many times as large.
BROADCAST_GAIN = 4

# Row counts per key are estimated by sampling one row in PROBE_STEP. Keys with at least HEAVY_ROWS
# rows get one salt per ROWS_PER_SALT, so replicated lookup rows stay a tiny fraction of the data.
PROBE_STEP = 100
HEAVY_ROWS = 1_000
ROWS_PER_SALT = 500
MAX_HEAVY_KEYS = 10_000
MAX_SALTS = 20_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a reference table is small; leave larger ones to a shuffle join."""
    return broadcast(df) if estimated_bytes(df) <= CATALOG_BYTES else df


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a table's estimated size is within the session's broadcast threshold."""
    sql_conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(lookup) <= sql_conf.autoBroadcastJoinThreshold()


def is_wasteful_broadcast(lookup: DataFrame, rows: DataFrame) -> bool:
    """Return whether a broadcast would pull much of a large table to the driver for little gain.

    Spark underestimates the size of a narrow projection of a compressed table several-fold.
    """
    if not (has_large_source(lookup) and fits_broadcast(lookup)):
        return False
    return largest_source_bytes(rows) < BROADCAST_GAIN * largest_source_bytes(lookup)


def shuffle_hint_if(lookup: DataFrame, condition: bool) -> DataFrame:
    """Add a sort-merge join hint if ``condition`` is true; otherwise let Spark choose."""
    return lookup.hint("merge") if condition else lookup


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware ``rows.join(lookup, join_keys, how)`` for a lookup with few rows per key.

    The lookup is broadcast if it fits and doing so is worthwhile. Otherwise skewed keys are salted
    by ``id_cols``, and their lookup rows are replicated for each salt. ``how`` must be ``inner``,
    ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to compute, pass a cheaper
    DataFrame as ``like`` to sample for skewed keys instead.
    """
    is_wasteful = is_wasteful_broadcast(lookup, rows)
    if fits_broadcast(lookup) and not is_wasteful:
        return rows.join(broadcast(lookup), list(join_keys), how)
    skewed_keys = SkewedKeys(rows if like is None else like, join_keys, id_cols)
    salted_lookup = shuffle_hint_if(
        skewed_keys.replicate(lookup).drop(NUM_SALTS_COL), is_wasteful
    )
    joined = skewed_keys.spread(rows).join(salted_lookup, [*join_keys, SALT_COL], how)
    return joined.drop(SALT_COL, NUM_SALTS_COL)


class SkewedKeys:
    """The most frequent keys of a DataFrame and the number of salts each needs.

    The list only affects partitioning; unlisted keys are joined normally. It stores a hash and a
    salt count for at most ``MAX_HEAVY_KEYS`` keys, so it is safe to broadcast. It is also
    deterministic, so both sides of a join use the same salts.
    ``coarseness`` multiplies the rows per salt, for lookups that are expensive to replicate.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        id_cols: Sequence[str],
        coarseness: int = 1,
    ):
        # Equal keys only have the same hash if their data types match, and a lookup's may differ.
        typed_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
        self._fingerprint = xxhash64(*typed_keys)
        self._row_id = id_cols
        # Sample by id so the predicate is pushed down to the scan, past any deduplication.
        sampled = rows.filter(xxhash64(*id_cols) < 2**64 // PROBE_STEP - 2**63 - 1)
        key_counts = sampled.groupBy(self._fingerprint.alias("_key")).agg(
            (count("*") * PROBE_STEP).alias("_rows")
        )
        num_salts = least(
            ceil(col("_rows") / (ROWS_PER_SALT * coarseness)), lit(MAX_SALTS)
        )
        self._heaviest = (
            key_counts.filter(col("_rows") >= HEAVY_ROWS)
            .orderBy(desc("_rows"), "_key")
            .limit(MAX_HEAVY_KEYS)
            .select("_key", num_salts.cast("int").alias(NUM_SALTS_COL))
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts. ``NUM_SALTS_COL`` is null for non-skewed keys."""
        salt = coalesce(pmod(F.hash(*self._row_id), col(NUM_SALTS_COL)), lit(0))
        return self._marked(rows).withColumn(SALT_COL, salt)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        salts = sequence(lit(0), coalesce(col(NUM_SALTS_COL), lit(1)) - 1)
        return self._marked(lookup).withColumn(SALT_COL, explode(salts))

    def _marked(self, rows: DataFrame) -> DataFrame:
        join_condition = self._fingerprint == col("_key")
        return rows.join(broadcast(self._heaviest), join_condition, "left").drop("_key")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
