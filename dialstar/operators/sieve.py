"""Bloom filters for pruning rows before a shuffle when the key set is too large to broadcast.

A Bloom filter has no false negatives but allows some false positives. It is only an optimization,
so matching rows still need an exact check.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from dialstar.functions.columns import bit_mask
from dialstar.operators.sizing import has_large_source
from dialstar.sources.scratch import materialize_with_metrics

# Each key sets three bits in one 64-bit word. At MAX_WORDS the filter stops growing and its false
# positive rate rises instead, so it is always safe to broadcast.
KEYS_PER_WORD = 10
MAX_WORDS = 1 << 20


class BloomFilter:
    """A Bloom filter over ``keys``, sized for ``capacity`` distinct keys. Matching is null-safe."""

    def __init__(self, keys: DataFrame, capacity: int):
        self._types = [field.dataType for field in keys.schema]
        self._size = min(capacity // KEYS_PER_WORD + 1, MAX_WORDS)
        word_index, mask = self._place(keys.columns)
        self._words = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )

    def passing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._join(rows, key, "left_semi")

    def failing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(rows, key, "left_anti")

    def _join(self, rows: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        word_index, mask = self._place(key)
        join_condition = [
            word_index == col("_word"),
            col("_bits").bitwiseAND(mask) == mask,
        ]
        return rows.join(broadcast(self._words), join_condition, how)

    def _place(self, key: Sequence[str]) -> tuple[Column, Column]:
        # Cast first, since equal keys only have the same hash if their data types match.
        typed = [
            col(name).try_cast(dtype)
            for name, dtype in zip(key, self._types, strict=True)
        ]
        key_hash = xxhash64(*typed)
        masks = (
            bit_mask(shiftright(key_hash, shift).bitwiseAND(63)) for shift in (0, 6, 12)
        )
        word_index = pmod(shiftright(key_hash, 18), lit(self._size))
        return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into known-unique rows and duplicate candidates, keeping each key together.

    Eagerly runs a job that shuffles only the keys, so ``rows`` must be cheap to recompute. Small
    tables are not worth the extra job and are returned entirely as candidates.
    """
    if not has_large_source(rows):
        return rows.limit(0), rows
    counts = rows.groupBy(*key).agg(count("*").alias("_rows"))
    duplicates, metrics = materialize_with_metrics(
        counts.filter(col("_rows") > 1).select(*key)
    )
    # Duplicates are usually rare, so oversizing the filter is cheap and keeps false positives low.
    bloom_filter = BloomFilter(duplicates, 3 * metrics["rows"])
    return bloom_filter.failing(rows, key), bloom_filter.passing(rows, key)
