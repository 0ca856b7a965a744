"""Deterministic random values derived from a seed and a row key.

``rand()`` returns different values when the partitioning changes. Hashing the seed, the
draw name and the key makes values reproducible across clusters and retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    date_add,
    datediff,
    element_at,
    lit,
    md5,
    pmod,
    size,
    xxhash64,
)

from dialstar.functions.columns import ColumnLike

DEFAULT_SEED = 42


class SeededRandom:
    """Generates deterministic random values per row ``key``, independent for each draw name."""

    def __init__(self, seed: int, *key: ColumnLike):
        self._seed = seed
        self._key = key

    def integer(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high`` inclusive."""
        hash_value = xxhash64(lit(f"{self._seed}:{name}"), *self._key)
        return (pmod(hash_value, lit(high - low + 1)) + low).cast("long")

    def day(self, name: str, start: Column, end: Column) -> Column:
        """Sample a date uniformly from ``start`` to ``end`` inclusive."""
        return date_add(start, self.integer(name, 0, datediff(end, start)).cast("int"))

    def element(self, name: str, options: ColumnLike) -> Column:
        """Sample an element uniformly from a non-empty array."""
        return element_at(options, self.integer(name, 1, size(options)).cast("int"))

    def weighted(self, name: str, weights: Mapping[object, int]) -> Column:
        """Sample a value in proportion to its weight. Weights must be small integers."""
        population = [
            lit(value) for value, weight in weights.items() for _ in range(weight)
        ]
        return self.element(name, array(*population))


def portable_random_hash(seed: int, name: str, key: ColumnLike) -> Column:
    """Return the MD5 digest of ``seed:name:key``, which an auditor can reproduce without Spark."""
    return md5(concat_ws(":", lit(f"{seed}:{name}"), key))
