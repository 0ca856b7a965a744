"""HyperMinHash sketches of a text's word shingles (Yu and Weber, "HyperMinHash", 2017).

Shingles are assigned to buckets by hash. Each bucket stores only its minimum hash, encoded as a
15-bit floating-point number, which takes a quarter of the space of MinHash::

    bit 15       set if the bucket is empty and was filled from another (densified)
    bits 10-14   number of leading zeros in the hash
    bits 0-9     mantissa: the bits after the leading one

Densification lets LSH banding work on short texts (Shrivastava, "Optimal Densification", 2017).
Similarity estimates ignore densified values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKETS = 256
REGISTER = np.dtype("<u2")

# Maximum probability that a pair exactly at the threshold shares no band. Drops quickly above it.
BAND_MISS_RATE = 1e-5

# A pair is pruned only if its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5

_VALUE_BITS = 56
_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15


def split_words(text: str) -> list[bytes]:
    """Lowercase text and split it into words. Operating on bytes keeps both steps ASCII-only."""
    return text.encode().lower().split()


def shingle_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return sorted, distinct hashes of ``width``-word shingles. Shorter input is one shingle."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width, 0) + 1
    shingles = hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = _splitmix64(shingles) + hashes[offset : offset + n_shingles]
    shingles = np.sort(_splitmix64(shingles))
    return shingles[_run_starts(shingles)]


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build the sketch registers from a sorted, non-empty set of hashes."""
    min_hashes = hashes[_run_starts(hashes >> _VALUE_BITS)]
    occupied = (min_hashes >> _VALUE_BITS).astype(np.intp)
    fraction, exponent = np.frexp(
        (min_hashes & (1 << _VALUE_BITS) - 1 | 1).astype(np.float64)
    )
    leading_zeros = np.clip(_VALUE_BITS - exponent, 0, _MAX_ZEROS)
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    encoded = (leading_zeros << _MANTISSA_BITS | mantissa).astype(REGISTER)
    registers = (
        encoded[_DENSIFICATION_ORDER[:, occupied].argmin(axis=1)] | _DENSIFIED_FLAG
    )
    registers[occupied] = encoded
    return registers


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each other sketch and the number of buckets used.

    Different hashes can round to the same register value, so the expected number of such
    collisions is subtracted from the match count.
    """
    is_occupied = sketch < _DENSIFIED_FLAG
    n_matches = np.count_nonzero((other_sketches == sketch) & is_occupied, axis=1)
    n_occupied = np.count_nonzero(
        (other_sketches < _DENSIFIED_FLAG) | is_occupied, axis=1
    )
    n_collisions = expected_collisions(size, other_sizes)
    return (n_matches - n_collisions) / (n_occupied - n_collisions), n_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between disjoint sets of these sizes.

    A bucket's minimum hash is exponentially distributed. The product of the two densities is
    integrated over each leading-zero count and multiplied by the mantissa step in that interval.
    """
    rate = size / BUCKETS
    rates = other_sizes[:, None] / BUCKETS
    bounds = 0.5 ** np.arange(_MAX_ZEROS + 2)
    overlap = rate * rates / (rate + rates) * np.diff(np.exp(-(rate + rates) * bounds))
    return BUCKETS * (overlap * bounds[1:]).sum(axis=1) / (1 << _MANTISSA_BITS)


@dataclass(frozen=True)
class SimilarityFilter:
    """Selects candidate pairs that may reach a similarity ``threshold``, using only sketches."""

    threshold: float

    @property
    def band_registers(self) -> int:
        """The largest band size within ``BAND_MISS_RATE``, which minimizes false positives."""
        band_sizes = range(1, BUCKETS + 1)
        miss_rates = {n: (1 - self.threshold**n) ** (BUCKETS // n) for n in band_sizes}
        return max(
            (n for n in band_sizes if miss_rates[n] <= BAND_MISS_RATE), default=1
        )

    def pairs(
        self, registers: np.ndarray, sizes: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Filter ``pair_mask`` to pairs that share a band and have a high enough estimate."""
        length = self.band_registers
        bands = registers[:, : BUCKETS // length * length].reshape(
            len(registers), -1, length
        )
        band_keys = (
            bands * _splitmix64(np.arange(1, length + 1, dtype=np.uint64))
        ).sum(axis=2)
        is_candidate = np.zeros_like(pair_mask)
        for i in np.flatnonzero(pair_mask.any(axis=1)):
            others = np.flatnonzero(pair_mask[i])
            others = others[(band_keys[others] == band_keys[i]).any(axis=1)]
            if others.size:
                estimate, n_occupied = estimate_jaccard(
                    registers[i], sizes[i], registers[others], sizes[others]
                )
                std_error = np.sqrt(self.threshold * (1 - self.threshold) / n_occupied)
                is_candidate[i, others] = (
                    estimate + ESTIMATE_MARGIN * std_error >= self.threshold
                )
        return is_candidate


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


# Row b holds each bucket's rank in the pseudorandom probe order used to fill empty bucket b.
_DENSIFICATION_ORDER = (
    _splitmix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=1)
    .astype(np.uint8)
)
