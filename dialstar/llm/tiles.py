"""Task-level processing of a *tile*: a few hundred candidate near-duplicate texts.

Pairs are materialized only here, as a matrix. A tile produces at most one output row per input row.
Each input row has a ``node``, its current ``component`` and a ``side``. Texts on the same side are
compared in another tile, unless that side is ``BOTH_SIDES``.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa

from dialstar.llm.hyperminhash import BUCKETS, REGISTER, SimilarityFilter, split_words

BOTH_SIDES = -1


def filter_candidate_rows(tile: pa.Table, prefilter: SimilarityFilter) -> pa.Table:
    """Return the rows whose sketches indicate a possible match within the tile."""
    pairs = _find_candidate_pairs(tile, prefilter)
    return tile.filter(pairs.any(axis=0) | pairs.any(axis=1))


def verify_candidate_pairs(
    tile: pa.Table, prefilter: SimilarityFilter, width: int
) -> pa.Table:
    """Return edges with the same connectivity as all the tile's pairs that meet the threshold.

    Uses exact Jaccard similarity on the full shingle sets. Already connected pairs are skipped.
    """
    pairs = _find_candidate_pairs(tile, prefilter)
    shingle_sets = _shingle_sets(tile["text"].to_pylist(), width)
    sizes = np.array([len(ids) for ids in shingle_sets])
    threshold = Fraction(prefilter.threshold).limit_denominator(10**6)
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    mask = np.zeros(max(ids[-1] for ids in shingle_sets) + 1, bool)

    for i in np.flatnonzero(pairs.any(axis=1)):
        candidates = np.flatnonzero(pairs[i] & (labels != labels[i]))
        if not candidates.size:
            continue
        mask[shingle_sets[i]] = True
        intersection = np.array(
            [np.count_nonzero(mask[shingle_sets[j]]) for j in candidates]
        )
        mask[shingle_sets[i]] = False
        union = sizes[i] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        if matches.size:
            labels_to_merge = labels[[i, *matches]]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()

    changed = labels != initial_labels
    return pa.table({"one": initial_labels[changed], "other": labels[changed]})


def _find_candidate_pairs(tile: pa.Table, prefilter: SimilarityFilter) -> np.ndarray:
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), REGISTER)
    component = tile["component"].to_numpy()
    side = tile["side"].to_numpy()
    eligible = (component[:, None] != component) & (
        (side[:, None] != side) | (side == BOTH_SIDES)
    )
    sizes = tile["n_shingles"].to_numpy()
    return prefilter.pairs(registers.reshape(-1, BUCKETS), sizes, np.triu(eligible))


def _shingle_sets(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Encode each text's distinct shingles as sorted, collision-free integer ids."""
    # Words are never empty, so padding a short text with empty words cannot cause a collision.
    padded = [words + [b""] * (width - len(words)) for words in map(split_words, texts)]
    encoded = pa.array(
        chain.from_iterable(padded), pa.large_binary()
    ).dictionary_encode()
    ngram_ids = word_ids = encoded.indices.to_numpy().astype(np.int64)
    for shift in range(1, width):
        extended_ids = ngram_ids[:-1] * len(encoded.dictionary) + word_ids[shift:]
        ngram_ids = np.unique(extended_ids, return_inverse=True)[1]
    ends = accumulate(map(len, padded))
    return [
        np.unique(ngram_ids[end - len(words) : end - width + 1])
        for words, end in zip(padded, ends)
    ]
