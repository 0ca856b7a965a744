"""Tokenization lattice: match vocabulary pieces in a text and select a path through them.

Each match is an *edge* from its start byte offset to its end byte offset. Relaxing the edges in
offset order yields, for every position, the last piece in the correct segmentation of that prefix.
Words are processed in batches by joining them with a separator byte that never occurs in UTF-8,
so no edge can span two words.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, lru_cache
from itertools import chain, pairwise
from math import inf

import numpy as np

SEPARATOR = b"\xff"
NO_PIECE = -1

# Text is indexed in windows of this size to bound memory use, even for a very long word.
WINDOW_BYTES = 1 << 16

# Suffixes are compared as unsigned 64-bit keys of this many bytes each.
_KEY_BYTES = 8

Edge = tuple[int, int, int]


class PieceMatcher:
    """Finds all occurrences of vocabulary pieces in a text using a suffix array."""

    def __init__(self, pieces: Mapping[int, bytes]):
        ids = sorted(
            (id_ for id_ in pieces if SEPARATOR not in pieces[id_]), key=pieces.get
        )
        self._ids = np.array(ids)
        self._lengths = np.array([len(pieces[id_]) for id_ in ids])
        self._width = -(-int(self._lengths.max()) // _KEY_BYTES) * _KEY_BYTES

        def build_keys(pad_byte: bytes) -> np.ndarray:
            padded = b"".join(pieces[id_].ljust(self._width, pad_byte) for id_ in ids)
            return (
                np.frombuffer(padded, ">u8")
                .reshape(len(ids), -1)
                .T.astype("u8", order="C")
            )

        # A suffix starts with a piece if and only if it sorts between these lower and upper bounds.
        self._least = build_keys(b"\x00")
        self._greatest = build_keys(b"\xff")

    def edges(self, text: bytes) -> Iterator[Edge]:
        """Return ``(start, end, piece)`` for every match, ordered by end, then longest first."""
        offsets = range(0, len(text), WINDOW_BYTES)
        return chain.from_iterable(
            self._edges_ending_after(text, offset) for offset in offsets
        )

    def _edges_ending_after(self, text: bytes, cut: int) -> Iterator[Edge]:
        window_start = max(cut - self._width, 0)
        suffixes, first, stop = self._ranges(text[window_start : cut + WINDOW_BYTES])
        indices, pieces = _spread(first, stop)
        starts = suffixes[indices] + window_start
        ends = starts + self._lengths[pieces]
        order = np.argsort(ends * self._width + starts)
        order = order[ends[order] > cut]
        return zip(
            *(memoryview(values[order]) for values in (starts, ends, self._ids[pieces]))
        )

    def _ranges(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the suffix array and each piece's half-open range of matches in it.

        Suffixes that tie on one key are sorted by the next only if a piece is long enough to
        require it.
        """
        padded = text + SEPARATOR * (self._width + _KEY_BYTES)
        keys = np.ndarray(len(text) + self._width, ">u8", padded, strides=(1,)).astype(
            "u8"
        )
        suffixes = np.argsort(keys[: len(text)])
        sort_keys = keys[suffixes]
        first = sort_keys.searchsorted(self._least[0], "left")
        stop = sort_keys.searchsorted(self._greatest[0], "right")
        for level in range(1, len(self._least)):
            depth = level * _KEY_BYTES
            active = np.flatnonzero((self._lengths > depth) & (first < stop))
            if not active.size:
                break
            ties = first[active]
            starts, unique_indices = np.unique(ties, return_index=True)
            indices, group_ids = _spread(starts, stop[active][unique_indices])
            sort_keys = _composite_keys(
                starts[group_ids], keys[suffixes[indices] + depth]
            )
            order = np.argsort(sort_keys)
            suffixes[indices], sort_keys = suffixes[indices][order], sort_keys[order]
            offsets = ties - indices.searchsorted(ties)
            lower = self._least[level, active]
            upper = self._greatest[level, active]
            first[active] = offsets + sort_keys.searchsorted(
                _composite_keys(ties, lower), "left"
            )
            stop[active] = offsets + sort_keys.searchsorted(
                _composite_keys(ties, upper), "right"
            )
        return suffixes, first, stop


class BestScorePath:
    """Viterbi decoding for a unigram model: selects the path with the highest total score."""

    def __init__(self, scores: Mapping[int, float]):
        self._scores = scores

    def last_pieces(self, edges: Iterable[Edge], length: int) -> array:
        """Return the last piece of the best path to each position, or ``NO_PIECE``."""
        last = array("i", [NO_PIECE]) * (length + 1)
        best = array("d", [0]) * (length + 1)
        for start, end, piece in edges:
            score = best[start] + self._scores[piece]
            if last[end] == NO_PIECE or score > best[end]:
                last[end], best[end] = piece, score
        return last


class MergePath:
    """Path selection for byte-pair encoding (BPE), which merges adjacent pieces in rank order.

    A sequence of pieces is a valid encoding if and only if every adjacent pair is one. So only one
    of the edges ending at a position can follow its preceding piece. ``rank`` returns the merge
    rank of two strings, or infinity if they never merge.
    """

    def __init__(self, pieces: Mapping[int, str], rank: Callable[[str, str], float]):
        self._pieces = pieces
        self._rank = rank
        self._history = cache(self._merge_history)
        self._follows = lru_cache(1 << 16)(self._may_follow)

    def last_pieces(self, edges: Iterable[Edge], length: int) -> array:
        """Return the last piece of the encoding up to each position, or ``NO_PIECE``."""
        last = array("i", [NO_PIECE]) * (length + 1)
        may_follow = self._follows
        for start, end, piece in edges:
            if last[end] == NO_PIECE and may_follow(last[start], piece):
                last[end] = piece
        return last

    def _may_follow(self, previous: int, piece: int) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary comes first."""
        right = self._history(piece)
        if right[-1][0] != self._pieces[piece]:
            return False
        if previous == NO_PIECE:
            return True
        left = self._history(previous)
        left_step = 0
        right_step = 0
        while True:
            (_, tail, left_rank), (head, _, right_rank) = (
                left[left_step],
                right[right_step],
            )
            boundary_rank = self._rank(tail, head)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return the first part, last part and next merge rank at each step of encoding a piece."""
        parts, steps = list(self._pieces[piece]), []
        while True:
            ranks = [self._rank(*pair) for pair in pairwise(parts)]
            rank = min(ranks, default=inf)
            steps.append((parts[0], parts[-1], rank))
            if rank == inf:
                return steps
            i = ranks.index(rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


def _spread(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[first, stop)`` into their values and each value's range index."""
    sizes = stop - first
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(range_ids)) + (stop - np.cumsum(sizes))[range_ids], range_ids


def _composite_keys(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Pack two keys into one value that sorts by ``primary``, then ``secondary``."""
    return (
        np.stack([primary.astype("u8"), secondary], axis=1)
        .astype(">u8")
        .view("S16")
        .ravel()
    )
