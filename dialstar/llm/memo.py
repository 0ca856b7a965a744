"""Cache tokenization results per distinct text chunk. About 90% of a corpus's chunks repeat."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum total size of the chunks and values that the cache retains between calls.
CAPACITY_BYTES = 32 << 20

_HASH_SLOTS = 1 << 22
_ENTRY_SCHEMA = pa.schema({"chunk": pa.large_string(), "value": pa.large_binary()})


class ChunkCache:
    """Splits texts into chunks and concatenates the cached ``compute`` results for each text.

    ``find_boundaries`` takes the texts as UTF-8 bytes and returns the offsets where a chunk may
    start. A full cache evicts its newest entries, since frequent chunks tend to be seen early.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[list[str]], Sequence[bytes]],
    ):
        self._find_cuts = find_boundaries
        self._compute = compute
        # Arrow arrays use a quarter of the memory of a dict. The hash only selects which entry to
        # compare a chunk with. Entry 0 is an empty sentinel that never matches a chunk.
        self._entries = pa.record_batch([[""], [b""]], _ENTRY_SCHEMA)
        self._entry_by_hash = np.zeros(_HASH_SLOTS, np.int32)

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        encoded = [text.encode() for text in texts]
        content = b"".join(encoded)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_split = np.zeros(len(content) + 1, bool)
        is_split[text_offsets] = is_split[
            self._find_cuts(np.frombuffer(content, np.uint8))
        ] = True
        offsets = np.flatnonzero(is_split)
        buffers = map(pa.py_buffer, (offsets, content))
        chunks = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *buffers
        ).dictionary_encode()
        values = self._look_up(chunks.dictionary)
        values_by_text = pa.LargeListArray.from_arrays(
            offsets.searchsorted(text_offsets), values.take(chunks.indices)
        )
        return pc.binary_join(
            values_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        slots = (
            np.fromiter(map(hash, chunks.to_pylist()), np.int64, len(chunks))
            % _HASH_SLOTS
        )
        indices = self._entry_by_hash[slots]
        is_miss = np.asarray(pc.not_equal(self._entries["chunk"].take(indices), chunks))
        if is_miss.any():
            misses = chunks.filter(is_miss)
            batch = pa.record_batch(
                [misses, self._compute(misses.to_pylist())], _ENTRY_SCHEMA
            )
            indices[is_miss] = len(self._entries) + np.arange(len(misses))
            self._entries = pa.concat_batches([self._entries, batch])
            self._entry_by_hash[slots] = indices
        values = self._entries["value"].take(indices)
        while self._entries.nbytes > CAPACITY_BYTES:
            self._entries = self._entries.slice(0, len(self._entries) * 3 // 4)
            self._entry_by_hash[self._entry_by_hash >= len(self._entries)] = 0
        return values
