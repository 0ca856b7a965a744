"""Byte-level BPE tokenizers in the file format of the ``tokenizers`` library."""

import json
import re
from array import array
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer

from dialstar.llm.memo import ChunkCache

DEFAULT_FILE = "byte_bpe_50k.json"

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Matches the characters around any boundary at which :func:`chunk_starts` may split.
_CHUNK_BOUNDARY = re.compile(f"[{WHITE_SPACE}]|[A-Za-z][.,]")


class ByteLevelEncoder:
    """Encoder that caches token ids per distinct chunk. Output matches encoding the full text."""

    def __init__(self, content: bytes):
        self._tokenizer = load_tokenizer(content)
        self._memo = ChunkCache(chunk_starts, self._encode_chunks)
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text as packed uint32 token ids, without adding special tokens."""
        return self._memo(texts)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        encodings = (encode(chunk, add_special_tokens=False) for chunk in chunks)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def chunk_starts(text: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets at which the tokenizer splits regardless of context.

    These are spaces or newlines after non-whitespace, and periods or commas after an ASCII
    letter. The resulting chunks can be encoded independently.
    """
    space_offsets = np.flatnonzero((text == ord(" ")) | (text == ord("\n")))
    prev1, prev2, prev3 = (
        text[np.maximum(space_offsets - lag, 0)] for lag in (1, 2, 3)
    )
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    may_follow_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | np.isin(prev3, (0xE1, 0xE2, 0xE3))
    )
    punct_offsets = np.flatnonzero((text == ord(".")) | (text == ord(",")))
    prev_lower = text[punct_offsets - 1] | 0x20
    follows_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return np.concatenate(
        [space_offsets[~may_follow_space], punct_offsets[follows_letter]]
    )


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Raise if tokens could span chunks."""
    spec = json.loads(content)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "no normalizer": not spec.get("normalizer"),
        "the byte-level splitter without a prefix space": pre_tokenizer.get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space"),
        "added tokens that lie within a chunk": not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or _CHUNK_BOUNDARY.search(token["content"])
            for token in spec.get("added_tokens", [])
        ),
    }
    if unmet := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"The tokenizer must have {' and '.join(unmet)}.")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte value.

    Printable Latin-1 characters map to their own code point; other bytes are assigned from U+0100.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = sorted(set(range(0x100)) - set(printable))
    shifted = {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | shifted
