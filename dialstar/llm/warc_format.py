"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

MAX_HEADER_BYTES = 1 << 20

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 13

_FIELD_LINES = rb"(?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n(" + _FIELD_LINES + rb")\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile("[0-9]{1,18}")
_BASE32_SHA1 = re.compile("sha1:([A-Z2-7]{32})", re.IGNORECASE)


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: header fields by lowercase name, content block, and next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block, with the headers stripped if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    @property
    def payload_digest(self) -> str | None:
        """The digest declared in the header. SHA-1 digests are returned as unprefixed hex."""
        digest = self.fields.get("warc-payload-digest")
        if match := _BASE32_SHA1.fullmatch(digest or ""):
            return b32decode(match[1], casefold=True).hex()
        return digest and digest.removeprefix("sha1:")


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value, ``sha1:<base32>``."""
    return f"sha1:{b32encode(digest).decode()}"


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting fields set to ``None`` and adding ``Content-Length``."""
    headers = {**fields, "Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not compress:
        return record
    compressor = zlib.compressobj(wbits=_GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


class ArchiveSplit:
    """An archive's byte range from ``start`` to ``end``. Records may extend past ``end``."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file, self._size = file, file.size()
        self._start, self._end = start, end
        self._is_compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._content = file.read_at(end - start + MAX_HEADER_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each plausible record that starts in this split."""
        magic = _GZIP_MAGIC if self._is_compressed else _MAGIC
        for match in re.finditer(re.escape(magic), self._content):
            offset = self._start + match.start()
            if offset >= self._end:
                return
            if next_offset := self._successor(offset):
                yield offset, next_offset

    def record(self, offset: int) -> WarcRecord:
        """Read the record at ``offset``, which must be a verified record boundary."""
        if not self._is_compressed:
            fields, start, end = _parse_header(self._content, offset - self._start)
            block = self._read(self._start + start, end - start)
            return WarcRecord(fields, block, self._start + end + len(_BLANK_LINE))
        chunks, end_offsets = zip(*self._inflate(offset))
        content = b"".join(chunks)
        fields, start, end = _parse_header(content, 0) or ({}, 0, 0)
        if content[end:] != _BLANK_LINE:
            raise ValueError(
                f"The gzip member at byte {offset} is not exactly one WARC record."
            )
        return WarcRecord(fields, content[start:end], end_offsets[-1])

    def _successor(self, offset: int) -> int | None:
        if self._is_compressed:
            prefix, end = b"", None
            for chunk, end in self._inflate(offset):
                prefix = (prefix + chunk[: len(_MAGIC)])[: len(_MAGIC)]
                if not _MAGIC.startswith(prefix):
                    return None
            return end if prefix == _MAGIC else None
        if not (header := _parse_header(self._content, offset - self._start)):
            return None
        end = self._start + header[2]
        return (
            end + len(_BLANK_LINE)
            if self._read(end, len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int | None]]:
        """Decompress a gzip member in chunks. If it is intact, the last includes its end offset."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        while not decompressor.eof and (compressed := self._read(offset, _READ_BYTES)):
            offset += len(compressed)
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                return
            yield chunk, (
                offset - len(decompressor.unused_data) if decompressor.eof else None
            )

    def _read(self, offset: int, num_bytes: int) -> bytes:
        pos = offset - self._start
        if pos + num_bytes <= len(self._content):
            return self._content[pos : pos + num_bytes]
        return self._file.read_at(num_bytes, offset) if offset < self._size else b""


def _parse_header(
    content: bytes, offset: int
) -> tuple[dict[str, str], int, int] | None:
    """Parse the header at ``offset`` into (fields, block start, block end), or None if invalid."""
    match = _HEADER.match(content, offset, offset + MAX_HEADER_BYTES)
    if not match:
        return None
    lines = _HEADER_CONTINUATION.sub(" ", match[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, value in (x.split(":", 1) for x in lines)
    }
    if not _LENGTH.fullmatch(length := fields.get("content-length", "")):
        return None
    return fields, match.end(), match.end() + int(length)
