"""Archive web pages as WARC files, deduplicating identical payloads."""

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    octet_length,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
)

from dialstar.llm.corpus import null_to_empty, read_table
from dialstar.llm.task_files import create_file, create_output_dir
from dialstar.llm.warc_format import encode_record, format_sha1_digest
from dialstar.llm.warc_reader import read_warc
from dialstar.llm.workers import map_batches, slice_by_size, sanitize_utf8
from dialstar.operators.skew import broadcast_if_small, lookup_join
from dialstar.sources.folders import Folder
from dialstar.sources.scratch import materialize

# Smaller payloads are not deduplicated, since a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    output_dir: str | None = None,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> str:
    """Write a record for each row's ``page_id``, ``url`` and ``html``; return the folder's path.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id``
    gets a response record, and the others get revisit records that refer to it. A null id ranks
    lowest and is omitted from the header. Rows identical in all three columns produce identical
    records. Null HTML becomes an empty payload, and long payloads are never truncated. A null or
    empty URL becomes ``about:blank``; spaces and control characters in URLs are percent-encoded.
    Other columns are ignored.

    Each non-empty partition produces one archive, and ``_SUCCESS`` marks the folder as complete.
    """
    spark = pages.sparkSession
    folder = create_output_dir(spark, output_dir)
    payload = null_to_empty("html").cast("binary")
    url = sanitize_utf8("url")
    record_key = concat_ws("\n", null_to_empty("page_id"), "url", F.hex("content"))
    records = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    ).withColumn("record_id", substring(unhex(sha2(record_key, 256)), 1, 16))

    revisits = broadcast_if_small(_find_revisits(records, min_revisit_bytes))
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write = partial(
        _write_archive, folder, compress, f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    )
    record_counts = map_batches(
        records.join(revisits, "record_id", "left"), write, "records long"
    )
    total_records = record_counts.agg(F.sum("records")).first()[0] or 0
    Folder(spark, folder).create("_SUCCESS", f"{total_records} records\n".encode())
    return folder


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index of archived pages, resolving revisit records to their original responses.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload. If a revisit's
    response is missing from ``records``, both columns and ``refers_to`` are null.
    """
    summary = materialize(
        records.select(
            col("fields")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "record_type",
            "record_id",
            col("fields")["warc-refers-to"].alias("original"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = summary.filter(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("original"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = summary.filter(col("record_type") == "revisit").drop(*payload_cols)
    resolved = lookup_join(
        revisits, originals.distinct(), ["original"], ["record_id"], "left"
    )
    page_index = responses.unionByName(resolved, allowMissingColumns=True)
    return page_index.select("page_id", *payload_cols, "record_type", "refers_to")


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate's ``record_id`` to its ``original`` record without shuffling payloads."""
    candidates = materialize(
        records.filter(octet_length("payload") >= min_bytes).drop("payload")
    )
    canonical_record = F.max(struct("page_id", "record_id", "url"))
    duplicates = materialize(
        candidates.groupBy("content")
        .agg(canonical_record.alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return materialize(
        lookup_join(candidates, duplicates, ["content"], ["record_id"])
        .filter(col("record_id") != col("original.record_id"))
        .select("record_id", "original")
        .distinct()
    )


def _write_archive(
    folder: str, compress: bool, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[part] for batch in batches for part in slice_by_size(batch["payload"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    filename = (
        f"pages-{TaskContext.get().partitionId():08d}.warc{'.gz' if compress else ''}"
    )
    record_count = 0
    with create_file(f"{folder}/{filename}") as archive:
        for pages in chain([first_chunk], chunks):
            record_count += len(pages)
            for page in pages.to_pylist():
                archive.write(_encode_page_record(page, date, compress))
    yield pa.record_batch({"records": [record_count]})


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(hashlib.sha1(payload).digest()),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(payload)
    if not original:
        return encode_record(fields, http_header + payload, compress)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _format_urn(original["record_id"]),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, http_header, compress)


def _format_urn(record_id: bytes) -> str:
    return f"<{UUID(bytes=record_id, version=4).urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe=punctuation) or "about:blank"


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, then read them back and return the page index."""
    folder = write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return build_page_index(read_warc(spark, folder))
