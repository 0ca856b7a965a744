"""Tests that WARC archives round-trip exactly, regardless of split size or payload content."""

import gzip
import hashlib
import random
from datetime import datetime, timezone

import pytest

from dialstar.llm.warc import archive_pages, build_page_index, write_warc
from dialstar.llm.warc_reader import CorruptArchiveError, read_warc
from tests.llm.texts import read_sample_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_dataframe

SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: str, block: bytes, length: int | None = None) -> bytes:
    content_length = len(block) if length is None else length
    header = f"WARC/1.0\r\nwarc-record-id: {record_id}\r\nNote: a\r\n b\r\nContent-Length: {content_length}\r\n"
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


def payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), hashlib.sha1(payload).hexdigest()


@pytest.mark.parametrize("split_bytes", [257, 1 << 20])
def test_does_not_parse_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    # Synthetic payloads: nested archives, and a header whose Content-Length ends exactly where the
    # enclosing record does.
    nested_archive = b"".join(make_warc_record("decoy", b"x" * n) for n in range(6))
    end_aligned_record = make_warc_record("decoy", b"", length=200)[:-4] + b"y" * 200
    noise = random.Random(0).randbytes(600)
    blocks = [
        nested_archive,
        b"",
        end_aligned_record,
        gzip.compress(nested_archive[:80]) + noise,
        b"WARC/1.0\r\n" * 9,
    ]
    records = [make_warc_record(str(i), block) for i, block in enumerate(blocks)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(r, 0) for r in records)
    )
    (tmp_path / "empty.warc").touch()

    rows = read_warc(spark, str(tmp_path), split_bytes).collect()
    expected = [(str(i), block) for i, block in enumerate(blocks)] * 2
    assert sorted((row.record_id, row.payload) for row in rows) == sorted(expected)
    assert {row.fields["note"] for row in rows} == {"a b"}


def test_corrupt_archives_raise_unless_strict_is_disabled(spark, tmp_path):
    # Write deliberately corrupt archives.
    first = make_warc_record("first", b"a")
    second = make_warc_record("second", b"b" * 50)
    (tmp_path / "a.warc").write_bytes(
        first + make_warc_record("lost", b"b", length=9) + second
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-5]
    )
    (tmp_path / "c.warc").write_bytes(b"no archive" + first)
    with pytest.raises(
        CorruptArchiveError, match=f"3 archives .*a.warc at byte {len(first)}"
    ):
        read_warc(spark, str(tmp_path))
    valid_df = read_warc(spark, str(tmp_path), strict=False)
    assert collect_sorted_rows(valid_df.select("record_id")) == [("first",)] * 2


@pytest.mark.parametrize("compress", [False, True])
def test_duplicate_payloads_of_1000_bytes_become_revisits_of_max_id(
    spark, compress, as_if_large
):
    large = "é" * 500
    small = "s" * 999
    huge = "WARC/1.1\r\n\r\n😀" * 200_000
    pages = [
        *((page_id, "http://a/", large, "revisit", 90) for page_id in range(20)),
        (None, "http://a/", large, "revisit", 90),
        *[(90, "http://b/ \r\nWARC-Type: revisit", large, "response", None)] * 2,
        (91, None, small, "response", None),
        (92, "", small, "response", None),
        (93, None, None, "response", None),
        (94, None, "", "response", None),
        (95, "http://c/é", huge, "response", None),
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, SCHEMA, [page[:3] for page in pages]),
        "payload",
        "original",
    )
    index_df = build_page_index(
        read_warc(spark, write_warc(pages_df, compress=compress), split_bytes=1 << 20)
    )
    assert_same_rows(
        index_df,
        [(page[0], *payload_length_and_digest(page[2]), *page[3:]) for page in pages],
    )


def test_written_record_follows_warc_format(spark, tmp_path):
    pages_df = create_dataframe(spark, SCHEMA, [(7, "http://a/b c", "abc")])
    write_warc(
        pages_df, str(tmp_path), captured_at=datetime(2025, 1, 2, tzinfo=timezone.utc)
    )
    lines = (
        gzip.decompress(next(tmp_path.glob("*.warc.gz")).read_bytes())
        .decode()
        .split("\r\n")
    )
    assert lines.pop(2).startswith("WARC-Record-ID: <urn:uuid:")
    assert lines == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Date: 2025-01-02T00:00:00Z",
        "WARC-Target-URI: http://a/b%20c",
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "Page-ID: 7",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 81",
        "",
        *[
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
            "Content-Length: 3",
            "",
        ],
        *["abc", "", ""],
    ]


def test_empty_input_produces_empty_index(spark):
    assert (
        build_page_index(
            read_warc(spark, write_warc(create_dataframe(spark, SCHEMA, [])))
        ).collect()
        == []
    )


def test_sample_pages_round_trip(spark, small_sample):
    pages = read_sample_rows(small_sample, "pages")
    expected = [
        (page["page_id"], *payload_length_and_digest(page["html"]), "response", None)
        for page in pages
    ]
    assert_same_rows(archive_pages(spark, small_sample), expected)
