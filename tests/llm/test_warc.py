"""Tests for reading and writing WARC files. The corrupt records are synthetic."""

import gzip

import pyarrow as pa
import pytest

from streamguard.llm.warc.framing import (
    WarcFormatError,
    encode_chunked,
    build_http_headers,
    extract_http_payload,
    serialize_record,
)
from streamguard.llm.warc.reader import read_records, resolve_revisits
from streamguard.llm.warc.writer import WarcWriteOptions, write_pages
from tests.llm.support import index_by_id, table, text

PAGE_SCHEMA = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "html": pa.string(),
    "text": pa.string(),
    "original": pa.string(),
}
HTTP_HEADERS = build_http_headers("text/html")
RECORD_BLOCK = HTTP_HEADERS + encode_chunked(b"a payload in several parts", 7)


def segment(origin_id, segment_number, block, total_length=None):
    fields = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    if segment_number == 1:
        return serialize_record(
            fields | {"WARC-Record-ID": origin_id, "Content-Type": "application/http"},
            block,
        )
    return serialize_record(
        fields | {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin_id},
        block,
    )


def test_pages_round_trip(spark, tmp_path, no_broadcasts):
    long_html = text(0, 20_000)
    delimiter_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n😀"
    rows = [
        (5, "http://a/é\r\nX: y", long_html),
        (3, None, long_html),
        (1, "", None),
        (2, "u", ""),
        *[(4, "u", delimiter_html)] * 2,
    ]
    folder = str(tmp_path / "a b")
    assert (
        write_pages(
            table(spark, [*rows, (None, "u", "x")], PAGE_SCHEMA),
            folder,
            WarcWriteOptions(100, 33),
        )
        == 5
    )

    records = resolve_revisits(
        read_records(spark, folder), ["page_id", "payload"]
    ).collect()
    assert {
        row.page_id: (row.record_type, row.url, row.payload, row.original, row.fault)
        for row in records
    } == {
        1: ("response", "", b"", None, None),
        2: ("revisit", "u", None, (1, b""), None),
        3: ("response", None, long_html.encode(), None, None),
        4: ("response", "u", delimiter_html.encode(), None, None),
        5: (
            "revisit",
            "http://a/%C3%A9%0D%0AX:%20y",
            None,
            (3, long_html.encode()),
            None,
        ),
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_pages(
        table(spark, rows, PAGE_SCHEMA),
        folder := str(tmp_path / "warc"),
        WarcWriteOptions(min_revisit_bytes=3),
    )
    assert [
        row.page_id
        for row in read_records(spark, folder)
        .filter("record_type = 'revisit'")
        .collect()
    ] == [4]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    first = RECORD_BLOCK[:50]
    second = RECORD_BLOCK[50:90]
    third = RECORD_BLOCK[90:]
    origin_ids = ["whole", "gap", "endless", "short", "torn"]
    last_segments = [
        segment(origin_id, 3, third, len(RECORD_BLOCK))
        for origin_id in ("whole", "whole", "gap", "short", "torn")
    ]
    middle_segments = [
        segment(origin_id, 2, second) for origin_id in ("whole", "endless", "torn")
    ]
    middle_segments += [
        segment("short", 2, second[1:]),
        segment("torn", 2, second[::-1]),
    ]
    bad_digest_record = serialize_record(
        {"WARC-Record-ID": "forged", "WARC-Payload-Digest": "sha1:AAAA"}, b"text"
    )
    folded_header_record = serialize_record(
        {"warc-record-id": "folded\r\n  note"}, b"text"
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *last_segments,
                *middle_segments,
                bad_digest_record,
                folded_header_record,
                folded_header_record[:-8],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(
            gzip.compress(segment(origin_id, 1, first)) for origin_id in origin_ids
        )
    )

    assert index_by_id(
        read_records(spark, str(tmp_path)).drop("file"), "payload", "fault"
    ) == {
        "whole": (b"a payload in several parts", None),
        "gap": (None, "missing segment"),
        "endless": (None, "missing segment"),
        "short": (None, "wrong total length"),
        "torn": (None, "conflicting segments"),
        "forged": (None, "wrong payload digest"),
        "folded note": (b"text", None),
        None: (None, "unreadable rest of file: truncated record"),
    }


def test_no_pages(spark, tmp_path):
    assert (
        write_pages(table(spark, [], PAGE_SCHEMA), folder := str(tmp_path / "warc"))
        == 0
    )
    assert read_records(spark, folder).isEmpty()


def test_chunk_extensions_and_trailers_are_dropped():
    body = b"A;note=1\r\n0123456789\r\n2 \r\n\r\n\r\n000\r\nExpires: 0\r\n\r\n"
    assert extract_http_payload(HTTP_HEADERS + body) == b"0123456789\r\n"
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n2\r\nab") == b"2\r\nab"


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n", b"x\r\n"]
)
def test_malformed_chunked_body_raises(body):
    with pytest.raises(WarcFormatError):
        extract_http_payload(HTTP_HEADERS + body)
