"""Read WARC archives and reassemble segmented records."""

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from streamguard.llm.files import open_file
from streamguard.llm.warc.framing import (
    WarcFormatError,
    extract_http_payload,
    parse_records,
)
from streamguard.operators.joins import lookup_join, materialize

# Columns populated directly from WARC headers.
_HEADERS_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_HEADER_FIELDS = [(name, pa.string()) for name in ("file", *_HEADERS_BY_COLUMN)]
_RECORD_SCHEMA = pa.schema(
    [
        *_HEADER_FIELDS,
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("fault", pa.string()),
    ]
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_HEADER_FIELDS,
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total", pa.int64()),
        ("block", pa.binary()),
    ]
)
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1 << 10


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `path` into one row per record, reassembling segmented records.

    Each row has the record's main headers, its `payload` with HTTP headers and chunked encoding removed, and a base32
    SHA-1 `payload_digest`. Revisit records have no payload. Segments may be spread across files, out of order or
    duplicated. The files are scanned twice so that only segments need to be shuffled.

    Corrupt input does not fail the job. A record with a missing segment, invalid framing, or a total length or digest
    mismatch has a `fault` and no payload. A partially readable file yields its valid records plus one row with a fault.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files_df = reader.load(path).select("path")
    unsegmented_df = files_df.mapInArrow(
        partial(_scan_files, False), from_arrow_schema(_RECORD_SCHEMA)
    )
    segments_df = files_df.mapInArrow(
        partial(_scan_files, True), from_arrow_schema(_SEGMENT_SCHEMA)
    )
    sorted_segments = sort_array(
        collect_list(struct("number", *segments_df.drop("number", "origin").columns))
    )
    reassembled_df = (
        segments_df.groupBy("origin")
        .agg(sorted_segments.alias("segments"))
        .mapInArrow(_reassemble_records, from_arrow_schema(_RECORD_SCHEMA))
    )
    return unsegmented_df.unionByName(reassembled_df).withColumn(
        "page_id", col("page_id").try_cast("bigint")
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct with the given `columns` of the record each revisit refers to, or null if there is none.

    `records` is scanned three times, so persist it first.
    """
    referenced_ids_df = records.select(col("refers_to").alias("record_id")).distinct()
    grouped_originals = records.join(referenced_ids_df, "record_id", "semi").groupBy(
        col("record_id").alias("refers_to")
    )
    return lookup_join(
        records,
        materialize(grouped_originals.agg(F.max(struct(*columns)).alias("original"))),
        "refers_to",
        "left",
    )


def _scan_files(
    segmented: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for path in batch["path"].to_pylist()
        for row in _scan_file(path, segmented)
    )
    return (
        _to_record_batches(rows, _SEGMENT_SCHEMA, "block")
        if segmented
        else _to_record_batches(rows, _RECORD_SCHEMA, "payload")
    )


def _scan_file(path: str, segmented: bool) -> Iterator[dict]:
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        try:
            for headers, block in parse_records(
                gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
            ):
                if ("warc-segment-number" in headers) == segmented:
                    metadata = {"file": path} | {
                        column: headers.get(name)
                        for column, name in _HEADERS_BY_COLUMN.items()
                    }
                    yield (
                        _build_segment_row(metadata, headers, block)
                        if segmented
                        else _build_record_row(metadata, block)
                    )
        except (WarcFormatError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            if not segmented:
                yield {"file": path, "fault": f"unreadable rest of file: {exc}"}


def _build_segment_row(metadata: dict, headers: dict[str, str], block: bytes) -> dict:
    return metadata | {
        "origin": headers.get("warc-segment-origin-id", metadata["record_id"]),
        "number": _parse_int(headers["warc-segment-number"]),
        "total": _parse_int(headers.get("warc-segment-total-length", "")),
        "block": block,
    }


def _reassemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        _reassemble_record(segments.as_py())
        for batch in batches
        for segments in batch["segments"]
    )
    return _to_record_batches(records, _RECORD_SCHEMA, "payload")


def _reassemble_record(segments: list[dict]) -> dict:
    """Reassemble a record from `segments`, which must be sorted by segment number."""
    first_segment = segments[0]
    total_length = segments[-1]["total"]
    blocks = {segment["number"]: segment["block"] for segment in segments}
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        return first_segment | {"fault": "missing segment"}
    if any(segment["block"] != blocks[segment["number"]] for segment in segments):
        return first_segment | {"fault": "conflicting segments"}
    block = b"".join(blocks.values())
    return (
        _build_record_row(first_segment, block)
        if len(block) == total_length
        else first_segment | {"fault": "wrong total length"}
    )


def _build_record_row(metadata: dict, block: bytes) -> dict:
    if metadata["record_type"] == "revisit":
        return metadata
    try:
        payload = (
            extract_http_payload(block)
            if (metadata["content_type"] or "").startswith("application/http")
            else block
        )
    except WarcFormatError as exc:
        return metadata | {"fault": str(exc)}
    digest = sha1(payload).digest()
    algorithm, _, expected_digest = (
        (metadata["stated_digest"] or "").upper().partition(":")
    )
    if algorithm == "SHA1" and expected_digest not in (
        b32encode(digest).decode(),
        digest.hex().upper(),
    ):
        return metadata | {"fault": "wrong payload digest"}
    return metadata | {"payload": payload, "payload_digest": b32encode(digest).decode()}


def _parse_int(text: str) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_column: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_OVERHEAD_BYTES + len(row.get(binary_column, b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
