"""Write web pages to WARC files."""

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from hashlib import sha1
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, unhex

from streamguard.llm.corpus import deduplicate_by_key
from streamguard.llm.files import create_directory, publishing
from streamguard.llm.warc.framing import (
    encode_chunked,
    build_http_headers,
    serialize_record,
)
from streamguard.llm.words import split_text_batches
from streamguard.operators.joins import lookup_join, materialize

# WARC 1.1 profile URI for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class WarcWriteOptions:
    """WARC writer options. Blocks larger than `segment_bytes` are split into continuation records."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 0
    compression_level: int = 3
    date: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def write_pages(
    pages: DataFrame, folder: str, layout: WarcWriteOptions | None = None
) -> int:
    """Write (`page_id`, `url`, `html`) rows as WARC records to a new `folder` and return the page count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID gets the response record
    and the others get revisit records. Duplicates are found by grouping digests only. Each task writes one `.warc.gz`
    file with one gzip member per record.

    A null `html` becomes an empty payload, a null `url` omits the target URI, and invalid URI characters are
    percent-encoded. Rows with a null ID are dropped; for duplicate IDs, the row with the greatest `html` is kept.
    """
    layout = layout or WarcWriteOptions()
    folder = create_directory(pages.sparkSession, folder)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    unique_pages = deduplicate_by_key(pages, "page_id", "html").select(
        "page_id", "url", payload.alias("text")
    )
    unique_pages = unique_pages.withColumn("content", unhex(sha2("text", 256)))
    originals = materialize(
        unique_pages.filter(length("text") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    output_pages = lookup_join(unique_pages, originals, "content", "left").select(
        "page_id", "url", "text", "original"
    )
    page_counts = output_pages.mapInArrow(
        partial(_write_file, folder, layout), "pages bigint"
    )
    return page_counts.agg(F.sum("pages")).first()[0] or 0


def _write_file(
    folder: str, layout: WarcWriteOptions, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page for batch in split_text_batches(batches) for page in batch.to_pylist()
    )
    if first_page := next(pages, None):
        page_count = 0
        with publishing(
            f"{folder}/part-{TaskContext.get().partitionId():07d}.warc.gz"
        ) as file:
            for page in chain([first_page], pages):
                for record in _serialize_page(page, folder, layout):
                    file.write(gzip.compress(record, layout.compression_level, mtime=0))
                page_count += 1
        yield pa.record_batch({"pages": [page_count]})


def _serialize_page(
    page: dict, folder: str, layout: WarcWriteOptions
) -> Iterator[bytes]:
    page_id, payload = page["page_id"], page["text"]
    common_headers = {
        "WARC-Date": f"{layout.date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": page["url"] and quote(page["url"], _URI_SAFE_CHARS),
    }
    headers = common_headers | {
        "WARC-Record-ID": _make_record_id(folder, page_id),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    if page["original"] not in (None, page_id):
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(folder, page["original"]),
        }
        yield serialize_record(
            {"WARC-Type": "revisit"} | headers | revisit_headers,
            build_http_headers(_HTML_CONTENT_TYPE),
        )
        return

    block = build_http_headers(_HTML_CONTENT_TYPE) + encode_chunked(
        payload, layout.chunk_bytes
    )
    segment_size = layout.segment_bytes
    first_segment_number = 1 if len(block) > segment_size else None
    yield serialize_record(
        {"WARC-Type": "response"}
        | headers
        | {"WARC-Segment-Number": first_segment_number},
        block[:segment_size],
    )
    for segment_number, start in enumerate(
        range(segment_size, len(block), segment_size), 2
    ):
        segment_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(folder, page_id, segment_number),
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_size >= len(block) else None
            ),
        }
        yield serialize_record(
            segment_headers | common_headers, block[start : start + segment_size]
        )


def _make_record_id(folder: str, page_id: int, segment_number: int = 1) -> str:
    """Return a deterministic record ID that any task can compute and that is unique across output folders."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}#{page_id}.{segment_number}').urn}>"
