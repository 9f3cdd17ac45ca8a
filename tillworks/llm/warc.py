"""Derive a metadata record and a plain-text conversion record from each response in a web archive.

Both reference the response by record id. The metadata record preserves all of the response's WARC and HTTP
headers and digests, and references the conversion record. Ids are derived from the source id, so a retried
task writes identical bytes. Records are converted in the partition that reads them, without a shuffle.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.markup import Page, parse_attributes
from tillworks.llm.tasks import WIDE_SLICE_BYTES, annotate, with_small_batches
from tillworks.llm.warc_records import (
    Headers,
    MalformedRecord,
    Message,
    OversizedPayload,
    decode_text,
    digest,
    verify_digest,
    format_record,
    inflate,
    parse_record,
    extract_payload,
    split_archive,
)

_DERIVATION_SCHEMA = """status string, refers_to string, target_uri string, source_digest string, digests_hold boolean,
derivatives array<struct<warc_type: string, record_id: string, block_digest: string, record: binary>>"""
_ARCHIVE_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "record": pa.binary()}
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_RECORD_END = "\r\n\r\n"

MAX_LOADED_BYTES = 64 << 20


def read_records(
    spark: SparkSession, path: str, max_loaded_bytes: int = MAX_LOADED_BYTES
) -> DataFrame:
    """Read plain or gzipped archives into rows of `path`, uncompressed `offset` and `record` bytes.

    Archives have no index, so each file is read by a single task. A `.gz` file larger than `max_loaded_bytes`
    is streamed through Spark's text reader and has no size limit, but a decompression error fails the job
    unless the session ignores corrupt files. Any other file is loaded into memory and must be under 2 GB.
    If it fails to decompress, its last row has a null offset and record.
    """
    is_streamed = F.expr(
        f"_metadata.file_size > {max_loaded_bytes} AND endswith(_metadata.file_name, '.gz')"
    )
    path_col = F.col("_metadata.file_path").alias("path")
    schema = "path string, offset long, record binary"
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~is_streamed)
        .select(path_col, "content")
    )
    chunks_df = (
        spark.read.text(path, lineSep=_RECORD_END)
        .filter(is_streamed)
        .select(path_col, F.col("value").cast("binary"))
    )
    return files_df.mapInArrow(_split_files, schema).union(
        with_small_batches(chunks_df).mapInArrow(_split_streams, schema)
    )


def derive_records(
    records: DataFrame, max_payload_bytes: int | None = None
) -> DataFrame:
    """Replace each WARC `record` with its derivatives, one per row, preserving the other columns.

    Each derivative has a `warc_type`, `record_id`, `block_digest` and `record`. It also carries the source's
    id (`refers_to`), `target_uri`, payload digest (`source_digest`) and whether the source's declared
    digests are valid (`digests_hold`, null if there are none). These overwrite columns of the same name.
    `status` reports the outcome for the source record:

    - `converted`: a metadata record and a conversion record, even if the text is empty.
    - `truncated`: both records, but the compressed payload is incomplete, and so is the text.
    - `not_text`, `undecodable`: a metadata record only.
    - `too_large`: a metadata record only; the decompressed payload exceeds `max_payload_bytes` (default: no limit).
    - `not_a_response`, `malformed` (including null records): one row with no derivative.

    Duplicate records produce duplicate derivatives with the same ids. Empty input produces empty output.
    """
    record_col = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    derived_df = annotate(
        records,
        [record_col],
        partial(_derive_batch, max_payload_bytes),
        _DERIVATION_SCHEMA,
    )
    derived_df = derived_df.withColumn("derivatives", F.explode_outer("derivatives"))
    field_names = derived_df.schema["derivatives"].dataType.names
    return derived_df.withColumns(
        {name: F.col("derivatives")[name] for name in field_names}
    ).drop("derivatives")


def write_records(derived_df: DataFrame, path: str) -> None:
    """Write derivatives to a new directory as gzipped archives, partitioned by `warc_type`."""
    output_df = derived_df.filter("record IS NOT NULL").select(
        "warc_type", F.col("record").cast("string")
    )
    output_df.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=_RECORD_END
    )


def _derive_batch(limit: int | None, records: pa.Array) -> Sequence:
    return list(zip(*(_derive_record(raw, limit) for raw in records.to_pylist())))


def _derive_record(raw: bytes, limit: int | None) -> tuple:
    try:
        source = parse_record(raw)
    except MalformedRecord:
        return "malformed", None, None, None, None, []
    provenance = source.get("warc-record-id"), source.get("warc-target-uri") or None
    if source.get("warc-type").lower() != "response":
        return "not_a_response", *provenance, None, None, []

    # For non-HTTP responses, such as DNS, the entire block is the payload.
    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    payload = extract_payload(response)
    digests = {
        "block": _check_digest(source.get("warc-block-digest"), source.body),
        "payload": _check_digest(source.get("warc-payload-digest"), payload),
    }
    status, text, page = _read_payload(
        response, payload, (response if is_http else source).get("content-type"), limit
    )
    metadata = {
        "warc": {"version": source.first_line, "headers": source.headers},
        "http": (
            {"status_line": response.first_line, "headers": response.headers}
            if is_http
            else None
        ),
        "digests": digests,
        "payload_length": len(payload),
        "html": page and _extract_page_metadata(page),
    }

    conversions = (
        []
        if text is None
        else [
            _build_derivative(
                source, "conversion", "text/plain; charset=utf-8", text, []
            )
        ]
    )
    extra_headers = [
        ("WARC-Concurrent-To", record_id) for _, record_id, *_ in conversions
    ]
    metadata_record = _build_derivative(
        source, "metadata", "application/json", json.dumps(metadata), extra_headers
    )
    digest_results = [
        check["holds"] for check in digests.values() if check["holds"] is not None
    ]
    return (
        status,
        *provenance,
        digests["payload"]["digest"],
        min(digest_results, default=None),
        [metadata_record, *conversions],
    )


def _check_digest(declared: str, content: bytes) -> dict:
    """Return the digest and its verification result. A declared digest is preserved even if it is wrong."""
    return {
        "digest": declared or digest(content),
        "holds": verify_digest(declared, content),
    }


def _read_payload(
    response: Message, payload: bytes, content_type: str, limit: int | None
) -> tuple[str, str | None, Page | None]:
    """Return the status, the visible text (one line per block), and the parsed page if the payload is HTML."""
    media_type = content_type.partition(";")[0].strip().lower()
    is_html = (
        media_type in _HTML_TYPES
        or not media_type
        and payload.lstrip().startswith(b"<")
    )
    if not is_html and media_type != "text/plain":
        return "not_text", None, None
    try:
        content, is_complete = inflate(response, payload, limit)
    except MalformedRecord:
        return "undecodable", None, None
    except OversizedPayload:
        return "too_large", None, None
    status = "converted" if is_complete else "truncated"
    text = decode_text(response, content)
    page = Page(text) if is_html else None
    return (
        status,
        "\n".join(block.text for block in page.blocks) if page else text,
        page,
    )


def _extract_page_metadata(page: Page) -> dict:
    metas, links = [], []
    for tag, raw_attributes in page.references:
        attributes = parse_attributes(raw_attributes)
        if tag == "meta":
            metas.append(attributes)
        elif (
            url := attributes.get("href")
            or attributes.get("src")
            or attributes.get("action")
        ):
            links.append({"tag": tag, "url": url})
    return {"title": page.title, "metas": metas, "links": links}


def _build_derivative(
    source: Message,
    warc_type: str,
    content_type: str,
    text: str,
    extra_headers: Headers,
) -> tuple:
    source_id, uri, date = map(
        source.get, ("warc-record-id", "warc-target-uri", "warc-date")
    )
    block = text.encode(errors="replace")
    record_id, block_digest = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>",
        digest(block),
    )
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Refers-To", source_id),
        *extra_headers,
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", content_type),
    ]
    return warc_type, record_id, block_digest, format_record(headers, block)


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    )
    return _batch_records(
        (path, _iter_archive_records(content.as_buffer())) for path, content in files
    )


def _split_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["value"].to_pylist())
    )
    streams = (
        (path, _ReassembledStream(chunk for _, chunk in group))
        for path, group in groupby(rows, itemgetter(0))
    )
    return _batch_records(
        (path, split_archive(io.BufferedReader(stream))) for path, stream in streams
    )


class _ReassembledStream(io.RawIOBase):
    """Byte stream that reassembles a file after a text reader has split it on `_RECORD_END`."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = (memoryview(chunk + _RECORD_END.encode()) for chunk in chunks)
        self._rest, self._position = b"", 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        pending = self._rest or next(self._pieces, b"")
        size = min(len(buffer), len(pending))
        buffer[:size], self._rest = pending[:size], pending[size:]
        self._position += size
        return size


def _batch_records(
    files: Iterable[tuple[str, Iterable[tuple[int | None, bytes | None]]]],
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for path, records in files:
        for offset, record in records:
            rows.append({"path": path, "offset": offset, "record": record})
            batch_bytes += len(record or b"")
            if batch_bytes >= WIDE_SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ARCHIVE_RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ARCHIVE_RECORD_SCHEMA)


def _iter_archive_records(
    content: pa.Buffer,
) -> Iterator[tuple[int | None, bytes | None]]:
    file = io.BufferedReader(pa.BufferReader(content))
    try:
        yield from split_archive(
            gzip.open(file) if file.peek(2).startswith(b"\x1f\x8b") else file
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None, None
