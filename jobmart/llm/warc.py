"""Read and write web archives (WARC, ISO 28500), and derive metadata and plain-text records from them.

Each HTTP response produces a ``metadata`` record (JSON in the WAT layout) and, if it contains text, a ``conversion``
record (as in WET files). Both reference the response and include its digests, and the conversion record is linked to
the metadata record. Record ids are derived from the response, so a retried task produces identical bytes.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from jobmart.llm.batches import SLICE_BYTES, to_python_strings, iter_text_slices
from jobmart.llm.responses import Message, decode_body, describe_html

_RECORD_END = b"\r\n\r\n"
_ORIGIN_FIELDS = ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
_DERIVED_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        ("warc_type", "record_id", "refers_to", "target_uri", "warc_date"), pa.string()
    )
    | dict.fromkeys(
        ("block_digest", "source_block_digest", "source_payload_digest", "problem"),
        pa.string(),
    )
    | {"content_length": pa.int64(), "record": pa.binary()}
)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped WARC files as rows of ``path``, ``number`` (zero-based index in the file) and ``record``.

    Each task loads a whole file as stored, so files should stay within the customary 1 GB limit. Bytes between records
    are skipped. For a truncated or corrupt file, the last row contains the readable part of the last record.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for path, content in zip(
                to_python_strings(batch["path"]), batch["content"]
            ):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
                for index, record in enumerate(
                    _iter_records(gzip.open(stream) if is_gzip else stream)
                ):
                    buffer.append({"path": path, "number": index, "record": record})
                    if (buffer_size := buffer_size + len(record)) > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer)
                        buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files_df = spark.read.format("binaryFile").load(location).select("path", "content")
    return files_df.mapInArrow(
        split_records, "path string, number bigint, record binary"
    )


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    record = bytearray()
    try:
        for line in stream:
            if record or line.startswith(b"WARC/"):
                record += line
            if record and not line.strip():
                remaining = Message.parse(bytes(record)).content_length() or 0
                while remaining and (
                    chunk := stream.read1(min(remaining, SLICE_BYTES))
                ):
                    record += chunk
                    remaining -= len(chunk)
                yield bytes(record) + _RECORD_END * (not remaining)
                record.clear()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        # Yield the partial record even if it is empty, so the corruption is reported as an unreadable record.
        yield bytes(record)
    else:
        if record:
            yield bytes(record)


def write_archives(
    records: DataFrame, location: str, compression: str = "gzip", fast: bool = False
) -> None:
    """Write the non-null values of ``record`` as WARC files in a new directory, one file per partition.

    ``fast`` selects the fastest gzip compression level, which suits short-lived archives.
    """
    # The text writer leaves the bytes unchanged, and its line separator restores each record's terminator.
    content = expr(f"string(substring(record, 1, length(record) - {len(_RECORD_END)}))")
    lines_df = records.where("record IS NOT NULL").select(content)
    options = {"zlib.compress.level": "BEST_SPEED"} if fast else {}
    lines_df.write.options(**options).text(
        location, compression=compression, lineSep=_RECORD_END.decode()
    )


def derive_records(
    records: DataFrame, max_decompressed_bytes: int | None = None
) -> DataFrame:
    """Derive metadata and conversion records from a ``record`` column of complete WARC records, without a shuffle.

    Each output row has the new ``record``, its main header fields and the response's digests. Non-response records are
    skipped, and duplicates are preserved. ``problem`` flags a response that is truncated, fails digest verification or
    cannot be fully decompressed; its conversion record contains the readable part. A null or unreadable record, or one
    whose derivation fails, produces one row with a ``problem`` and no record instead of failing the job. Empty input
    produces no rows, and other columns are ignored.

    Bodies of any size are converted in full, using tens of times their decompressed size in memory. To guard against
    decompression bombs, set ``max_decompressed_bytes``: a larger body then gets a ``problem`` and no conversion record.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "record"):
            rows = [
                row
                for record in to_python_strings(batch["record"])
                for row in derive_from_record(record, max_decompressed_bytes)
            ]
            yield pa.RecordBatch.from_pylist(rows, _DERIVED_RECORD_SCHEMA)

    binary_df = records.select(
        coalesce(col("record").cast("binary"), lit(b"")).alias("record")
    )
    return binary_df.mapInArrow(
        derive_batches, from_arrow_schema(_DERIVED_RECORD_SCHEMA)
    )


def derive_from_record(
    record: bytes, max_decompressed_bytes: int | None = None
) -> list[dict]:
    """Return the rows derived from a single WARC record."""
    source = Message.parse(record)
    try:
        return _build_derived_rows(source, max_decompressed_bytes)
    except Exception as error:
        return [
            {
                "refers_to": source.field("WARC-Record-ID"),
                "problem": f"failed with {error!a}",
            }
        ]


def _build_derived_rows(
    source: Message, max_decompressed_bytes: int | None
) -> list[dict]:
    length = source.content_length()
    if not source.first_line.startswith("WARC/") or length is None:
        return [{"problem": "unreadable record"}]
    if source.field("WARC-Type") != "response":
        return []
    block = source.body[:length]
    http = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    problems, digests = ["truncated"] * (len(block) < length), {}
    for name, content in (("Block", block), ("Payload", http.body)):
        expected_digest = source.field(f"WARC-{name}-Digest")
        digests[name] = expected_digest or digest(content)
        if expected_digest and _is_digest_mismatch(expected_digest, content):
            problems.append(f"wrong {name.lower()} digest")
    text, is_html, problem = decode_body(http, max_decompressed_bytes)
    problems += [problem] * bool(problem)

    status = dict(zip(("Version", "Status", "Reason"), http.first_line.split(" ", 2)))
    response = {
        "Response-Message": status,
        "Headers": http.as_json(),
        "Entity-Length": len(http.body),
    }
    response["Entity-Digest"] = digests["Payload"]
    if is_html:
        text, response["HTML-Metadata"] = describe_html(text)
    payload = {"Actual-Content-Length": len(block), "Block-Digest": digests["Block"]}
    payload["HTTP-Response-Metadata"] = response
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.as_json(),
        "Payload-Metadata": payload,
    }
    metadata_json = json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    )

    rows = [
        _build_derived_row(
            source, digests, "metadata", "application/json", metadata_json
        )
    ]
    if text is not None:
        rows.append(
            _build_derived_row(
                source,
                digests,
                "conversion",
                "text/plain; charset=utf-8",
                text,
                rows[0]["record_id"],
            )
        )
    return [row | {"problem": ", ".join(problems) or None} for row in rows]


def digest(content: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def _is_digest_mismatch(expected: str, content: bytes) -> bool:
    """Return whether a base16 or base32 digest does not match the content. Unknown algorithms are not verified."""
    algorithm, _, value = expected.lower().replace("-", "").rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value != actual.hex() and value != b32encode(actual).decode().lower().rstrip(
        "="
    )


def _build_derived_row(
    source: Message,
    digests: dict[str, str],
    kind: str,
    content_type: str,
    text: str,
    concurrent_to: str | None = None,
) -> dict:
    block, (source_id, uri, date) = text.encode(errors="replace"), map(
        source.field, _ORIGIN_FIELDS
    )
    uuid_name = f"{kind} {source_id} {uri} {date} {digests['Block']}"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name)}>",
        "WARC-Refers-To": source_id,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Block-Digest": digest(block),
        "WARC-Refers-To-Block-Digest": digests["Block"],
        "WARC-Refers-To-Payload-Digest": digests["Payload"],
    }
    row = dict(zip(_DERIVED_RECORD_SCHEMA.names, fields.values()))
    fields |= {
        "WARC-Concurrent-To": concurrent_to,
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return row | {
        "content_length": len(block),
        "record": f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END,
    }
