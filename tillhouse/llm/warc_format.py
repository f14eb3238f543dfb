"""Serialize and parse WARC 1.1 records (ISO 28500), one payload chunk at a time."""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

# Maps chunk column names to WARC header field names.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_BRACKETED_FIELDS = ("record_id", "refers_to")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_GZIP_LEVEL, _GZIP_FRAMING = 3, 31


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, is malformed, or does not match its declared digest."""


def write_records(chunks: Iterable[dict], stream: BinaryIO) -> int:
    """Write consecutive chunks as records, one gzip member each, and return the record count."""
    num_records = 0
    for record_id, record_chunks in itertools.groupby(
        chunks, lambda chunk: chunk["record_id"]
    ):
        first_chunk = next(record_chunks)
        compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAMING)
        stream.write(compressor.compress(_serialize_headers(first_chunk)))
        digest, size = hashlib.sha1(), 0
        for chunk in itertools.chain([first_chunk], record_chunks):
            stream.write(compressor.compress(chunk["data"]))
            digest.update(chunk["data"])
            size += len(chunk["data"])
        if size != _stored_payload_size(first_chunk):
            raise CorruptRecordError(
                f"The chunks of {record_id} are incomplete or not together."
            )
        _check_digest(first_chunk, digest.hexdigest())
        stream.write(compressor.compress(_RECORD_END) + compressor.flush())
        num_records += 1
    return num_records


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield all record chunks in a decompressed stream. An empty payload yields one empty chunk."""
    while version_line := stream.readline(_MAX_HEADER_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptRecordError(f"A record begins with {version_line[:20]!r}.")
        record, remaining_bytes = _read_headers(stream)
        digest = hashlib.sha1()
        for chunk_no in range(max(-(-remaining_bytes // chunk_bytes), 1)):
            read_size = min(remaining_bytes, chunk_bytes)
            data = stream.read(read_size)
            remaining_bytes = remaining_bytes - read_size
            if len(data) < read_size or (
                not remaining_bytes and stream.read(4) != _RECORD_END
            ):
                raise CorruptRecordError(
                    f"{record['record_id']} does not have its stated length."
                )
            digest.update(data)
            if not remaining_bytes:
                _check_digest(record, digest.hexdigest())
            yield record | {
                "chunk_no": chunk_no,
                "is_last": not remaining_bytes,
                "data": data,
                "running_digest": digest.hexdigest(),
            }


def _stored_payload_size(record: dict) -> int:
    return 0 if record["record_type"] == "revisit" else record["payload_bytes"]


def _check_digest(record: dict, actual_digest: str) -> None:
    if record["record_type"] != "revisit" and record["payload_digest"] not in (
        None,
        actual_digest,
    ):
        raise CorruptRecordError(
            f"The payload of {record['record_id']} does not match its digest."
        )


def _serialize_headers(record: dict) -> bytes:
    """Serialize the WARC header and the HTTP headers that precede the payload."""
    fields = {
        name: f"<{record[column]}>" if column in _BRACKETED_FIELDS else record[column]
        for column, name in _FIELDS.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    if record["payload_digest"]:
        digest = base64.b32encode(bytes.fromhex(record["payload_digest"]))
        fields["WARC-Payload-Digest"] = f"sha1:{digest.decode()}"
    fields["Content-Length"] = str(
        len(record["http_head"]) + _stored_payload_size(record)
    )
    lines = (
        f"{name}: {_escape_control_chars(value)}\r\n" for name, value in fields.items()
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + record["http_head"]


def _escape_control_chars(value: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), value)


def _read_headers(stream: BinaryIO) -> tuple[dict, int]:
    """Read a record's headers; return its column values and the stored payload size in bytes."""
    fields = _parse_fields(_read_to_blank_line(stream, _MAX_HEADER_BYTES))
    record = {column: fields.get(name.lower()) for column, name in _FIELDS.items()}
    record |= {
        column: record[column].strip("<>")
        for column in _BRACKETED_FIELDS
        if record[column]
    }
    length = _content_length(fields)
    if length is None:
        raise CorruptRecordError(f"{record['record_id']} states no length.")
    is_http = (record["content_type"] or "").startswith("application/http")
    http_head = (
        _read_to_blank_line(stream, min(length, _MAX_HEADER_BYTES)) if is_http else b""
    )
    stored_bytes = length - len(http_head)
    is_revisit = record["record_type"] == "revisit"
    return (
        record
        | {
            "http_head": http_head,
            "payload_bytes": (
                _content_length(_parse_fields(http_head))
                if is_revisit
                else stored_bytes
            ),
            "payload_digest": _hex_sha1(fields.get("warc-payload-digest", "")),
        },
        stored_bytes,
    )


def _read_to_blank_line(stream: BinaryIO, max_bytes: int) -> bytes:
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, colon, value in parts if colon}


def _content_length(fields: dict[str, str]) -> int | None:
    raw_length = fields.get("content-length", "")
    return int(raw_length) if raw_length.isdecimal() else None


def _hex_sha1(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )
