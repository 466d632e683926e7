"""WARC 1.1 (ISO 28500) record serialization and per-task file I/O. Each record is a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

from pyarrow.fs import FileSystem, FileType

# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_COMPRESSION_LEVEL = 6


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_page_record(
    page: dict, original: dict | None, occurrence: int, captured_at: datetime
) -> bytes:
    """Build a compressed response record, or a revisit record if ``original`` is given.

    ``occurrence`` is the number of earlier duplicates of the row.
    """
    payload_digest = digest(page["payload"])
    date = _format_timestamp(captured_at)
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], payload_digest, date, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _compress_record(fields, headers + _BLANK_LINE + page["payload"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], payload_digest, date, 0),
        "WARC-Refers-To-Target-URI": _target(original),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _compress_record(fields | revisit_fields, headers + _BLANK_LINE)


def write_files(
    records: Iterator[tuple[int | None, bytes]],
    folder_uri: str,
    shard: int,
    max_file_bytes: int,
    captured_at: datetime,
) -> Iterator[dict]:
    """Write (page id, compressed record) pairs, rolling files over by size, and yield a manifest entry per file.

    Each file is written to a temporary path unique to this attempt and renamed once complete. The final name
    includes a content digest, so retries and concurrent attempts are idempotent.
    """
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    pending, file_index = next(records, None), 0
    while pending:
        stem = f"{shard:06d}-{file_index:05d}"
        temp_path = f"{folder}/_{stem}-{uuid.uuid4().hex}.open"
        warcinfo = _build_warcinfo_record(stem, captured_at)
        entry = {"records": 0, "bytes": len(warcinfo), "first_page_id": pending[0]}
        checksum = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while pending and (
                not entry["records"]
                or entry["bytes"] + len(pending[1]) <= max_file_bytes
            ):
                page_id, record = pending
                stream.write(record)
                checksum.update(record)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(record),
                    last_page_id=page_id,
                )
                pending = next(records, None)
        file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        if fs.get_file_info(f"{folder}/{file_name}").type == FileType.NotFound:
            fs.move(temp_path, f"{folder}/{file_name}")
        else:
            fs.delete_file(temp_path)
        yield entry | {"file": file_name, "sha256": checksum.hexdigest()}
        file_index += 1


def read_pages(
    folder_uri: str, file_name: str, expected_records: int
) -> Iterator[dict]:
    """Yield the page records of a file. Raises on a block digest or record count mismatch."""
    fs, folder = FileSystem.from_uri(folder_uri)
    with io.BufferedReader(
        fs.open_input_stream(f"{folder}/{file_name}", compression="gzip"), 1 << 20
    ) as stream:
        for fields, block in _iter_records(stream, file_name):
            if fields["WARC-Type"] != "warcinfo":
                expected_records -= 1
                yield _parse_page(fields, block, file_name)
    if expected_records:
        raise ValueError(
            f"{file_name} does not hold as many records as the manifest says"
        )


def _iter_records(
    stream: io.BufferedReader, file_name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        fields = _parse_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["Content-Length"]))
        if (version, stream.read(4), fields["WARC-Block-Digest"]) != (
            _VERSION,
            _BLANK_LINE,
            f"sha1:{digest(block)}",
        ):
            raise ValueError(
                f"record {fields['WARC-Record-ID']} of {file_name} is damaged"
            )
        yield fields, block


def _parse_page(fields: dict[str, str], block: bytes, file_name: str) -> dict:
    headers, _, payload = block.partition(_BLANK_LINE)
    page_id, refers_to = (
        fields.get(field) for field in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    is_revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            int(_parse_fields(headers.split(b"\r\n")[1:])["Content-Length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "file": file_name,
    }


def _parse_fields(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _build_warcinfo_record(stem: str, captured_at: datetime) -> bytes:
    date = _format_timestamp(captured_at)
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(stem, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: cardloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _compress_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        _VERSION + header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _target(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)


def _format_timestamp(timestamp: datetime) -> str:
    return (
        timestamp.astimezone(timezone.utc) if timestamp.tzinfo else timestamp
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
