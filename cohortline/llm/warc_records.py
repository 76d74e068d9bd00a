"""Serialization and parsing of individual WARC 1.1 records (ISO 28500) for fetched pages."""

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard revisit profile for a payload stored in another record.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has an empty payload and the original payload's digest."""

    record_id: str
    page_id: int
    url: str
    record_type: str
    refers_to_record: str | None
    payload_digest: str
    payload: bytes


def record_id(page_id: int, date: str) -> str:
    """Return a deterministic record id for a page and fetch date."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page/{page_id}/{date}').urn}>"


def format_record(
    page_id: int, url: str | None, payload: bytes, date: str, original: dict | None
) -> bytes:
    """Serialize a response record, or a revisit if an ``original`` page has the same payload."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _SAME_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = record_id(original["page_id"], date)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(
            original["page_id"], original["url"]
        )
        fields["WARC-Refers-To-Date"] = date
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(content: bytes, offset: int) -> Record:
    """Parse the record at ``offset``, validating a response's payload against its digest."""
    header_end = content.index(_BLANK_LINE, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no record starts at offset {offset}")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    record = Record(
        record_id=fields["WARC-Record-ID"],
        page_id=int(fields["Page-ID"]),
        url=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        refers_to_record=fields.get("WARC-Refers-To"),
        payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        payload=content[block_start:block_end].partition(_BLANK_LINE)[2],
    )
    if (
        record.record_type == RESPONSE
        and _digest(record.payload) != record.payload_digest
    ):
        raise ValueError(f"the payload of {record.record_id} does not match its digest")
    return record


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
