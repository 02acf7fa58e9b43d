"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import hashlib
import json
import uuid
from base64 import b32encode
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
INFO = "warcinfo"

_WARC_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
# Non-alphanumeric characters that are allowed in a URI without percent-encoding.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class WarcRecord(NamedTuple):
    """A parsed record. Revisits have no ``payload`` but carry the original's length and digest."""

    record_type: str
    record_id: str
    date: str
    page_id: int | None
    url: str | None
    refers_to_record: str | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def digest(data: bytes) -> str:
    """Return the SHA-1 digest as uppercase Base32."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each archive."""
    fields = {
        "WARC-Type": INFO,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: gatecast\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, date: str, original: Page | None = None
) -> bytes:
    """Build a response record, or a revisit record if an ``original`` page has the same payload.

    Record IDs are deterministic, so a revisit can reference a response written by another task.
    The custom ``Page-URL`` field losslessly stores a URL that is null or not a valid URI, as JSON.
    """
    payload_digest = digest(payload)

    def build_record_id(record_page: Page) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([*record_page, date, payload_digest])).urn}>"

    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": (target_uri := _encode_uri(page.url)),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page.page_id,
        "Page-URL": None if target_uri == page.url else json.dumps(page.url),
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": _encode_uri(original.url),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + _BLANK_LINE
    return _serialize_record(fields, http_header if original else http_header + payload)


def parse_record(data: bytes) -> WarcRecord | None:
    """Parse one record. Return None if ``data`` is incomplete; raise ``ValueError`` if corrupt."""
    header, separator, remainder = data.partition(_BLANK_LINE)
    if not separator:
        return None
    fields = _fields(header)
    if (
        not header.startswith(b"WARC/")
        or {"warc-type", "content-length"} - fields.keys()
    ):
        raise ValueError("not a WARC record")
    length = int(fields["content-length"])
    if len(remainder) < length + len(_BLANK_LINE):
        return None
    if remainder[length:] != _BLANK_LINE:
        raise ValueError("a record does not have its stated length")
    payload = block = remainder[:length]
    if (
        expected_digest := _parse_sha1_digest(fields.get("warc-block-digest"))
    ) and expected_digest != digest(block):
        raise ValueError("a record does not have its stated digest")

    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http_fields = _fields(http_header)
    if fields["warc-type"] == REVISIT:
        payload_info = (
            _parse_sha1_digest(fields.get("warc-payload-digest")),
            _parse_int_field(http_fields, "content-length"),
            None,
        )
    else:
        payload_info = digest(payload), len(payload), payload
    url = (
        json.loads(fields["page-url"])
        if "page-url" in fields
        else fields.get("warc-target-uri")
    )
    metadata = (
        fields["warc-type"],
        fields.get("warc-record-id"),
        fields.get("warc-date"),
    )
    page = Page(_parse_int_field(fields, "page-id"), url)
    return WarcRecord(*metadata, *page, fields.get("warc-refers-to"), *payload_info)


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        ["\r\n".join([_WARC_VERSION, *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _parse_sha1_digest(digest_field: str | None) -> str | None:
    """Return the digest without its algorithm prefix, or None if it is not a Base32 SHA-1."""
    algorithm, _, value = (digest_field or "").partition(":")
    return value.upper() if algorithm.lower() == "sha1" and len(value) == 32 else None
