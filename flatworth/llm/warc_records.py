"""Serialize and parse WARC 1.1 response and revisit records."""

import base64
import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Capture:
    """The metadata that identifies a WARC record."""

    page_id: int | None
    url: str | None
    date: str
    payload_digest: str

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a header (ASCII, no whitespace)."""
        return quote(self.url or _NO_URL, safe=_URI_CHARACTERS)

    @property
    def record_id(self) -> str:
        """A deterministic record id that is stable across retries."""
        name = f"{self.page_id} {self.target} {self.date} {self.payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. Revisit records have an empty payload."""

    headers: Mapping[str, str]
    payload: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        """Parse exactly one complete response or revisit record."""
        header_bytes, _, body = content.partition(_BLANK_LINE)
        version, *fields = header_bytes.decode().split("\r\n")
        headers = dict(field.split(": ", 1) for field in fields)
        if not version.startswith("WARC/") or len(body) != int(
            headers["Content-Length"]
        ) + len(_BLANK_LINE):
            raise ValueError(f"Not one whole WARC record: {content[:80]!r}")
        return cls(headers, body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2])

    @property
    def page_id(self) -> int | None:
        """The page's id in the source table."""
        return int(self.headers["Page-ID"]) if "Page-ID" in self.headers else None


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def response_record(capture: Capture, payload: bytes) -> bytes:
    """Build a response record containing the full payload."""
    return _build_record(RESPONSE, capture, {}, _build_http_header(payload) + payload)


def revisit_record(capture: Capture, payload: bytes, original: Capture) -> bytes:
    """Build a revisit record that references the original response instead of duplicating its payload."""
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": original.date,
    }
    return _build_record(REVISIT, capture, revisit_headers, _build_http_header(payload))


def _build_http_header(payload: bytes) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )


def _build_record(
    record_type: str, capture: Capture, extra_headers: Mapping[str, str], block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{capture.payload_digest}",
        **extra_headers,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
