"""Response and revisit records of the WARC 1.1 format, each compressed as its own gzip member."""

import base64
import gzip
import hashlib
import uuid
from typing import NamedTuple

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,"
    " refers_to bigint, refers_to_url string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A page capture. A revisit stores the size and SHA-1 of the full payload, but not the payload."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None

    def to_bytes(self, date: str) -> bytes:
        """Serialize the record as a gzip member. Its URLs must already be percent-encoded."""
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": self.payload_bytes,
        }
        block = _format_header("HTTP/1.1 200 OK", http_headers) + (self.payload or b"")
        digest = base64.b32encode(bytes.fromhex(self.payload_digest)).decode()
        fields = {
            "WARC-Type": self.record_type,
            "WARC-Record-ID": self._record_id(self.page_id, self.url, date),
            "WARC-Date": date,
            "WARC-Target-URI": _target_uri(self.url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": self.page_id,
        }
        if self.record_type == REVISIT:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(
                    self.refers_to, self.refers_to_url, date
                ),
                "WARC-Refers-To-Target-URI": _target_uri(self.refers_to_url),
                "WARC-Refers-To-Date": date,
                "Refers-To-Page-ID": self.refers_to,
            }
        fields["Content-Type"] = "application/http;msgtype=response"
        fields["Content-Length"] = len(block)
        return gzip.compress(
            _format_header("WARC/1.1", fields) + block + _BLANK_LINE, 4, mtime=0
        )

    @classmethod
    def from_bytes(cls, compressed: bytes) -> "Record":
        """Deserialize one record. Raises ValueError if the payload does not match its digest."""
        warc_header, _, body = gzip.decompress(compressed).partition(_BLANK_LINE)
        fields = _fields(warc_header)
        http_header, _, payload = body[: int(fields["Content-Length"])].partition(
            _BLANK_LINE
        )
        digest = base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex()
        is_response = fields["WARC-Type"] == RESPONSE
        if is_response and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        page_id, refers_to = (
            fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        return cls(
            page_id=page_id and int(page_id),
            url=fields.get("WARC-Target-URI"),
            record_type=fields["WARC-Type"],
            payload_bytes=int(_fields(http_header)["Content-Length"]),
            payload_digest=digest,
            refers_to=refers_to and int(refers_to),
            refers_to_url=fields.get("WARC-Refers-To-Target-URI"),
            payload=payload if is_response else None,
        )

    def _record_id(self, page_id: int | None, url: str | None, date: str) -> str:
        """Return a deterministic id, so a revisit can reference its response without a lookup."""
        name = f"{url} {page_id} {date} {self.payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(url: str | None) -> str:
    return _PLACEHOLDER_URL if url is None else url


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return {name: value for name, value in pairs if value != _PLACEHOLDER_URL}
