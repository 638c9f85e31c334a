"""Serialize and parse WARC 1.1 response and revisit records, and build URL index keys."""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_RECORD_ID = "<urn:latebird:page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL = re.compile(
    r"https?://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]+)(:\d+)?([^?#]*)\??([^#]*)"
)


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters. Default to ``about:blank``."""
    return quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")


def url_key(url: str | None) -> str:
    """Return the SURT-style sort key for a URL, such as ``com,example)/page?a=1&b=2``.

    The key ignores the scheme, ``www``, default port, fragment, case and query parameter order.
    Non-HTTP(S) URLs are only percent-encoded and lowercased.
    """
    uri = target_uri(url).lower()
    if not (url_match := _URL.match(uri)):
        return uri
    host, port, path, query = url_match.groups("")
    port = "" if port in (":80", ":443") else port
    query = query and "?" + "&".join(sorted(query.split("&")))
    return (
        f"{','.join(reversed(host.strip('.').split('.')))}{port}){path or '/'}{query}"
    )


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional WARC format."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page: dict) -> bytes:
    """Serialize a page as a response record, or a header-only revisit if ``original`` is set."""
    payload = page["payload"]
    original = page["original"]
    block = _HTTP_HEAD.format(len(payload)).encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _RECORD_ID.format(page["page_id"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _RECORD_ID.format(original["page_id"]),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    warc_header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse records written by ``format_record``. Raise if a record is truncated or corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        header_lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        fields = dict(line.split(": ", 1) for line in header_lines)
        http_header, _, payload = stream.read(int(fields["Content-Length"])).partition(
            b"\r\n\r\n"
        )
        is_response = fields["WARC-Type"] == "response"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if (
            stream.read(4) != b"\r\n\r\n"
            or is_response
            and payload_digest(payload) != digest
        ):
            raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
        yield {
            "page_id": _parse_page_id(fields["WARC-Record-ID"]),
            "url": fields["WARC-Target-URI"],
            "date": fields["WARC-Date"],
            "record_type": fields["WARC-Type"],
            "refers_to": (
                None if is_response else _parse_page_id(fields["WARC-Refers-To"])
            ),
            "payload_bytes": (
                len(payload) if is_response else int(http_header.rpartition(b" ")[2])
            ),
            "payload_digest": digest,
            "payload": payload if is_response else None,
        }


def _parse_page_id(record_id: str) -> int:
    return int(record_id.rpartition(":")[2].removesuffix(">"))
