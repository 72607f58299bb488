"""Parse and serialize individual WARC 1.1 records (ISO 28500) and their CDXJ or CDX index entries."""

import base64
import hashlib
import json
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote

from reelmart.llm.zip_directory import GZIP, decompress_chunks
from reelmart.sources.task_io import pickle_module_by_value

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

URL_PARTS = re.compile(r"https?://(?:www\.)?([^/?#]*)(.*)")

# Some servers terminate HTTP header lines with a bare LF instead of CRLF.
HTTP_PARTS = re.compile(rb"(.*?)(?:\r?\n\r?\n|\Z)", re.DOTALL)
CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15}) *(?:;[^\r\n]*)?\r?\n")

# Maps the column codes in a CDX header line to CDXJ field names.
CDX_COLUMNS = {
    "a": "url",
    "m": "mime",
    "k": "digest",
    "S": "length",
    "V": "offset",
    "g": "filename",
}


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block. Parsing lowercases the field names."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse a record from raw or gzipped bytes. Raise `ValueError` if it is truncated."""
        if data.startswith(GZIP_MAGIC):
            data = b"".join(decompress_chunks([data], GZIP))
        header, _, rest = data.partition(BLANK_LINE)
        version, *lines = (
            header.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
            .split("\r\n")
        )
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if not version.startswith("WARC/") or not 0 <= (
            length := int(fields.get("content-length", -1))
        ) <= len(rest):
            raise ValueError("not a whole WARC record")
        return cls(fields, rest[:length])

    @property
    def payload(self) -> bytes | None:
        """A parsed record's block without its HTTP header and chunked encoding, or None for a revisit record."""
        if self.fields.get("warc-type") == "revisit":
            return None
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        header = HTTP_PARTS.match(self.block)
        body = self.block[header.end() :]
        return _decode_chunked_body(body) if CHUNKED.search(header[1]) else body

    def to_bytes(self) -> bytes:
        lines = [
            f"{name}: {value}"
            for name, value in self.fields.items()
            if value is not None
        ]
        header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(self.block)}"])
        return b"".join([header.encode(), BLANK_LINE, self.block, BLANK_LINE])


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_http_header(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def encode_target_uri(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so the URL is safe in a header line."""
    return quote(url, safe=string.punctuation)


def format_cdxj_line(uri: str, timestamp: str, **fields: str | int) -> str:
    """Format a CDXJ line. The key reverses the host labels (SURT order) so pages from one site sort together."""
    key = uri.lower()
    if parts := URL_PARTS.fullmatch(key):
        key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    return f"{key} {timestamp} {json.dumps({'url': uri, **fields})}\n"


def parse_index_entries(lines: Iterable[bytes]) -> Iterator[dict]:
    """Yield index entries as dicts keyed by CDXJ field name. CDX format is detected by its header line."""
    columns = None
    for line in (raw.strip().decode(errors="replace") for raw in lines):
        if not line or line.startswith("!meta "):
            continue
        if line.startswith("CDX "):
            columns = [CDX_COLUMNS.get(code, code) for code in line.split()[1:]]
        elif columns:
            yield {
                name: value
                for name, value in zip(columns, line.split(" "), strict=True)
                if value != "-"
            }
        else:
            yield json.loads(line.split(" ", 2)[-1])


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it isn't a complete chunk sequence.

    Crawlers often decode the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while size_match := CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : offset])
    return body


pickle_module_by_value(__name__)
