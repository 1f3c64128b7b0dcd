"""Parse an archived HTTP response: read its headers, decode its body, and extract the page text and links."""

import codecs
import re
import zlib
from typing import NamedTuple

from jobmart.functions.markup import Element, Page, unescape

# Decompress in chunks of this size, so that the chunks before any corruption can be recovered.
_DECOMPRESS_CHUNK_BYTES = 4096
_GZIP_MAGIC = b"\x1f\x8b"

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,12})(?:;[^\r\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_META_TAG = re.compile(
    rb"<!--.*?(?:-->|\Z)|<meta\s([^<>]*+)", re.IGNORECASE | re.DOTALL
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}

# HTML elements that start a new line, elements whose text is hidden, and attributes that hold link URLs.
_BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol option p pre section table td th title tr ul"
).split()
_LINE_BREAK_TAGS = frozenset(_BLOCK_TAGS + [f"/{tag}" for tag in _BLOCK_TAGS])
_HIDDEN_TAGS = frozenset(["noscript", "svg", "template"])
_LINK_ATTRIBUTES = {
    "a": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}


class Message:
    """A start line, header fields and a body: the format shared by WARC records and HTTP responses."""

    def __init__(self, first_line: str, fields: list[tuple[str, str]], body: bytes):
        self.first_line = first_line
        self.fields = fields
        self.body = body
        self._first_values = {name.lower(): value for name, value in reversed(fields)}

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = _HEADER_END.split(data, 1)
        first_line, *lines = (
            _HEADER_FOLD.sub(" ", header.decode(errors="replace"))
            .replace("\r", " ")
            .split("\n")
        )
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def field(self, name: str) -> str | None:
        return self._first_values.get(name.lower())

    def content_length(self) -> int | None:
        length = self.field("Content-Length") or ""
        return int(length) if length.isdecimal() and len(length) < 19 else None

    def as_json(self) -> dict[str, str | list[str]]:
        """Return all header fields in order. A repeated field maps to a list of its values."""
        values_by_name = {}
        for name, value in self.fields:
            values_by_name.setdefault(name, []).append(value)
        return {
            name: values if len(values) > 1 else values[0]
            for name, values in values_by_name.items()
        }


class DecodedBody(NamedTuple):
    """A decoded body. ``text`` is None for non-text content, and ``problem`` explains why content may be missing."""

    text: str | None = None
    is_html: bool = False
    problem: str | None = None


def decode_body(
    response: Message, max_decompressed_bytes: int | None = None
) -> DecodedBody:
    """Decode as much of the body as possible. If it decompresses past the given limit, report a problem instead."""
    content_type = (response.field("Content-Type") or "").lower()
    is_html = content_type.startswith(("text/html", "application/xhtml"))
    if content_type and not is_html and not content_type.startswith("text/"):
        return DecodedBody()
    body, chunk_error = response.body, None
    if "chunked" in (response.field("Transfer-Encoding") or "").lower():
        body, chunk_error = _dechunk(body)
    body, error = _decompress(
        body,
        (response.field("Content-Encoding") or "identity").lower(),
        max_decompressed_bytes,
    )
    if (
        error
        and not body
        or not content_type
        and not (is_html := body.lstrip().startswith(b"<"))
    ):
        return DecodedBody(problem=error)
    try:
        text = body.decode(_detect_encoding(body, content_type, is_html), "replace")
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    return DecodedBody(text.removeprefix("\ufeff"), is_html, error or chunk_error)


def _detect_encoding(body: bytes, content_type: str, is_html: bool) -> str:
    """Detect the charset as browsers do: BOM, then header, then any meta tag. Latin-1 is treated as Windows-1252."""
    if bom_encodings := [
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]:
        return bom_encodings[0]
    meta_tags = (
        tag[1].decode("latin-1")
        for tag in _META_TAG.finditer(body if is_html else b"")
        if tag[1]
    )
    charset_match = _CHARSET.search(content_type) or next(
        filter(None, map(_CHARSET.search, meta_tags)), None
    )
    encoding = codecs.lookup(charset_match[1] if charset_match else "utf-8").name
    return "cp1252" if encoding in ("ascii", "iso8859-1") else encoding


def _dechunk(body: bytes) -> tuple[bytes, str | None]:
    """Decode chunked transfer encoding and return the body and any error.

    Some crawlers store the dechunked body but keep the header, so a body without chunk sizes is returned unchanged.
    """
    chunks, position, length = [], 0, 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = size_match.end() + (length := int(size_match[1], 16))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body, (
        "incomplete chunked content" if length else None
    )


def _decompress(
    body: bytes, encoding: str, max_bytes: int | None
) -> tuple[bytes, str | None]:
    """Decompress gzip (all members) or deflate (raw or wrapped), and return the content and any error."""
    if encoding == "identity" or not body:
        return body, None
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return b"", "unknown content encoding"
    has_wrapper = (
        body.startswith(_GZIP_MAGIC)
        or body[0] & 15 == zlib.DEFLATED
        and int.from_bytes(body[:2]) % 31 == 0
    )
    wbits = (
        zlib.MAX_WBITS | 32 if has_wrapper or encoding != "deflate" else -zlib.MAX_WBITS
    )
    decompressor = zlib.decompressobj(wbits)
    content = bytearray()
    position = 0
    while position < len(body) and not decompressor.eof:
        chunk = body[position : position + _DECOMPRESS_CHUNK_BYTES]
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            break
        if max_bytes is not None and len(content) > max_bytes:
            return b"", "oversized compressed content"
        position += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof and body.startswith(_GZIP_MAGIC, position):
            decompressor = zlib.decompressobj(wbits)
    is_complete = decompressor.eof and not body[position:].strip(b"\0\r\n ")
    return bytes(content), None if is_complete else "damaged compressed content"


def describe_html(html: str) -> tuple[str, dict]:
    """Extract a page's visible text, one line per block element, along with its title, meta tags and links."""
    page = Page(html)
    parts = []
    head = {"Metas": []}
    links = []
    hidden_until = 0
    for index, (tag, text) in enumerate(zip(page.tags, page.pieces)):
        if tag in _LINE_BREAK_TAGS:
            parts.append("\n")
            if tag == "title" and index >= hidden_until:
                head.setdefault("Title", _normalize_text(text))
        elif tag in _LINK_ATTRIBUTES:
            if url := Element(page, index).attribute(_LINK_ATTRIBUTES[tag]):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
                if tag == "a":
                    links[-1]["text"] = _extract_anchor_text(page, index)
        elif tag == "meta":
            attrs = {
                name: Element(page, index).attribute(name)
                for name in ("name", "property", "charset", "content")
            }
            head["Metas"].append(
                {name: value for name, value in attrs.items() if value is not None}
            )
        elif tag in _HIDDEN_TAGS:
            hidden_until = max(hidden_until, page.ends[index])
        if text and index >= hidden_until:
            parts.append(text.replace("\n", " "))
    lines = map(_normalize_text, filter(None, "".join(parts).split("\n")))
    return "\n".join(filter(None, lines)), {"Head": head, "Links": links}


def _extract_anchor_text(page: Page, start: int) -> str:
    """Return the text of an ``<a>`` element. An unclosed anchor ends where the next one starts."""
    end = next(
        (
            index
            for index in range(start + 1, page.ends[start])
            if page.tags[index] == "a"
        ),
        page.ends[start],
    )
    return _normalize_text("".join(page.pieces[start:end]))


def _normalize_text(markup_text: str) -> str:
    return " ".join(unescape(markup_text).split())
