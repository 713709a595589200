"""Parse archived HTTP responses into headers, text and links.

Crawled pages are often malformed, so these parsers never raise on bad input and run in time
linear in the page size.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html import unescape

from sparkmart.llm.warc_files import parse_fields

# HTML elements that start a new line in the extracted text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Guard against decompression bombs; no legitimate page is this large.
_MAX_DECOMPRESSED_BYTES = 256 * 2**20

_TAG_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
          | (script|style|template|title)(?=[\s/>]){_TAG_ATTRIBUTES_PATTERN}>? (.*?) (?:</\1\s*+>|\Z)
          | (/?[a-z][^\s/>]*+) ({_TAG_ATTRIBUTES_PATTERN}) >?
          | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_STATUS_LINE = re.compile(r"(HTTP/[\d.]+) +(\d{3}) *([^\r\n]*)")
_END_OF_HEADER = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})(?:[; \t][^\n]*|\r)?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass
class Page:
    """A parsed page: visible ``text`` (one line per block), title, meta tags and links."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


@dataclass
class Response:
    """An HTTP response. ``payload`` holds the raw bytes as sent, which archive digests cover."""

    version: str
    status: int
    reason: str
    headers: list[tuple[str, str]]
    payload: bytes

    def page(self) -> Page | None:
        """Parse HTML or plain text; return None for other types or if decompression fails."""
        headers = {name.lower(): value.lower() for name, value in self.headers}
        content_type = headers.get("content-type", "")
        if not content_type.startswith((*_HTML_TYPES, "text/plain")):
            return None
        is_chunked = "chunked" in headers.get("transfer-encoding", "")
        body = _decode_chunked(self.payload) if is_chunked else self.payload
        if headers.get("content-encoding", "").strip() not in ("", "identity"):
            body = _decompress(body)
        if body is None:
            return None
        text = _decode(body, content_type)
        return parse_html(text) if content_type.startswith(_HTML_TYPES) else Page(text)


def parse_http_response(block: bytes) -> Response | None:
    """Parse a WARC record block as an HTTP response, or return None if it is not one."""
    header_end = _END_OF_HEADER.search(block)
    header = block[: header_end.start()].decode("latin-1")
    if not (status := _STATUS_LINE.match(header)):
        return None
    return Response(
        status[1],
        int(status[2]),
        status[3],
        parse_fields(header),
        block[header_end.end() :],
    )


def parse_html(markup: str) -> Page:
    """Parse HTML into a ``Page``, ignoring scripts, styles and comments."""
    leading_text, *tokens = _MARKUP.split(markup)
    page, blocks = Page(), [[leading_text]]
    anchors, anchor_text = [], None
    for hidden_tag, content, tag, attributes, text in zip(*[iter(tokens)] * 5):
        tag = (tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            blocks.append([])
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag in ("a", "area", "link", "img", "iframe"):
            url_attribute = "src" if tag in ("img", "iframe") else "href"
            if (url := _parse_attributes(attributes).get(url_attribute)) is not None:
                page.links.append(
                    {"path": f"{tag.upper()}@/{url_attribute}", "url": url}
                )
                if tag == "a":
                    anchors.append((page.links[-1], anchor_text := []))
        elif tag == "/a":
            anchor_text = None
        elif hidden_tag and hidden_tag.lower() == "title" and page.title is None:
            page.title = _normalize_text([content])
        if text:
            blocks[-1].append(text)
            if anchor_text is not None:
                anchor_text.append(text)
    for link, parts in anchors:
        link["text"] = _normalize_text(parts)
    page.text = "\n".join(filter(None, map(_normalize_text, filter(None, blocks))))
    return page


def _normalize_text(parts: list[str]) -> str:
    return " ".join(_unescape("".join(parts)).split())


def _unescape(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(text)
    return {name.lower(): _unescape("".join(value)) for name, *value in matches}


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers decode it but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if chunks else payload


def _decompress(body: bytes) -> bytes | None:
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, _MAX_DECOMPRESSED_BYTES
            )
        except zlib.error:
            continue
        return decompressed if len(decompressed) < _MAX_DECOMPRESSED_BYTES else None
    return None


def _decode(body: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to the page's declared one, then UTF-8."""
    charset = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace").removeprefix(
            "\ufeff"
        )
    except (LookupError, ValueError):
        return body.decode(errors="replace")
