"""Parse an archived HTTP response into headers and body, and extract the page text and links."""

from __future__ import annotations

import re
import zlib
from codecs import BOM_UTF8, BOM_UTF16_BE, BOM_UTF16_LE
from contextlib import suppress
from html import unescape
from typing import NamedTuple

from stakeline.llm.warc import (
    GZIP_MAGIC,
    MAX_BLOCK_BYTES,
    Fields,
    fields_to_dict,
    parse_fields,
)

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

HEADER_END = re.compile(rb"\r?\n\r?\n")
STATUS_LINE = re.compile(r"HTTP/\S+ +(\d{3})")
CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9a-fA-F]{1,8})[ \t]*(?:;[^\n]*)?\r?\n")
TRAILERS = re.compile(rb"(?:[\w-]+:[^\n]*\n)*\s*")
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
PAGE_CHARSET = re.compile(
    rb"""<(?:meta\s[^<>]*charset|\?xml\s[^<>]*encoding)\s*=\s*["']?([\w-]+)""", re.I
)

# Matches a comment, a tag, or an entire non-rendered element. Each may also terminate at the end of
# input, which avoids backtracking and keeps matching linear even on malformed markup.
MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|(\Z)))
      | ((script|style|template|noscript)(?=[\s/>])|[/!?]?[a-z][^\s/>]*)
        ([^>=]*(?:=(?:\s*"[^"]*"|\s*'[^']*')?[^>=]*)*)(?:>|(\Z))
        (?(3)(?:(?<=/>)|.*?(?:</\3(?=[\s/>])[^>]*>?|(\Z))))
    )""",
    re.I | re.S | re.X | re.A,
)
HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.I)
# The HTML elements that begin and end a line of text.
BLOCK_ELEMENTS = frozenset("""
    address article aside blockquote body br caption dd div dl dt figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul
    """.split())


class Response(NamedTuple):
    """An HTTP response with its raw, undecoded ``payload``."""

    status_line: str
    status: int
    headers: Fields
    payload: bytes


class Page(NamedTuple):
    """A page's title, visible text and link targets, with any parsing issues in ``flaws``."""

    title: str | None
    text: str
    links: list[str]
    flaws: list[str]


def parse_response(block: bytes) -> Response:
    """Parse a WARC record block. Raises ``ValueError`` if it is not an HTTP response."""
    header, *payload = HEADER_END.split(block, maxsplit=1)
    header = header.decode("latin-1")
    if not (status := STATUS_LINE.match(header)):
        raise ValueError("not an HTTP response")
    status_line = header.partition("\n")[0].strip()
    return Response(
        status_line, int(status[1]), parse_fields(header), b"".join(payload)
    )


def read_page(response: Response, max_bytes: int = MAX_BLOCK_BYTES) -> Page | None:
    """Parse an HTML or plain-text response into a page. Return ``None`` for other media types.

    Raises ``ValueError`` if decompression fails or produces more than ``max_bytes``.
    """
    headers = fields_to_dict(response.headers)
    content_type = headers.get("content-type", "text/html")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    body, issues = response.payload, []
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body, issues)
    body = _decompress_body(
        body, headers.get("content-encoding", "").lower(), max_bytes, issues
    )
    text = _decode_text(body, content_type, issues)
    page = Page(None, text, [], []) if media_type == "text/plain" else parse_html(text)
    return page._replace(flaws=issues + page.flaws)


def parse_html(html: str) -> Page:
    """Parse HTML into one line of text per block element, omitting scripts, styles and comments."""
    leading_text, *parts = MARKUP.split(html)
    lines = [[leading_text]]
    links = []
    title = None
    issues = []
    matches = zip(*[iter(parts)] * (MARKUP.groups + 1))
    for (
        unclosed_comment,
        tag,
        _,
        attributes,
        unclosed_tag,
        unclosed_element,
        text,
    ) in matches:
        if "" in (unclosed_comment, unclosed_tag, unclosed_element):
            issues.append("the page ends inside markup")
        tag = (tag or "").lower()
        if tag == "a" and (href := HREF.search(attributes)):
            links.append(unescape(href[href.lastindex]))
        elif tag == "title" and title is None:
            title = _normalize_text(text)
        if lines[-1] and tag.lstrip("/") in BLOCK_ELEMENTS:
            lines.append([])
        if text:
            lines[-1].append(text)
    text = "\n".join(filter(None, (_normalize_text("".join(line)) for line in lines)))
    return Page(title, text, links, issues)


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _decode_chunked_body(body: bytes, issues: list[str]) -> bytes:
    """Decode a chunked body if needed. Some crawlers dechunk the body but keep the header."""
    chunks, position = [], 0
    while (line := CHUNK_SIZE.match(body, position)) and (size := int(line[1], 16)):
        position = line.end() + size
        chunks.append(body[line.end() : position])
    if line and TRAILERS.fullmatch(body, line.end()):
        return b"".join(chunks)
    if chunks and not line and not body[position:].strip():
        issues.append("the chunks are cut short")
        return b"".join(chunks)
    if chunks:
        issues.append("the chunks are malformed and were not joined")
    return body


def _decompress_body(
    body: bytes, encoding: str, max_bytes: int, issues: list[str]
) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    # Try a gzip or zlib header first, then fall back to raw deflate, which some servers send.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            return _inflate(body, window_bits, max_bytes, issues)
    raise ValueError("the body does not unpack")


def _inflate(body: bytes, window_bits: int, max_bytes: int, issues: list[str]) -> bytes:
    members, remaining_bytes = [], max_bytes
    while not members or body.startswith(GZIP_MAGIC):
        decompressor = zlib.decompressobj(window_bits)
        members.append(decompressor.decompress(body, remaining_bytes + 1))
        body = decompressor.unused_data
        remaining_bytes = remaining_bytes - len(members[-1])
        if remaining_bytes < 0:
            raise ValueError(f"the body unpacks to more than {max_bytes} bytes")
    if not decompressor.eof:
        issues.append("the compressed body is cut short")
    elif body.strip(b"\0\r\n"):
        issues.append("other bytes follow the compressed body")
    return b"".join(members)


def _decode_text(body: bytes, content_type: str, issues: list[str]) -> str:
    """Decode using the byte order mark, header charset, page charset or UTF-8, in that order."""
    charset = "utf-16" if body.startswith((BOM_UTF16_LE, BOM_UTF16_BE)) else "utf-8-sig"
    if not body.startswith((BOM_UTF8, BOM_UTF16_LE, BOM_UTF16_BE)):
        if declared := CHARSET.search(content_type):
            charset = declared[1]
        elif declared := PAGE_CHARSET.search(body):
            charset = declared[1].decode()
    try:
        text = body.decode(charset, errors="replace")
        text.encode()
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", errors="replace")
    if REPLACEMENT_CHAR in text and text.count(REPLACEMENT_CHAR) > body.count(
        REPLACEMENT_CHAR.encode()
    ):
        issues.append("some bytes are not in the page's charset")
    return text
