"""Parse a captured HTTP response into its status, headers, page title, links and text.

None of the regexes backtrack, so malformed or malicious markup is parsed in linear time.
"""

import html
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

# A body that decompresses to more than this is treated as a decompression bomb.
MAX_DECOMPRESSED_BYTES = 2**27

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd div dl dt figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)
_LINK_TAGS = frozenset("a area iframe img link".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|title)(?![\w-]){_ATTRIBUTES}>?(.*?)(?:</\1\s*+>|\Z)"
    rf"|/?([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_TARGET = re.compile(
    r"""\s(?:href|src)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S++))""", re.IGNORECASE
)
_CHARSET = re.compile(r"""charset\s*+=\s*+["']?([\w-]++)""", re.IGNORECASE)
_STATUS = re.compile(rb"HTTP/[\d.]+ (\d{3})")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK = re.compile(rb"\s*+([0-9a-fA-F]{1,8})[ \t]*+(?:;[^\n]*+|\r)?\n")


class Page(NamedTuple):
    """A parsed response. ``text`` is None if the body is not text or cannot be decompressed."""

    status: int | None
    headers: list[tuple[str, str]]
    payload_start: int
    title: str | None
    links: list[str]
    text: str | None


def read_response(block: bytes) -> Page:
    """Parse an HTTP response. Without a status line, the whole block is treated as the payload."""
    status_match = _STATUS.match(block)
    headers = []
    payload_start = 0
    if status_match:
        separator = _END_OF_HEAD.search(block)
        payload_start = separator.end()
        for line in block[: separator.start()].decode("latin-1").split("\n")[1:]:
            if headers and line.startswith((" ", "\t")):
                headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
            else:
                name, _, value = line.partition(":")
                headers.append((name.strip(), value.strip()))
    status_code = int(status_match[1]) if status_match else None
    header_map = {name.lower(): value.lower() for name, value in headers}
    content_type = header_map.get("content-type", "text/html")
    body = (
        _decode_body(block[payload_start:], header_map)
        if "html" in content_type or content_type.startswith("text/")
        else None
    )
    if body is None:
        return Page(status_code, headers, payload_start, None, [], None)
    content = _decode(body, content_type)
    title, links, text = (
        read_html(content) if "html" in content_type else (None, [], content)
    )
    return Page(status_code, headers, payload_start, title, links, text)


def read_html(markup: str) -> tuple[str | None, list[str], str]:
    """Extract the title, unresolved link targets and visible text (one line per block element)."""
    parts = _MARKUP.split(markup)
    title, links, lines = None, [], [[parts[0]]]
    for hidden_tag, content, tag, attributes, text in zip(
        *(parts[n::5] for n in range(1, 6))
    ):
        if tag:
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                lines.append([])
            elif tag in _LINK_TAGS and (target := _TARGET.search(attributes)):
                links.append(_unescape(target[target.lastindex]).strip())
        elif title is None and hidden_tag and hidden_tag.lower() == "title":
            title = _normalize_whitespace(content)
        if text:
            lines[-1].append(text)
    return (
        title,
        links,
        "\n".join(
            filter(
                None, (_normalize_whitespace("".join(line)) for line in lines if line)
            )
        ),
    )


def _unescape(text: str) -> str:
    # html.unescape raises ValueError on a numeric entity with thousands of digits.
    with suppress(ValueError):
        return html.unescape(text)
    return text


def _normalize_whitespace(text: str) -> str:
    text = _unescape(text)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _decode_body(body: bytes, headers: dict[str, str]) -> bytes | None:
    if "chunked" in headers.get("transfer-encoding", "") and _CHUNK.match(body):
        chunks, position = [], 0
        while (chunk := _CHUNK.match(body, position)) and (size := int(chunk[1], 16)):
            position = chunk.end() + size
            chunks.append(body[chunk.end() : position])
        body = b"".join(chunks)
    if headers.get("content-encoding", "") in ("", "identity"):
        return body
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(wbits)
            decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
            return decompressed if decompressor.eof else None
    return None


def _decode(body: bytes, content_type: str) -> str:
    """Decode using the charset in the content type or, as HTML specifies, the first 1024 bytes."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    if charset_match and charset_match[1].lower() not in ("utf-8", "utf8"):
        with suppress(LookupError, UnicodeError):
            return (
                body.decode(charset_match[1], "replace")
                .encode(errors="replace")
                .decode()
            )
    return body.decode(errors="replace").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
