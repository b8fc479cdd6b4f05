"""Extract the text, title, meta tags and links from a fetched web page."""

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

from tillwise.llm.warc import Message

# Limit the decompressed payload size to guard against decompression bombs.
MAX_DECOMPRESSED_BYTES = 2**28

# Inline elements continue the current line; any other element starts a new one.
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
# The attribute that holds each element's URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "script": "src",
    "source": "src",
}

_TAG_BODY_PATTERN = r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
_MARKUP_RE = re.compile(
    rf"<(?:(script|style|title|template|noscript)(?=[\s/>]){_TAG_BODY_PATTERN}(.*?)(?:</\1[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+){_TAG_BODY_PATTERN}|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CHARSET_RE = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII)
_CHUNK_SIZE_RE = re.compile(rb"\s*([0-9a-fA-F]{1,8})(?:;[^\n]*)? *\r?\n")
# HTML requires a page to declare its encoding within this many bytes.
_CHARSET_SNIFF_BYTES = 1024


@dataclass
class Page:
    """Parsed page content. Each link has its ``element`` and unresolved ``url``; anchors also have their ``text``."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def decode_content(response: Message) -> str:
    """Return the payload as text after dechunking and decompressing it. Raises ``ValueError`` if that fails."""
    data = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        data = _decode_chunked(data)
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        data = _decompress(data)
    elif content_encoding != "identity":
        raise ValueError(f"unsupported content encoding {content_encoding}")

    if data.startswith((codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return data.decode(
            "utf-8-sig" if data.startswith(codecs.BOM_UTF8) else "utf-16", "replace"
        )
    charset_match = _CHARSET_RE.search(
        f"{response.get('Content-Type')} {data[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
    )
    try:
        return data.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return data.decode(errors="replace")


def parse_html(markup: str) -> Page:
    """Parse a page in a single pass, tolerating malformed markup. The text has one line per block element."""
    page = Page()
    text_parts = []
    open_anchor = None
    last_end = 0
    for match in _MARKUP_RE.finditer(markup):
        if match.start() > last_end:
            text_parts.append(_unescape_text(markup[last_end : match.start()]))
        last_end = match.end()
        tag = (match[1] or match[4] or "").lower()
        if tag and tag.lstrip("/") not in INLINE_ELEMENTS:
            text_parts.append("\n")

        if open_anchor and tag in ("a", "/a"):
            link, start_idx = open_anchor
            link["text"], open_anchor = (
                " ".join("".join(text_parts[start_idx:]).split()),
                None,
            )
        if tag == "title" and page.title is None:
            page.title = " ".join(_unescape_text(match[3]).split())
            text_parts.append(page.title + "\n")
        elif tag == "meta":
            page.metas.append(_parse_attributes(match[5]))
        elif tag in LINK_ATTRIBUTES and (
            url := _parse_attributes(match[2] or match[5] or "").get(
                LINK_ATTRIBUTES[tag]
            )
        ):
            page.links.append({"element": tag, "url": url})
            if tag == "a":
                open_anchor = page.links[-1], len(text_parts)

    lines = "".join([*text_parts, _unescape_text(markup[last_end:])]).split("\n")
    page.text = "\n".join(
        filter(None, (" ".join(line.split()) for line in lines if line))
    )
    return page


def _unescape_text(text: str) -> str:
    # Python rejects integers with thousands of digits; such a character reference is invalid anyway.
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text
    ).replace("\n", " ")


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_text("".join(values))
        for name, *values in reversed(_ATTRIBUTE_RE.findall(text))
    }


def _decode_chunked(data: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store an already dechunked payload under the original header; such a payload is returned unchanged.
    """
    chunks, offset = [], 0
    while (header := _CHUNK_SIZE_RE.match(data, offset)) and (
        size := int(header[1], 16)
    ):
        offset = header.end() + size
        chunks.append(data[header.end() : offset])
    return b"".join(chunks) if chunks or header else data


def _decompress(data: bytes) -> bytes:
    gzip_or_zlib = 32 + zlib.MAX_WBITS
    raw_deflate = -zlib.MAX_WBITS
    for wbits in (gzip_or_zlib, raw_deflate):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                data, MAX_DECOMPRESSED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_DECOMPRESSED_BYTES:
            raise ValueError("the payload unpacks to too many bytes")
        return decompressed
    raise ValueError("the compressed payload is damaged")
