"""Metadata and plain-text records for the web responses of a WARC archive.

Each response record gives two new records that refer to it: ``metadata`` with
its title, language, HTTP status and links as WARC fields, and ``conversion``
with its text.  Both keep the response's URI, date and source headers, name it
in WARC-Refers-To and carry digests of their own block.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID", "WARC-Payload-Digest")
_HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|$)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|$)")
_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|title|head|body|pre|blockquote)\b[^>]*>")
_TAG = re.compile(r"(?s)<[/!?a-zA-Z][^>]*>")
_TITLE, _TITLE_END = re.compile(r"(?i)<title[^>]*>"), re.compile(r"(?i)</title")
_LINKING = re.compile(r"(?i)<(a|html)\b[^>]*")
_LANG = re.compile(r"""(?i)\blang\s*=\s*["']?([\w-]+)""")
_HREF = re.compile(r"(?i)\bhref\s*=\s*")
_VALUE = re.compile(r"""(?s)"([^"]*)"|'([^']*)'|([^\s>]+)""")


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def parse_headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers by lower-case name (the last of a name counts) and what follows the empty line."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, {k.strip().lower(): v.strip() for k, _, v in pairs}, body


def unchunked(body: bytes) -> bytes:
    """The content of a body sent in chunks; as it is from where no chunk begins."""
    parts, at = [], 0
    while chunk := re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        size = int(chunk[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[chunk.end():chunk.end() + size])
        at = chunk.end() + size + 2
    return b"".join([*parts, body[at:]])


def unpacked(body: bytes) -> bytes:
    """The content of a gzip or deflate body, up to where it breaks off; other bodies as they are."""
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(window)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass
        if parts:
            return b"".join(parts)
    return body


def http_content(http: dict[str, str], body: bytes) -> bytes:
    """The body without the codings its headers name.

    Archives often store the plain body under the headers of the coded one, so
    a body that is not in the named coding stays as it is.  Bodies in codings
    other than gzip and deflate can't be read and count as empty.
    """
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = unchunked(body)
    for coding in reversed(http.get("content-encoding", "").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            body = unpacked(body)
        elif coding.strip() not in ("", "identity"):
            return b""
    return body


def title_of(markup: str) -> str:
    begin = _TITLE.search(markup)
    end = begin and _TITLE_END.search(markup, begin.end())
    return " ".join(html.unescape(markup[begin.end():end.start()]).split()) if end else ""


def language_and_links(markup: str) -> tuple[str, list[str]]:
    """The page's declared language and the targets of its links, in one pass over the tags that hold them."""
    language, links, at = "", [], 0
    while tag := _LINKING.search(markup, at):
        at = tag.end()
        if tag[1].lower() == "html":
            found = None if language else _LANG.search(markup, tag.start(), at)
            language = found[1] if found else language
        elif (name := _HREF.search(markup, tag.start(), at)) and (value := _VALUE.match(markup, name.end())):
            links.append("".join(html.unescape(next(x for x in value.groups() if x is not None)).split()))
            at = max(at, value.end())
    return language, links


def plain_text(page: str) -> str:
    """The visible text: a line for each block, single spaces, no markup."""
    shown = _HIDDEN.sub(" ", page)
    # No tag ends after the last ">"; looking for one from every "<" there would take the square of the time.
    closed = shown.rfind(">") + 1
    bare = html.unescape(_TAG.sub("", _BREAK.sub("\n", shown[:closed])) + shown[closed:])
    return "\n".join(line for line in (" ".join(x.split()) for x in bare.split("\n")) if line)


def build_record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> tuple[str, bytes]:
    """A record's id, which follows from its source and kind, and its bytes."""
    refers = source["warc-record-id"]
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers}')}>"
    kept = [(name, source[name.lower()]) for name in KEPT if name.lower() in source and name != "WARC-Payload-Digest"]
    if "warc-payload-digest" in source:
        kept.append(("WARC-Source-Payload-Digest", source["warc-payload-digest"]))
    headers = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", refers), *kept,
               ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers)
    return own, head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(record: bytes) -> list[tuple[str, str, str, bytes]]:
    """Kind, id, source id and bytes of the records derived from one; none unless it is a response with an id."""
    version, source, rest = parse_headers(record)
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response" or "warc-record-id" not in source:
        return []
    size = source.get("content-length", "")
    status, http, body = parse_headers(rest[:int(size)] if size.isdecimal() else rest)
    body = http_content(http, body)
    charset = re.search(r"charset=[\"']?([\w.:-]+)", http.get("content-type", ""), re.I)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    markup = _HIDDEN.sub(" ", page)
    language, links = language_and_links(markup)
    found = [("title", title_of(markup)), ("language", language), ("http-status", (status.split(" ") + [""])[1])]
    base = source.get("warc-target-uri", "")
    for target in links:
        try:
            found.append(("outlink", urljoin(base, target)))
        except ValueError:
            found.append(("outlink", target))
    fields = "".join(f"{k}: {v}\r\n" for k, v in found if v).encode("utf-8", "replace")
    out = []
    for kind, content_type, block in (("metadata", "application/warc-fields", fields),
                                      ("conversion", "text/plain; charset=utf-8", plain_text(page).encode("utf-8", "replace"))):
        own, whole = build_record(kind, source, content_type, block)
        out.append((kind, own, source["warc-record-id"], whole))
    return out


def derive_records(responses: DataFrame, key: str) -> DataFrame:
    """``key, warc_type, record_id, refers_to, record``: two rows for each response in the column ``record``.

    ``record`` holds whole uncompressed WARC records; ``key`` is carried along.
    Null, broken and other records than responses give no rows; a repeated
    record gives its rows again, with the same ids.  Digests are SHA-1 in
    base 32, and the response's own payload digest is kept under
    WARC-Source-Payload-Digest.  Chunked, gzip and deflate bodies are decoded
    first.  A key named like another column of the result is called
    ``source_`` and its name.
    """
    named = f"source_{key}" if key.lower() in ("warc_type", "record_id", "refers_to", "record") else key

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo in range(0, b.num_rows, 256):
                part = b.slice(lo, 256)
                made = [(i, *d) for i, r in enumerate(part.column(1).to_pylist()) if r for d in derive(r)]
                at, kind, own, refers, whole = zip(*made, strict=True) if made else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(at, pa.int64())), *(pa.array(x, pa.string()) for x in (kind, own, refers)),
                     pa.array(whole, pa.binary())], [named, "warc_type", "record_id", "refers_to", "record"])

    kind = responses.schema[key].dataType.simpleString()
    return responses.select(F.col(key).alias(named), F.col("record").alias("record")).mapInArrow(
        run, f"`{named}` {kind}, warc_type string, record_id string, refers_to string, record binary")
