"""Derive linked metadata and plain-text records from WARC response records.

Every response gives a ``metadata`` record (what was fetched, and how) and a
``conversion`` record (the page's text). Both name the response in
``WARC-Refers-To`` and keep its target, date and payload digest; the metadata
record also names the conversion. Record ids are derived from the response's,
so running again gives the same records.

Defined cases: a null record, one that is not a response, or one without
an id gives nothing; missing headers are left out; bodies that are empty give an
empty text; repeated records give repeated derivatives. Chunked, gzip and deflate
bodies are decoded, as far as they go if they break off. A body that its headers
call coded but that is not is taken as it is. Bodies in other codings, and those that
unpack to more than ``MOST_BYTES``, give an empty text. The charset is that of
the headers, else that of the page's ``meta`` tag, else UTF-8. The time per page
grows with its length, whatever tags it leaves open.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

MOST_BYTES = 1 << 28
HIDDEN = re.compile(r"<!--|<(script|style|noscript|template)\b", re.I)
ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "title")}
ENDS[""] = re.compile("-->")
TITLE = re.compile(r"<title\b[^>]*>", re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|title|pre)\b[^>]*>", re.I)
TAG = re.compile(r"<[^>]*>")
GAPS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
HUGE_NUMBER = re.compile(r"&#\d{1000,};?")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
META = re.compile(rb"<meta\b[^>]*charset[^>]*>", re.I)
CHUNK = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\r\n]{0,1000}\r?\n")
COPIED = ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", "WARC-IP-Address")
DERIVED = "source_id string, record_id string, record_type string, target_uri string, record binary"

Headers = list[tuple[str, str]]


def parse(record: bytes) -> tuple[Headers, bytes]:
    """Headers in order, and the block, of one WARC record or HTTP message."""
    head, _, block = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    headers = [(name.strip(), value.strip()) for name, sign, value in (line.partition(":") for line in lines) if sign]
    length = get(headers, "Content-Length")
    return headers, block[: int(length)] if length and length.isdigit() else block


def get(headers: Headers, name: str) -> str | None:
    return next((value for key, value in headers if key.lower() == name.lower()), None)


def serialize(headers: Headers, block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def dechunk(body: bytes) -> bytes:
    """The content of a chunked body; one without a chunk size is returned as it is."""
    parts, at = [], 0
    while (size := CHUNK.match(body, at)) and (length := int(size[1], 16)):
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length
    return b"".join(parts) if parts or size else body


def unpack(body: bytes, coding: str) -> bytes:
    """The content of a body under one content coding."""
    if coding in ("gzip", "x-gzip"):
        windows = [31] if body[:2] == b"\x1f\x8b" else []
    elif coding == "deflate":
        windows = [15, -15]
    else:
        try:
            return body if coding == "identity" or body.decode() else b""
        except UnicodeDecodeError:
            return b""
    for window in windows:
        parts, left, room = [], body, MOST_BYTES
        try:
            while left and room > 0:  # one turn for each member of the file
                stream = zlib.decompressobj(window)
                parts.append(stream.decompress(left, room))
                room -= len(parts[-1])
                if stream.unconsumed_tail and not stream.eof:
                    return b""
                left = stream.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def decode(body: bytes, content_type: str) -> str:
    meta = META.search(body[:4096])
    for declared in (content_type, meta[0].decode("latin-1") if meta else ""):
        if found := CHARSET.search(declared):
            try:
                return body.decode(found[1], "replace")
            except (LookupError, UnicodeError):
                pass
    return body.decode("utf-8", "replace")


def unescape(text: str) -> str:
    return html.unescape(HUGE_NUMBER.sub("\ufffd", text))


def visible(page: str) -> str:
    """The page without comments, scripts and the like; what is never closed stays."""
    parts, at, look, unclosed = [], 0, 0, set()
    while begin := HIDDEN.search(page, look):
        name, look = (begin[1] or "").lower(), begin.end()
        end = None if name in unclosed else ENDS[name].search(page, look)
        if end:
            parts.append(page[at : begin.start()])
            at = look = end.end()
        else:
            unclosed.add(name)
    return " ".join([*parts, page[at:]])


def page_title(page: str) -> str | None:
    begin = TITLE.search(page, 0, page.rfind(">") + 1)
    end = begin and ENDS["title"].search(page, begin.end())
    return " ".join(unescape(page[begin.end() : end.start()]).split()) if end else None


def page_text(page: str) -> str:
    """The readable text of an HTML page, a line for each block of the layout."""
    page = visible(page)
    last = page.rfind(">") + 1  # no tag ends after it
    text = TAG.sub("", BREAK.sub("\n", page[:last])) + page[last:]
    return LINES.sub("\n", GAPS.sub(" ", unescape(text))).strip()


def derive(record: bytes | None) -> list[tuple[str, str, str, str | None, bytes]]:
    """The metadata and the conversion record of a response."""
    headers, block = parse(record or b"")
    source = get(headers, "WARC-Record-ID")
    if source is None or (get(headers, "WARC-Type") or "").lower() != "response":
        return []
    http, body = parse(block)
    kind = get(http, "Content-Type") or ""
    if "chunked" in (get(http, "Transfer-Encoding") or "").lower():
        body = dechunk(body)
    content = body
    for coding in reversed((get(http, "Content-Encoding") or "").lower().split(",")):
        content = unpack(content, coding.strip()) if coding.strip() else content
    page = decode(content, kind)
    ids = {t: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {t}')}>" for t in ("metadata", "conversion")}
    title = page_title(page)
    facts = [("http-status", block.split(b"\r\n", 1)[0].decode("latin-1").partition(" ")[2]), ("content-type", kind)]
    facts += [("title", title)] if title is not None else []
    facts += [(f"http-{name.lower()}", value) for name, value in http if name.lower() != "content-type"]
    facts += [("conversion", ids["conversion"])]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts).encode()),
        "conversion": ("text/plain; charset=utf-8", page_text(page).encode("utf-8", "replace")),
    }
    copied = [(name, value) for name in COPIED if (value := get(headers, name)) is not None]
    if get(headers, "WARC-Payload-Digest") is None:
        copied.append(("WARC-Payload-Digest", digest(body)))
    out = []
    for record_type, (content_type, content) in blocks.items():
        own = [("WARC-Type", record_type), ("WARC-Record-ID", ids[record_type]), ("WARC-Refers-To", source), *copied]
        own += [("WARC-Block-Digest", digest(content)), ("Content-Type", content_type)]
        out.append((source, ids[record_type], record_type, get(headers, "WARC-Target-URI"), serialize(own, content)))
    return out


def derivatives(records: DataFrame) -> DataFrame:
    """Two rows per response in ``records`` (column ``record``: one WARC record each)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary()]
        names = ["source_id", "record_id", "record_type", "target_uri", "record"]
        for batch in batches:
            rows = [row for record in batch.column("record").to_pylist() for row in derive(record)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return records.select("record").mapInArrow(run, DERIVED)
