"""WARC derivatives: metadata and plain-text records made from response records.

Every response gives a ``metadata`` record with its source headers and, if it holds
text, a ``conversion`` record with the plain text. Both refer to the response, the
metadata also names the conversion, and all carry digests, so that any record can be
traced and verified later. Identifiers follow from the response's, so a repeated run
makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Elements whose content is not shown.
HIDDEN = {"script", "style", "template", "noscript", "head"}

#: Elements that a head can hold; any other one, or text, ends a head that is not closed.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}

#: Elements that begin and end a line.
LINES = {
    "address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "tr", "ul",
}

RECORD = T.StructType([
    T.StructField("warc_type", T.StringType()), T.StructField("warc_record_id", T.StringType()), T.StructField("warc_refers_to", T.StringType()),
    T.StructField("warc_target_uri", T.StringType()), T.StructField("warc_date", T.StringType()), T.StructField("content_type", T.StringType()),
    T.StructField("warc_block_digest", T.StringType()), T.StructField("source_payload_digest", T.StringType()), T.StructField("block", T.StringType()),
])


class _Text(HTMLParser):
    """Collects the visible text and the title of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.title: list[str] = []
        self.hidden: list[str] = []
        self.in_title = False

    def end_head(self) -> None:
        """What follows is shown, unless another element in the head still hides it."""
        if self.hidden[-1:] == ["head"]:
            self.hidden.clear()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.in_title = tag == "title"
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "body":
            self.hidden.clear()
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in LINES:
            self.parts.append("\n")

    def handle_endtag(self, tag: str) -> None:
        self.in_title = False
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
        elif tag in LINES:
            self.parts.append("\n")

    def handle_data(self, data: str) -> None:
        if self.in_title:
            self.title.append(data)
            return
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data.replace("\n", " "))


def plain_text(html: str) -> tuple[str, str]:
    """The visible text of a page, a line per block, and its title."""
    parser = _Text()
    parser.feed(html)
    parser.close()
    lines = (" ".join(line.split()) for line in "".join(parser.parts).split("\n"))
    return "\n".join(line for line in lines if line), " ".join("".join(parser.title).split())


def digest(block: bytes) -> str:
    """SHA-1 in base 32, the usual form in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_response(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body as received of an HTTP response; a message without a status line is all body."""
    if not message.startswith(b"HTTP/"):
        return "", [], message
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines if line)], body


def unpacked(body: bytes) -> bytes | None:
    """All members of a compressed body, without what may trail them; None if it begins with none."""
    parts = []
    while body or not parts:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            if parts:
                return b"".join(parts)
            bare = zlib.decompressobj(-zlib.MAX_WBITS)  # some servers send deflate without its header
            try:
                text = bare.decompress(body)
            except zlib.error:
                return None
            return text if bare.eof else None
        body = member.unused_data
    return b"".join(parts)


def decoded(body: bytes, headers: dict[str, str]) -> str | None:
    """The body as text, or None if it holds no text or can't be unpacked."""
    kind = headers.get("content-type", "text/html").lower()
    if not re.match(r"\s*(text/|application/xhtml)", kind):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body, rest = b"", body
        while found := re.match(rb"([0-9a-fA-F]+)[^\n]*\n", rest):
            size = int(found[1], 16)
            body, rest = body + rest[found.end() : found.end() + size], rest[found.end() + size + 2 :]
    if headers.get("content-encoding", "identity").lower() in ("gzip", "x-gzip", "deflate"):
        body = unpacked(body)
        if body is None:
            return None
    elif headers.get("content-encoding", "identity").lower() != "identity":
        return None
    charset = re.search(r"charset=[\"']?([\w.:-]+)", kind)
    try:
        return body.decode(charset[1] if charset else "utf-8", errors="replace")
    except LookupError:
        return body.decode(errors="replace")


def derive(record_id: str | None, uri: str | None, date: str | None, message: bytes | None) -> list[tuple]:
    """The records made from one response, in the order of :data:`RECORD`."""
    status, headers, body = split_response(message or b"")
    fields = {name.lower(): value for name, value in headers}
    source = digest(body)
    new_id = lambda kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id or uri} {source} {kind}')}>"
    text = decoded(body, fields)
    title, made = "", []
    if text is not None:
        if "text/plain" not in fields.get("content-type", "").lower():
            text, title = plain_text(text)
        made = [("conversion", new_id("conversion"), record_id, uri, date, "text/plain; charset=utf-8", digest(text.encode(errors="replace")), source, text)]
    told = [("source-status", status), *((f"source-header-{name}", value) for name, value in headers), ("source-payload-digest", source), ("title", title)]
    told += [("conversion-record-id", new_id("conversion"))] if made else []
    block = "".join(f"{name}: {value}\r\n" for name, value in told if value)
    return [("metadata", new_id("metadata"), record_id, uri, date, "application/warc-fields", digest(block.encode(errors="replace")), source, block), *made]


def as_record(row) -> bytes:
    """A row of :func:`derive_records` as the bytes of a WARC 1.1 record."""
    block = row["block"].encode()
    headers = [
        ("WARC-Type", row["warc_type"]), ("WARC-Record-ID", row["warc_record_id"]), ("WARC-Refers-To", row["warc_refers_to"]),
        ("WARC-Target-URI", row["warc_target_uri"]), ("WARC-Date", row["warc_date"]), ("WARC-Block-Digest", row["warc_block_digest"]),
        ("Content-Type", row["content_type"]), ("Content-Length", str(len(block))),
    ]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None).encode() + b"\r\n" + block + b"\r\n\r\n"


def derive_records(responses: DataFrame, record_id: str = "record_id", uri: str = "target_uri", date: str = "date", message: str = "message") -> DataFrame:
    """The derived records of every response, with its other columns.

    ``message`` is the HTTP response as received (binary). A response of another kind
    than text, or one that can't be unpacked, gives its metadata alone; an empty or null
    message counts as an empty page. Repeated responses give repeated records with the
    same identifiers. Columns with the names of the results are replaced.
    """
    names = [record_id, uri, date, message]
    kept = [f for f in responses.schema.fields if f.name not in (*names, *RECORD.fieldNames())]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = 256  # responses at a time, as their text is held twice
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                made = [derive(*(value.as_py() for value in row)) for row in zip(*(part.column(n) for n in names), strict=True)]
                owner = pa.array([i for i, records in enumerate(made) for _ in records])
                columns = zip(*(record for records in made for record in records), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name).take(owner) for f in kept), *(pa.array(values, pa.string()) for values in columns)],
                    [*(f.name for f in kept), *RECORD.fieldNames()],
                )

    return responses.mapInArrow(compute, T.StructType([*kept, *RECORD.fields]))
