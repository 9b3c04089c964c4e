"""Derivative records of web archives: metadata and plain text for every response.

Each response record of a WARC file yields two records that refer to it by its ID: a
``metadata`` record with the page's title, links and source headers, and a
``conversion`` record with its plain text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DERIVATIVES = (
    "warc_type string, record_id string, refers_to string, target_uri string, block_digest string, text string, record binary"
)
_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>", re.IGNORECASE | re.DOTALL)
_BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|title|head|body)\b[^>]*>", re.IGNORECASE)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.IGNORECASE | re.DOTALL)
# Headers of the response record that its derivatives repeat.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID")


def digest(block: bytes) -> str:
    """SHA-1 in Base32, as WARC digests are written."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def warc_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC 1.1 record."""
    lines = [f"{name}: {value}" for name, value in [*headers, ("Content-Length", str(len(block)))]]
    return ("\r\n".join(["WARC/1.1", *lines]) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a WARC record; header lines without a colon are left out."""
    head, _, block = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip(): value.strip() for name, colon, value in lines if colon}
    length = headers.get("Content-Length", "")
    return headers, block[:int(length)] if length.isdigit() else block


def plain_text(page: str) -> str:
    """A page's visible text: one line per block, spaces collapsed."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\n")) if line)


def derivatives(record: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response, as rows of ``DERIVATIVES``."""
    headers, block = read_record(record)
    source = headers.get("WARC-Record-ID", "")
    http, _, body = block.partition(b"\r\n\r\n")
    charset = re.search(rb"charset=[\"']?([\w-]+)", http + body[:1024], re.IGNORECASE)
    try:
        page = body.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    text, title = plain_text(page), _TITLE.search(page)
    fields = [f"title: {' '.join(html.unescape(title[1]).split())}"] if title else []
    fields += [f"outlink: {' '.join(html.unescape(a or b or c).split())} L a/@href" for a, b, c in _LINK.findall(page)]
    fields += [f"source-{name.lower()}: {value}" for name, value in headers.items() if name.endswith("-Digest")]
    fields += [f"http-header: {line}" for line in http.decode("latin-1").split("\r\n") if line]
    rows = []
    for kind, content_type, own in (
        ("metadata", "application/warc-fields", "".join(f"{field}\r\n" for field in fields)),
        ("conversion", "text/plain; charset=utf-8", text),
    ):
        made = own.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        kept = [(name, headers[name]) for name in KEPT_HEADERS if name in headers]
        named = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source), *kept,
                 ("WARC-Block-Digest", digest(made)), ("Content-Type", content_type)]
        rows.append((kind, record_id, source, headers.get("WARC-Target-URI"), digest(made), own, warc_record(named, made)))
    return rows


def derive(responses: DataFrame, record_column: str = "record") -> DataFrame:
    """Two records for every response record in ``record_column`` (binary).

    Returns the type, IDs, address, digest and content of each, and the whole ``record``
    ready to be written to a file. Record IDs follow from the source's, so a repeated run
    gives the same ones. Null records, and records of another type than ``response``,
    have no derivatives; an empty page has an empty text. Other columns are ignored.
    """

    def convert(batches):
        names = [part.strip().split()[0] for part in DERIVATIVES.split(",")]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                records = (r.as_py() for r in batch["record"].slice(start, 500))
                rows = [row for r in records if r and read_record(r)[0].get("WARC-Type") == "response" for row in derivatives(r)]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if n == "record" else pa.string()) for n, c in zip(names, columns)], names
                )

    return responses.select(F.col(record_column).cast("binary").alias("record")).mapInArrow(convert, DERIVATIVES)
