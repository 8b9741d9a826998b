"""Derive WARC metadata and conversion records from captured web pages.

Each response gives a metadata record (title, declared language, outgoing
links) and a conversion record with the plain text.  Both refer to the response
by its record id, address and date, keep its headers and payload digest, and
carry digests of their own blocks.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.llm.staging import read_table, small_batches

EPOCH = "1970-01-01T00:00:00Z"
_PAYLOAD = "WARC-Source-Payload-Digest"
_FOLD = re.compile(r"\r?\n[ \t]+")  # a header that goes on in the next line
RECORDS = "array<struct<type:string,record_id:string,headers:string,block:string>>"
# What is never closed goes on to the end of the page, so each pattern reads a page once.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|title|head|header|footer|blockquote|pre)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*(?:>|\Z)")
_TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)(.*?)(?:</title|\Z)", re.S | re.I)
_LANG = re.compile(r"""<html\b[^>]*?(?:\slang\s*=\s*["']?([\w-]+)|>|\Z)""", re.I)
_LINKING = re.compile(r"<(a|img|link|script|iframe)\b", re.I)
_LINK = re.compile(r"""[^>]*?\s(href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def plain_text(page: str) -> str:
    """The visible text, one line per block element."""
    page = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def _one_line(s: str) -> str:
    return " ".join(html.unescape(s).split())


def page_fields(page: str, address: str) -> str:
    """Title, language and links as ``name: value`` lines."""
    fields = [f"{name}: {_one_line(m[1])}" for name, m in (("title", _TITLE.search(page)), ("language", _LANG.search(page))) if m and m[1] is not None]
    shown = _HIDDEN.sub(lambda h: h[0][: h[0].find(">") + 1], page)
    for tag in _TAG.finditer(shown):
        name = _LINKING.match(shown, tag.start())
        m = name and _LINK.match(shown, name.end())
        if not m:
            continue
        target = _one_line(m[2] or m[3] or m[4] or "")
        try:
            target = urljoin(address, target)
        except ValueError:
            pass  # a malformed address is reported as it stands
        fields.append(f"outlink: {target} {name[1].lower()}/@{m[1].lower()}")
    return "".join(f"{f}\r\n" for f in fields)


def _digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def source_headers(lines: str) -> list[tuple[str, str]]:
    """A response's header lines, renamed so that they do not pass for the derived record's own."""
    fields = (line.partition(":") for line in re.split(r"[\r\n]+", _FOLD.sub(" ", lines)))
    return [("WARC-Source-" + re.sub("^warc-", "", name.strip(), flags=re.I), value.strip()) for name, colon, value in fields if colon]


def derived(response_id: str, address: str, date: str, page: str, headers: str = "", payload_digest: str = "") -> list[dict[str, str]]:
    """The metadata and the conversion record of one response.

    The payload digest is the given one, else that of ``headers``, else made from ``page``.
    """
    out, source = [], source_headers(headers) if headers else []
    digests = [value for name, value in source if name.lower() == _PAYLOAD.lower() and value]
    source = [(name, value) for name, value in source if name.lower() != _PAYLOAD.lower()]
    payload_digest = payload_digest.strip() or (digests[0] if digests else _digest(page.encode("utf-8", "replace")))
    for kind, content_type, block in (
        ("metadata", "application/warc-fields", page_fields(page, address)),
        ("conversion", "text/plain; charset=utf-8", plain_text(page)),
    ):
        raw = block.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, response_id + kind)}>"
        own = {
            "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": address,
            "WARC-Refers-To": response_id, "WARC-Refers-To-Target-URI": address, "WARC-Refers-To-Date": date,
            _PAYLOAD: payload_digest, "WARC-Block-Digest": _digest(raw),
            "Content-Type": content_type, "Content-Length": str(len(raw)),
        }
        out.append({"type": kind, "record_id": record_id, "headers": "".join(f"{k}: {v}\r\n" for k, v in [*own.items(), *source]), "block": raw.decode()})
    return out


def derivative_records(responses: DataFrame) -> DataFrame:
    """Two records for every row of ``responses(page_id, response_id, url, date, html)``.

    The optional columns ``headers`` (the response's WARC header lines) and
    ``payload_digest`` are kept in both records, the headers as ``WARC-Source-*``.
    Returns ``page_id, refers_to, type, record_id, headers, block``.  A missing
    page counts as empty, a missing address becomes ``urn:page:<page_id>``.
    A missing response id is made from the address, and a missing date is the epoch.
    Record ids are derived from the response's id, so a rerun gives the same, and so do repeated rows.
    """
    optional = [c for c in ("headers", "payload_digest") if c in responses.columns]

    @F.pandas_udf(RECORDS)
    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for b in batches:
            yield pd.Series([
                derived(response_id, " ".join(url.split()), date, page, **dict(zip(optional, given, strict=True)))
                for response_id, url, date, page, *given in b.itertuples(index=False)
            ], dtype=object)

    address = F.coalesce("url", F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    response_id = F.coalesce("response_id", F.concat(F.lit("<"), address, F.lit(">")))
    source = F.struct(response_id.alias("response_id"), address.alias("url"), F.coalesce("date", F.lit(EPOCH)).alias("date"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("html", *optional)])
    rows = small_batches(responses).select("page_id", response_id.alias("refers_to"), F.explode(derive(source)).alias("r"))
    return rows.select("page_id", "refers_to", "r.*")


def page_responses(pages: DataFrame, date: str) -> DataFrame:
    """``pages(page_id, url, html)`` as responses captured at ``date``, with ids made from page and address."""
    h = F.sha2(F.concat_ws("\n", F.col("page_id").cast("string"), F.col("url")), 256)
    parts = [F.substring(h, *p) for p in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    name = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-8"), parts[2], F.lit("-8"), parts[3], F.lit("-"), parts[4])
    return pages.select("page_id", F.concat(F.lit("<urn:uuid:"), name, F.lit(">")).alias("response_id"), "url", F.lit(date).alias("date"), "html")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, one per partition, into a new folder ``path``."""
    record = F.concat(F.lit("WARC/1.1\r\n"), "headers", F.lit("\r\n"), "block", F.lit("\r\n\r"))  # the writer adds the last \n
    records.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def page_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metadata and plain text of every page.  Pages have no capture time, so the epoch stands for it."""
    return derivative_records(page_responses(read_table(spark, sf_dir, "pages"), EPOCH))
