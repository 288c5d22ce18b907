"""WARC archives in which equal payloads are stored once.

Only headers are shuffled by payload digest: the first page of each digest keeps its
payload as a ``response`` record, every other page becomes a ``revisit`` record that
names it. Archives are written by Spark's own file writer, so they land in any store
that Spark writes to, each task attempt is committed once, and a lost executor leaves no
half-written archive.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.storage import Run, broadcast_if_small, read_table

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(headers: DataFrame, min_payload: int = 100) -> DataFrame:
    """Original of every payload that several headers share: ``digest``, ``refers_to``, ``refers_url``.

    ``headers`` holds ``page_id``, ``url``, ``digest`` and ``payload_bytes``. The smallest page_id is
    the original. Payloads below ``min_payload`` bytes are never shared.
    """
    first = F.min_by(F.struct("page_id", "url"), "page_id")
    return (
        headers.where(F.col("payload_bytes") >= min_payload)
        .groupBy("digest")
        .agg(F.count("*").alias("pages"), first.alias("first"))
        .where("pages > 1 and first.page_id is not null")
        .select("digest", F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_url"))
    )


def _header(name: str, value: Column) -> Column:
    """One header line; nothing for a null value. Line breaks in a value would forge headers and become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value, "\r\n", "  "), F.lit("\r\n")), F.lit(""))


def warc_records(pages: DataFrame, originals: DataFrame, written: str) -> DataFrame:
    """One WARC/1.1 record per page as text in column ``value``, without its closing blank lines."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    revisit = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.octet_length("html").cast("string")),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    page_uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    return pages.join(originals, "digest", "left").select(
        F.concat(
            F.lit("WARC/1.1\r\n"),
            _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            _header("WARC-Record-ID", page_uri(F.col("page_id"))),
            _header("WARC-Date", F.lit(written)),
            _header("WARC-Target-URI", F.col("url")),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            F.when(revisit, _header("WARC-Refers-To", page_uri(F.col("refers_to")))).otherwise(""),
            F.when(revisit, _header("WARC-Refers-To-Target-URI", F.col("refers_url"))).otherwise(""),
            F.when(revisit, _header("WARC-Profile", F.lit(PROFILE))).otherwise(""),
            F.lit("Content-Type: application/http; msgtype=response\r\n"),
            _header("Content-Length", F.octet_length(block).cast("string")),
            F.lit("\r\n"),
            block,
        ).alias("value")
    )


def write_archives(pages: DataFrame, path: str, min_payload: int = 100, archive_bytes: int = 32 << 20, written: str | None = None) -> None:
    """Write ``pages (page_id, url, html)`` as WARC files of about ``archive_bytes`` under ``path``.

    A null html is an empty payload. A page without page_id can revisit but is never revisited; of
    repeated page_ids with the original's payload each is a response. ``written`` is the records' date.
    """
    run = Run(pages.sparkSession, "warc")
    html = F.coalesce("html", F.lit(""))
    headers = run.save(
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.octet_length(html).alias("payload_bytes"), F.sha2(html.cast("binary"), 256).alias("digest")),
        "headers",
    )
    originals = run.save(resolve_revisits(headers, min_payload), "originals")
    average = headers.agg(F.avg(F.col("payload_bytes") + 600)).first()[0] or 1
    written = written or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = warc_records(pages, broadcast_if_small(originals, 200), written)
    # Pages are written where they are read, without a shuffle; a task starts a new archive after so many records.
    records.write.option("lineSep", END).option("maxRecordsPerFile", int(archive_bytes / average) + 1).text(path)


def parse_archive(data: bytes | memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of one archive, by its Content-Length."""
    data, at = bytes(data), 0
    while at < len(data):
        if not data.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        top = data.index(b"\r\n\r\n", at)
        lines = data[at:top].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = top + 4
        end = start + int(headers["content-length"])
        if data[end : end + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where its length says")
        yield headers, data[start:end]
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives under ``path``; a response's payload is checked against its digest.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``payload`` (null for revisits).
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

    def page_of(uri: str | None) -> int | None:
        number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number not in ("", "none") else None

    def rows(data: bytes) -> Iterator[tuple]:
        for h, block in parse_archive(data):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(http.lower().split(b"content-length:")[1].split(b"\r\n")[0])
            digest, kind = h["warc-payload-digest"].removeprefix("sha256:"), h["warc-type"]
            if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                raise ValueError(f"damaged payload in record {h['warc-record-id']}")
            yield page_of(h["warc-record-id"]), h.get("warc-target-uri"), size, digest, kind, page_of(h.get("warc-refers-to")), payload if kind == "response" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in schema.split(", ")]
        for b in batches:
            for content in b.column(0):
                found = list(rows(content.as_py()))
                columns = zip(*found) if found else [[]] * len(types)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives, read them back and list their records."""
    path = Run(spark, "archives").path("warc")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).drop("url", "payload")
