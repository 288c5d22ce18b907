"""WARC archives: round trip of every payload, revisits resolved to the smallest page."""

from __future__ import annotations

import hashlib

from heldout.llm.storage import Run
from heldout.llm.warc import archived_pages, read_archives, write_archives


def expected(pages):
    """Brute force over (page_id, html)."""
    first = {}
    for page, html in pages:
        data = (html or "").encode()
        if page is not None and len(data) >= 100:
            first[data] = min(page, first.get(data, page))
    out = []
    for page, html in pages:
        data = (html or "").encode()
        revisit = first.get(data, page) != page
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[data] if revisit else None))
    return sorted(out, key=str)


def records(df):
    return sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()), key=str)


def test_all_pages(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{tables}/pages.parquet").collect()]
    assert records(archived_pages(spark, tables)) == expected(pages)


def test_payloads_survive_odd_content(spark):
    # Invented payloads that look like record borders, and a url that tries to forge a header.
    trap = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 5
    pages = [
        (4, "http://a/\r\nWARC-Type: revisit", trap),
        (2, None, trap),
        (9, "http://b", trap),
        (1, "http://c", None),
        (3, "", ""),
        (5, "u", "é" * 50),
        (6, "u", "é" * 50),
        (7, "u", "é" * 49),
        (8, "u", "é" * 49),
        (2, "again", trap),
        (None, "u", trap),
        (10, "u", "\n" * 300_000),
    ]
    df = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, digest string, refers_to int")
    path = Run(spark, "warc-test").path("warc")
    write_archives(df, path)
    back = read_archives(spark, path)
    assert records(back) == expected([(p, h) for p, _, h in pages])
    kept = {r.payload_digest: r.payload for r in back.collect() if r.record_type == "response"}
    assert kept == {hashlib.sha256((h or "").encode()).hexdigest(): (h or "").encode() for _, _, h in pages}
    assert all("\n" not in (r.url or "") for r in back.collect())


def test_empty_table(spark):
    path = Run(spark, "warc-empty").path("warc")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
