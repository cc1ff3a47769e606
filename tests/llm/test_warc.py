"""Tests for resolving WARC revisit records. All sites and records are synthetic."""

import random

from pyspark.sql import functions as F

from tallylake.llm.warc import canonical_url
from tests.samples import create_df

PAGE_URL = "http://site.test/page"


def make_warc_record(
    warc_type, record_id, second, status, *headers, url=PAGE_URL, body=b""
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": None if second is None else f"2025-03-09T02:30:{second:02}Z",
        "Content-Length": len(block),
    }
    lines = [
        f"{field}: {value}" for field, value in fields.items() if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_canonicalizes_url_variants(spark):
    cases = {
        "<HTTPS://ann@WWW.Site.test:443?b=2&utm_source=x&a=1#top>": "site.test/?a=1&b=2",
        "http://site.test.:80/Page?": "site.test/Page",
        "http://site.test:443/": "site.test:443/",
        "dns:site.test": None,
        "": None,
        None: None,
    }
    urls_df = create_df(spark, "url string", [(url,) for url in cases])
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases
