"""Address verdicts and web archives against plain versions."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from pingflow.llm import queries, url_filter, warc

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
URLS = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/x?y", "http://example.com", "https://a.net/fr/", "ftp://x.org?a=/en/", "a://b://c.com/", "http://xexample.com/en/1", "http://É.com/É\n/en"]

SHOPS, SHELVES = ("casino", "win", "pills", "cheap", "bonus"), ("library", "museum", "archive", "garden", "school")


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_rules_by_hand(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url")
    pages = pages.union(spark.createDataFrame([(-i - 1, u) for i, u in enumerate(URLS)], "page_id long, url string"))
    urls = {r.page_id: r.url for r in pages.collect()}
    for r in url_filter.filtered(pages, queries.URL_RULES).collect():
        rest = (urls[r.page_id] or "").partition("://")
        host = re.split("[/?#]", rest[2])[0]
        path = re.split("[?#]", rest[2][len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [x for x in RULES if ("." + host).endswith("." + x.split("/")[0]) and path.startswith("/" + x.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == RULES[rule] if rule else r.verdict in ("allow", "block")


def test_model_separates_addresses(spark):
    rows = [(i, f"http://casino-win{i}.net/es/{i}") for i in range(200)] + [(1000 + i, f"http://library{i}.com/a/{i}") for i in range(200)]
    rows += [(5000, "http://casino-win.org/x"), (5001, "http://library.org/a")]
    got = {r.page_id: r.verdict for r in url_filter.filtered(spark.createDataFrame(rows, "page_id long, url string"), queries.URL_RULES).where("page_id >= 5000").collect()}
    assert got == {5000: "block", 5001: "allow"}


def test_model_is_right_about_addresses_it_never_saw(spark):
    # Made-up addresses: shops are blocked, libraries allowed, and a tenth is the other way round.
    pick = random.Random(1)
    address = lambda kind, ending: f"http://{pick.choice(SHOPS if kind else SHELVES)}{pick.choice(SHOPS if kind else SHELVES)}.{ending}/{pick.randrange(999)}"
    rows = [(k, address((k % 2) ^ (k % 10 == 0), "net/es" if k % 2 else "com/de")) for k in range(2000)]
    rows += [(5000 + k, address(k % 2, "org/es" if k % 3 else "org/de")) for k in range(400)]
    got = url_filter.filtered(spark.createDataFrame(rows, "page_id long, url string"), queries.URL_RULES).where("page_id >= 5000").collect()
    for blocked, verdict in enumerate(("allow", "block")):
        right = [r.verdict == verdict for r in got if r.page_id % 2 == blocked]
        assert sum(right) >= 0.9 * len(right) > 0


def test_what_rules_look_at_teaches_nothing(spark):
    urls = ["http://www.shop.com/en/a", "http://shop.net/de/a", "http://www.shop.example.org/fr/a", "http://shop/a", "http://comshop.example.com/enter?x", ""]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(url_filter.model_text(F.col("url"), queries.URL_RULES)).collect()
    assert [r[0] for r in rows] == ["shop/a", "shop/a", "shop./a", "shop/a", "comshop./enter?x", ""]


def test_archives_round_trip(spark, small):
    same = "<p>WARC/1.1\r\n\r\n\r\nContent-Length: 5\r\n\r\n" + "é" * 600
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{small}/pages.parquet").collect()]
    rows += [(-5, "http://a/\r\nX: y", same), (-4, None, same), (9000, "u", same), (9001, "u", None), (9002, "u", ""), (9003, "u", "short"), (9004, "v", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    holder = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= 1000:
            holder[html] = max(i, holder.get(html, i))
    got = {r.record_id: r for r in warc.archived_pages(spark, pages).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        r, payload = got[f"urn:capture:response:{i}"], (html or "").encode()
        refers = holder.get(html, i) if holder.get(html, i) != i else None
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:capture:response:{refers}") if refers is not None else ("response", None))
        assert r.request.note.startswith("GET ") and r.metadata.note == f"payload-bytes: {len(payload)}\r\n"
    assert warc.archived_pages(spark, pages.limit(0)).count() == 0


def test_ids_and_broken_archives(spark, tmp_path):
    rows = [(-1, "u", "x" * 2000), (-7, "u", "x" * 2000), (None, "u", "y"), (0, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in queries.archived_captures(spark, str(tmp_path)).collect()}
    assert got == {-1: ("response", None, 2000), -7: ("revisit", -1, 2000), None: ("response", None, 1), 0: ("response", None, 0)}
    whole = b"WARC/1.1\r\nWARC-Type: request\r\nWARC-Record-ID: <a>\r\nContent-Length: 3\r\n\r\nabc" + warc.RECORD_END.encode()
    assert len(list(warc.records(memoryview(whole * 2)))) == 2
    for cut in (20, len(whole) - 6):
        with pytest.raises(ValueError, match="archive ends"):
            list(warc.records(memoryview(whole + whole[:cut])))


def test_large_pages_are_spread_over_files(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"{i}" * 50_000) for i in range(1, 10)], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(spark, pages, scratch, file_bytes=120_000)
    sizes = [os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(scratch) for f in files if f.endswith(".txt")]
    assert 3 < len(sizes) < 9 and max(sizes) < 120_000 + 52_000
    got = warc.captures(spark, warc.read_records(spark, scratch)).collect()
    assert sorted((r.record_id, r.payload_bytes) for r in got) == [(f"urn:capture:response:{i}", 50_000) for i in range(1, 10)]
