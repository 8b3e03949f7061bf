import random
from collections import defaultdict

import pytest

from tidewater.llm.warc import archive_pages, chunked, digest, page_archive, read_archive, unchunked, write_archive


def made_up_pages():
    random.seed(4)
    texts = [None, "", "é" * 50_000, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n" * 40, "\r\n", "0\r\n\r\n", "WARC-Segment-Number: 1\r\n\r\n"]
    texts += ["".join(random.choices("\r\nWARC/1. <p>", k=random.randrange(3000))) for _ in range(60)]
    texts += random.choices(texts, k=40)
    return [(1000 - i, None if i % 9 == 0 else f"http://e.example/{i} \n", t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("segment_bytes", [100, 1000, 1 << 20])
def test_round_trip(spark, scratch, segment_bytes):
    rows = made_up_pages()
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), f"{scratch}/w", segment_bytes=segment_bytes)
    got = {r.record_id: r for r in read_archive(spark, f"{scratch}/w").collect()}
    assert len(got) == len(rows)
    same = defaultdict(list)
    for i, _, html, _ in rows:
        same[html or ""].append(i)
    for i, url, html, _ in rows:
        r, payload, first = got[f"urn:page:{i}"], (html or "").encode(), min(same[html or ""])
        assert r.intact and (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        assert r.target_uri == (url and url.replace(" ", "%20").replace("\n", "%0A"))
        if i == first:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{first}", None)


def test_pages_that_share_an_id(spark, scratch):
    rows = [(7, "a" * 90_000), (7, "b" * 80_000), (7, "b" * 80_000), (8, "b" * 80_000), (9, "c")]
    spark.createDataFrame([(i, "u", t) for i, t in rows], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = page_archive(spark, scratch, f"{scratch}/w").select("page_id", "payload_bytes", "record_type", "refers_to", "intact").collect()
    assert sorted(tuple(r) for r in got) == [(7, 80_000, "response", None, True)] * 2 + [(7, 90_000, "response", None, True), (8, 80_000, "revisit", 7, True), (9, 1, "response", None, True)]
    records = {r.record_id: r for r in read_archive(spark, f"{scratch}/w").collect()}
    assert len(records) == len(rows) and records[records["urn:page:8"].refers_to].payload_digest == records["urn:page:8"].payload_digest


def test_pages_without_an_id(spark, scratch):
    for name, ids in (("one", [None, 3]), ("more", [None, None, 3])):
        spark.createDataFrame([(i, "u", "d" * 70_000) for i in ids], "page_id long, url string, html string").write.parquet(f"{scratch}/{name}/pages.parquet")
        got = page_archive(spark, f"{scratch}/{name}").select("page_id", "payload_bytes", "record_type", "refers_to", "intact").collect()
        assert sorted((tuple(r) for r in got), key=str) == [(3, 70_000, "response", None, True)] + [(None, 70_000, "response", None, True)] * (len(ids) - 1)


def test_small_payloads_are_kept_each_time(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "aa"), (2, "u", "aa"), (3, "u", "a" * 20), (4, "u", "a" * 20)], "page_id long, url string, html string")
    archive_pages(pages, f"{scratch}/w", least_bytes=10)
    assert {r.record_id[-1]: r.record_type for r in read_archive(spark, f"{scratch}/w").collect()} == {"1": "response", "2": "response", "3": "response", "4": "revisit"}


def test_a_missing_segment_is_noticed(spark, scratch):
    # Two segments written by hand, of which the archive is made to hold the first only.
    write_archive(spark.createDataFrame([("urn:a", "u", "b" * 3000, None)], "record_id string, target_uri string, payload string, refers_to string").coalesce(1), f"{scratch}/w", 2000)
    raw = spark.read.option("lineSep", "\nWARC/1.1\r\n").text(f"{scratch}/w").where("value not like '%Segment-Number: 2%'")
    raw.write.option("lineSep", "\nWARC/1.1\r\n").text(f"{scratch}/cut")
    assert [(r.record_id, r.intact, r.payload) for r in read_archive(spark, f"{scratch}/cut").where("record_id = 'urn:a'").collect()] == [("urn:a", False, None)]


def test_chunked_framing():
    for payload in (b"", b"a", b"WARC/1.1\r\n" * 3, b"x" * 100_000):
        assert b"WARC/1.1\r\n" not in chunked(payload)
        assert unchunked(chunked(payload)) == payload
    assert unchunked(b"5;name=value\r\nhello\r\n0\r\n\r\n") == b"hello"
    assert unchunked(b"5\r\nhel") is None and unchunked(b"zz\r\n") is None


def test_no_pages(spark, scratch):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/w")
    assert read_archive(spark, f"{scratch}/w").collect() == []
