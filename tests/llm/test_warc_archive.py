"""Round trips through archives; damaged records are refused."""

from __future__ import annotations

import base64
import hashlib

import pytest

from palimpsest.llm import warc_archive as wa
from tests.conftest import data_dir


def check(pages, **settings):
    rows = pages.collect()
    keeper, count = {}, {}
    for r in rows:
        text = r.html or ""
        count[text] = count.get(text, 0) + 1
        if r.page_id is not None:
            keeper[text] = max(keeper.get(text, r.page_id), r.page_id)
    want = []
    for r in rows:
        data = (r.html or "").encode()
        best = keeper.get(r.html or "")
        again = best is not None and r.page_id != best and len(data) >= settings.get("min_bytes", 0)
        want.append((r.page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if again else "response", best if again else None, None if again else data))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
            None if r.payload is None else bytes(r.payload))
           for r in wa.read_archives(wa.write_archives(pages, **settings)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_pages(spark):
    check(spark.read.parquet(data_dir("odd") + "/pages.parquet"))


@pytest.mark.parametrize("settings", [{}, {"segment_bytes": 50}, {"segment_bytes": 7, "min_bytes": 3}])
def test_odd_pages(spark, settings, monkeypatch):
    monkeypatch.setattr(wa, "FILE_BYTES", 2000)
    rows = [(1, "http://a/\r\nX: 1", "same"), (2, None, "same"), (9, "", "same"), (9, "u", "same"), (3, "é", None), (4, "x", ""),
            (None, "x", "same"), (None, "x", "alone"), (5, "x", "\r\n0\r\n\r\nWARC/1.1\r\n" * 900), (6, "x", "ab"), (7, "x", "ab")]
    pages = spark.createDataFrame([(*r, "c") for r in rows], "page_id long, url string, html string, sha1 string")
    check(pages, **settings)
    assert wa.read_archives(wa.write_archives(pages.limit(0))).count() == 0


def test_damage():
    part = {"segment": 0, "total": None, "record_type": "response", "page_id": 1, "refers_to": None,
            "digest": wa.digest32(b"abc"), "block": b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + wa.chunked(b"abc")}
    cut = [dict(part, segment=1, block=part["block"][:60]), dict(part, segment=2, total=len(part["block"]), block=part["block"][60:])]
    assert wa.joined([part])["payload"] == wa.joined(cut)["payload"] == b"abc"
    for bad in ([dict(part, digest="X")], [dict(part, segment=1, total=5)], cut[1:], cut[:1], [cut[0], dict(cut[1], total=9)]):
        with pytest.raises(ValueError):
            wa.joined(bad)
    for framed in (b"", b"3\r\nab", b"3\r\nabcd\r\n0\r\n\r\n", b"zz\r\n"):
        with pytest.raises(ValueError):
            wa.unchunked(framed)
    assert wa.unchunked(b"2;x=y\r\nab\r\nA\r\n0123456789\r\n0\r\n\r\n") == b"ab0123456789"
