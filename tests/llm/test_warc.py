"""Archives of pages: exact round trips, revisits, and filters that reach the reader.  All pages are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from playlytics.llm import warc

KIND = "page_id long, url string, html string, payload string, bitmap int"
DATE = "2024-05-01T00:00:00Z"
HTML = {
    1: "<p>Hello</p>", 2: "<p>hello</p>", 3: "<p>Hello</p>", 4: None, 5: "", 6: "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n",
    7: "é🙂 " * 200_000, 8: "é🙂 " * 200_000, -9: "<p>Hello</p>", 10: "\n", 11: "\x00",
}


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = f"file://{tmp_path_factory.mktemp('warc')}/a"
    rows = [(i, f"https://example.org/{i}\r\nX: 1", html, "own", 1) for i, html in HTML.items()]
    rows += [rows[1], (None, None, "<p>Hello</p>", None, None)]
    warc.write_pages(spark.createDataFrame(rows, KIND), path, DATE)
    return path


def test_pages_come_back(spark, archives):
    found = warc.read_warc(spark, archives).withColumn("page_id", warc.page_of(F.col("record_id"))).collect()
    assert len(found) == len(HTML) + 2
    for r in found:
        html = HTML.get(r["page_id"], "<p>Hello</p>")
        first = min(i for i, h in HTML.items() if (h or "") == (html or ""))
        revisit = r["page_id"] is not None and r["page_id"] != first
        assert r["record_type"] == ("revisit" if revisit else "response")
        assert r["refers_to"] == (f"<urn:page:{first}>" if revisit else None)
        assert r["payload_bytes"] == len((html or "").encode())
        assert r["payload_digest"] == digest(html)
        assert r["payload"] == (None if revisit else (html or "").encode())
        assert r["target_uri"] == (f"https://example.org/{r['page_id']}%0D%0AX: 1" if r["page_id"] is not None else None)


def test_small_payloads_are_written_out(spark, tmp_path):
    rows = [(1, "u", "ab", "", 0), (2, "u", "ab", "", 0), (3, "u", "abc", "", 0), (4, "u", "abc", "", 0)]
    records = warc.page_records(spark.createDataFrame(rows, KIND), DATE, least_bytes=3)
    assert sorted(r["record_id"] for r in records.where("record_type = 'revisit'").collect()) == ["<urn:page:4>"]


def test_filters_reach_the_reader(spark, archives):
    records = warc.read_warc(spark, archives)
    revisits = records.where("record_type = 'revisit' and payload_bytes > 3")
    plan = revisits._jdf.queryExecution().executedPlan().toString()
    assert "record_type" not in plan.split("Filter")[-1].split("\n")[0]
    assert {warc_id for (warc_id,) in revisits.select("record_id").collect()} == {"<urn:page:1>", "<urn:page:3>", "<urn:page:8>"}
    assert records.where(F.col("target_uri").startswith("https://example.org/1") & F.col("record_type").isin("response", "x")).count() == 2
    assert warc.read_warc(spark, archives, payload=False).where("payload is not null").count() == 0


def test_unwanted_payloads_are_not_unpacked():
    record = lambda i, kind: warc.record_bytes(
        {"record_id": f"<urn:page:{i}>", "record_type": kind, "target_uri": None, "date": DATE, "payload_digest": None, "refers_to": None, "payload_bytes": None, "payload": bytes(range(256)) * 4000}
    )
    data = bytearray(warc.packed(record(1, "request")) + warc.packed(record(2, "response")))
    data[len(warc.packed(record(1, "request"))) - 500] ^= 255  # within the first payload
    records = warc.packed_records(io.BufferedReader(io.BytesIO(bytes(data))))
    assert b"request" in next(records).head
    assert next(records).body().endswith(bytes(range(256)))


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_writers(spark, tmp_path, packed):
    body = b"GET / HTTP/1.1\r\nHost: example.org\r\n\r\n"
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 7\r\n\r\na: b\r\n\n\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: request\r\nContent-Type: application/http; msgtype=request\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body),
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n",
    ]
    (tmp_path / ("x.warc.gz" if packed else "x.warc")).write_bytes(b"".join(gzip.compress(r) if packed else r for r in records))
    found = {r["record_type"]: r["payload"] for r in warc.read_warc(spark, str(tmp_path)).collect()}
    assert found == {"warcinfo": b"a: b\r\n\n", "request": b"", "response": b"hi"}


def test_nothing_to_write(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], KIND), f"{tmp_path}/none", DATE)
    assert warc.read_warc(spark, f"{tmp_path}/none").count() == 0
