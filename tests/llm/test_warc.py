"""Web archives: an exact round trip, and frames that stand alone."""

import base64
import glob
import hashlib

import zstandard
from pyspark.sql import functions as F

from seqframe.llm import warc


def pages(spark):
    html = [None, "", "<p>ä</p>", "<p>ä</p>", "<p>ä</p>", "x" * 300_000, "\r\n\r\nWARC/1.1\r\n", "one"]
    urls = ["http://a.example/", None, "http://b.example/ü?q=1 2", "", "x\r\nWARC-Type: metadata", "u", "v", "w"]
    return spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")


def test_every_payload_comes_back(spark, scratch):
    rows = pages(spark)
    index = warc.write(rows.repartition(3), f"file://{scratch}/bundles", frame_bytes=1000, bundle_bytes=2000)
    got = {r.page_id: r for r in warc.read(index).collect()}
    for row in rows.collect():
        payload, found = (row.html or "").encode(), got[row.page_id]
        assert found.payload_bytes == len(payload)
        assert found.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        last = {0: 1, 2: 4, 3: 4}.get(row.page_id)
        assert (found.record_type, found.refers_to) == (("revisit", last) if last else ("response", None))
        assert found.payload == (None if last else payload)
    for path in glob.glob(f"{scratch}/bundles/*.zst"):  # ordinary tools read a bundle from end to end
        with open(path, "rb") as file:
            whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
        assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n")


def test_reading_is_dealt_out_by_bytes(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 100_000)
    monkeypatch.setattr(warc, "FRAMES_TOGETHER", 2)
    rows = spark.range(400).selectExpr("id page_id", "'u' url", "repeat(concat(id, 'abcdefgh'), 500) html", "'own' payload", "1 frame")
    index = warc.write(rows.unionByName(rows.where("page_id < 3")), f"{scratch}/many", frame_bytes=20_000)
    found = warc.read(index).groupBy(F.spark_partition_id()).agg(F.sum("payload_bytes").alias("b"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in found) == 403 and len(found) > 8 and max(r.b for r in found) < sum(r.b for r in found) / 4


def test_short_payloads_may_be_kept(spark, scratch):
    index = warc.write(pages(spark), f"{scratch}/bundles", least_bytes=1)
    assert {r.page_id for r in warc.read(index).where("record_type = 'revisit'").collect()} == {2, 3}
    assert warc.read(warc.write(pages(spark).limit(0), f"{scratch}/none")).count() == 0
