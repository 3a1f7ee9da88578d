"""Archives written and read back, with pages made up for the test."""

import base64
import hashlib

from reelstack.llm import warc


def test_round_trip_and_lookup(spark, tmp_path):
    same = "<p>é\r\n\r\nsame</p>"
    rows = [(1, "http://www.b.example/x?q=1#f", same), (2, "https://a.example/", None), (3, None, same), (4, "http://b.example/y", "solo"),
            (5, "http://[bad", ""), (9, "http://b.example/x?q=1", same)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = f"file://{tmp_path}/warc"
    directory = warc.write_index(warc.write_archives(pages, folder), folder)
    got = {r.page_id: r for r in warc.read_archives(directory, folder).collect()}
    assert len(got) == len(rows)
    last = {}
    for i, _, html in rows:
        last[html or ""] = i
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        response = last[html or ""] == i
        assert got[i].refers_to == (None if response else last[html or ""])
        assert got[i].payload == ((html or "") if response else None)
    wanted = spark.createDataFrame([("http://b.example/x?q=1",), ("http://none.example/",)], "url string")
    assert {r.page_id for r in warc.look_up(wanted, directory, folder).collect()} == {1, 9}


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    folder = f"file://{tmp_path}/warc"
    directory = warc.write_index(warc.write_archives(pages, folder), folder)
    assert warc.read_archives(directory, folder).count() == 0


def test_every_fiftieth_page_is_found_by_its_url(spark, tmp_path):
    rows = [(i, None if i == 100 else f"http://h{i % 3}.example/{i % 40}", f"page {i % 90}") for i in range(301)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r.found_by_url for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert found == {i: True if i % 50 == 0 else None for i in range(301)}
