import base64
import gzip
import hashlib
import io

from recruitflow.llm import shared_files, warc
from recruitflow.session import work_dir

PAGES = [(1, "http://a.example/1", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://a.example/é\r\nX: y", "<p>same</p>"), (None, "http://b.example/", "<p>same</p>"),
         (4, "http://a.example/%20", None), (5, "", ""), (-6, "no url", "é😀" * 50_000), (7, "http://c.example/", "<p>other</p>"), (7, "http://c.example/", "<p>other</p>")]


def test_round_trip_in_small_splits(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS payload", "2 AS digest")
    archives = warc.write_archives(pages, work_dir(spark, "archives"))
    rows = warc.read_archives(archives, split_bytes=100).collect()
    assert sorted((r.page_id or 0, r.url or "") for r in rows) == sorted((p[0] or 0, p[1] or "") for p in PAGES)
    keeps = {}
    for page_id, _, html in PAGES:
        keeps[html or ""] = max(keeps.get(html or "", -10), page_id if page_id is not None else -10)
    texts = {(p[0], p[1]): p[2] or "" for p in PAGES}
    for r in rows:
        payload = texts[r.page_id, r.url].encode()
        assert r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = keeps[payload.decode()]
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == first else ("revisit", first))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload


def test_archives_are_plain_gzip_members(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    for entry in warc.write_archives(pages, work_dir(spark, "archives"), min_revisit_bytes=10**6).collect():
        store, path = shared_files.locate(entry.path)
        text = gzip.decompress(store.open_input_file(path).read())
        assert text.startswith(b"WARC/1.1\r\n") and b"WARC-Type: revisit" not in text


def test_first_member_may_start_at_the_end_of_the_read_buffer():
    member = warc.record(1, "http://a.example/1", b"<p>text</p>", "", None)
    for held in (*range(1, 120), len(member)):  # bytes of the member in the first buffer
        archive = io.BytesIO(bytes(warc.READ_BYTES - held) + member + member)
        assert list(warc.members(archive, 0, warc.READ_BYTES)) == [gzip.decompress(member)], held


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, work_dir(spark, "archives"))).count() == 0
