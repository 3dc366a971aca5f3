import hashlib

import pytest

from faultline.llm import archive
from tests.llm.rows import written

LONG = "<p>" + "é" * 60


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string, header int")


ROWS = [
    (7, "http://a/1", LONG), (3, "http://a/2", LONG), (9, None, LONG), (None, "http://a\r\nX: y", LONG), (3, "http://a/2", LONG),
    (1, "u", "short"), (2, "u", "short"), (4, "u", None), (5, "u", ""), (6, "u", "x" * 99), (8, "u", "x" * 99), (10, "u", LONG + "!"),
]


def test_revisits_refer_to_the_smallest_page(spark, scratch):
    written(pages(spark, [(*r, "d", 1) for r in ROWS]), scratch, "pages")
    expected = []
    for i, _, html in ROWS:
        body = (html or "").encode()
        revisit = html == LONG and i != 3
        expected.append((i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    found = archive.archived_pages(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_records_are_complete_and_payloads_stored_once(spark, scratch):
    archive.write_archive(pages(spark, [(*r, "d", 1) for r in ROWS]), f"{scratch}/archive")
    records = archive.read_archive(spark, f"{scratch}/archive").collect()
    assert sorted(str((r.page_id, bytes(r.payload).decode())) for r in records) == sorted(str((i, h or "")) for i, _, h in ROWS)
    for r in records:
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and fields["WARC-Type"] == r.record_type
        assert body == (bytes(r.payload) if r.record_type == "response" else b"") + b"\r\n\r\n"
        assert int(fields["Content-Length"]) == len(body) - 4
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == len({h or "" for _, _, h in ROWS})


def test_damaged_payloads_stop_the_read(spark, scratch):
    archive.write_archive(pages(spark, [(1, "u", LONG, "d", 1)]), f"{scratch}/archive")
    spark.createDataFrame([("00", b"other")], "digest string, payload binary").write.mode("append").parquet(f"{scratch}/archive/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, f"{scratch}/archive").select("payload_digest").collect()
        spark.read.parquet(f"{scratch}/archive/payloads").count()


def test_no_pages(spark, scratch):
    written(pages(spark, []), scratch, "pages")
    assert archive.archived_pages(spark, scratch).count() == 0
