"""Web archives: what is written comes back, and what is damaged is told."""

import glob

import zstandard

from barlytics.llm.web_archive import DICTIONARY_FRAME, compressed, dictionary_of, frames, parse_record, read_archives, record_bytes, write_archives

# Pages made up for the tests: one payload many times, short ones, odd ones.
SHARED = "<p>the same page again and again</p>" * 5
PAGES = [(k, f"https://example.org/{k}", f"<html><body><h1>Page {k}</h1>{'<p>text</p>' * (k % 7)}{k * k}</body></html>" * 3) for k in range(20, 400)]
PAGES += [(k, None, SHARED) for k in (9, 4, 7, 4)] + [(1, "a b\r\nc", "short"), (2, "u", "short"), (3, "u", None), (5, "u", ""), (None, "u", SHARED), (6, "u", "é" * 60)]


def test_records_come_back(spark, scratch):
    pages = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    write_archives(pages, f"{scratch}/a")
    rows = read_archives(spark, f"{scratch}/a").collect()
    assert len(rows) == len(PAGES) and {r["problem"] for r in rows} == {None}
    payloads = {f"urn:page:{'' if k is None else k}": (text or "").encode() for k, _, text in PAGES}
    for r in rows:
        assert r["payload_bytes"] == len(payloads[r["record_id"]])
        assert r["payload"] == (payloads[r["record_id"]] if r["record_type"] == "response" else None)
    assert sorted((r["record_id"], r["refers_to"]) for r in rows if r["refers_to"]) == [("urn:page:7", "urn:page:4"), ("urn:page:9", "urn:page:4")]
    assert [r["target_uri"] for r in rows if r["record_id"] == "urn:page:1"] == ["a%20b%0D%0Ac"]
    assert any(open(name, "rb").read(4) == DICTIONARY_FRAME for name in glob.glob(f"{scratch}/a/part-*"))
    assert all(r["payload"] is None for r in read_archives(spark, f"{scratch}/a", payloads=False).collect())


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a")
    assert read_archives(spark, f"{scratch}/a").count() == 0


def records(n):
    return [record_bytes(f"urn:page:{k}", "u", b"page %d " % k * 40, len(b"page %d " % k) * 40, "", None, "2024-01-02T03:04:05Z") for k in range(n)]


def test_a_damaged_frame_costs_no_other():
    made = list(compressed(iter(records(300))))
    assert made[0][:4] == DICTIONARY_FRAME
    made[5] = made[5][:20] + b"\0\0\0\0" + made[5][24:]
    found = [data for _, data in frames(memoryview(b"".join(made) + made[9][:-6]))]
    assert found.count(None) >= 2 and [d for d in found if d] == [r for k, r in enumerate(records(300)) if k != 4]


def test_a_compressed_dictionary_is_read():
    made = list(compressed(iter(records(300))))
    packed = zstandard.ZstdCompressor().compress(made[0][8:])
    archive = memoryview(DICTIONARY_FRAME + len(packed).to_bytes(4, "little") + packed + b"".join(made[1:]))
    assert dictionary_of(archive).as_bytes() == made[0][8:]
    assert [data for _, data in frames(archive)] == records(300)


def test_broken_records_are_told():
    good = records(1)[0]
    assert parse_record(good)["problem"] == "wrong payload digest"  # the test gives none
    assert parse_record(good.replace(b"sha256:", b"md5:"))["problem"] is None
    assert parse_record(good[:-1])["problem"] == "wrong content-length"
    assert parse_record(good.replace(b"WARC-Date", b"Date"))["problem"] == "no warc-date"
    assert parse_record(b"<html>")["problem"] == parse_record(b"")["problem"] == "no WARC header"
    longer = good.replace(b"sha256:", b"md5:").replace(b"Content-Length: 280", b"Content-Length: 281")
    assert parse_record(longer)["problem"] == "wrong payload length"
