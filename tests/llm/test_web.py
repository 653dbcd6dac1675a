"""Web archive packages and dated URL lists."""

import base64
import datetime as dt
import hashlib
import io
import zipfile

from salesmart.llm.url_lists import match_captures
from salesmart.llm.web_archive import Package, read_packages, write_packages

PAGES = "page_id long, url string, html string, digest string, payload string, first long"


def test_pages_round_trip_through_packages(spark, tmp_path):
    # Pages made up for the test: equal and empty contents, a line break in a URL, a missing id
    html = {5: "<p>é</p>\r\n\r\n", 3: "<p>é</p>\r\n\r\n", 7: None, 8: "", 9: "x" * 300_000, 4: "<p>e</p>"}
    rows = [(i, f"http://a.example/{i}\r\nX: 1", t, "d", "p", 0) for i, t in html.items()] + [(None, None, "alone", "d", "p", 0)]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    folder = f"file://{tmp_path}"
    found = read_packages(spark, folder, write_packages(pages, folder)).collect()
    payload = {i: (t or "").encode() for i, t in html.items()} | {None: b"alone"}
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    first = {5: 3, 8: 7}
    assert {(r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        (i, digest(data), len(data), "revisit" if i in first else "response", first.get(i)) for i, data in payload.items()
    }
    assert all(r.payload == (None if r.page_id in first else payload[r.page_id]) for r in found) and len(found) == 7


def test_no_pages_no_packages(spark, tmp_path):
    folder = f"file://{tmp_path}"
    assert read_packages(spark, folder, write_packages(spark.createDataFrame([], PAGES), folder)).count() == 0


def test_directory_with_more_entries_than_the_short_form_holds():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for i in range(66_000):
            package.writestr(str(i), b"")
        package.writestr("last", b"found")
        package.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        package.comment = b"made up for the test"
    read = Package(data, len(data.getvalue()))
    assert len(read.members) == 66_001 and read.read("last") == b"found" and read.read("last", 1, 2) == b"ou"


def test_lists_hold_from_entry_to_removal(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [
        ("spam", "Bad.Example.", day(3), True),
        ("spam", "bad.example", day(5), False),
        ("spam", "bad.example", day(8), True),
        ("ads", "x.bad.example", day(4), True),
        ("ads", "x.bad.example", day(4), False),  # at the same time: the removal wins
        ("ads", "www.bad.example", day(1), True),
        ("ads", None, day(1), True),
        ("ads", "other.example", None, True),
    ]
    captures = [(n, "https://user@WWW.bad.example:8080/a?b", day(n)) for n in (2, 3, 4, 5, 8, 9)]
    captures += [(20, "http://x.bad.example/", day(4)), (21, "http://notbad.example/", day(4)), (22, None, day(4)), (23, "http://bad.example", None), (24, "bad", day(4))]
    found = match_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list_name string, domain string, changed_at timestamp, listed boolean"),
    ).collect()
    assert {r.page_id: r.lists for r in found} == {
        2: ["ads"], 3: ["ads", "spam"], 4: ["ads", "spam"], 5: ["ads"], 8: ["ads", "spam"], 9: ["ads", "spam"],
        20: ["spam"], 21: [], 22: [], 23: [], 24: [],
    }
    assert {r.page_id for r in found if r.blocked} == {2, 3, 4, 5, 8, 9, 20}
    assert {r.domain for r in found if r.page_id < 10} == {"www.bad.example"}
