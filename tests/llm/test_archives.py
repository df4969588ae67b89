"""Tests for ARC and WARC processing. All captures are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import uuid
import zlib
from pathlib import Path

from aerotally.llm.arc import read_arc
from aerotally.llm.warc import convert_arc_to_warc, read_warc
from tests.support import rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Payload that mimics the start of another record and is not valid UTF-8.
FAKE_RECORD_HEADER = b"\n\nhttp://decoy.invalid/ 0.0.0.0 19990101000000 text/html 5\nWARC/1.1\r\n\r\n\xff\x00"


def make_arc_record(
    version, url, block, date="19990203040506", kind="text/html", length=None
):
    v2_fields = "200 - - 0 old.arc " if version == 2 else ""
    header = f"{url} 192.0.2.7 {date} {kind} {v2_fields}{len(block) if length is None else length}\n"
    return header.encode() + block + b"\n"


def make_arc_archive(version, *records):
    return [
        make_arc_record(
            version,
            "filedesc://old.arc",
            b"%d 0 Test\nURL IP-address\n" % version,
            kind="text/plain",
        ),
        *records,
    ]


def digest(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(either_way, tmp_path, out):
    source_dir = tmp_path / "arc"
    large_payload = b"x" * (17 << 20)
    source_dir.mkdir()
    v1_records = [
        make_arc_record(
            1,
            "http://a.invalid/x y",
            HTTP_HEADER + FAKE_RECORD_HEADER,
            "20010101",
            "text/html; charset=x",
        ),
        make_arc_record(1, "dns:a", b"A 1"),
    ]
    v2_records = [
        make_arc_record(2, f"http://b.invalid/{i}", HTTP_HEADER + body)
        for i, body in enumerate([FAKE_RECORD_HEADER, b"", b"", large_payload])
    ]
    (source_dir / "one.arc").write_bytes(b"".join(make_arc_archive(1, *v1_records)))
    (source_dir / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, make_arc_archive(2, *v2_records)))
    )
    assert rows(convert_arc_to_warc(either_way, str(source_dir), out)) == []

    warc_records = read_warc(either_way, out).collect()
    records_by_url = {
        row.url: row for row in warc_records if row.record_type != "warcinfo"
    }
    assert {
        url: (row.record_type, row.payload_digest, row.http_head + row.payload)
        for url, row in records_by_url.items()
    } == {
        "http://a.invalid/x%20y": ("revisit", digest(FAKE_RECORD_HEADER), HTTP_HEADER),
        "dns:a": ("resource", digest(b"A 1"), b"A 1"),
        "http://b.invalid/0": (
            "response",
            digest(FAKE_RECORD_HEADER),
            HTTP_HEADER + FAKE_RECORD_HEADER,
        ),
        "http://b.invalid/1": ("response", digest(b""), HTTP_HEADER),
        "http://b.invalid/2": ("revisit", digest(b""), HTTP_HEADER),
        "http://b.invalid/3": (
            "response",
            digest(large_payload),
            HTTP_HEADER + large_payload,
        ),
    }
    revisit = records_by_url["http://a.invalid/x%20y"]
    original = records_by_url["http://b.invalid/0"]
    assert (revisit.refers_to, revisit.warc_date) == (
        original.record_id,
        "2001-01-01T00:00:00Z",
    )
    assert "WARC-Refers-To-Date: 1999-02-03T04:05:06Z\r\n" in revisit.header
    assert (
        revisit.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'file:{source_dir}/one.arc#{len(make_arc_archive(1)[0])}').urn}>"
    )
    assert all(row.fault is None for row in warc_records)

    members_per_file = [
        [member for member in iter_gzip_members(path.read_bytes()) if member]
        for path in Path(out).glob("*.warc.gz")
    ]
    assert sum(map(len, members_per_file)) == len(warc_records)
    assert all(b"warcinfo" in members[0] for members in members_per_file if members)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in sum(members_per_file, [])
    )


def test_reports_corrupt_records_and_converts_valid_ones(spark, tmp_path, out):
    source_dir = tmp_path / "arc"
    source_dir.mkdir()
    valid_records = [
        make_arc_record(1, f"http://good.invalid/{i}", b"%d" % i) for i in range(3)
    ]
    mixed_records = [
        b"noise\nmore noise\n",
        valid_records[0],
        make_arc_record(1, "long", b"abcdef", length=2),
        valid_records[1],
        make_arc_record(1, "late", b"", "19991399"),
    ]
    (source_dir / "one.arc").write_bytes(
        b"".join(
            make_arc_archive(
                1, *mixed_records, make_arc_record(1, "short", b"ab", length=10**17)
            )
        )
    )
    (source_dir / "two.arc.gz").write_bytes(
        b"".join(
            map(gzip.compress, make_arc_archive(1, valid_records[2], valid_records[0]))
        )[:-40]
    )
    faults = rows(
        convert_arc_to_warc(spark, str(source_dir), out, least_revisit_bytes=5), "fault"
    )
    assert faults == [
        ("bad_date",),
        ("bad_header",),
        ("broken_gzip",),
        ("cut_short",),
        ("wrong_length",),
    ]
    assert rows(read_warc(spark, out).where("url IS NOT NULL"), "payload") == [
        (b"0",),
        (b"1",),
        (b"2",),
    ]


def test_read_arc_parses_v2_header_fields(spark, tmp_path):
    record = b"http://a.invalid/ 192.0.2.7 19990203040506 - 302 abc http://b.invalid/ 9 old.arc 0\n\n"
    (tmp_path / "old.arc").write_bytes(b"".join(make_arc_archive(2, record)))
    columns = ("content_type", "result_code", "checksum", "location")
    assert rows(read_arc(spark, str(tmp_path)), *columns) == [
        (None, "302", "abc", "http://b.invalid/")
    ]


def test_read_warc_detects_corrupt_records(spark, tmp_path):
    header = f"WARC/1.0\r\nwarc-block-digest: {digest(b'abc')}\r\nContent-Length: 3\r\n\r\n".encode()
    (tmp_path / "some.warc").write_bytes(
        header + b"abc\r\n\r\nnoise\n" + header + b"abd\r\n\r\n" + header + b"a"
    )
    faults = [
        row.fault for row in read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    ]
    assert faults == [None, "bad_header", "wrong_digest", "cut_short"]


def test_empty_directory_returns_no_records(spark, tmp_path, out):
    (tmp_path / "arc").mkdir()
    assert (
        rows(convert_arc_to_warc(spark, str(tmp_path / "arc"), out))
        == rows(read_warc(spark, out))
        == []
    )
