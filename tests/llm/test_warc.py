"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import hashlib
import io

import pytest
import zstandard

from covey.llm.warc import ARCHIVE_BYTES, WHOLE_FILE_BYTES, read_warc, write_warc
from covey.llm.warc_format import (
    format_record,
    pack_archive,
    skippable_frame,
    unpack_archive,
)
from tests.llm.support import LONG_TEXT, make_df, generate_text, sort_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
RECORD = format_record(HEADERS, b"hello")
DICTIONARY_MAGIC = 0x184D2A5D


def unpacked(archive):
    return list(unpack_archive(io.BytesIO(archive)))


@pytest.mark.parametrize(
    "wrap", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_reads_zstd_dictionary_from_leading_frame(wrap):
    records = [
        format_record(HEADERS, generate_text(100, seed).encode()) for seed in range(60)
    ]
    dictionary = zstandard.train_dictionary(2000, records)
    frames = b"".join(
        map(
            zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False
            ).compress,
            records,
        )
    )
    actual = unpacked(
        skippable_frame(wrap(dictionary.as_bytes()), DICTIONARY_MAGIC) + frames
    )
    assert [record.payload for record in actual] == [
        generate_text(100, seed).encode() for seed in range(60)
    ]
    assert all(record.error for record in unpacked(frames))


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (RECORD + RECORD, "Content-Length"),
        (RECORD[:-2], "Content-Length"),
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (RECORD.replace(b"WARC-Date", b"Other"), "lacks warc-date"),
        (RECORD.replace(b"WARC-Type:", b"WARC Type"), "named field"),
        (
            format_record(
                {**HEADERS, "WARC-Block-Digest": "sha1:" + "0" * 40}, b"hello"
            ),
            "does not match",
        ),
        (
            format_record({**HEADERS, "WARC-Payload-Digest": "what:?"}, b"hello"),
            "unreadable digest",
        ),
    ],
)
def test_reports_malformed_record_and_continues_reading(record, complaint):
    invalid, valid = unpacked(pack_archive([record, RECORD], 3))
    assert (
        complaint in invalid.error
        and invalid.payload is None
        and (valid.error, valid.payload) == (None, b"hello")
    )


def test_handles_corrupt_frames():
    archive = pack_archive([RECORD], 3)
    wrong_checksum = archive[:-1] + bytes([archive[-1] ^ 1])
    assert [
        bool(record.error)
        for record in unpacked(wrong_checksum + archive + archive[:-9])
    ] == [True, False, True]
    assert [record.offset for record in unpacked(archive + b"junk" + archive)] == [
        0,
        len(archive),
    ]


def test_round_trip_with_revisit_records(spark, configured, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(n, f"http://a.example/{n}", generate_text(60, n)) for n in range(100, 400)]
    rows += [
        (1, None, large_html),
        (7, "http://a.example/", large_html),
        (7, "http://a.example/", large_html),
        (None, None, large_html),
    ]
    rows += [
        (2, None, small_html),
        (3, None, small_html),
        (4, None, None),
        (5, None, "\r\n\r\nWARC/1.1"),
        (-6, None, LONG_TEXT),
    ]
    output_dir = tmp_path / "my archives"
    with configured({ARCHIVE_BYTES: 50_000}):
        write_warc(make_df(spark, rows, PAGES_SCHEMA), str(output_dir))

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 7
        record_fields = (
            ("revisit", None, 7) if is_revisit else ("response", payload, None)
        )
        return (
            page_id,
            url,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *record_fields,
            None,
        )

    columns = [
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
        "error",
    ]
    for whole_file_bytes in (WHOLE_FILE_BYTES.default, 0):
        with configured({WHOLE_FILE_BYTES: whole_file_bytes}):
            actual = read_warc(spark, str(output_dir)).select(columns).collect()
        assert sort_rows(actual) == sort_rows(build_expected_row(*row) for row in rows)
    magic_numbers = [
        int.from_bytes(path.read_bytes()[:4], "little")
        for path in output_dir.glob("part-*")
    ]
    assert magic_numbers.count(DICTIONARY_MAGIC) > 3


def test_escapes_url_to_prevent_header_injection(spark, tmp_path):
    write_warc(
        make_df(spark, [(1, "http://a.example/\r\nPage-ID: 2", "x")], PAGES_SCHEMA),
        str(tmp_path / "out"),
    )
    actual = read_warc(spark, str(tmp_path / "out")).select("page_id", "url").collect()
    assert sort_rows(actual) == [(1, "http://a.example/%0D%0APage-ID:%202")]


def test_no_pages(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).count() == 0
