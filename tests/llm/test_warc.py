"""Tests for writing, reading and deduplicating WARC archives."""

import base64
import gzip
import hashlib
import itertools
import zlib
from collections import defaultdict

import pytest

from graphweft.llm import queries, warc
from graphweft.llm.warc_records import parse_records
from tests.llm.corpus import PAGES_SCHEMA
from tests.support import assert_rows, rows, table

COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_max_page_id_per_payload_is_response_record(spark, corpus_dir, pages):
    ids_by_payload = defaultdict(list)
    for page in pages:
        ids_by_payload[(page["html"] or "").encode()].append(page["page_id"])
    expected = []
    for payload, ids in ids_by_payload.items():
        *revisit_ids, response_id = sorted(
            ids, key=lambda page_id: (page_id is not None, page_id)
        )
        expected.append((response_id, len(payload), digest(payload), "response", None))
        expected += [
            (page_id, len(payload), digest(payload), "revisit", response_id)
            for page_id in revisit_ids
        ]
    result = queries.archived_pages(spark, corpus_dir)
    assert result.columns == COLUMNS
    assert_rows(result, expected)


def test_payloads_round_trip_with_one_gzip_member_per_record(
    spark, cluttered, pages, tmp_path
):
    warc.write_archives(cluttered("pages"), f"{tmp_path}/out", records_per_file=100)
    records = warc.resolve_revisits(
        warc.read_records(spark, f"{tmp_path}/out", with_payloads=True)
    )
    assert_rows(
        records.select("page_id", "payload"),
        [(p["page_id"], (p["html"] or "").encode()) for p in pages],
    )
    assert len(set(rows(records.select("record_id")))) == len(pages)

    members = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == len(pages)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_small_payloads_skip_deduplication_and_large_payloads_are_not_truncated(
    spark, tmp_path
):
    large_payload = "z" * (17 << 20)
    data = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (5, "u", large_payload),
        (6, "u", "end"),
    ]
    warc.write_archives(
        table(spark, PAGES_SCHEMA, data).coalesce(1), f"{tmp_path}/out", min_bytes=3
    )
    records = warc.resolve_revisits(warc.read_records(spark, f"{tmp_path}/out"))
    expected = [
        (page_id, len(html), 4 if page_id == 3 else None) for page_id, _, html in data
    ]
    assert_rows(records.select("page_id", "payload_bytes", "refers_to"), expected)


def test_deduplication_merges_archives_and_assigns_new_record_ids(spark, tmp_path):
    warc.write_archives(
        table(spark, PAGES_SCHEMA, [(1, "a", "same"), (2, "b", "same")]),
        f"{tmp_path}/in/first",
    )
    # Synthetic output of a third-party writer: uncompressed, with a folded header and a digest-only revisit.
    (tmp_path / "in" / "other.warc").write_text(
        "WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        "WARC/1.0\r\nwarc-type: revisit\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nWARC-Target-URI: c\r\nX-Page-ID: 3\r\n"
        f"WARC-Payload-Digest: sha1:{digest(b'same')}\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        newline="",
    )
    warc.deduplicate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    input_df, output_df = (
        warc.read_records(spark, f"{tmp_path}/{name}") for name in ("in", "out")
    )
    merged_df = warc.resolve_revisits(output_df).select("page_id", "url", "refers_to")
    assert_rows(merged_df, [(1, "a", 3), (2, "b", 3), (3, "c", None)])
    assert not set(rows(input_df.select("record_id"))) & set(
        rows(output_df.select("record_id"))
    )


def test_deduplication_preserves_capture_metadata(spark, tmp_path):
    # Synthetic captures of the same payload with different HTTP statuses, content types and dates.
    captures = [
        (
            1,
            "2019-05-06T07:08:09Z",
            b"HTTP/1.0 404 Not Found\r\nContent-Type: application/pdf\r\n\r\n",
        ),
        (
            2,
            "2020-01-02T03:04:05Z",
            b"HTTP/1.1 410 Gone\r\nContent-Type: text/plain\r\n\r\n",
        ),
    ]
    (tmp_path / "old.warc").write_bytes(
        b"".join(
            f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{n}>\r\nWARC-Date: {date}\r\n"
            f"X-Page-ID: {n}\r\nContent-Type: application/http\r\nContent-Length: {len(http_head) + 4}\r\n\r\n".encode()
            + http_head
            + b"%PDF\r\n\r\n"
            for n, date, http_head in captures
        )
    )
    warc.deduplicate_archives(spark, f"{tmp_path}/old.warc", f"{tmp_path}/out")
    merged_df = warc.resolve_revisits(
        warc.read_records(spark, f"{tmp_path}/out", with_payloads=True)
    )
    expected = [
        (*capture, b"%PDF", record_type)
        for capture, record_type in zip(captures, ["revisit", "response"])
    ]
    assert_rows(
        merged_df.select("page_id", "date", "http_head", "payload", "record_type"),
        expected,
    )


def test_max_url_is_response_record_when_id_and_payload_tie(spark, tmp_path):
    warc.write_archives(
        table(spark, PAGES_SCHEMA, [(1, "b", "same"), (1, "a", "same")]),
        f"{tmp_path}/out",
    )
    records = warc.read_records(spark, f"{tmp_path}/out")
    assert_rows(
        records.select("url", "record_type"), [("a", "revisit"), ("b", "response")]
    )


# Synthetic, deliberately malformed archives.
@pytest.mark.parametrize(
    "archive",
    [b"<html>", b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nab"],
)
def test_malformed_archive_raises(archive):
    with pytest.raises(ValueError):
        list(parse_records([gzip.compress(archive)]))


def test_streaming_preserves_binary_payloads_and_embedded_warc_records(spark, tmp_path):
    # Synthetic payloads: an embedded record, fragments of the WARC version line, and non-text bytes.
    embedded_record = (
        b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    payloads = [
        embedded_record,
        b"WARC/1.WARC/1.WWARC/1WARC/1.",
        b"WARC/1",
        bytes(range(256)) * 999,
        b"\xef\xbb\xbf",
        b"",
    ]
    data = [(page_id, "u", payload.hex()) for page_id, payload in enumerate(payloads)]
    pages_df = table(spark, PAGES_SCHEMA, data).selectExpr(
        "page_id", "url", "unhex(html) AS html"
    )
    warc.write_archives(pages_df.coalesce(1), f"{tmp_path}/out", records_per_file=4)
    records = warc.read_records(spark, f"{tmp_path}/out", with_payloads=True)
    assert_rows(records.select("page_id", "payload"), list(enumerate(payloads)))


def test_records_are_parsed_lazily():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    infinite_chunks = itertools.cycle([record[:5], b"", record[5:]])
    assert [
        parsed["payload"]
        for parsed in itertools.islice(parse_records(infinite_chunks), 3)
    ] == [b"ab"] * 3


def test_truncated_archive_fails_job(spark, tmp_path):
    warc.write_archives(
        table(spark, PAGES_SCHEMA, [(1, "u", "a"), (2, "u", "b")]).coalesce(1),
        f"{tmp_path}/out",
    )
    (archive_path,) = (tmp_path / "out").glob("*.warc.gz")
    (tmp_path / "cut.warc.gz").write_bytes(archive_path.read_bytes()[:-40])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warc.read_records(spark, f"{tmp_path}/cut.warc.gz").collect()
