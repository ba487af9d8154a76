"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import gzip
import io
import random
from itertools import accumulate, pairwise

import pytest

from tests.comparing import assert_same_rows
from tests.llm.building import make_text, with_clashing_columns
from tillstream.llm.warc import (
    get_valid_records,
    get_corrupt_segments,
    scan_archives,
    write_archives,
)
from tillstream.llm.warc_records import (
    gzip_member,
    serialise_record,
    recover_records,
    sha1_base32,
)

BLOCKS = [make_text(i, 40 * i).encode() for i in range(6)]


def record(block: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2026-01-01",
    }
    return serialise_record(headers, block)


def read(
    content: bytes, max_record_bytes: int = 1 << 20
) -> tuple[list[bytes], list[tuple]]:
    """Return valid blocks and corrupt (offset, length) ranges, asserting every byte is covered."""
    segments = list(recover_records(io.BytesIO(content), max_record_bytes))
    extents = sorted(
        {(segment.offset, segment.offset + segment.length) for segment in segments}
    )
    assert [0, *(stop for _, stop in extents)] == [
        *(start for start, _ in extents),
        len(content),
    ]
    blocks = [segment.record.block for segment in segments if segment.record]
    return blocks, [
        (segment.offset, segment.length) for segment in segments if segment.problem
    ]


def pages(spark, rows):
    schema = "page_id long, url string, html string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


@pytest.fixture(params=[bytes, gzip_member], ids=["plain", "gzip"])
def stored(request) -> list[bytes]:
    return [request.param(record(block)) for block in BLOCKS]


def test_valid_archive_has_no_corrupt_segments(stored):
    assert read(b"".join(stored)) == (BLOCKS, [])
    assert read(b"") == ([], [])


def test_bit_flip_invalidates_only_the_affected_record(stored):
    for i, (start, stop) in enumerate(
        pairwise(accumulate(map(len, stored), initial=0))
    ):
        content = bytearray(b"".join(stored))
        content[stop - 6] ^= 1
        assert read(content) == (BLOCKS[:i] + BLOCKS[i + 1 :], [(start, stop - start)])


def test_truncated_record_does_not_affect_next_record(stored):
    for length in range(1, len(stored[1])):
        content = b"".join([stored[0], stored[1][:length], *stored[2:]])
        assert read(content) == (BLOCKS[:1] + BLOCKS[2:], [(len(stored[0]), length)])


def test_junk_containing_magic_bytes_is_one_corrupt_segment(stored):
    junk = (
        random.Random(0).randbytes(40_000)
        + b"\x1f\x8b\x08 WARC/1.1\r\nno: record\r\n\r\n"
    )
    content = b"".join([junk, *stored, junk])
    assert read(content) == (
        BLOCKS,
        [(0, len(junk)), (len(content) - len(junk), len(junk))],
    )


def test_oversized_record_is_quarantined(stored):
    blocks, corrupt_ranges = read(
        b"".join(stored), max_record_bytes=len(BLOCKS[-1]) - 1
    )
    assert (
        blocks[:4] == BLOCKS[:4]
        and BLOCKS[-1] not in blocks
        and len(corrupt_ranges) == 1
    )


def test_reads_multi_record_gzip_members_without_parsing_nested_records():
    nested = record(record(b"inner"))
    assert read(nested + gzip.compress(nested * 2)) == ([record(b"inner")] * 3, [])


def test_recovers_valid_records_from_corrupt_single_member_archive():
    first, second, *rest = map(record, BLOCKS)
    content = gzip.compress(b"".join([first, second[:-30], *rest]))
    assert read(content) == (BLOCKS[:1] + BLOCKS[2:], [(0, len(content))])
    _, corrupt_segment, *_ = recover_records(io.BytesIO(content), 1 << 20)
    assert corrupt_segment.problem.endswith(
        f": {len(second) - 30} bytes at {len(first)} in the member"
    )


def test_valid_gzip_members_without_records_are_one_corrupt_segment():
    junk = gzip_member(b"no record") + gzip_member(record(BLOCKS[3])[:-30])
    assert read(junk + record(b"last")) == ([b"last"], [(0, len(junk))])


def test_edge_case_pages_round_trip_and_revisits_refer_to_max_page_id(spark, tmp_path):
    long_html = make_text("long", 400_000)
    adversarial_html = "\r\n\r\nWARC/1.1\r\n\0😀"
    rows = [
        (1, "https://a.example/é x\r\nWARC-Type: forged", "same"),
        (9, None, "same"),
        (4, "", "same"),
        (None, None, "same"),
        (2, "https://b.example/", None),
        (3, "https://b.example/", ""),
        (5, "https://c.example/", long_html),
        (6, "https://d.example/", adversarial_html),
        (6, "https://d.example/", adversarial_html),
    ]
    archive_dir = str(tmp_path / "with space")
    write_archives(pages(spark, rows), archive_dir)
    scan_df = scan_archives(spark, archive_dir)
    records_df = get_valid_records(scan_df).filter("record_type != 'warcinfo'")

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        refers_to = {1: 9, 4: 9, 2: 3}.get(page_id)
        record_type, stored_payload = (
            ("revisit", b"") if refers_to else ("response", payload)
        )
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            sha1_base32(payload),
            stored_payload,
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert_same_rows(
        records_df.select(*columns), [make_expected_row(*row) for row in rows]
    )
    headers = {
        row.page_id: row.fields
        for row in records_df.select("page_id", "fields").collect()
    }
    assert headers[1]["warc-refers-to"] == headers[9]["warc-record-id"]
    assert headers[9]["warc-target-uri"] == "urn:page:9"
    assert get_corrupt_segments(scan_df).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), archive_dir)


def test_scan_recovers_valid_pages_and_reports_corrupt_segment(spark, tmp_path):
    rows = [(page_id, None, "small copy") for page_id in range(20)]
    write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=100)
    target_row = scan_archives(spark, str(tmp_path)).filter("page_id = 7").first()
    with open(tmp_path / target_row.file.rpartition("/")[2], "r+b") as file:
        file.seek(target_row.offset + 50)
        file.write(bytes(20))

    scan_df = scan_archives(spark, str(tmp_path))
    recovered_df = scan_df.filter("record_type = 'response'").select("page_id")
    assert_same_rows(
        recovered_df, [(page_id,) for page_id in range(20) if page_id != 7]
    )
    assert_same_rows(get_corrupt_segments(scan_df).drop("problem"), [target_row[:3]])


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    assert scan_archives(spark, str(tmp_path)).isEmpty()
