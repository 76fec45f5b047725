import base64
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from chronomart.llm import revisits
from chronomart.llm.warc_files import read_records
from tests.support import create_df, rows

MONDAY = "2025-03-03T00:00:00Z"
TUESDAY = "2025-03-04T00:00:00Z"
# A page body that mimics a WARC record boundary.
FAKE_WARC_HEADER_BODY = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LARGE_BODY = "<br>" * 1_000_000


def captures(spark, pages, date=MONDAY):
    pages_df = create_df(
        spark, pages, page_id="bigint", url="string", html="string"
    ).selectExpr("*", "1 as date")
    return revisits.pages_to_captures(pages_df.repartition(2), date)


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_payloads_are_deduplicated_on_write_and_restored_on_read(spark, tmp_path):
    archive_dir = str(tmp_path / "an archive 100%")
    pages = [
        (None, "u", FAKE_WARC_HEADER_BODY),
        (1, None, None),
        (2, "a\r\nWARC-Type: x", ""),
        (3, "u", FAKE_WARC_HEADER_BODY),
        *[(4, "u", FAKE_WARC_HEADER_BODY)] * 2,
    ]
    pages += [(5, "u", LARGE_BODY), (6, "v", LARGE_BODY)]
    assert revisits.write_deduplicated(captures(spark, pages), archive_dir) == 8

    original_ids = [3, None, 1, None, 3, 3, None, 5]
    columns = (
        "capture_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert rows(revisits.resolve_revisits(spark, archive_dir), *columns) == [
        (
            page_id,
            len((html or "").encode()),
            digest(html or ""),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(pages, original_ids, strict=True)
    ]
    restored = rows(revisits.read_captures(spark, archive_dir), "capture_id", "payload")
    assert restored == [(page_id, (html or "").encode()) for page_id, _, html in pages]
    with pytest.raises(FileExistsError):
        revisits.write_deduplicated(captures(spark, pages), archive_dir)


def test_records_are_gzip_members_and_revisits_reference_original(spark, tmp_path):
    pages = [
        (1, "first", "large"),
        (2, "second", "large"),
        (3, "u", "tiny"),
        (4, "u", "tiny"),
    ]
    revisits.write_deduplicated(captures(spark, pages), str(tmp_path), min_bytes=5)
    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.gz"))
    records = {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = (
            decompressor.decompress(remaining).decode().partition("\r\n\r\n")
        )
        fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
        assert (
            header.startswith("WARC/1.1\r\n")
            and len(block) == int(fields["Content-Length"]) + 4
        )
        records[int(fields["Capture-ID"])], remaining = {
            **fields,
            "block": block,
        }, decompressor.unused_data
    assert [records[capture_id]["WARC-Type"] for capture_id in (1, 2, 3, 4)] == [
        "response",
        "revisit",
        "response",
        "response",
    ]
    assert (
        records[2]["WARC-Refers-To"] == records[1]["WARC-Record-ID"]
        and "large" not in records[2]["block"]
    )
    assert (
        records[2]["WARC-Payload-Digest"]
        == records[1]["WARC-Payload-Digest"]
        == f"sha1:{digest('large')}"
    )


def test_merging_crawls_keeps_earliest_capture_as_original(spark, tmp_path):
    revisits.write_deduplicated(
        captures(spark, [(8, "u", "page")]), f"{tmp_path}/crawls/a"
    )
    revisits.write_deduplicated(
        captures(spark, [(1, "u", "page"), (2, "v", "page")], TUESDAY),
        f"{tmp_path}/crawls/b",
    )
    assert (
        revisits.deduplicate_archives(spark, f"{tmp_path}/crawls", f"{tmp_path}/merged")
        == 3
    )
    merged_df = revisits.resolve_revisits(spark, f"{tmp_path}/merged")
    assert rows(merged_df, "capture_id", "date", "refers_to") == [
        (1, TUESDAY, 8),
        (2, TUESDAY, 8),
        (8, MONDAY, None),
    ]


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    # Write a synthetic archive, then deliberately truncate it.
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "other.warc").write_bytes(record * 2)
    assert (
        rows(read_records(spark, str(tmp_path)), "record_type", "payload")
        == [("resource", b"hello")] * 2
    )
    (tmp_path / "other.warc").write_bytes(record[:-7])
    with pytest.raises(PythonException, match="cut off"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert revisits.write_deduplicated(captures(spark, []), str(tmp_path)) == 0
    assert revisits.resolve_revisits(spark, str(tmp_path)).collect() == []
