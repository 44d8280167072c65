import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from offerlens.llm import jobs, warc_format
from offerlens.llm.warc import ArchiveSettings, read_archives, write_archives
from offerlens.llm.warc_format import ArchiveError, Capture
from tests.llm.support import sort_rows, generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
# The URLs and the pages that mimic WARC headers are synthetic test data.
EDGE_CASE_PAGES = [
    (1, "http://example.org/a", "<p>same</p>"),
    (5, "http://example.org/b", "<p>same</p>"),
    (None, "http://example.org/c", "<p>same</p>"),
    (2, None, None),
    (3, "http://example.org/é", ""),
    (
        4,
        "http://example.org/x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\x00日本語\r\n\r\n",
    ),
    (6, "http://example.org/long", generate_text("long", 300_000)),
    (7, "http://example.org/twin", "twin"),
    (7, "http://example.org/twin", "twin"),
    (0, "http://example.org/0", "zero"),
    (-1, "http://example.org/-1", "zero"),
]


def sha1_base32(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.mark.parametrize(
    ("least", "revisits"), [(0, {1: 5, None: 5, 2: 3, -1: 0}), (5, {1: 5, None: 5})]
)
def test_edge_case_pages_round_trip(spark, tmp_path, least, revisits):
    archive_dir = str(tmp_path / "web archives")
    pages_df = table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).selectExpr(
        "*", "1 AS payload", "1 AS digest", "1 AS page"
    )
    write_archives(pages_df, archive_dir, ArchiveSettings(min_revisit_bytes=least))
    records = read_archives(spark, archive_dir).collect()
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if page_id in revisits else ("response", payload)
        )
        expected.append(
            (
                page_id,
                record_type,
                revisits.get(page_id),
                len(payload),
                sha1_base32(payload),
                stored_payload,
            )
        )
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert sort_rows(
        [record[name] for name in columns] for record in records
    ) == sort_rows(expected)

    by_page_id = {record.page_id: record for record in records}
    assert all(
        by_page_id[revisit_id].refers_to_record == by_page_id[original_id].record_id
        for revisit_id, original_id in revisits.items()
    )
    assert [by_page_id[page_id].url for page_id in (2, 3)] == [
        None,
        "http://example.org/é",
    ]
    assert by_page_id[4].url == "http://example.org/x%0D%0AWARC-Type:%20revisit"


def test_each_record_decompresses_independently_with_leading_dictionary(
    spark, sample_dir, tmp_path
):
    archive_dir = tmp_path / "archives"
    pages_df = jobs.corpus_table(spark, sample_dir, "pages")
    settings = ArchiveSettings(file_bytes=100_000, dictionary_bytes=20_000)
    manifest = write_archives(
        pages_df, str(archive_dir), settings, datetime(2024, 5, 1, tzinfo=UTC)
    ).collect()
    assert (
        len(manifest) > 1
        and sum(entry.n_records for entry in manifest) == pages_df.count()
    )
    assert {entry.file: entry.stored_bytes for entry in manifest} == {
        path.name: path.stat().st_size for path in archive_dir.glob("*.zst")
    }

    (archive_dir / "pages-999999-0000.warc.zst").write_bytes(
        b"made-up leftover of a lost executor"
    )
    records = read_archives(spark, str(archive_dir)).collect()
    size_without_dictionary = 0
    for record in records:
        content = (archive_dir / record.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        frame = content[record.offset : record.offset + record.stored_bytes]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            record.payload + b"\r\n\r\n"
        )
        assert b"WARC-Date: 2024-05-01T00:00:00Z" in decompressed
        size_without_dictionary += len(zstandard.compress(decompressed))
    assert (
        sum(record.stored_bytes for record in records) < 0.85 * size_without_dictionary
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_writes_empty_or_null_input_and_rejects_overwrite(spark, tmp_path, rows):
    archive_dir = str(tmp_path / "archives")
    write_archives(table(spark, PAGES_SCHEMA, rows), archive_dir)
    assert read_archives(spark, archive_dir).count() == len(rows)
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGES_SCHEMA, rows), archive_dir)


def test_detects_corrupt_records():
    # Build a synthetic record, then corrupt it deliberately.
    record = warc_format.build_page_record(
        Capture(1, "http://example.org/"), b"hello", "2024-05-01T00:00:00Z"
    )
    with pytest.raises(ArchiveError, match="digest"):
        warc_format.parse_record(record.replace(b"hello", b"jello"))
    with pytest.raises(ArchiveError, match="malformed"):
        warc_format.parse_record(record.replace(b"hello", b"hell"))
    with pytest.raises(ArchiveError, match="ends inside"):
        list(warc_format.read_frames(io.BytesIO(zstandard.compress(record)[:-3])))
