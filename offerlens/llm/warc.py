"""Read and write web pages as dictionary-compressed WARC archives.

Executors access the files directly, on any file system that PyArrow supports (a shared mount, HDFS, S3).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from offerlens.llm import warc_format
from offerlens.llm.scratch import scratch, stored
from offerlens.llm.tasks import SLICE_BYTES, map_partitions, slice_batches
from offerlens.llm.warc_format import Capture, build_page_record
from offerlens.session import get_shuffle_partitions
from offerlens.sources.files import FileStore

MANIFEST_SCHEMA = "file string, n_records long, record_bytes long, stored_bytes long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, refers_to_record string, "
    "payload_bytes long, payload_digest string, payload binary, file string, offset long, stored_bytes long"
)

_MANIFEST_FOLDER = "_manifest"
# Dictionary training fails with too few records, so small samples are repeated to reach this size.
_MIN_TRAINING_RECORDS = 64


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    The dictionary is trained on at most ``training_records`` records, hash-sampled from all pages, with payloads
    truncated to ``training_record_bytes``. These limits bound training cost and affect only the compression ratio.
    """

    min_revisit_bytes: int = 0
    file_bytes: int = 2**30
    level: int = 3
    dictionary_bytes: int = 110 * 2**10
    training_records: int = 2000
    training_record_bytes: int = 2**14


def write_archives(
    pages: DataFrame,
    output_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new directory; return the manifest (``MANIFEST_SCHEMA``).

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the largest id, then the
    largest URL, gets the response record and the others get revisit records; nulls sort lowest. Exact duplicate
    rows each get an identical record. Null HTML is written as an empty payload, a null or empty URL is read back
    as null, and spaces and control characters in URLs are percent-encoded. Empty input produces no archive files.

    Files are renamed into place only when complete, retried tasks write the same file names, and the manifest
    is committed last, so readers never see partial output from a lost executor.
    """
    spark = pages.sparkSession
    if FileStore(spark, output_dir).exists():
        raise FileExistsError(f"{output_dir} exists; archives go to a new folder")
    root_uri = FileStore(spark, output_dir).uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        expr(
            "struct(CAST(page_id AS long) AS page_id, CAST(url AS string) AS url) AS page"
        ),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))

    with scratch(spark) as materialize:
        broadcast_dict = spark.sparkContext.broadcast(
            _train_dictionary(captures, date, settings)
        )
        dedup_candidates = captures.filter(
            length("payload") >= settings.min_revisit_bytes
        )
        digest_groups = dedup_candidates.groupBy("digest").agg(
            F.max("page").alias("original"), F.count("*").alias("n_pages")
        )
        originals = materialize(digest_groups.filter("n_pages > 1").drop("n_pages"))
        captures_with_original = captures.join(
            originals.hint("shuffle_hash"), "digest", "left"
        ).selectExpr(
            "page", "payload", "IF(original <=> page, NULL, original) AS original"
        )

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            rows = (
                row
                for batch in slice_batches(batches, "payload")
                for row in batch.to_pylist()
            )
            records = (_row_to_record(row, date) for row in rows)
            for file_idx, first_record in zip(count(), records):
                file_name = f"pages-{TaskContext.get().partitionId():06d}-{file_idx:04d}.warc.zst"
                file_stats = _write_file(
                    root_uri,
                    file_name,
                    chain([first_record], records),
                    broadcast_dict.value,
                    date,
                    settings,
                )
                yield [[value] for value in (file_name, *file_stats)]

        return stored(
            map_partitions(captures_with_original, write_partition, MANIFEST_SCHEMA),
            f"{output_dir}/{_MANIFEST_FOLDER}",
        )


def read_archives(
    spark: SparkSession, archive_dir: str, with_payload: bool = True
) -> DataFrame:
    """Read the response and revisit records from the files in a directory's manifest, as ``RECORD_SCHEMA`` rows.

    A response's size and digest are computed from the bytes read. A revisit has no payload and reports the size
    and digest of the referenced payload. Files are streamed record by record, and a corrupt file fails the job.
    """
    root_uri = FileStore(spark, archive_dir).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for file_name in (
            file_name for batch in batches for file_name in batch["file"].to_pylist()
        ):
            yield from _read_file(root_uri, file_name, with_payload)

    files = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{archive_dir}/{_MANIFEST_FOLDER}")
        .select("file")
    )
    return map_partitions(
        files.repartition(max(1, min(files.count(), get_shuffle_partitions(spark)))),
        read_partition,
        RECORD_SCHEMA,
    )


def _train_dictionary(
    captures: DataFrame, date: str, settings: ArchiveSettings
) -> bytes:
    n_buckets = max(1, captures.count() // settings.training_records)
    truncated = captures.select(
        "page", substring("payload", 1, settings.training_record_bytes).alias("payload")
    )
    sampled = truncated.filter(pmod(xxhash64("page"), lit(n_buckets)) == 0)
    rows = sampled.take(settings.training_records) or truncated.take(
        settings.training_records
    )
    records = sorted(
        build_page_record(Capture(*row.page), bytes(row.payload), date) for row in rows
    )
    if not records:
        return b""
    records *= -(-_MIN_TRAINING_RECORDS // len(records))
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=1024, d=8, level=settings.level
    ).as_bytes()


def _row_to_record(row: dict, date: str) -> bytes:
    return build_page_record(
        Capture(**row["page"]),
        row["payload"],
        date,
        row["original"] and Capture(**row["original"]),
    )


def _write_file(
    root_uri: str,
    file_name: str,
    records: Iterator[bytes],
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
) -> tuple[int, int, int]:
    """Write records until the file reaches its target size; return record count, uncompressed size and file size."""
    fs, path = FileSystem.from_uri(root_uri)
    fs.create_dir(path)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}.draft"
    compress = warc_format.create_compressor(dictionary, settings.level).compress
    n_records = record_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        stored_bytes = file.write(warc_format.build_dictionary_frame(dictionary))
        stored_bytes += file.write(
            compress(warc_format.build_warcinfo_record(file_name, date))
        )
        for record in records:
            n_records, record_bytes = n_records + 1, record_bytes + len(record)
            stored_bytes += file.write(compress(record))
            if stored_bytes >= settings.file_bytes:
                break
    fs.move(temp_path, f"{path}/{file_name}")
    return n_records, record_bytes, stored_bytes


def _read_file(root_uri: str, file_name: str, with_payload: bool) -> Iterator[list]:
    fs, path = FileSystem.from_uri(root_uri)
    rows, buffered_bytes = [], 0
    with fs.open_input_stream(
        f"{path}/{file_name}", compression=None, buffer_size=SLICE_BYTES
    ) as file:
        for offset, size, record in warc_format.read_frames(file):
            headers, block = warc_format.parse_record(record)
            if headers["warc-type"] in ("response", "revisit"):
                rows.append(
                    (
                        *_describe_record(headers, block, with_payload),
                        file_name,
                        offset,
                        size,
                    )
                )
                buffered_bytes += len(record)
            if buffered_bytes >= SLICE_BYTES:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    yield list(zip(*rows))


def _describe_record(
    headers: dict[str, str], block: bytes, with_payload: bool
) -> tuple:
    http_headers, payload = warc_format.split_message(block)
    if headers["warc-type"] == "response":
        size = len(payload)
        digest = warc_format.sha1_digest(payload)
    else:
        size = int(http_headers["content-length"])
        digest = headers["warc-payload-digest"]
        payload = None
    page_id, refers_to = (
        headers.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return (
        page_id and int(page_id),
        (
            None
            if headers["warc-target-uri"] == warc_format.NO_URL
            else headers["warc-target-uri"]
        ),
        headers["warc-type"],
        headers["warc-record-id"],
        refers_to and int(refers_to),
        headers.get("warc-refers-to"),
        size,
        digest.removeprefix("sha1:"),
        payload if with_payload else None,
    )
