"""Read and write WARC archives, using revisit records to deduplicate payloads.

I/O goes through Spark's built-in reader and writer, so any Spark-supported file system works and
failed tasks leave no partial files. Spark names its output ``part-*.txt``; use
:func:`rename_archives` for tools that require the standard extension.
"""

import fnmatch
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from oddsmith.errors import MalformedInputError
from oddsmith.functions.sql import literal
from oddsmith.llm.ragged import CHUNK_BYTES, rebatch_by_text_size
from oddsmith.llm.tables import join_ids, deduplicate_by_id
from oddsmith.llm.warc_format import (
    build_compressed_record,
    build_http_response,
    parse_records,
)
from oddsmith.operators.frames import aggregate, derive, project, union_all
from oddsmith.sources.filesystem import FileSystem
from oddsmith.sources.scratch import ScratchSpace

# Maps column names to WARC header fields. Page-ID is a custom extension field.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "stated_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "page_id": "Page-ID",
}
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in _HEADER_FIELDS),
        ("payload", pa.binary()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FINISHED = "_FINISHED"
_ARCHIVE_GLOB = "{*.warc,*.warc.gz,part-*.txt}"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7F]")


@dataclass(frozen=True)
class ArchiveConfig:
    """Configuration for writing WARC archives.

    Record ids are derived from ``collection`` and the page id. Payloads smaller than
    ``min_revisit_bytes`` are not deduplicated, since a revisit record would save no space. Each
    archive is limited to ``records_per_file`` records and ``bytes_per_file`` bytes so that a single
    task can read it. A record that exceeds the size limit is written to its own file.
    """

    collection: str = "pages"
    min_revisit_bytes: int = 100
    records_per_file: int = 20_000
    bytes_per_file: int = 64 * 2**20
    gzip_level: int = 3

    def record_id(self, page_id: int) -> str:
        """Return the deterministic WARC record id for a page."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.collection}/{page_id}').urn}>"


def write_archives(
    pages: DataFrame, folder: str, archiving: ArchiveConfig = ArchiveConfig()
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` as WARC records to a new folder.

    Among pages with identical payloads, the one with the smallest id is written as a response
    record and the rest as revisit records. Payloads are never truncated, and null payloads are
    written as empty. Null URLs are omitted from the header, and spaces and control characters in
    URLs are percent-encoded. Timestamps come from the optional ``captured_at`` column (UTC) and
    default to the write time. Rows with a null id are dropped, and duplicate ids keep the row with
    the greatest ``html`` value.

    Extra columns are ignored regardless of their names. Empty input produces a folder with no
    records.
    """
    spark = pages.sparkSession
    now = literal(datetime.now(UTC))
    capture_time = (
        "try_cast(captured_at AS timestamp_ntz)"
        if "captured_at" in pages.columns
        else "NULL"
    )
    normalized = project(
        pages,
        page_id="bigint(page_id)",
        url="make_valid_utf8(string(url))",
        captured_at=f"coalesce({capture_time}, {now})",
        text="binary(coalesce(string(html), ''))",
    )
    hashed_pages = derive(
        deduplicate_by_id(normalized, "page_id"),
        digest="sha2(text, 256)",
        n_bytes="length(text)",
    )
    with ScratchSpace(spark) as scratch:
        revisits = _find_revisits(hashed_pages, archiving, scratch)
        responses = join_ids(
            hashed_pages, revisits.select("page_id"), "anti", "page_id"
        )
        captures = union_all([responses, revisits])
        records = captures.mapInArrow(
            partial(_serialize_records, archiving), "volume bigint, record binary"
        )
        # The text writer passes bytes through; its line separator restores each record's last byte.
        lines = project(
            records, "volume", value="string(substr(record, 1, length(record) - 1))"
        )
        writer = lines.write.partitionBy("volume")
        writer.option("maxRecordsPerFile", archiving.records_per_file).text(
            folder, "none", "\0"
        )
    FileSystem(spark, folder).write_text(f"{folder}/{_FINISHED}", "")


def rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename the output files of :func:`write_archives` to ``.warc.gz``, one at a time.

    :func:`read_archives` accepts both extensions, so this step is optional and safe to interrupt
    and rerun.
    """
    fs = FileSystem(spark, folder)
    for volume in fnmatch.filter(fs.children(folder), "volume=*"):
        for name in fnmatch.filter(fs.children(f"{folder}/{volume}"), "part-*.txt"):
            path = f"{folder}/{volume}/{name}"
            fs.move(path, f"{path.removesuffix('.txt')}.warc.gz")


def _find_revisits(
    hashed_pages: DataFrame, archiving: ArchiveConfig, scratch: ScratchSpace
) -> DataFrame:
    """Find pages that duplicate an earlier payload, replacing ``text`` with the ``original`` id."""
    eligible = scratch.table(
        hashed_pages.where(f"n_bytes >= {archiving.min_revisit_bytes}").drop("text")
    )
    originals = aggregate(eligible, ["digest"], original="min(page_id)", n="count(*)")
    duplicates = eligible.join(
        scratch.table(originals.where("n > 1").drop("n")), "digest"
    )
    return scratch.table(duplicates.where("page_id > original"))


def _serialize_records(
    archiving: ArchiveConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's records, rolling over to a new ``volume`` at the file size limit."""
    volume, volume_bytes = 0, 0
    for chunk in rebatch_by_text_size(batches):
        records = [_serialize_record(archiving, **row) for row in chunk.to_pylist()]
        volumes = []
        for record in records:
            if volume_bytes and volume_bytes + len(record) > archiving.bytes_per_file:
                volume, volume_bytes = volume + 1, 0
            volume_bytes += len(record)
            volumes.append(volume)
        yield pa.record_batch({"volume": volumes, "record": records})


def _serialize_record(
    archiving: ArchiveConfig,
    page_id: int,
    url: str | None,
    captured_at: datetime,
    text: bytes | None,
    digest: str,
    n_bytes: int,
    original: int | None,
) -> bytes:
    is_revisit = original is not None
    values = {
        "record_type": "revisit" if is_revisit else "response",
        "record_id": archiving.record_id(page_id),
        "captured_at": f"{captured_at.isoformat()}Z",
        "url": url and _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url),
        "stated_digest": f"sha256:{digest}",
        "refers_to_record": archiving.record_id(original) if is_revisit else None,
        "page_id": page_id,
    }
    fields = {_HEADER_FIELDS[name]: value for name, value in values.items()} | {
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    block = build_http_response("text/html; charset=utf-8", n_bytes, text or b"")
    return build_compressed_record(fields, block, archiving.gzip_level)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the uncompressed or gzipped WARC archives under ``folder``.

    Returns the header columns ``record_type``, ``record_id``, ``captured_at`` (UTC), ``url``,
    ``stated_digest``, ``refers_to_record`` and ``page_id`` (null when missing), followed by the
    ``payload`` and the record's location: ``archive``, ``offset`` and ``length``.

    Fails on corrupt files and on incomplete output from :func:`write_archives`.
    """
    if _is_unfinished(FileSystem(spark, folder), folder):
        raise MalformedInputError(
            f"the archives in {folder} were not written to the end"
        )
    options = {"pathGlobFilter": _ARCHIVE_GLOB, "recursiveFileLookup": True}
    files = spark.read.load(folder, "binaryFile", **options).select("path", "content")
    return derive(
        files.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA)),
        captured_at="try_cast(captured_at AS timestamp_ntz)",
        page_id="try_cast(page_id AS bigint)",
    )


def _is_unfinished(fs: FileSystem, folder: str) -> bool:
    write_started = any(
        fs.exists(f"{folder}/{name}") for name in ("_temporary", "volume=0")
    )
    return write_started and not fs.exists(f"{folder}/{_FINISHED}")


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                yield from _parse_file(path, memoryview(content.as_buffer()).cast("B"))
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error


def _parse_file(path: str, content: memoryview) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in parse_records(content):
        row = {
            name: record.fields.get(field.lower())
            for name, field in _HEADER_FIELDS.items()
        }
        location = {"archive": path, "offset": record.offset, "length": record.length}
        rows.append(row | location | {"payload": record.payload})
        batch_bytes += len(record.block)
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
