"""WARC archive writer, and a reader that recovers records from corrupt archives.

Tasks stream the files through PyArrow one record at a time, so the directory must be on a file
system that PyArrow supports: a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.documents import sanitise_text
from tillstream.llm.tasks import SLICE_BYTES, Batches, map_batches, slice_batches
from tillstream.llm.warc_records import (
    FileSegment,
    gzip_member,
    serialise_record,
    recover_records,
    sha1_base32,
)
from tillstream.storage import Folder, ScratchSpace

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1 << 20

_SEGMENT_SCHEMA = (
    "file string, offset long, length long, problem string, fields map<string, string>, "
    "http_head string, payload binary, payload_sha1 string"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to an empty directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes a ``response`` record and the others become ``revisit`` records that refer
    to it. Each task writes one ``.warc.gz`` with a gzip member per record, and a retried task
    overwrites its file. ``_SUCCESS`` marks the directory as complete.

    Null html is written as an empty payload, and html is never truncated. A null url becomes
    ``urn:page:<page_id>``, and characters not allowed in a URI are percent-encoded. A row without
    a ``page_id`` is always a response. Duplicate rows are all written. Other columns are ignored,
    and empty input produces no archive.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        sanitise_text("html").alias("text"),
        F.unhex(F.sha2(sanitise_text("html"), 256)).alias("digest"),
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        originals = scratch.table(
            hashed.where(F.octet_length("text") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        refers_to = F.when(F.col("original") != F.col("page_id"), F.col("original"))
        records = hashed.join(originals, "digest", "left").select(
            "page_id", "url", "text", refers_to.alias("refers_to")
        )
        write_fn = partial(_write_partition, folder=folder.uri(), date=warc_date)
        scratch.table(map_batches(records, write_fn, "file string"))
    folder.write_text("_SUCCESS", "")


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 29
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, one row per record or corrupt segment.

    Each record's gzip member, header, length and block digest are validated. After a failure the
    reader scans for the next valid member or record, and reports the skipped bytes as one row with
    ``problem`` set. Records and members larger than ``max_record_bytes`` are reported the same
    way. See :func:`get_valid_records` and :func:`get_corrupt_segments`.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the payload, or taken
    from the headers for a revisit record. Empty files and directories produce no rows.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(path).select(F.col("_metadata.file_path").alias("file"))
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))
    read_fn = partial(_read_files, schema=schema, max_record_bytes=max_record_bytes)

    get_field = F.col("fields").getItem
    is_revisit = get_field("warc-type") == "revisit"
    declared_bytes = F.regexp_extract("http_head", r"(?im)^content-length: *(\d+)", 1)
    declared_digest = F.regexp_substr(
        F.upper(get_field("warc-payload-digest")), F.lit("(?<=^SHA1:).+")
    )
    payload_bytes = F.when(is_revisit, declared_bytes.try_cast("long")).otherwise(
        F.length("payload")
    )
    return map_batches(files, read_fn, _SEGMENT_SCHEMA).select(
        "file",
        "offset",
        "length",
        "problem",
        get_field("warc-type").alias("record_type"),
        get_field("warc-target-uri").alias("url"),
        get_field("page-id").try_cast("long").alias("page_id"),
        get_field("refers-to-page-id").try_cast("long").alias("refers_to"),
        payload_bytes.alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("payload_sha1"))
        .alias("payload_digest"),
        "fields",
        "http_head",
        "payload",
    )


def get_valid_records(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("problem").isNull()).drop("problem")


def get_corrupt_segments(segments: DataFrame) -> DataFrame:
    """Return the ``file``, ``offset``, ``length`` and ``problem`` of each unreadable byte range."""
    return segments.dropna(subset="problem").select(
        "file", "offset", "length", "problem"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and PyArrow use different URI schemes for S3.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_partition(batches: Batches, folder: str, date: str) -> Batches:
    pages = chain.from_iterable(batch.to_pylist() for batch in slice_batches(batches))
    first_page = next(pages, None)
    if first_page is None:
        return
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():06d}.warc.gz"
    fs, root = _resolve_filesystem(folder)
    temp_path = f"{root}/_attempt-{task_context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        out.write(gzip_member(_build_warcinfo_record(folder, filename, date)))
        for page in chain([first_page], pages):
            out.write(gzip_member(_build_page_record(date, **page)))
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"file": [filename]})


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_warcinfo_record(folder: str, filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, folder, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return serialise_record(
        fields, b"software: tillstream\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str, page_id: int | None, url: str | None, text: str, refers_to: int | None
) -> bytes:
    payload = text.encode()
    digest = sha1_base32(payload)
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, _URI_PUNCTUATION) if url else f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": "" if page_id is None else page_id,
    }
    if refers_to is None:
        return serialise_record(fields, http_head + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, refers_to, digest),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": refers_to,
    }
    return serialise_record(fields | revisit_fields, http_head)


def _read_files(batches: Batches, schema: pa.Schema, max_record_bytes: int) -> Batches:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        for offset, length, record, error in _read_segments(uri, max_record_bytes):
            row = {"file": uri, "offset": offset, "length": length, "problem": error}
            if record:
                http_head, payload = record.head_and_payload()
                row["fields"], row["http_head"] = record.fields, http_head.decode(
                    "latin-1"
                )
                row["payload"], row["payload_sha1"] = payload, sha1_base32(payload)
                buffered_bytes += max(length, len(record.block))
            rows.append(row)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_segments(uri: str, max_record_bytes: int) -> Iterator[FileSegment]:
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
        yield from recover_records(file, max_record_bytes)
