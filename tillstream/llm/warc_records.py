"""Byte-level serialisation, validation and recovery of WARC records (ISO 28500)."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class Record(NamedTuple):
    """A validated WARC record. The header names in ``fields`` are lowercase."""

    fields: dict[str, str]
    block: bytes

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP head and payload. The head is empty for non-HTTP blocks."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        http_head, _, payload = self.block.partition(_BLANK_LINE)
        return http_head, payload


class FileSegment(NamedTuple):
    """A byte range holding a valid ``record``, or corrupt data whose first error is ``problem``."""

    offset: int
    length: int
    record: Record | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, adding the block's digest and length to the header ``fields``."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in {**fields, **integrity_fields}.items()
    )
    return b"".join(
        [_VERSION_LINES[-1], header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, wbits=_GZIP_WBITS)


def recover_records(file: BinaryIO, max_record_bytes: int) -> Iterator[FileSegment]:
    """Yield the valid records and corrupt segments of a seekable file, in order.

    No part of an invalid record is trusted, including its declared length. Scanning resumes at its
    second byte and continues to the next gzip member or version line that starts a valid record.
    A valid member containing several records is scanned the same way. All of its segments report
    the member's offset and length, and a corrupt segment's ``problem`` gives its position in the
    decompressed content.
    """
    return _scan_segments(file, _read_member_or_plain, max_record_bytes)


def _scan_segments(
    file: BinaryIO,
    read_at: Callable[[BinaryIO, int, int, int], list[FileSegment]],
    max_bytes: int,
) -> Iterator[FileSegment]:
    size = file.seek(0, io.SEEK_END)
    offset = last_valid_end = 0
    error = None
    while offset < size:
        try:
            segments, end = read_at(file, offset, size, max_bytes), file.tell()
        except _CorruptRecordError as exc:
            error = error or str(exc)
            offset = _find_next_record_start(file, offset + 1, size)
            continue
        if error:
            yield FileSegment(last_valid_end, offset - last_valid_end, problem=error)
        yield from segments
        offset, last_valid_end, error = end, end, None
    if error:
        yield FileSegment(last_valid_end, size - last_valid_end, problem=error)


def _read_plain(
    file: BinaryIO, offset: int, size: int, max_bytes: int
) -> list[FileSegment]:
    file.seek(offset)
    record = _read_record(file, size, max_bytes)
    return [FileSegment(offset, file.tell() - offset, record)]


def _read_member_or_plain(
    file: BinaryIO, offset: int, size: int, max_bytes: int
) -> list[FileSegment]:
    file.seek(offset)
    if file.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return _read_plain(file, offset, size, max_bytes)

    file.seek(offset)
    segments = list(
        _scan_segments(
            io.BytesIO(_inflate_member(file, max_bytes)), _read_plain, max_bytes
        )
    )
    if len(segments) == 1 and segments[0].problem:
        raise _CorruptRecordError(segments[0].problem)

    def to_file_offsets(segment: FileSegment) -> FileSegment:
        location = f"{segment.length} bytes at {segment.offset} in the member"
        error = segment.problem and f"{segment.problem}: {location}"
        return FileSegment(offset, file.tell() - offset, segment.record, error)

    return list(map(to_file_offsets, segments))


def _inflate_member(file: BinaryIO, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = file.read(_CHUNK_BYTES)
        if not chunk:
            raise _CorruptRecordError("gzip member is cut off")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptRecordError("gzip member is corrupt") from None
        if len(content) > max_bytes:
            raise _CorruptRecordError("record is too large")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content)


def _read_record(stream: BinaryIO, size: int, max_bytes: int) -> Record:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = _read_fields(stream)
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("a required field is missing")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("length is no number")

    length = int(fields["content-length"])
    if stream.tell() + length + len(_BLANK_LINE) > size:
        raise _CorruptRecordError("record is cut off")
    if length > max_bytes:
        raise _CorruptRecordError("record is too large")
    block = stream.read(length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not end at its length")
    if not _verify_digest(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block does not match its digest")
    return Record(fields, block)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        is_continuation = name is not None and text.startswith((" ", "\t"))
        if not text.endswith("\r\n") or not (is_continuation or ":" in text):
            raise _CorruptRecordError("header is malformed")
        if is_continuation:
            fields[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.lower()
        # A duplicate required field indicates a truncated header running into the next record's.
        if name in _REQUIRED_FIELDS and name in fields:
            raise _CorruptRecordError("header is malformed")
        fields[name] = value.strip()
    return fields


def _verify_digest(labelled_digest: str, content: bytes) -> bool:
    """Check a base32 or hex digest. A missing digest or unsupported algorithm always passes."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))


def _find_next_record_start(file: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _CHUNK_BYTES):
        file.seek(start)
        if match := _RECORD_START_PATTERN.search(
            file.read(_CHUNK_BYTES + len(_VERSION_LINES[0]))
        ):
            return start + match.start()
    return size
