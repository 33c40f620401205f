"""Serialize WARC records (ISO 28500) and recover valid records from corrupt files.

A file is a sequence of uncompressed records or of gzip members that contain records. When a check
fails, the reader resynchronizes at the next gzip header or version line. The skipped bytes are
reported as one corrupt span, so every byte belongs to a record, a member or a corrupt span.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, islice
from typing import BinaryIO, Protocol

_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RESYNC_PATTERN = re.compile(_VERSION_LINE.pattern + b"|" + _GZIP_MAGIC)
_MAX_RESYNC_MARKER_BYTES = len(b"WARC/0.18\r\n")
_BLANK_LINE = b"\r\n\r\n"
_FIELD_NAME = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS

_HEADER_SIZES = (2**11, 2**20)
_READ_BYTES = 2**14
_DECOMPRESS_CHUNK_BYTES = 2**23


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record, by default as its own gzip member, omitting fields that are None."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = {**fields, **integrity_fields}
    lines = [f"{name}: {value}" for name, value in header.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return zlib.compress(record, level=4, wbits=_GZIP_WINDOW) if compress else record


@dataclass(frozen=True, kw_only=True)
class Span:
    """A byte range in the file, or in the decompressed gzip member at file offset ``member``."""

    offset: int
    length: int
    member: int | None = None


@dataclass(frozen=True)
class CorruptSpan(Span):
    reason: str
    """The check that failed at the start of the span."""


@dataclass(frozen=True)
class Record(Span):
    fields: dict[str, str]
    """The header fields, keyed by lowercase name."""
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one. Transfer encodings are not decoded."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


class _CorruptDataError(Exception):
    """Raised when a validation check fails. The argument is the reason code."""


class _Source(Protocol):
    size: int

    def read(self, offset: int, length: int) -> bytes:
        """Return up to ``length`` bytes."""

    def release(self, offset: int) -> None:
        """Release buffered data before ``offset``. The caller must not read it again."""


class _FileSource:
    def __init__(self, file: BinaryIO):
        self._file, self.size = file, file.seek(0, 2)

    def read(self, offset: int, length: int) -> bytes:
        self._file.seek(min(offset, self.size))
        return self._file.read(length)

    def release(self, offset: int) -> None:
        """Do nothing, as a file source has no buffer to release."""


class _GzipMemberSource:
    """The decompressed content of a gzip member. Only the part in use is buffered."""

    def __init__(self, chunks: Iterable[bytes], size: int):
        self._chunks, self.size = iter(chunks), size
        self._held, self._start = bytearray(), 0

    def read(self, offset: int, length: int) -> bytes:
        begin = offset - self._start
        end = min(offset + length, self.size) - self._start
        while len(self._held) < end:
            self._held += next(self._chunks)
        return bytes(self._held[begin:end])

    def release(self, offset: int) -> None:
        del self._held[: offset - self._start]
        self._start = offset


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))[1:]:
        name, colon, value = line.partition(":")
        if not colon or not _FIELD_NAME.fullmatch(name):
            raise _CorruptDataError("bad_header")
        # A truncated header runs into the next record's header, which repeats mandatory fields.
        if name.lower() in fields and name.lower() in _MANDATORY_FIELDS:
            raise _CorruptDataError("bad_header")
        fields[name.lower()] = " ".join(value.split())
    if not fields.keys() >= _MANDATORY_FIELDS:
        raise _CorruptDataError("bad_header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("bad_header")
    return fields


def _matches_digest(content: bytes, labelled_digest: str) -> bool:
    """Verify a base32 or hex ``algorithm:value`` digest. Missing or unsupported digests pass."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (base32.rstrip("="), digest.hex())


def _read_record(source: _Source, offset: int) -> Record:
    if not _VERSION_LINE.match(source.read(offset, _MAX_RESYNC_MARKER_BYTES)):
        raise _CorruptDataError("no_record")
    for size in _HEADER_SIZES:
        header, is_complete, _ = source.read(offset, size).partition(_BLANK_LINE)
        if is_complete:
            break
    else:
        raise _CorruptDataError("truncated" if len(header) < size else "bad_header")
    fields = _parse_fields(header)
    start = offset + len(header) + len(_BLANK_LINE)
    length = int(fields["content-length"])
    end = start + length + len(_BLANK_LINE)
    if end > source.size:
        raise _CorruptDataError("truncated")
    if source.read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptDataError("bad_length")
    block = source.read(start, length)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptDataError("bad_digest")
    return Record(fields, block, offset=offset, length=end - offset)


def _inflate(source: _Source, offset: int) -> Iterator[tuple[bytes, int]]:
    """Yield a gzip member's decompressed chunks, each with the file offset consumed so far."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    while not decompressor.eof:
        if not (data := decompressor.unconsumed_tail):
            data = source.read(offset, _READ_BYTES)
            offset += len(data)
        try:
            chunk = decompressor.decompress(data, _DECOMPRESS_CHUNK_BYTES)
        except zlib.error as error:
            raise _CorruptDataError("bad_gzip") from error
        if not (chunk or data):
            raise _CorruptDataError("truncated")
        yield chunk, offset - len(decompressor.unused_data)


def _read_member(
    source: _Source, offset: int
) -> tuple[Iterator[Record | CorruptSpan], int]:
    """Validate a whole gzip member, then recover its records. Large ones are decompressed twice."""
    chunks, size = [], 0
    for chunk, end in _inflate(source, offset):
        size += len(chunk)
        if size <= _DECOMPRESS_CHUNK_BYTES:
            chunks.append(chunk)
    if size > _DECOMPRESS_CHUNK_BYTES:
        chunks = (chunk for chunk, _ in _inflate(source, offset))
    entries = _recover_records(_GzipMemberSource(chunks, size), may_hold_members=False)
    first_entries = list(islice(entries, 2))
    if not any(isinstance(entry, Record) for entry in first_entries):
        raise _CorruptDataError(
            first_entries[0].reason if first_entries else "no_record"
        )
    return (
        replace(entry, member=offset) for entry in chain(first_entries, entries)
    ), end


def _find_resync_offset(source: _Source, offset: int) -> int:
    while offset < source.size:
        source.release(offset)
        if match := _RESYNC_PATTERN.search(
            source.read(offset, _READ_BYTES + _MAX_RESYNC_MARKER_BYTES)
        ):
            return offset + match.start()
        offset += _READ_BYTES
    return source.size


def _recover_records(
    source: _Source, may_hold_members: bool
) -> Iterator[Record | CorruptSpan]:
    offset = last_valid_end = 0
    reason = None
    while offset < source.size:
        source.release(offset)
        try:
            if (
                may_hold_members
                and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                entries, end = _read_member(source, offset)
            else:
                record = _read_record(source, offset)
                entries, end = [record], offset + record.length
        except _CorruptDataError as error:
            reason = reason or str(error)
            offset = _find_resync_offset(source, offset + 1)
            continue
        if reason:
            yield CorruptSpan(
                reason, offset=last_valid_end, length=offset - last_valid_end
            )
        yield from entries
        offset, last_valid_end, reason = end, end, None
    if reason:
        yield CorruptSpan(
            reason, offset=last_valid_end, length=source.size - last_valid_end
        )


def recover_records(file: BinaryIO) -> Iterator[Record | CorruptSpan]:
    """Yield the valid records and corrupt spans of a seekable file, in order.

    Validation covers each gzip member's CRC and each record's version line, header syntax,
    mandatory fields, length, trailing blank line and block digest. Records are held in memory one
    at a time. A complete record embedded in a corrupt one is indistinguishable from a top-level
    record, and is recovered as one.
    """
    return _recover_records(_FileSource(file), may_hold_members=True)
