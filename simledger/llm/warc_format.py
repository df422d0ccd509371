"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from simledger.llm.gzip_member import GZIP_MAGIC, GZIP_WINDOW, GzipMember

_DIGEST_KINDS = ("md5", "sha1", "sha256", "sha512")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_START_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**14


class Record(NamedTuple):
    """A valid record with its own or its gzip member's byte range. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A skipped byte range and the reason validation failed at its start."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    def __init__(self, reason: str, recovered: Iterable[Record] = ()):
        super().__init__(reason)
        self.rescued = recovered


def serialize_record(headers: dict[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record with its digest and length, as a separate gzip member if ``compress``."""
    integrity_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in (headers | integrity_headers).items()),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 3, GZIP_WINDOW) if compress else record


def recover_records(file: BinaryIO) -> Iterator[Record | Gap]:
    """Yield the records of a seekable file, plain or gzipped, and the gaps between them.

    After a validation failure, reading resumes at the next gzip member or version line that passes
    all checks. A corrupt member is reported as a gap in full. If it holds several records, as with
    whole-file gzip, those before the corruption are recovered if their digests match and reported
    at the member's start offset. Only one record and a few pages of its member are held in memory.
    """
    size = file.seek(0, io.SEEK_END)
    position = 0
    gap = None
    # Maps each recovered block's hash to the offset up to which its gzip member was readable.
    recovered_ends: dict[int, int] = {}
    while position < size:
        try:
            entries, end = _read_at(file, position, size, recovered_ends)
        except _CorruptRecordError as error:
            for record in error.rescued:
                recovered_ends[hash(record.block)] = record.end
                yield record._replace(start=position, end=position)
            gap = gap or Gap(position, size, str(error))
            position = _find_next_record_start(file, position + 1, size)
            continue
        if gap:
            yield gap._replace(end=position)
        yield from entries
        position, gap = end, None
    if gap:
        yield gap


def _read_at(
    file: BinaryIO, start: int, size: int, recovered_ends: dict[int, int]
) -> tuple[Iterable[Record | Gap], int]:
    file.seek(start)
    is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(start)
    if not is_gzip:
        record = _read_record(file, size)
        # Gzip stores incompressible data verbatim, so the scan may find a recovered record again.
        if recovered_ends and start < recovered_ends.get(hash(record.block), 0):
            raise _CorruptRecordError("rescued already")
        return [record], record.end
    member = GzipMember(file, start)
    entries = recover_records(io.BufferedReader(member))
    if member.damage:
        raise _CorruptRecordError(
            member.damage, _recover_leading_records(entries, member)
        )
    return (
        entry._replace(start=start, end=member.end) for entry in entries
    ), member.end


def _recover_leading_records(
    entries: Iterable[Record | Gap], member: GzipMember
) -> Iterator[Record]:
    """Yield a corrupt gzip member's leading records that have a supported digest.

    A record that reaches the end of the member may itself be corrupt, so it is excluded.
    """
    for entry in entries:
        if isinstance(entry, Gap) or entry.end == member.size:
            return
        if (
            entry.headers.get("warc-block-digest", "").lower().partition(":")[0]
            in _DIGEST_KINDS
        ):
            yield entry._replace(end=member.end)


def _read_record(file: BinaryIO, size: int) -> Record:
    start = file.tell()
    if not _VERSION_LINE.fullmatch(file.read(_START_BYTES)):
        raise _CorruptRecordError("no version line")
    headers = _read_headers(file)
    length_header = headers.get("content-length", "")
    if "warc-type" not in headers or not re.fullmatch("[0-9]{1,18}", length_header):
        raise _CorruptRecordError("malformed header")
    length = int(length_header)
    block_start = file.tell()
    end = block_start + length + len(_BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("truncated record")
    file.seek(block_start + length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    file.seek(block_start)
    block = file.read(length)
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, end, headers, block)


def _read_headers(file: BinaryIO) -> dict[str, str]:
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (raw_line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(raw_line)
        line = raw_line.decode(errors="replace")
        is_folded = name is not None and line.startswith((" ", "\t"))
        # A version line here means that the header was truncated and another record follows.
        is_complete = raw_line.endswith(b"\r\n") and not _VERSION_LINE.search(raw_line)
        if not is_complete or not (is_folded or ":" in line):
            raise _CorruptRecordError("malformed header")
        if is_folded:
            headers[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            headers[name := raw_name.lower()] = value.strip()
    return headers


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Verify a hex or Base32 digest. A missing digest or an unsupported algorithm passes."""
    algorithm, _, value = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_KINDS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def _find_next_record_start(file: BinaryIO, position: int, size: int) -> int:
    for offset in range(position, size, _READ_BYTES):
        file.seek(offset)
        if match := _RECORD_START.search(file.read(_READ_BYTES + _START_BYTES)):
            return offset + match.start()
    return size
