"""Serialize WARC 1.1 records (ISO 28500) and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_CANDIDATE_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_LINE_FOLD = re.compile(rb"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_STEP = 1 << 14


class Entry(NamedTuple):
    """A parsed record, or a corrupt byte range (gap) with the error at its start in `problem`.

    Offset and length refer to the archive as stored, so records in the same gzip member share them.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes
    problem: str | None = None


class _CorruptDataError(Exception):
    """Raised when a record or gzip member fails validation."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding its content length and block digest. Omit fields set to None."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header_lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    return gzip_member(
        "\r\n".join(header_lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def gzip_member(content: bytes) -> bytes:
    """Compress `content` into a gzip member with no timestamp, so the output is deterministic."""
    compressor = zlib.compressobj(wbits=_GZIP_WINDOW)
    return compressor.compress(content) + compressor.flush()


def extract_payload(entry: Entry) -> bytes:
    """Return the raw message body of an HTTP record, or the whole block for any other entry."""
    is_http = (
        entry.fields.get("content-type", "").lower().startswith("application/http")
    )
    return entry.block.partition(_BLANK_LINE)[2] if is_http else entry.block


def recover_entries(archive: bytes, inside_member: bool = False) -> Iterator[Entry]:
    """Yield an archive's valid records and corrupt byte ranges in file order.

    Plain records and gzip members may be mixed. After a validation failure, the search for a gzip header
    or version line resumes at the next byte, so an incorrect length cannot cause later records to be skipped.
    """
    offset, gap_start, first_error = 0, 0, None
    while offset < len(archive):
        read_entries = (
            _read_member
            if archive.startswith(_GZIP_MAGIC, offset) and not inside_member
            else _read_record
        )
        try:
            entries, end = read_entries(archive, offset)
        except _CorruptDataError as exc:
            first_error = first_error or str(exc)
            candidate = _CANDIDATE_START.search(archive, offset + 1)
            offset = candidate.start() if candidate else len(archive)
            continue
        if first_error:
            yield Entry(
                gap_start,
                offset - gap_start,
                {},
                archive[gap_start:offset],
                first_error,
            )
        yield from entries
        offset, gap_start, first_error = end, end, None
    if first_error:
        yield Entry(
            gap_start, len(archive) - gap_start, {}, archive[gap_start:], first_error
        )


def _read_member(archive: bytes, start: int) -> tuple[list[Entry], int]:
    """Decompress a gzip member, validating its checksum and size, and return its entries and end offset."""
    decompressor, parts, end = zlib.decompressobj(_GZIP_WINDOW), [], start
    while not decompressor.eof:
        chunk = archive[end : end + _INFLATE_STEP]
        if not chunk:
            raise _CorruptDataError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptDataError("corrupt gzip member") from None
        end += len(chunk) - len(decompressor.unused_data)
    entries = recover_entries(b"".join(parts), inside_member=True)
    return [entry._replace(offset=start, length=end - start) for entry in entries], end


def _read_record(archive: bytes, start: int) -> tuple[list[Entry], int]:
    fields, block_start = _read_header(archive, start)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("malformed header")
    block_end = block_start + int(fields["content-length"])
    end = block_end + len(_BLANK_LINE)
    if not archive.startswith(_BLANK_LINE, block_end):
        raise _CorruptDataError(
            "truncated record" if end > len(archive) else "wrong content length"
        )
    block = archive[block_start:block_end]
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptDataError("block digest mismatch")
    return [Entry(start, end - start, fields, block)], end


def _read_header(archive: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse a record header and return its fields, keyed by lowercase name, and the block's start offset."""
    line_match = _VERSION_LINE.match(archive, start)
    if not line_match:
        raise _CorruptDataError("no version line")
    fields, end = {}, line_match.end()
    while line_match := _FIELD.match(archive, end):
        name = line_match[1].decode().lower()
        end = line_match.end()
        # A truncated header runs into the next record's header, producing duplicate mandatory fields.
        if name in fields and name in _MANDATORY_FIELDS:
            raise _CorruptDataError("malformed header")
        fields.setdefault(
            name, _LINE_FOLD.sub(b" ", line_match[2]).strip().decode(errors="replace")
        )
    if not archive.startswith(b"\r\n", end) or not _MANDATORY_FIELDS <= fields.keys():
        raise _CorruptDataError("malformed header")
    return fields, end + 2


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Check the block against a hex or Base32 digest. Missing digests and unsupported algorithms pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
