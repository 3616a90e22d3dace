"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_CHUNK_BYTES = 2**14


class WarcError(ValueError):
    """Raised when an archive is corrupt."""


@dataclass(frozen=True)
class Record:
    """A verified record: gzip member offset, header fields by lowercase name, and content block."""

    offset: int
    fields: dict[str, str]
    block: bytes

    def message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers (empty if the block is not an HTTP message) and the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_fields(header), payload


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC field format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(digest_field: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest field into its algorithm and decoded value."""
    algorithm, _, value = digest_field.lower().partition(":")
    if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def to_gzip_member(fields: Mapping[str, object], block: bytes, level: int = 4) -> bytes:
    """Serialize and gzip a record, omitting null fields and adding the block digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records, holding one in memory at a time. Corrupt data raises :class:`WarcError`."""
    reader = _GzipMemberReader(stream)
    while reader.advance():
        try:
            record = _read_record(reader)
        except (ValueError, zlib.error) as error:
            raise WarcError(f"record at byte {reader.offset}: {error}") from error
        yield record


class _GzipMemberReader:
    """A reader that decompresses the gzip members of a stream in chunks of bounded size."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._pending = b""
        self._consumed = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.offset = 0

    def advance(self) -> bool:
        """Advance to the next member, returning False at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.offset = self._consumed - len(self._pending)
        return self._fill()

    def read(self) -> bytes:
        """Return the member's next chunk, or empty bytes once it ends and passes the CRC check."""
        while not self._inflater.eof:
            has_input = self._fill()
            chunk = self._inflater.decompress(self._pending, 4 * _CHUNK_BYTES)
            at_eof = self._inflater.eof
            self._pending = (
                self._inflater.unused_data if at_eof else self._inflater.unconsumed_tail
            )
            if chunk:
                return chunk
            if not (has_input or at_eof):
                raise ValueError("the file ends within it")
        return b""

    def _fill(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_CHUNK_BYTES)
            self._consumed += len(self._pending)
        return bool(self._pending)


def _read_record(reader: _GzipMemberReader) -> Record:
    content = bytearray()
    while (header_end := content.find(_BLANK_LINE)) < 0:
        if len(content) > _MAX_HEADER_BYTES or not (chunk := reader.read()):
            raise ValueError("its header does not end")
        content += chunk
    fields = _parse_fields(content[:header_end])
    if (
        not content.startswith(b"WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("it lacks the version line or Content-Length")
    start = header_end + len(_BLANK_LINE)
    end = start + int(fields["content-length"])
    while len(content) <= end + len(_BLANK_LINE) and (chunk := reader.read()):
        content += chunk
    if content[end:] != _BLANK_LINE:
        raise ValueError("it does not end where Content-Length says")
    record = Record(reader.offset, fields, bytes(memoryview(content)[start:end]))
    _verify_digest(fields, "warc-block-digest", record.block)
    # A revisit's payload digest refers to a payload stored in another record.
    if fields.get("warc-type") != "revisit":
        _verify_digest(fields, "warc-payload-digest", record.message()[1])
    return record


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    if name in fields:
        algorithm, expected_digest = parse_digest(fields[name])
        if hashlib.new(algorithm, content).digest() != expected_digest:
            raise ValueError(f"{name} does not match")


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    unfolded = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").decode(errors="replace")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
