"""Serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_CRLF = b"\r\n"
_DOUBLE_CRLF = _CRLF * 2
_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 2**13


class Record(NamedTuple):
    """A WARC record: header fields by lowercase name, content block, and byte range in its file."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


def build_http_response(
    content_type: str, content_length: int, payload: bytes
) -> bytes:
    """Build an HTTP 200 response to use as a record's content block."""
    fields = {"Content-Type": content_type, "Content-Length": content_length}
    return _encode_header("HTTP/1.1 200 OK", fields) + payload


def build_compressed_record(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Serialize a record as standalone gzip members, omitting null fields.

    The last byte is always 0. A gzip member ends with the most significant byte of its uncompressed
    size, so a large record's terminator is written as a separate, small member.
    """
    body = _encode_header("WARC/1.1", {**fields, "Content-Length": len(block)}) + block
    members = (
        [body + _DOUBLE_CRLF]
        if len(body) + len(_DOUBLE_CRLF) < 2**24
        else [body, _DOUBLE_CRLF]
    )
    return b"".join(zlib.compress(member, level, _GZIP_WBITS) for member in members)


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return _CRLF.join(line.encode() for line in (first_line, *lines)) + _DOUBLE_CRLF


def parse_records(content: memoryview) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped archive.

    For gzipped input, a record's offset and length cover the gzip members that contain it, so it
    can be re-read from that range. Raises ``ValueError`` if the archive is corrupt or truncated.
    """
    is_gzip = content[:2] == _GZIP_MAGIC
    buffer, offset = bytearray(), 0
    for data, start, stop in (
        _members(content) if is_gzip else [(content, 0, len(content))]
    ):
        buffer += data
        while parsed := _parse_first_record(buffer):
            fields, block, size = parsed
            del buffer[:size]
            end = stop if is_gzip else offset + size
            yield Record(fields, block, offset, end - offset)
            offset = start if is_gzip and buffer else end
    if buffer:
        raise ValueError(f"the record at byte {offset} is incomplete")


def _members(content: memoryview) -> Iterator[tuple[bytes, int, int]]:
    offset = 0
    while offset < len(content):
        start = offset
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            chunk = content[offset : offset + _READ_BYTES]
            if not chunk:
                raise ValueError(f"the gzip member at byte {start} is incomplete")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(
                    f"the gzip member at byte {start} is damaged"
                ) from error
            offset += len(chunk) - len(decompressor.unused_data)
        yield b"".join(parts), start, offset


def _parse_first_record(data: bytearray) -> tuple[dict[str, str], bytes, int] | None:
    """Return the fields, block and size of the first record in ``data``, or None if incomplete."""
    header_end = data.find(_DOUBLE_CRLF)
    if header_end < 0:
        return None
    version, *lines = data[:header_end].decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("a record has no valid header")
    start = header_end + len(_DOUBLE_CRLF)
    stop = start + int(fields["content-length"])
    if len(data) < stop + len(_DOUBLE_CRLF):
        return None
    if not data.startswith(_DOUBLE_CRLF, stop):
        raise ValueError("a record is not as long as its header says")
    return fields, bytes(data[start:stop]), stop + len(_DOUBLE_CRLF)
