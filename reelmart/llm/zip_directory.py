"""Locate the members of a ZIP file using range reads (PKWARE's APPNOTE, sections 4.3 and 4.5)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

from reelmart.sources.task_io import pickle_module_by_value

STORED, DEFLATED = 0, 8

# (signature, struct format) for each record type. The formats skip unused fields.
EOCD_RECORD = (b"PK\x05\x06", "<10xHIIH")
ZIP64_LOCATOR = (b"PK\x06\x07", "<8xQ4x")
ZIP64_EOCD_RECORD = (b"PK\x06\x06", "<32xQQQ")
CENTRAL_ENTRY = (b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
LOCAL_HEADER = (b"PK\x03\x04", "<26xHH")

MAX_COMMENT_BYTES = 0xFFFF
ZIP64_EXTRA, IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 1, 1 << 11

# zlib `wbits` values for raw deflate and gzip streams.
RAW_DEFLATE, GZIP = -15, 31

CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ZipMember:
    """A ZIP entry of `length` bytes at `offset`, compressed with `method`. `crc` is its uncompressed CRC-32."""

    name: str
    method: int
    offset: int
    length: int
    crc: int


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield all members in the central directory. Raises `ValueError` for a corrupt or encrypted file."""
    entry_count, directory_size, directory_offset = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    pos = 0
    for _ in range(entry_count):
        (
            flags,
            method,
            crc,
            compressed_size,
            file_size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = _unpack(CENTRAL_ENTRY, directory, pos)
        name_offset = pos + _struct_size(CENTRAL_ENTRY)
        extra_offset = name_offset + name_length
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _parse_zip64_extra(
            directory[extra_offset : extra_offset + extra_length]
        )
        _, compressed_size, header_offset = [
            next(zip64_values, n) if n == IN_ZIP64_EXTRA else n
            for n in (file_size, compressed_size, header_offset)
        ]
        # Local extra fields can differ from the central directory's, so the data offset must come from the local header.
        local_lengths = _unpack(
            LOCAL_HEADER, file.read_at(_struct_size(LOCAL_HEADER), header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + _struct_size(LOCAL_HEADER) + sum(local_lengths),
            compressed_size,
            crc,
        )
        pos = extra_offset + extra_length + comment_length


def read_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, reading in chunks. The member may itself be gzipped.

    Raises `ValueError` before the last line is yielded if the member is truncated or fails its checksum.
    """
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    end = member.offset + member.length
    chunks = (
        file.read_at(min(CHUNK_BYTES, end - pos), pos)
        for pos in range(member.offset, end, CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = decompress_chunks(chunks, RAW_DEFLATE)
    chunks = _verify_checksum(chunks, member)
    if member.name.endswith(".gz"):
        chunks = decompress_chunks(chunks, GZIP)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in bounded chunks. Raises `ValueError` on corrupt input."""
    decompressor = None
    for chunk in chunks:
        has_more = bool(chunk)
        while has_more:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            try:
                content = decompressor.decompress(chunk, CHUNK_BYTES)
            except zlib.error as error:
                raise ValueError(f"a compressed stream is damaged: {error}") from error
            yield content
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            has_more = bool(chunk) or (
                len(content) == CHUNK_BYTES and not decompressor.eof
            )
    if decompressor is not None and not decompressor.eof:
        raise ValueError("a compressed stream is cut off")


def _verify_checksum(chunks: Iterable[bytes], member: ZipMember) -> Iterator[bytes]:
    crc = 0
    for chunk in chunks:
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} fails its checksum")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    start = max(
        file.size()
        - MAX_COMMENT_BYTES
        - _struct_size(EOCD_RECORD)
        - _struct_size(ZIP64_LOCATOR),
        0,
    )
    tail = file.read_at(file.size() - start, start)
    pos = tail.rfind(
        EOCD_RECORD[0],
        0,
        max(len(tail) - _struct_size(EOCD_RECORD) + len(EOCD_RECORD[0]), 0),
    )
    # The signature can also appear in the archive comment, so only accept a record whose comment ends at EOF.
    while pos >= 0 and pos + _struct_size(EOCD_RECORD) + _unpack(
        EOCD_RECORD, tail, pos
    )[3] != len(tail):
        pos = tail.rfind(EOCD_RECORD[0], 0, pos)
    if pos < 0:
        raise ValueError("not a ZIP file, or one that is cut off")
    locator_pos = pos - _struct_size(ZIP64_LOCATOR)
    if locator_pos >= 0 and tail.startswith(ZIP64_LOCATOR[0], locator_pos):
        return _unpack(
            ZIP64_EOCD_RECORD,
            file.read_at(
                _struct_size(ZIP64_EOCD_RECORD),
                *_unpack(ZIP64_LOCATOR, tail, locator_pos),
            ),
        )
    return _unpack(EOCD_RECORD, tail, pos)[:3]


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]


def _unpack(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, fmt = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + _struct_size(
        record_spec
    ):
        raise ValueError(f"a damaged ZIP file: {signature!r} is missing")
    return struct.unpack_from(fmt, data, offset)


def _struct_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


pickle_module_by_value(__name__)
