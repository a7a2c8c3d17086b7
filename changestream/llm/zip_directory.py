"""Locate the members of a ZIP file with a few range reads, following the public ZIP specification."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

# Compression methods.
STORED, DEFLATED = 0, 8

# The signature and struct format of each record type. Unused fields are skipped.
_EOCD = (b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = (b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = (b"PK\x06\x06", "<32xQQQ")
_CENTRAL_HEADER = (b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = (b"PK\x03\x04", "<26xHH")

_ZIP64_EXTRA_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_BLOCK_BYTES = 1 << 20


class Member(NamedTuple):
    """A file in the package. Its stored data occupies ``stored_size`` bytes starting at ``offset``."""

    name: str
    method: int
    offset: int
    stored_size: int
    size: int


def read_directory(package: pa.NativeFile) -> list[Member]:
    """List the members in the central directory. Raises ``ValueError`` if the ZIP file is invalid or truncated."""
    count, length, start = _locate_directory(package)
    directory = package.read_at(length, start)
    position = 0
    members = []
    for _ in range(count):
        flags, method, stored_size, size, *lengths, header_offset = _unpack(
            _CENTRAL_HEADER, directory, position
        )
        name_offset = position + _record_size(_CENTRAL_HEADER)
        extra_offset = name_offset + lengths[0]
        position = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        size, stored_size, header_offset = _resolve_zip64_values(
            (size, stored_size, header_offset),
            directory[extra_offset : extra_offset + lengths[1]],
        )
        # The local and central extra fields may differ, so the data offset must come from the local header.
        local_lengths = _unpack(
            _LOCAL_HEADER, package.read_at(_record_size(_LOCAL_HEADER), header_offset)
        )
        members.append(
            Member(
                name,
                method,
                header_offset + _record_size(_LOCAL_HEADER) + sum(local_lengths),
                stored_size,
                size,
            )
        )
    return members


def stream_member(package: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in blocks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unknown compression method {member.method}"
        )
    end = member.offset + member.stored_size
    blocks = (
        package.read_at(min(_BLOCK_BYTES, end - start), start)
        for start in range(member.offset, end, _BLOCK_BYTES)
    )
    return blocks if member.method == STORED else inflate(blocks, -zlib.MAX_WBITS)


def inflate(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams. ``window_bits`` selects the framing, as in ``zlib``."""
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(block, _BLOCK_BYTES)
            block = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def _locate_directory(package: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, length and offset."""
    tail_offset = max(
        package.size()
        - _MAX_COMMENT_BYTES
        - _record_size(_EOCD)
        - _record_size(_ZIP64_LOCATOR),
        0,
    )
    tail = package.read_at(package.size() - tail_offset, tail_offset)
    # The signature may also occur in the comment. The real EOCD record is the one whose comment ends at EOF.
    eocd_offset = max(len(tail) - _record_size(_EOCD) + len(_EOCD[0]), 0)
    while (eocd_offset := tail.rfind(_EOCD[0], 0, eocd_offset)) >= 0:
        count, length, start, comment_length = _unpack(_EOCD, tail, eocd_offset)
        if eocd_offset + _record_size(_EOCD) + comment_length == len(tail):
            break
    else:
        raise ValueError("the file has no end of central directory record")
    locator_offset = eocd_offset - _record_size(_ZIP64_LOCATOR)
    if locator_offset >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
        (zip64_eocd_offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_offset)
        return _unpack(
            _ZIP64_EOCD, package.read_at(_record_size(_ZIP64_EOCD), zip64_eocd_offset)
        )
    return count, length, start


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels from the ZIP64 extra field, which stores only those values, in order."""
    zip64_values = iter(())
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
        extra = extra[4 + length :]
    return [
        next(zip64_values, value) if value == _ZIP64_SENTINEL else value
        for value in values
    ]


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack(
    record_spec: tuple[bytes, str], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, struct_format = record_spec
    if not data.startswith(signature, position) or len(data) < position + _record_size(
        record_spec
    ):
        raise ValueError(
            f"a ZIP record with the signature {signature!r} is missing or cut off"
        )
    return struct.unpack_from(struct_format, data, position)
